"""Landed input tables, one Parquet dataset per name under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketcpi import schemas

CARD_TRANSACTIONS = "card_transactions"
SCENARIO_REQUESTS = "scenario_requests"
PRICE_RESPONSES = "price_responses"
CATEGORY_CODES = "category_codes"
SERIES_BUCKETS = "series_buckets"


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the landed table ``name`` stored as ``{folder}/{name}.parquet``."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if name == CARD_TRANSACTIONS:
        return spark.read.schema(schemas.CARD_TRANSACTIONS).parquet(path)
    return spark.read.parquet(path)


def card_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, CARD_TRANSACTIONS)


def scenario_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, SCENARIO_REQUESTS)


def price_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, PRICE_RESPONSES)


def category_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, CATEGORY_CODES)


def series_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, SERIES_BUCKETS)
