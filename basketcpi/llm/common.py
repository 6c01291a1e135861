"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketcpi.session import run_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet dataset ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back.

    The written table cuts the lineage: a lost executor costs no recomputation
    of what came before, and several later steps can read it.
    """
    path = f"{run_folder(df.sparkSession, purpose)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tasks(spark: SparkSession) -> int:
    """How many tasks a repartitioned stage should have at least."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
