"""Explicit schemas of the landed inputs and the stored relations."""

from __future__ import annotations

from pyspark.sql import types as T

CARD_TRANSACTIONS = T.StructType([
    T.StructField("trans_num", T.StringType()),
    T.StructField("trans_date_trans_time", T.StringType()),
    T.StructField("cc_num", T.StringType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("amt", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

# The four raw text columns the pipeline uses, bound by name.
RAW_TEXT_COLUMNS = ("trans_date_trans_time", "cc_num", "category", "amt")

TRANSACTIONS_RAW = T.StructType([
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("cc_num", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("amt", T.DoubleType()),
])

TRANSACTIONS = T.StructType([
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("cc_num", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("spend", T.DoubleType()),
])

MONTHLY_SPEND = T.StructType([
    T.StructField("cc_num", T.StringType()),
    T.StructField("month", T.DateType()),
    T.StructField("category", T.StringType()),
    T.StructField("detail_category", T.StringType()),
    T.StructField("spend", T.DoubleType()),
])

# Changed monthly-spend rows of one streaming micro-batch, tagged by batch id.
MONTHLY_SPEND_CHANGES = T.StructType(list(MONTHLY_SPEND.fields) + [T.StructField("batch_id", T.LongType())])

PERSONAL_INDEX = T.StructType([
    T.StructField("cc_num", T.StringType()),
    T.StructField("month", T.DateType()),
    T.StructField("personal_cpi", T.DoubleType()),
])

PERSONAL_FORECAST = T.StructType([
    T.StructField("cc_num", T.StringType()),
    T.StructField("month", T.DateType()),
    T.StructField("forecast", T.DoubleType()),
    T.StructField("lower", T.DoubleType()),
    T.StructField("upper", T.DoubleType()),
    T.StructField("method", T.StringType()),
])
