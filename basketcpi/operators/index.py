"""The personal price index: a fixed base-month basket priced month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketcpi.functions import round_half_away


def personal_index(weights: DataFrame, cpi_norm: DataFrame) -> DataFrame:
    """``round(sum(w0 * cpi_index), 2)`` per user and active month.

    One pass over the weights, which are clustered by user: a window over the
    user finds the base month and carries the base basket (one entry per
    detail category of that month, so a short array) to every row; each
    active month then prices that basket against the month's normalised
    prices (a broadcast join when Spark's size estimate allows, as it does for
    a table of one row per bucket and month). Unpriced buckets drop out and
    weights are not renormalised, so the sum can be partial; a month with no
    priced bucket has no row. The month's own spending mix never matters, only
    that it is active.
    """
    return personal_index_with_base(weights, cpi_norm).drop("base_month")


def personal_index_with_base(weights: DataFrame, cpi_norm: DataFrame) -> DataFrame:
    """:func:`personal_index` plus each user's base month, found in the same pass."""
    user = Window.partitionBy("cc_num")
    based = weights.withColumn("_base", F.min("month").over(user))
    basket = F.collect_list(
        F.when(F.col("month") == F.col("_base"), F.struct(F.col("category"), F.col("weight").alias("w0")))
    ).over(user)
    months = (
        based.withColumn("_basket", basket)
        .groupBy("cc_num", "month")
        .agg(F.first("_basket").alias("_basket"), F.first("_base").alias("base_month"))
    )
    items = months.select("cc_num", "month", "base_month", F.explode("_basket").alias("_b")).select(
        "cc_num", "month", "base_month", F.col("_b.category").alias("category"), F.col("_b.w0").alias("w0")
    )
    priced = items.join(cpi_norm.select("category", "month", "cpi_index"), ["category", "month"])
    return priced.groupBy("cc_num", "month").agg(
        round_half_away(F.sum(F.col("w0") * F.col("cpi_index")), 2).alias("personal_cpi"),
        F.first("base_month").alias("base_month"),
    )
