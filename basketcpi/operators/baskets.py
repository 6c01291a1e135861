"""Monthly spending weights and each user's fixed base-month basket.

Plan shape: purchases are aggregated to (user, month, detail category) with a
map-side partial aggregate, then hash-partitioned once by user. Every later
step (month totals, base month, basket, active months, the index join) is
clustered by user and reuses that partitioning, so the chain costs one
exchange of aggregated rows. A card with a large share of all purchases costs
no more here than any other: after aggregation it has at most one row per
month and detail category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketcpi.functions import month_of
from basketcpi.taxonomy import BUCKET_COLUMNS, BUCKETS


def monthly_spend(bucketed: DataFrame) -> DataFrame:
    """Spend per user, calendar month and detail category (null is its own group)."""
    return bucketed.groupBy(
        "cc_num", month_of("date").alias("month"), "detail_category", F.col("bucket").alias("category")
    ).agg(F.sum("spend").alias("spend")).select("cc_num", "month", "category", "detail_category", "spend")


def monthly_weights(spend: DataFrame) -> DataFrame:
    """Share of each detail category in the user's month; weights of a month sum to 1."""
    by_user = spend.repartition("cc_num")
    month = Window.partitionBy("cc_num", "month")
    return by_user.withColumn("total_month", F.sum("spend").over(month)).withColumn(
        "weight", F.col("spend") / F.col("total_month")
    )


def base_month(weights: DataFrame) -> DataFrame:
    """Each user's first month with positive spend, however small."""
    return weights.groupBy("cc_num").agg(F.min("month").alias("month"))


def base_weights(weights: DataFrame) -> DataFrame:
    """The fixed basket: the user's base-month weights as ``w0``, at detail grain."""
    first = weights.withColumn("_base", F.min("month").over(Window.partitionBy("cc_num")))
    return first.where(F.col("month") == F.col("_base")).select(
        "cc_num", "category", "detail_category", F.col("weight").alias("w0")
    )


def active_months(weights: DataFrame) -> DataFrame:
    """Distinct (user, month) pairs with spending: where the index has rows."""
    return weights.select("cc_num", "month").distinct()


def user_categories(weights: DataFrame) -> DataFrame:
    """Sorted distinct buckets each user ever spent in: their shockable choices."""
    return weights.groupBy("cc_num").agg(F.array_sort(F.collect_set("category")).alias("categories"))


def monthly_bucket_weights(weights: DataFrame) -> DataFrame:
    """Weights summed to the bucket grain, per user and month."""
    return weights.groupBy("cc_num", "month", "category").agg(F.sum("weight").alias("weight"))


def base_basket_by_bucket(basket: DataFrame) -> DataFrame:
    """The base basket summed to the bucket grain: exposure to each price series."""
    return basket.groupBy("cc_num", "category").agg(F.sum("w0").alias("w0"))


def weights_pivot(weights: DataFrame, agg: str = "mean", fill: float | None = 0.0) -> DataFrame:
    """Month-by-bucket matrix of weights, one column per bucket.

    ``agg='mean'`` averages the detail rows of a bucket (so a month may total
    less than 1), ``agg='sum'`` gives true shares. Buckets absent in a month
    get ``fill``, or stay null with ``fill=None``. All five bucket columns are
    always present.
    """
    if agg == "mean":
        fn = F.avg
    elif agg == "sum":
        fn = F.sum
    else:
        raise ValueError("agg must be 'mean' or 'sum'")
    cols = []
    for bucket in BUCKETS:
        value = fn(F.when(F.col("category") == bucket, F.col("weight")))
        if fill is not None:
            value = F.coalesce(value, F.lit(float(fill)))
        cols.append(value.alias(BUCKET_COLUMNS[bucket]))
    return weights.groupBy("cc_num", "month").agg(*cols)
