"""What users' baskets will cost: official prices forecast ahead, and priced for everyone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketcpi.operators.forecast import forecast_series, series_arrays
from basketcpi.taxonomy import FORECAST_STEPS


def bucket_outlook(cpi_norm: DataFrame, steps: int = FORECAST_STEPS) -> DataFrame:
    """``category, month, now, forecast, lower, upper``: each bucket's prices over the next ``steps`` months.

    All series end in the latest month that any bucket is priced in, so all
    forecasts cover the same months. Months without a price carry the last one
    on. ``now`` is the price in that latest month. Short series, and those that
    the model cannot fit, are forecast flat.
    """
    latest = cpi_norm.agg(F.max("month")).scalar()
    following = F.lead("month").over(Window.partitionBy("category").orderBy("month"))
    filled = (
        cpi_norm.select("category", "month", "cpi_index", F.add_months(following, -1).alias("_until"))
        .withColumn("_until", F.coalesce("_until", latest))
        # The forecast takes any series by its key, here a bucket instead of a card.
        .select(
            F.col("category").alias("cc_num"), F.explode(F.sequence("month", "_until", F.expr("INTERVAL 1 MONTH"))).alias("month"),
            F.col("cpi_index").alias("personal_cpi"),
        )
    )
    return forecast_series(series_arrays(filled), steps=steps, partitions=1).select(
        F.col("cc_num").alias("category"), F.col("last_value").alias("now"), F.add_months("first_month", F.col("n_points")).alias("_next"),
        F.posexplode(F.arrays_zip("forecast", "lower", "upper")).alias("_h", "_v"),
    ).select("category", F.add_months("_next", F.col("_h")).alias("month"), "now", "_v.*")


def price_outlook(basket: DataFrame, outlook: DataFrame) -> DataFrame:
    """The cost of every user's base basket now and in the months of ``outlook``.

    ``basket`` has a user's share ``w0`` per bucket. Unpriced buckets drop out.
    The band adds up the buckets' bands, so it holds however their errors move
    together. Silent cards are priced like all others.
    """
    w0 = F.col("w0")
    costs = basket.join(outlook, "category").groupBy("cc_num", "month").agg(
        F.sum(w0 * F.col("now")).alias("cost_now"),
        *[F.sum(w0 * F.col(c)).alias(c) for c in ("forecast", "lower", "upper")],
    )
    return costs.withColumn("inflation", 100 * (F.col("forecast") / F.col("cost_now") - 1))
