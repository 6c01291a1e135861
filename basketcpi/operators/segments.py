"""Typical spending mixes: users grouped by how they split their spending over the buckets."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketcpi.taxonomy import BUCKET_COLUMNS

SEGMENTS = 8
# Starts of the search, of which the best result counts.
STARTS = 5
# Decimals to which shares must agree to be the same mix.
DECIMALS = 9
MIX = tuple(BUCKET_COLUMNS.values())


def spending_mix(purchases: DataFrame) -> DataFrame:
    """Each user's share of spending per bucket over all months, one column each."""
    total = F.sum("spend")
    return purchases.groupBy("cc_num").agg(*[
        (F.sum(F.when(F.col("bucket") == bucket, F.col("spend")).otherwise(0.0)) / total).alias(column)
        for bucket, column in BUCKET_COLUMNS.items()
    ])


def _squared_distance(centre: list[Column]) -> Column:
    return sum(((F.col(c) - m) * (F.col(c) - m) for c, m in zip(MIX, centre, strict=True)), F.lit(0.0))


def mix_centres(mixes: DataFrame, k: int = SEGMENTS) -> list[list[float]]:
    """The centres of ``k`` groups of similar mixes, or all mixes if there are no more than ``k``.

    Users with the same mix weigh in as one point with their number as its weight.
    """
    points = mixes.groupBy(*[F.round(c, DECIMALS).alias(c) for c in MIX]).agg(F.count("*").cast("double").alias("users"))
    few = points.limit(k + 1).collect()
    if len(few) <= k:
        return sorted([row[c] for c in MIX] for row in few)
    points = points.select(array_to_vector(F.array(*MIX)).alias("features"), "users").persist()
    try:
        models = [
            KMeans(k=k, seed=seed, maxIter=100, tol=1e-5, weightCol="users").fit(points) for seed in range(STARTS)
        ]
    finally:
        points.unpersist()
    best = min(models, key=lambda m: m.summary.trainingCost)
    return [centre.tolist() for centre in best.clusterCenters()]


def assign_segments(mixes: DataFrame, centres: list[list[float]]) -> DataFrame:
    """``mixes`` with the number of the nearest centre as ``_nearest``."""
    if not centres:
        return mixes.withColumn("_nearest", F.lit(None).cast("int"))
    distances = F.array(*[F.struct(_squared_distance([F.lit(x) for x in c]).alias("d"), F.lit(i).alias("i")) for i, c in enumerate(centres)])
    return mixes.withColumn("_nearest", F.array_min(distances)["i"])


def segment_profiles(assigned: DataFrame) -> DataFrame:
    """``segment, users`` and the mean shares of every segment, the largest one first."""
    groups = assigned.groupBy("_nearest").agg(F.count("*").alias("users"), *[F.avg(c).alias(c) for c in MIX])
    # There are only as many rows as segments.
    rank = F.row_number().over(Window.orderBy(F.desc("users"), "_nearest"))
    return groups.select("_nearest", rank.alias("segment"), "users", *MIX)


def spending_segments(assigned: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every user's mix, segment, and distance to the segment's mean mix."""
    means = profiles.select("_nearest", "segment", *[F.col(c).alias(f"_{c}") for c in MIX])
    distance = F.sqrt(_squared_distance([F.col(f"_{c}") for c in MIX]))
    return assigned.join(means, "_nearest").select("cc_num", *MIX, "segment", distance.alias("distance"))
