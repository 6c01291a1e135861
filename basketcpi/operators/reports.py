"""Per-user reports over the personal index: spans, headline comparison, user picks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketcpi.operators.baskets import base_basket_by_bucket
from basketcpi.session import ensure_checkpoint_dir


def history_span(index: DataFrame) -> DataFrame:
    """First and last index month, last value and gap-filled month count per user."""
    span = index.groupBy("cc_num").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.max_by("personal_cpi", "month").alias("last_value"),
    )
    return span.withColumn(
        "n_months", (F.months_between("last_month", "first_month").cast("int") + F.lit(1)).cast("int")
    )


def personal_vs_headline(index: DataFrame, headline: DataFrame) -> DataFrame:
    """A user's index beside the headline over the user's own span.

    A month of the span appears when it has an index row or a headline value;
    priced months without spending stay, with a null personal value. One pass
    over the index: each user's months become a small month-to-value map (at
    most one entry per calendar month), which the exploded span looks up.
    """
    head = headline.select("month", F.col("cpi_index").alias("headline_cpi"))
    per_user = index.groupBy("cc_num").agg(
        F.min("month").alias("_first"),
        F.max("month").alias("_last"),
        F.map_from_entries(F.collect_list(F.struct("month", "personal_cpi"))).alias("_values"),
    )
    months = per_user.select(
        "cc_num", "_values", F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    valued = months.select("cc_num", "month", F.try_element_at("_values", F.col("month")).alias("personal_cpi"))
    joined = valued.join(head, "month", "left")
    return joined.where(F.col("personal_cpi").isNotNull() | F.col("headline_cpi").isNotNull()).select(
        "cc_num", "month", "personal_cpi", "headline_cpi"
    )


def headline_gap_latest(index: DataFrame, headline: DataFrame) -> DataFrame:
    """How far each user's latest index sits from the headline that month."""
    head = headline.select("month", F.col("cpi_index").alias("headline_cpi"))
    latest = index.groupBy("cc_num").agg(
        F.max("month").alias("month"), F.max_by("personal_cpi", "month").alias("personal_cpi")
    )
    return latest.join(head, "month", "left").select(
        "cc_num", "month", "personal_cpi", "headline_cpi", (F.col("personal_cpi") - F.col("headline_cpi")).alias("gap")
    )


# Quantiles of the personal index reported per cohort and month.
COHORT_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)
COHORT_QUANTILE_NAMES = ("p10", "p25", "median", "p75", "p90")


def index_by_cohort(index: DataFrame, headline: DataFrame) -> DataFrame:
    """Distribution of the personal index by base-month cohort and month, beside the headline.

    ``index`` carries each user's ``base_month`` beside the index (see
    ``personal_index_with_base``), so cohorts cost no second pass. For every
    cohort and index month: how many users have an index, their mean, the
    quantiles in :data:`COHORT_QUANTILES`, the headline value, the mean gap to
    the headline and the share of users above it. Quantiles are exact: Spark
    counts users per distinct value, map-side first, and index values have two
    decimals, so the counts stay small whatever the cohort's size.
    """
    head = headline.select("month", F.col("cpi_index").alias("headline_cpi"))
    rows = index.withColumnRenamed("base_month", "cohort").join(head, "month", "left")
    gap = F.col("personal_cpi") - F.col("headline_cpi")
    quantiles = [F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY personal_cpi)") for q in COHORT_QUANTILES]
    grouped = rows.groupBy("cohort", "month").agg(
        F.count("*").cast("int").alias("users"),
        F.avg("personal_cpi").alias("mean_cpi"),
        *[q.alias(name) for q, name in zip(quantiles, COHORT_QUANTILE_NAMES, strict=True)],
        F.first("headline_cpi", ignorenulls=True).alias("headline_cpi"),
        F.avg(gap).alias("mean_gap"),
        F.avg(F.when(F.col("headline_cpi").isNotNull(), (gap > 0).cast("double"))).alias("share_above_headline"),
    )
    return grouped.select(
        "cohort",
        "month",
        "users",
        "mean_cpi",
        *COHORT_QUANTILE_NAMES,
        "headline_cpi",
        "mean_gap",
        "share_above_headline",
    )


def chronological(df: DataFrame, *leading: str) -> DataFrame:
    """Order rows by ``leading`` columns, then user (if present), then month or date.

    A global sort, meant for the final output of a per-user report, which is
    small; large relations are never sorted, since their consumers do not
    depend on row order.
    """
    keys = list(leading)
    keys += [c for c in ("cc_num", "month", "date") if c in df.columns and c not in keys]
    return df.orderBy(*keys)


def distinct_users(index: DataFrame) -> DataFrame:
    return index.select("cc_num").distinct()


def user_ids(index: DataFrame) -> DataFrame:
    """Dense zero-based numbers for users, in code-point order of the card number.

    No step runs on a single partition: users are range-partitioned by card
    number and the sorted partitions are materialised with a reliable
    checkpoint, so partition numbers are fixed. Each user's number is its rank
    inside its partition plus the user count of all earlier partitions (a
    table with one row per partition).
    """
    ensure_checkpoint_dir(index.sparkSession)
    ranged = distinct_users(index).repartitionByRange("cc_num").sortWithinPartitions("cc_num")
    fixed = ranged.withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    counts = fixed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    ranked = fixed.withColumn("_rank", F.row_number().over(Window.partitionBy("_part").orderBy("cc_num")))
    return ranked.join(offsets, "_part").select(
        "cc_num", (F.col("_offset") + F.col("_rank") - F.lit(1)).cast("bigint").alias("user_id")
    )


def chart_numbers(index: DataFrame, users: list[str]) -> DataFrame:
    """The ``user_ids`` number of each of a few picked users, without numbering everyone.

    A user's number is the count of indexed users with a smaller card number,
    so one aggregate over the distinct users (one sum per pick) answers all
    picks; nothing is sorted or joined.
    """
    if not users:
        return index.sparkSession.createDataFrame([], "cc_num string, user_id bigint")
    everyone = distinct_users(index)
    sums = [F.sum((F.col("cc_num") < F.lit(u)).cast("long")).alias(f"_n{i}") for i, u in enumerate(users)]
    present = [F.max((F.col("cc_num") == F.lit(u)).cast("int")).alias(f"_h{i}") for i, u in enumerate(users)]
    counts = everyone.agg(*sums, *present)
    rows = F.explode(F.array(*[
        F.struct(F.lit(u).alias("cc_num"), F.coalesce(F.col(f"_n{i}"), F.lit(0)).cast("bigint").alias("user_id"),
                 F.col(f"_h{i}").alias("_present"))
        for i, u in enumerate(users)
    ]))
    return counts.select(rows.alias("_r")).select("_r.*").where(F.col("_present") == 1).drop("_present")


def pick_first_user(index: DataFrame) -> DataFrame:
    """The smallest card number with an index (code-point order)."""
    return index.agg(F.min("cc_num").alias("cc_num")).where(F.col("cc_num").isNotNull())


def pick_random_users(index: DataFrame, n: int = 1, seed: int = 0) -> DataFrame:
    """``n`` distinct users drawn uniformly without replacement, repeatable per seed.

    Each user gets a pseudo-random key from a 64-bit hash of the seed and card
    number; the ``n`` smallest keys win. Every user is equally likely whatever
    their row count, and the top-``n`` is taken per partition before a final
    merge, so nothing is sorted globally.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    users = distinct_users(index)
    keyed = users.withColumn("_key", F.xxhash64(F.lit(str(seed)), F.col("cc_num")))
    return keyed.orderBy("_key", "cc_num").limit(n).select("cc_num")


def future_forecast(forecast: DataFrame, index: DataFrame) -> DataFrame:
    """Forecast rows strictly after each user's last index month."""
    last = index.groupBy("cc_num").agg(F.max("month").alias("_last"))
    return forecast.join(last, "cc_num").where(F.col("month") > F.col("_last")).drop("_last")


def forecast_timeline(index: DataFrame, future: DataFrame) -> DataFrame:
    """History and forecast as one series per user, tagged by ``kind``."""
    history = index.select(
        "cc_num",
        "month",
        F.lit("history").alias("kind"),
        F.col("personal_cpi").alias("value"),
        F.lit(None).cast("double").alias("lower"),
        F.lit(None).cast("double").alias("upper"),
    )
    ahead = future.select(
        "cc_num", "month", F.lit("forecast").alias("kind"), F.col("forecast").alias("value"), "lower", "upper"
    )
    return history.unionByName(ahead)


# Shares closer than this count as equal when the largest bucket is chosen.
SHARE_TOLERANCE = 1e-9


def user_summary(index: DataFrame, headline: DataFrame, basket: DataFrame, forecast: DataFrame) -> DataFrame:
    """One row per user: latest index and headline, their yearly changes, largest bucket and year-ahead forecast.

    A yearly change needs a value exactly 12 months before the latest month;
    without one it is null. Of equally large buckets the first by name counts.
    """
    latest = headline_gap_latest(index, headline)
    before = index.select("cc_num", F.add_months("month", 12).alias("month"), F.col("personal_cpi").alias("_cpi"))
    head_before = headline.select(F.add_months("month", 12).alias("month"), F.col("cpi_index").alias("_headline"))
    buckets = base_basket_by_bucket(basket).groupBy("cc_num").agg(F.collect_list(F.struct("w0", "category")).alias("_b"))
    largest = F.filter("_b", lambda b: b["w0"] >= F.array_max("_b")["w0"] - SHARE_TOLERANCE)
    top = buckets.select("cc_num", F.array_min(F.transform(largest, lambda b: b["category"])).alias("top_bucket"))
    ahead = forecast.select("cc_num", F.col("month").alias("forecast_month"), "forecast", "lower", "upper")

    def change(now: str, then: str) -> Column:
        return 100 * (F.try_divide(F.col(now), F.col(then)) - 1)

    return (
        latest.join(before, ["cc_num", "month"], "left").join(head_before, "month", "left").join(top, "cc_num", "left")
        .withColumn("forecast_month", F.add_months("month", 12)).join(ahead, ["cc_num", "forecast_month"], "left")
        .join(user_ids(index), "cc_num")
        .select(
            "cc_num", "user_id", "month", "personal_cpi", "headline_cpi", "gap", change("personal_cpi", "_cpi").alias("year_change"),
            change("headline_cpi", "_headline").alias("headline_year_change"), "top_bucket", "forecast_month", "forecast", "lower", "upper",
        )
    )
