"""What moves users' price indexes and spending: drivers, growth, regions, spread, revisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketcpi.functions import month_of, round_half_away
from basketcpi.operators import baskets as B
from basketcpi.operators import index as I
from basketcpi.operators.forecast import fit_partitions
from basketcpi.taxonomy import BUCKET_COLUMNS, BUCKETS


def yearly_prices(cpi_norm: DataFrame) -> DataFrame:
    """``category, month, cpi_index, cpi_before``: buckets priced in a month and 12 months earlier."""
    before = cpi_norm.select("category", F.add_months("month", 12).alias("month"), F.col("cpi_index").alias("cpi_before"))
    return cpi_norm.select("category", "month", "cpi_index").join(before, ["category", "month"])


def inflation_drivers(index: DataFrame, basket: DataFrame, cpi_norm: DataFrame) -> DataFrame:
    """Each bucket's part, in points, of the 12-month price change of a user's base basket.

    There are rows for every month of the user's index, also if they spent
    nothing a year earlier. Only buckets priced in both months count, so the
    points of a month add up to its ``inflation``.
    """
    priced = (
        index.select("cc_num", "month").join(B.base_basket_by_bucket(basket), "cc_num")
        .join(yearly_prices(cpi_norm), ["category", "month"])
    )
    month = Window.partitionBy("cc_num", "month")
    cost_before = F.sum(F.col("w0") * F.col("cpi_before")).over(month)
    points = 100 * F.col("w0") * (F.col("cpi_index") - F.col("cpi_before")) / cost_before
    return priced.withColumn("points", points).select(
        "cc_num", "month", "category", "w0", (100 * (F.col("cpi_index") / F.col("cpi_before") - 1)).alias("price_change"),
        "points", F.sum("points").over(month).alias("inflation"),
    )


def spend_growth_split(weights: DataFrame, cpi_norm: DataFrame) -> DataFrame:
    """The yearly change of spending per user and bucket, split into a price and a volume effect.

    A month counts when the user was active in it and 12 months earlier. A
    bucket found on one side only has no spend on the other. Each row counts in
    its own month and as the earlier side of the month a year later, so no bucket
    needs a match. Effects are null where the bucket is unpriced in either month.

    Everything after the exchange by user runs in one task per partition. Their
    number is set, since adaptive execution would merge them by their compressed
    size, which is a small part of what sums and sorts hold in memory.
    """
    none = F.lit(0.0)
    years = F.array(
        F.struct("month", "spend", none.alias("spend_before")),
        F.struct(F.add_months("month", 12).alias("month"), none.alias("spend"), F.col("spend").alias("spend_before")),
    )
    spend = weights.select("cc_num", "month", "category", "spend").repartition(fit_partitions(weights), "cc_num")
    month = Window.partitionBy("cc_num", "month")
    sides = spend.select("cc_num", "category", F.inline(years)).groupBy("cc_num", "month", "category").agg(
        F.sum("spend").alias("spend"), F.sum("spend_before").alias("spend_before")
    )
    # Only positive amounts are spend, so an active month has a positive total.
    active = sides.withColumns({"_now": F.max("spend").over(month), "_before": F.max("spend_before").over(month)})
    ratio = F.col("cpi_index") / F.col("cpi_before")
    return active.where("_now > 0 AND _before > 0").join(yearly_prices(cpi_norm), ["category", "month"], "left").select(
        "cc_num", "month", "category", "spend", "spend_before",
        (F.col("spend_before") * (ratio - 1)).alias("price_effect"),
        (F.col("spend") - F.col("spend_before") * ratio).alias("volume_effect"),
    )


def regional_index(purchases: DataFrame, cpi_norm: DataFrame, headline: DataFrame) -> DataFrame:
    """A price index per state, from its cards' pooled spending, beside the official one.

    ``purchases`` are bucketed purchases with their ``state``. A state is priced
    like one user, with the basket of its first month; a missing state is one of
    its own. Spending is first added up per card, which keeps a state with very
    many cards spread over tasks and makes the count of cards exact.
    """
    by_card = purchases.groupBy("state", month_of("date").alias("month"), "cc_num", F.col("bucket").alias("category")).agg(
        F.sum("spend").alias("spend")
    )
    pooled = by_card.groupBy("state", "month", "category").agg(F.sum("spend").alias("spend"))
    cards = by_card.select("state", "month", "cc_num").distinct().groupBy(F.col("state").alias("_state"), F.col("month").alias("_month")).agg(
        F.count("*").alias("cards")
    )
    priced = I.personal_index(B.monthly_weights(pooled.withColumnRenamed("state", "cc_num")), cpi_norm)
    same = F.col("cc_num").eqNullSafe(F.col("_state")) & (F.col("month") == F.col("_month"))
    return priced.join(cards, same).join(headline.select("month", F.col("cpi_index").alias("headline_cpi")), "month", "left").select(
        F.col("cc_num").alias("state"), "month", F.col("personal_cpi").alias("regional_cpi"), "headline_cpi", "cards"
    )


def index_dispersion(index: DataFrame, basket: DataFrame) -> DataFrame:
    """How the spread of a month's personal indexes relates to each bucket's share of the base basket.

    Users without a bucket have a share of 0 in it. Each user's shares lie side
    by side in one row, so that needs no rows of its own, and a month is one
    aggregate of mergeable moments. ``slope`` is that of the least-squares line
    of the index on the share; it and the correlation are null if all shares are
    equal, and with equal indexes the slope is 0.
    """

    def share(i: int) -> Column:
        return F.col(f"_share{i}")

    shares = basket.groupBy("cc_num").agg(*(
        round_half_away(F.sum(F.when(F.col("category") == bucket, F.col("w0")).otherwise(0.0)), 6).alias(f"_share{i}")
        for i, bucket in enumerate(BUCKETS)
    ))
    cpi = F.col("personal_cpi")
    months = index.join(shares, "cc_num").groupBy("month").agg(
        F.count("*").alias("users"), F.stddev_pop(cpi).alias("index_stddev"), (F.min(cpi) == F.max(cpi)).alias("_flat"),
        *(F.struct(
            F.lit(bucket).alias("category"), F.avg(share(i)).alias("mean_share"), (F.min(share(i)) == F.max(share(i))).alias("equal"),
            F.try_divide(F.covar_pop(cpi, share(i)), F.var_pop(share(i))).alias("slope"),
            F.try_divide(F.covar_pop(cpi, share(i)), F.stddev_pop(cpi) * F.stddev_pop(share(i))).alias("correlation"),
        ).alias(f"_bucket{i}") for i, bucket in enumerate(BUCKETS)),
    )
    rows = months.select("month", "users", "index_stddev", "_flat", F.explode(F.array(*(f"_bucket{i}" for i in range(len(BUCKETS))))).alias("_b"))
    return rows.select(
        "month", "_b.category", "users", "index_stddev", "_b.mean_share",
        F.when(~F.col("_b.equal"), F.when(F.col("_flat"), 0.0).otherwise(F.col("_b.slope"))).alias("slope"),
        F.when(~F.col("_b.equal") & ~F.col("_flat"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "_b.correlation"))).alias("correlation"),
    )


def index_revisions(first: DataFrame, latest: DataFrame) -> DataFrame:
    """Where the index by first-published prices and that by the latest ones differ."""
    first = first.select("cc_num", "month", F.col("personal_cpi").alias("first_cpi"))
    both = first.join(latest.select("cc_num", "month", F.col("personal_cpi").alias("latest_cpi")), ["cc_num", "month"])
    return both.where("first_cpi <> latest_cpi").withColumn("revision", F.col("latest_cpi") - F.col("first_cpi"))


def index_differences(published: DataFrame, repaired: DataFrame) -> DataFrame:
    """User months in which two indexes differ or only one has a value."""
    both = published.withColumnRenamed("personal_cpi", "published_cpi").join(
        repaired.withColumnRenamed("personal_cpi", "repaired_cpi"), ["cc_num", "month"], "full"
    )
    return both.where(~F.col("published_cpi").eqNullSafe(F.col("repaired_cpi")))


def latest_prices(cpi_norm: DataFrame, months: DataFrame) -> DataFrame:
    """Each bucket's latest price up to every one of ``months``, one column per bucket, null before the first."""
    wanted = months.select("month", F.explode(F.array(*map(F.lit, BUCKETS))).alias("category"), F.lit(None).cast("double").alias("cpi_index"))
    past = Window.partitionBy("category").orderBy("month")
    filled = wanted.unionByName(cpi_norm.select("month", "category", "cpi_index")).withColumn(
        "cpi_index", F.last("cpi_index", ignorenulls=True).over(past)
    )
    return filled.groupBy("month").agg(*(
        F.max(F.when(F.col("category") == bucket, F.col("cpi_index"))).alias(f"_price_{column}") for bucket, column in BUCKET_COLUMNS.items()
    ))


def chained_index(weights: DataFrame, cpi_norm: DataFrame, index: DataFrame) -> DataFrame:
    """A user's price index whose basket follows their spending, beside ``index`` with its fixed basket.

    It starts at 100. From one active month to the next, however far apart, it
    moves by the buckets' price changes, weighted by the mean of the shares in
    both months. Buckets that lack a price in either month are left out, and the
    other weights are scaled up; with none left the index stays.
    """
    prices = latest_prices(cpi_norm, weights.select("month").distinct())
    months = B.weights_pivot(weights, agg="sum", fill=0.0).join(prices, "month")
    user = Window.partitionBy("cc_num").orderBy("month")
    total, moved = F.lit(0.0), F.lit(0.0)
    for column in BUCKET_COLUMNS.values():
        now, then = F.col(f"_price_{column}"), F.lag(f"_price_{column}").over(user)
        weight = F.when((now > 0) & (then > 0), (F.col(column) + F.lag(column).over(user)) / 2).otherwise(0.0)
        total += weight
        moved += F.when(weight > 0, weight * F.ln(now / then)).otherwise(0.0)
    steps = months.select("cc_num", "month", F.coalesce(F.try_divide(moved, total), F.lit(0.0)).alias("_step"))
    return steps.withColumn("chained_cpi", 100 * F.exp(F.sum("_step").over(user))).join(index, ["cc_num", "month"], "left").select(
        "cc_num", "month", "chained_cpi", "personal_cpi"
    )


def late_spend_estimate(purchases: DataFrame, cutoff: str) -> DataFrame:
    """What recent months' spending will come to once late files have landed, per bucket.

    Only rows landed before ``cutoff``, the start of a month, are known. How much
    spending grew from one age to the next in earlier months tells how much the
    recent ones still lack. ``final_spend`` has all rows, to judge the estimate by.
    Purchases are summed up by month and age first; what follows grows with the
    calendar only.
    """
    at = F.lit(cutoff).cast("timestamp_ntz")

    def months(later: Column, earlier: Column) -> Column:
        return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)

    known = F.when(F.col("landed_at") < at, F.col("spend"))
    sums = purchases.groupBy(
        F.col("bucket").alias("category"), month_of("date").alias("month"), F.greatest(F.lit(0), months(F.col("landed_at"), F.col("date"))).alias("_age")
    ).agg(F.sum(known).alias("_known"), F.sum("spend").alias("_all")).withColumn("_back", months(at, F.col("month"))).where("_back > 0")
    # A month that lies ``_back`` months before the cutoff has been seen at all ages up to ``_back - 1``.
    seen = sums.where(F.col("_known").isNotNull() & (F.col("_age") < F.col("_back")) & (F.col("_back") > 1)).select(
        "category", "_age", "_known", F.explode(F.sequence(F.greatest(F.col("_age") - 1, F.lit(0)), F.col("_back") - 2)).alias("_a")
    ).where("_age <= _a + 1")
    factors = seen.groupBy("category", "_a").agg(
        F.sum("_known").alias("_next"), F.sum(F.when(F.col("_age") <= F.col("_a"), F.col("_known"))).alias("_now")
    ).groupBy("category").agg(F.collect_list(F.struct(
        F.col("_a").alias("age"), F.coalesce(F.try_divide(F.col("_next"), F.col("_now")), F.lit(1.0)).alias("factor")
    )).alias("_factors"))
    landed = sums.groupBy("category", "month", "_back").agg(F.sum("_known").alias("landed_spend"), F.sum("_all").alias("final_spend"))
    later = F.filter(F.coalesce("_factors", F.array()), lambda f: f["age"] >= F.col("_back") - 1)
    growth = F.aggregate(later, F.lit(1.0), lambda product, f: product * f["factor"])
    return landed.where("landed_spend IS NOT NULL").join(factors, "category", "left").select(
        "category", "month", "landed_spend", (F.col("landed_spend") * growth).alias("estimated_spend"), "final_spend"
    )
