"""What-if price shocks on the personal index.

A shock of ``p`` percent to a bucket scales the whole index level of a month
by ``1 + weight * p / 100``, where ``weight`` is the bucket's share of that
month's own spending (not the base basket). Nothing compounds across months.

All joins here are on the user key (plus month), between relations already
clustered by user; the request tables are the only inputs that can be skewed
(one card asking very often), which adaptive execution's skew-join splitting
handles on the request side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcpi.operators.baskets import monthly_bucket_weights, user_categories, weights_pivot
from basketcpi.operators.reports import future_forecast, personal_vs_headline
from basketcpi.taxonomy import BUCKET_COLUMNS, SHOCK_LADDER, SHOCK_MAX_PCT, SHOCK_MIN_PCT

# Tasks that one card's requests are dealt over.
REQUEST_SHARES = 64

DETAIL = "detail"
BUCKET = "bucket"


def _scenario(personal: Column, weight: Column, shock_pct: Column) -> tuple[Column, Column]:
    scenario = personal * (F.lit(1.0) + weight * (shock_pct / F.lit(100.0)))
    return scenario, scenario - personal


def _winner_key(detail: Column) -> Column:
    """Ordering that makes the greatest detail category win, a null one last."""
    return F.struct(detail.isNotNull(), detail)


def valid_scenario_requests(requests: DataFrame, low: int = SHOCK_MIN_PCT, high: int = SHOCK_MAX_PCT) -> DataFrame:
    """Requests the dashboard accepts: a non-zero shock within ``[low, high]``."""
    pct = F.col("shock_pct")
    return requests.where(pct.isNotNull() & (pct != 0) & pct.between(low, high))


def rejected_scenario_requests(requests: DataFrame, low: int = SHOCK_MIN_PCT, high: int = SHOCK_MAX_PCT) -> DataFrame:
    """Requests set aside, with the reason."""
    pct = F.col("shock_pct")
    reason = (
        F.when(pct.isNull(), F.lit("missing shock"))
        .when(pct == 0, F.lit("zero shock"))
        .when(~pct.between(low, high), F.lit("shock out of range"))
    )
    return requests.withColumn("reason", reason).where(F.col("reason").isNotNull())


def shock_scenario(index: DataFrame, weights: DataFrame, bucket: str, shock_pct: int, grain: str = DETAIL) -> DataFrame:
    """What-if index for every user and index month under one bucket shock.

    ``grain='detail'`` gives one row per detail category of the bucket that
    month (or one row with weight 0 and a null detail category when there is
    none); ``grain='bucket'`` sums those weights first, one row per month.
    """
    shocked = weights.where(F.col("category") == bucket)
    if grain == DETAIL:
        shocked = shocked.select("cc_num", "month", "detail_category", "weight")
    elif grain == BUCKET:
        shocked = shocked.groupBy("cc_num", "month").agg(F.sum("weight").alias("weight"))
    else:
        raise ValueError("grain must be 'detail' or 'bucket'")
    joined = index.join(shocked, ["cc_num", "month"], "left")
    weight = F.coalesce(F.col("weight"), F.lit(0.0))
    pct = F.lit(shock_pct).cast("int")
    scenario, delta = _scenario(F.col("personal_cpi"), weight, pct)
    cols = [
        "cc_num",
        "month",
        F.lit(bucket).alias("category"),
        *(["detail_category"] if grain == DETAIL else []),
        pct.alias("shock_pct"),
        weight.alias("weight"),
        "personal_cpi",
        scenario.alias("scenario_cpi"),
        delta.alias("delta"),
    ]
    return joined.select(*cols)


def scenario_latest(scenario: DataFrame) -> DataFrame:
    """Each user's scenario row at their latest month.

    At detail grain several rows can share that month; the greatest detail
    category wins and a null one loses.
    """
    key_cols = [F.col("month")]
    if "detail_category" in scenario.columns:
        key_cols.append(_winner_key(F.col("detail_category")))
    row = F.struct("month", "category", "shock_pct", "personal_cpi", "scenario_cpi", "delta")
    latest = scenario.groupBy("cc_num").agg(F.max_by(row, F.struct(*key_cols)).alias("_r"))
    return latest.select("cc_num", "_r.*")


def latest_points(index: DataFrame) -> DataFrame:
    """Each user's latest index month and value."""
    return index.groupBy("cc_num").agg(
        F.max("month").alias("month"), F.max_by("personal_cpi", "month").alias("personal_cpi")
    )


def _latest_weights(index: DataFrame, weights: DataFrame) -> DataFrame:
    """The user's monthly weights rows in their latest index month."""
    latest = latest_points(index).select("cc_num", F.col("month").alias("_latest"))
    return weights.join(latest, "cc_num").where(F.col("month") == F.col("_latest")).drop("_latest")


def answer_requests_latest(requests: DataFrame, index: DataFrame, weights: DataFrame) -> DataFrame:
    """Each valid request answered at its user's latest index month.

    The request's category is matched to bucket names exactly; an unmatched
    one gives weight 0. At detail grain the greatest detail category wins.
    """
    winners = _latest_weights(index, weights).groupBy("cc_num", "category").agg(
        F.max_by("weight", _winner_key(F.col("detail_category"))).alias("weight")
    )
    latest = latest_points(index)
    asked = requests.select("request_id", "cc_num", "category", "shock_pct")
    answered = asked.join(latest, "cc_num").join(winners, ["cc_num", "category"], "left")
    weight = F.coalesce(F.col("weight"), F.lit(0.0))
    scenario, delta = _scenario(F.col("personal_cpi"), weight, F.col("shock_pct"))
    return answered.select(
        "request_id", "cc_num", "category", "shock_pct", "month",
        weight.alias("weight"), "personal_cpi", scenario.alias("scenario_cpi"), delta.alias("delta"),
    )


def over_months(requests: DataFrame, months: DataFrame) -> DataFrame:
    """Each request beside every row of ``months`` of its card.

    A card's months travel as one array, with a copy for each share of its
    requests, so a card that asks very often is spread over tasks.
    """
    share = F.pmod(F.xxhash64("request_id"), F.lit(REQUEST_SHARES)).alias("_share")
    asked = requests.select("*", share)
    packed = months.groupBy("cc_num").agg(F.collect_list(F.struct(*(c for c in months.columns if c != "cc_num"))).alias("_months"))
    served = asked.select("cc_num", "_share").distinct().join(packed, "cc_num")
    return asked.join(served, ["cc_num", "_share"]).select(*requests.columns, F.inline("_months"))


def dashboard_for_requests(
    requests: DataFrame, index: DataFrame, headline: DataFrame, weights: DataFrame, forecast: DataFrame
) -> DataFrame:
    """The dashboard's months for the card, bucket and shock that each request chose.

    History has the index, the headline, the what-if index and the mean weights
    per bucket; the months after it have the forecast. A card without an index
    gives no rows. A bucket name that matches none has weight 0.
    """
    shares = monthly_bucket_weights(weights).groupBy("cc_num", "month").agg(
        F.map_from_entries(F.collect_list(F.struct("category", "weight"))).alias("_shares")
    )
    history = (
        personal_vs_headline(index, headline).join(shares, ["cc_num", "month"], "left")
        .join(weights_pivot(weights, agg="mean", fill=None), ["cc_num", "month"], "left")
    )
    ahead = future_forecast(forecast, index).drop("method")
    asked = requests.select("request_id", "cc_num", "category", "shock_pct")
    rows = over_months(asked, history.unionByName(ahead, allowMissingColumns=True))
    personal = F.col("personal_cpi")
    weight = F.when(personal.isNotNull(), F.coalesce(F.try_element_at("_shares", F.col("category")), F.lit(0.0)))
    scenario, _ = _scenario(personal, weight, F.col("shock_pct"))
    return rows.select(
        "request_id", "cc_num", "month", "personal_cpi", "headline_cpi", weight.alias("weight"), scenario.alias("scenario_cpi"),
        *BUCKET_COLUMNS.values(), "forecast", "lower", "upper",
    )


def request_timelines(requests: DataFrame, index: DataFrame, weights: DataFrame) -> DataFrame:
    """Baseline and scenario index over every index month of each valid request's user."""
    asked = requests.select("request_id", "cc_num", "category", "shock_pct")
    spent = weights.groupBy("cc_num", "month").agg(F.collect_list(F.struct("category", "detail_category", "weight")).alias("_spent"))
    months = over_months(asked, index.join(spent, ["cc_num", "month"]))
    shocked = F.explode_outer(F.filter("_spent", lambda s: s["category"] == F.col("category"))).alias("_s")
    joined = months.select("request_id", "cc_num", "month", "shock_pct", "personal_cpi", shocked).select("*", "_s.detail_category", "_s.weight")
    weight = F.coalesce(F.col("weight"), F.lit(0.0))
    scenario, delta = _scenario(F.col("personal_cpi"), weight, F.col("shock_pct"))
    return joined.select(
        "request_id", "cc_num", "month", "detail_category", "shock_pct",
        weight.alias("weight"), "personal_cpi", scenario.alias("scenario_cpi"), delta.alias("delta"),
    )


def shock_sensitivity_grid(index: DataFrame, weights: DataFrame, shocks: tuple[int, ...] = SHOCK_LADDER) -> DataFrame:
    """Latest-month index change for every user, bucket they spend in, and shock.

    The ladder of shocks is a generated column (``explode`` of a literal
    array), not a join.
    """
    latest = latest_points(index)
    buckets = user_categories(weights).select("cc_num", F.explode("categories").alias("category"))
    sums = _latest_weights(index, weights).groupBy("cc_num", "category").agg(F.sum("weight").alias("weight"))
    grid = latest.join(buckets, "cc_num").join(sums, ["cc_num", "category"], "left")
    ladder = F.explode(F.array(*[F.lit(int(s)) for s in shocks])).alias("shock_pct")
    rows = grid.select("cc_num", "category", "month", "personal_cpi", F.coalesce("weight", F.lit(0.0)).alias("weight"), ladder)
    scenario, delta = _scenario(F.col("personal_cpi"), F.col("weight"), F.col("shock_pct"))
    return rows.select(
        "cc_num", "category", "shock_pct", "month", "weight", "personal_cpi",
        scenario.alias("scenario_cpi"), delta.alias("delta"),
    )
