"""Per-user report jobs: the interactive dashboard and the offline charts.

A report is for a handful of users, and everything about a user except prices
depends only on that user's own transactions. So the users are picked first
(from the full index), and every panel is then computed from a scan filtered to
those card numbers, a filter Parquet applies while reading.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcpi.functions.parsing import MISSING_TEXT
from basketcpi.operators import dashboard as D
from basketcpi.operators import forecast as FC
from basketcpi.operators import prices as P
from basketcpi.operators import reports as R
from basketcpi.operators import transactions as T
from basketcpi.plans import common
from basketcpi.plans.index import DEFAULT_PICK_SEED
from basketcpi.plans.scenarios import DEFAULT_SHOCK_BUCKET, DEFAULT_SHOCK_PCT
from basketcpi.sources import inputs


def _picked(users: DataFrame) -> list[str]:
    """Card numbers of a pick; a pick is at most a few rows by construction."""
    return [row["cc_num"] for row in users.collect()]


def _user_scan(spark: SparkSession, folder: str, users: list[str]) -> DataFrame:
    landed = inputs.card_transactions(spark, folder)
    cond = F.col("cc_num").isin(users)
    if MISSING_TEXT in users:
        cond = cond | F.col("cc_num").isNull()
    return landed.where(cond)


def _user_inputs(spark: SparkSession, folder: str, users: list[str]):
    codes = inputs.category_codes(spark, folder)
    clean = T.clean_transactions(T.raw_text(_user_scan(spark, folder, users)))
    weights = common.weights_from_clean(clean, codes)
    norm = common.cpi_norm(spark, folder)
    index = common.index_from(weights, norm)
    return index, P.headline_cpi(norm), weights, common.categorized_from(clean, codes)


def _users_frame(spark: SparkSession, users: list[str]) -> DataFrame:
    return spark.createDataFrame([(u,) for u in users], "cc_num string")


def dashboard_user_view(
    spark: SparkSession,
    folder: str,
    users: Iterable[str] | None = None,
    bucket: str = DEFAULT_SHOCK_BUCKET,
    shock_pct: int = DEFAULT_SHOCK_PCT,
) -> DataFrame:
    """The dashboard of chosen card numbers under a chosen what-if shock.

    By default it opens on the smallest card number with the standing
    transport shock. Without transactions it is empty.
    """
    chosen = list(users) if users is not None else _picked(R.pick_first_user(common.index(spark, folder)))
    index, headline, weights, categorized = _user_inputs(spark, folder, chosen)
    picked = _users_frame(spark, chosen)
    forecast = FC.forecast_all_users(index, partitions=max(1, len(chosen)))
    view = D.user_view(picked, index, headline, weights, forecast, categorized, bucket, shock_pct)
    return R.chronological(view, "panel", "series")


def generate_user_charts(spark: SparkSession, folder: str) -> DataFrame:
    """The offline chart data for one user drawn at random (repeatable by seed).

    The user's chart number is their rank among all indexed users in
    card-number order, counted with one aggregate over the full index.
    """
    full_index = common.index(spark, folder)
    chosen = _picked(R.pick_random_users(full_index, n=1, seed=DEFAULT_PICK_SEED))
    index, headline, weights, _ = _user_inputs(spark, folder, chosen)
    users = _users_frame(spark, chosen)
    numbers = R.chart_numbers(full_index, chosen)
    forecast = FC.forecast_all_users(index, partitions=max(1, len(chosen)))
    report = D.chart_report(users, numbers, index, headline, weights, forecast)
    return R.chronological(report, "panel", "series")
