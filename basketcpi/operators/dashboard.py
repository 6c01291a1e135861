"""Per-user report views: everything the dashboard and the offline charts draw.

A view is one long table for the chosen users, so one job answers every panel:
``panel`` names the chart, ``series`` the line or column within it, and
``value``/``lower``/``upper`` the plotted numbers. Users are chosen by a
``DataFrame`` of card numbers (a semi join), so the same view serves one user
or many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcpi.operators import reports as R
from basketcpi.operators import scenarios as S
from basketcpi.operators.baskets import weights_pivot
from basketcpi.operators.transactions import first_transactions, for_users
from basketcpi.taxonomy import BUCKET_COLUMNS, PREVIEW_ROWS

VIEW_COLUMNS = ("cc_num", "panel", "month", "series", "value", "lower", "upper", "label")


def _rows(df: DataFrame, panel: str, series, value, lower=None, upper=None, label=None, month="month") -> DataFrame:
    def lit_or(c, kind):
        if c is None:
            return F.lit(None).cast(kind)
        return F.col(c) if isinstance(c, str) else c

    return df.select(
        "cc_num",
        F.lit(panel).alias("panel"),
        F.col(month).cast("date").alias("month"),
        (F.lit(series) if isinstance(series, str) else series).alias("series"),
        lit_or(value, "double").cast("double").alias("value"),
        lit_or(lower, "double").cast("double").alias("lower"),
        lit_or(upper, "double").cast("double").alias("upper"),
        lit_or(label, "string").cast("string").alias("label"),
    )


def _long_pivot(pivot: DataFrame, panel: str) -> DataFrame:
    stacked = pivot.select(
        "cc_num", "month",
        F.explode(F.array(*[F.struct(F.lit(b).alias("bucket"), F.col(c).alias("w")) for b, c in BUCKET_COLUMNS.items()])).alias("_p"),
    )
    return _rows(stacked, panel, F.col("_p.bucket"), F.col("_p.w"))


def index_vs_headline_rows(index: DataFrame, headline: DataFrame) -> DataFrame:
    both = R.personal_vs_headline(index, headline)
    return _rows(both, "index_vs_headline", "personal", "personal_cpi").unionByName(
        _rows(both, "index_vs_headline", "headline", "headline_cpi")
    )


def forecast_rows(index: DataFrame, forecast: DataFrame) -> DataFrame:
    timeline = R.forecast_timeline(index, R.future_forecast(forecast, index))
    return _rows(timeline, "forecast", F.col("kind"), "value", "lower", "upper")


def user_view(
    users: DataFrame,
    index: DataFrame,
    headline: DataFrame,
    weights: DataFrame,
    forecast: DataFrame,
    categorized: DataFrame,
    shock_bucket: str,
    shock_pct: int,
) -> DataFrame:
    """The dashboard for ``users``: index against headline, weights, forecast, what-if and preview."""
    idx = for_users(index, users)
    w = for_users(weights, users)
    parts = [
        index_vs_headline_rows(idx, headline),
        _long_pivot(weights_pivot(w, agg="mean", fill=None), "weights"),
        forecast_rows(idx, for_users(forecast, users)),
    ]
    scenario = S.shock_scenario(idx, w, shock_bucket, shock_pct, grain=S.DETAIL)
    label = F.concat(F.col("category"), F.lit(" "), F.format_string("%+d%%", F.col("shock_pct")))
    parts.append(_rows(scenario, "scenario", "baseline", "personal_cpi", label=label))
    parts.append(_rows(scenario, "scenario", "scenario", "scenario_cpi", label=F.col("detail_category")))
    preview = first_transactions(for_users(categorized, users), PREVIEW_ROWS)
    parts.append(_rows(preview, "transactions", F.col("category"), "spend", label=F.col("rank").cast("string"), month="date"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def chart_report(
    users: DataFrame, numbers: DataFrame, index: DataFrame, headline: DataFrame, weights: DataFrame, forecast: DataFrame
) -> DataFrame:
    """The offline charts for ``users``: index against headline, weight shares, forecast with band.

    Users are labelled (``label``) with their chart number from ``numbers``
    (``cc_num``, ``user_id``).
    """
    idx = for_users(index, users)
    numbers = numbers.select("cc_num", F.col("user_id").cast("string").alias("_uid"))
    parts = [
        index_vs_headline_rows(idx, headline),
        _long_pivot(weights_pivot(for_users(weights, users), agg="mean", fill=0.0), "weights"),
        forecast_rows(idx, for_users(forecast, users)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.drop("label").join(numbers, "cc_num").withColumnRenamed("_uid", "label").select(*VIEW_COLUMNS)
