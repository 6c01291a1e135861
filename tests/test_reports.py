"""Ordering of report outputs."""

import datetime as dt

from pyspark.sql import functions as F

from basketcpi.operators import forecast as FC
from basketcpi.operators import reports as R
from basketcpi.plans import common, dashboard
from tests.compare import data_dir


def test_chronological_orders_by_leading_then_user_then_month(spark):
    rows = [
        ("b", "999", dt.date(2020, 2, 1)),
        ("a", "999", dt.date(2020, 1, 1)),
        ("a", "1001", dt.date(2020, 3, 1)),
        ("a", "1001", dt.date(2020, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "panel string, cc_num string, month date")
    got = [tuple(r) for r in R.chronological(df, "panel").collect()]
    assert got == sorted(rows)


def test_dashboard_view_is_ordered(spark):
    rows = dashboard.dashboard_user_view(spark, data_dir("sf0.001")).collect()
    keys = [(r["panel"], r["series"] or "", r["cc_num"], r["month"] or dt.date.min) for r in rows]
    assert keys == sorted(keys)


def test_dashboard_panels_match_the_all_user_relations(spark):
    # The view is computed from a scan filtered to one card; its history and
    # forecast must equal that card's rows in the relations over all users.
    folder = data_dir("sf0.001")
    view = dashboard.dashboard_user_view(spark, folder)
    user = view.select("cc_num").first()["cc_num"]
    index = common.index(spark, folder).where(F.col("cc_num") == user)
    history = view.where((F.col("panel") == "forecast") & (F.col("series") == "history"))
    assert sorted((r["month"], r["value"]) for r in history.collect()) == sorted(
        (r["month"], r["personal_cpi"]) for r in index.collect()
    )
    ahead = view.where((F.col("panel") == "forecast") & (F.col("series") == "forecast"))
    full = FC.forecast_all_users(common.index(spark, folder)).where(F.col("cc_num") == user)
    got = sorted((r["month"], r["value"], r["lower"], r["upper"]) for r in ahead.collect())
    want = sorted((r["month"], r["forecast"], r["lower"], r["upper"]) for r in full.collect())
    assert [g[0] for g in got] == [w[0] for w in want]
    for g, w in zip(got, want):
        assert all(abs(a - b) < 1e-9 for a, b in zip(g[1:], w[1:]))
