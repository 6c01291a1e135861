"""Forecast jobs over the stored index: incremental refresh, future rows, timelines, user picks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketcpi.operators import forecast as FC
from basketcpi.operators import reports as R
from basketcpi.plans import common
from basketcpi.plans import refresh as RF
from tests.compare import assert_same_rows, data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_incremental_forecast_refresh_equals_full_forecast(spark, folder):
    # Each series is fitted on its own, so refreshing only changed users must
    # end exactly where forecasting everyone from the final index does.
    got = RF.refresh_forecast_incremental(spark, folder)
    expected = FC.forecast_all_users(common.index(spark, folder))
    assert_same_rows(got, expected.toPandas())
    per_user = got.groupBy("cc_num").count()
    assert per_user.where(F.col("count") != 12).count() == 0


def test_future_forecast_drops_rows_within_history(spark):
    # Made-up rows: user "a" has a forecast row inside their history, user "b" has no index.
    D = dt.date
    index = spark.createDataFrame([("a", D(2020, 1, 1), 100.0), ("a", D(2020, 3, 1), 101.0)],
                                  "cc_num string, month date, personal_cpi double")
    forecast = spark.createDataFrame(
        [("a", D(2020, 2, 1), 1.0, 1.0, 1.0, "m"), ("a", D(2020, 4, 1), 2.0, 1.5, 2.5, "m"),
         ("b", D(2020, 4, 1), 3.0, 3.0, 3.0, "m")],
        "cc_num string, month date, forecast double, lower double, upper double, method string",
    )
    rows = [(r["cc_num"], r["month"]) for r in R.future_forecast(forecast, index).collect()]
    assert rows == [("a", D(2020, 4, 1))]


def test_random_pick_is_repeatable_and_uniform_over_users(spark):
    # Made-up index: one card with many rows, many cards with one row each.
    D = dt.date
    rows = [("heavy", D(2020, m, 1), 100.0) for m in range(1, 13)]
    rows += [(f"u{i:03d}", D(2020, 1, 1), 100.0) for i in range(199)]
    index = spark.createDataFrame(rows, "cc_num string, month date, personal_cpi double")
    first = [r["cc_num"] for r in R.pick_random_users(index, n=5, seed=7).collect()]
    again = [r["cc_num"] for r in R.pick_random_users(index, n=5, seed=7).collect()]
    assert first == again and len(set(first)) == 5
    everyone = R.pick_random_users(index, n=1000, seed=7)
    assert everyone.count() == 200
    # The heavy card is picked first for about 1 seed in 200, not 12 in 211.
    heavy_first = sum(
        R.pick_random_users(index, n=1, seed=s).first()["cc_num"] == "heavy" for s in range(200)
    )
    assert heavy_first <= 5
