"""Forecast routing and shapes on the real tables."""

import pytest
from pyspark.sql import functions as F

from basketcpi.operators import forecast as FC
from basketcpi.plans import common
from tests.compare import data_dir


@pytest.fixture(scope="module")
def index(spark):
    return common.index(spark, data_dir("sf0.01"))


def test_every_user_gets_twelve_ordered_rows(index):
    fc = FC.forecast_all_users(index)
    per_user = fc.groupBy("cc_num").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("month").alias("m"))
    assert per_user.where("n != 12 or m != 12").count() == 0
    assert per_user.count() == index.select("cc_num").distinct().count()
    assert fc.where("not (lower <= forecast and forecast <= upper)").count() == 0
    last = index.groupBy("cc_num").agg(F.max("month").alias("last"))
    assert fc.join(last, "cc_num").where("month <= last").count() == 0


def test_routing_follows_filled_length(index):
    routes = FC.forecast_routing(index).collect()
    for r in routes:
        if r.n_points < 6:
            assert r.method == "naive_short"
        elif r.n_points < 18:
            assert r.method == "naive_fallback"
        else:
            assert r.method in ("sarima", "naive_fallback")
    fitted = {r.cc_num for r in FC.fit_sarima(index).collect()}
    assert fitted == {r.cc_num for r in routes if r.method == "sarima"}


def test_kernel_with_zero_coefficients_matches_spark_closed_form(index):
    a = FC.zero_param_forecast(index).toPandas().sort_values(["cc_num", "month"]).reset_index(drop=True)
    b = FC.sarima_forecast(index, params=(0.0, 0.0, 0.0)).toPandas().sort_values(["cc_num", "month"]).reset_index(drop=True)
    assert len(a) == len(b) > 0
    assert (a.cc_num == b.cc_num).all() and (a.month == b.month).all()
    diff = (a[["forecast", "lower", "upper"]] - b[["forecast", "lower", "upper"]]).abs().to_numpy().max()
    assert diff < 1e-8


def test_fill_months_has_one_row_per_calendar_month(index):
    filled = FC.fill_months(index)
    span = index.groupBy("cc_num").agg(
        (F.months_between(F.max("month"), F.min("month")) + 1).cast("int").alias("n"))
    counts = filled.groupBy("cc_num").agg(F.count(F.lit(1)).alias("c"))
    assert span.join(counts, "cc_num").where("n != c").count() == 0


def test_empty_index_gives_empty_forecast(spark, index):
    empty = index.limit(0)
    out = FC.forecast_all_users(empty)
    assert out.count() == 0
    assert out.columns == ["cc_num", "month", "forecast", "lower", "upper", "method"]
