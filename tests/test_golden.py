"""Hand-worked results on a tiny invented data set."""

import datetime as dt
import tempfile

import pytest

from basketcpi.operators import baskets as B
from basketcpi.operators import forecast as FC
from basketcpi.operators import reports as R
from basketcpi.operators import scenarios as S
from basketcpi.plans import common
from tests.fixtures import write_tables

D = dt.date


@pytest.fixture(scope="module")
def golden(spark):
    return write_tables(spark, tempfile.mkdtemp(prefix="golden-"))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_row_counts(spark, golden):
    assert common.inputs.card_transactions(spark, golden).count() == 19
    assert common.cleaned(spark, golden).count() == 16
    assert common.categorized(spark, golden).count() == 14
    assert common.weights(spark, golden).count() == 13


def test_base_month_and_basket(spark, golden):
    w = common.weights(spark, golden)
    assert rows(B.base_month(w), "cc_num", "month") == [("1001", D(2019, 1, 1)), ("999", D(2019, 2, 1))]
    got = {(r.cc_num, r.category, r.detail_category): round(r.w0, 10) for r in B.base_weights(w).collect()}
    assert got == {
        ("1001", "Groceries", "Groceries"): 0.4,
        ("1001", "Gas & Transport", "Gas & Transport"): 0.2,
        ("1001", "Gas & Transport", "Travel"): 0.1,
        ("1001", "Other", "Shopping"): 0.25,
        ("1001", "Other", None): 0.05,
        ("999", "Health & Fitness", "Health & Fitness"): 0.75,
        ("999", "Restaurants & Dining", "Restaurants & Dining"): 0.25,
    }


def test_personal_index(spark, golden):
    idx = common.index(spark, golden)
    assert rows(idx, "cc_num", "month", "personal_cpi") == [
        ("1001", D(2019, 1, 1), 99.6),
        ("1001", D(2019, 2, 1), 101.8),
        ("1001", D(2019, 4, 1), 106.2),
        ("999", D(2019, 2, 1), 101.25),
        ("999", D(2019, 3, 1), 76.5),
    ]


def test_normalized_prices_start_at_100(spark, golden):
    norm = common.cpi_norm(spark, golden)
    got = {(r.category, r.month): round(r.cpi_index, 9) for r in norm.collect()}
    assert got[("Other", D(2018, 12, 1))] == 100.0
    assert got[("Gas & Transport", D(2019, 1, 1))] == 95.0
    assert ("Restaurants & Dining", D(2019, 3, 1)) not in got


def test_shock_both_grains(spark, golden):
    w = common.weights(spark, golden)
    idx = common.index_from(w, common.cpi_norm(spark, golden)).where("cc_num = '1001'")
    detail = S.shock_scenario(idx, w, "Gas & Transport", 20, grain="detail")
    got = sorted((r.month, round(r.scenario_cpi, 6)) for r in detail.collect())
    assert got == [(D(2019, 1, 1), 101.592), (D(2019, 1, 1), 103.584), (D(2019, 2, 1), 101.8),
                   (D(2019, 4, 1), 108.324), (D(2019, 4, 1), 112.572)]
    bucket = S.shock_scenario(idx, w, "Gas & Transport", 20, grain="bucket")
    assert sorted((r.month, round(r.scenario_cpi, 6)) for r in bucket.collect()) == [
        (D(2019, 1, 1), 105.576), (D(2019, 2, 1), 101.8), (D(2019, 4, 1), 114.696)]
    latest_detail = S.scenario_latest(detail).collect()[0]
    assert round(latest_detail.scenario_cpi, 6) == 108.324
    assert round(S.scenario_latest(bucket).collect()[0].scenario_cpi, 6) == 114.696


def test_weight_pivots(spark, golden):
    w = common.weights(spark, golden).where("cc_num = '1001' and month = date'2019-01-01'")
    mean = B.weights_pivot(w, "mean").collect()[0]
    assert (round(mean.groceries, 9), round(mean.gas_transport, 9), round(mean.other, 9)) == (0.4, 0.15, 0.15)
    assert mean.health_fitness == 0.0
    total = B.weights_pivot(w, "sum").collect()[0]
    assert (round(total.groceries, 9), round(total.gas_transport, 9), round(total.other, 9)) == (0.4, 0.3, 0.3)
    assert B.weights_pivot(w, "mean", fill=None).collect()[0].health_fitness is None


def test_user_ids_follow_text_order(spark, golden):
    idx = common.index(spark, golden)
    assert rows(R.user_ids(idx), "cc_num", "user_id") == [("1001", 0), ("999", 1)]
    assert R.pick_first_user(idx).collect()[0].cc_num == "1001"


def test_fill_and_headline_span(spark, golden):
    norm = common.cpi_norm(spark, golden)
    idx = common.index_from(common.weights(spark, golden), norm)
    filled = FC.fill_months(idx).where("cc_num = '1001'")
    assert (D(2019, 3, 1), 101.8) in [(r.month, r.personal_cpi) for r in filled.collect()]
    both = R.personal_vs_headline(idx, common.P.headline_cpi(norm)).where("cc_num = '1001'")
    got = {r.month: (r.personal_cpi, round(r.headline_cpi, 9)) for r in both.collect()}
    assert len(got) == 4 and got[D(2019, 3, 1)] == (None, 103.0)


def test_short_series_get_flat_forecasts(spark, golden):
    idx = common.index(spark, golden)
    fc = FC.forecast_all_users(idx).collect()
    assert len(fc) == 24
    assert {r.method for r in fc} == {"naive_short"}
    first = {r.cc_num: r for r in fc if r.month == min(x.month for x in fc if x.cc_num == r.cc_num)}
    assert first["1001"].month == D(2019, 5, 1) and first["1001"].forecast == 106.2
    assert first["999"].month == D(2019, 4, 1) and first["999"].forecast == 76.5
    assert all(r.lower == r.forecast == r.upper for r in fc)
