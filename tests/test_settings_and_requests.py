"""Rebuilds with chosen settings, and the dashboard for many requests at once."""

import datetime as dt

import pytest

from basketcpi.operators import scenarios as S
from basketcpi.plans import common, refresh, scenarios
from basketcpi.sources.storage import TableStore
from tests.compare import assert_same_rows, data_dir
from tests.fixtures import write_tables


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # Made-up requests: a name in the wrong case, a resent one, an unknown card and a shock of zero.
    asked = [(1, "1001", "Gas & Transport", 20), (2, "1001", "gas & transport", 20), (3, "999", "Other", -50), (4, "999", "Other", -50),
             (5, "7", "Other", 10), (6, "1001", "Other", 0), (7, "1001", None, 5)]
    requests = [(i, dt.datetime(2025, 1, i), c, b, p) for i, c, b, p in asked]
    return write_tables(spark, str(tmp_path_factory.mktemp("landed")), requests=requests)


def test_price_base_moves_with_the_start_year(spark, folder):
    got = refresh.rebuild_with_settings(spark, folder, start=2019, end=2019, steps=3).where("cc_num = '999'").orderBy("month").collect()
    # The basket of February is 3/4 health and 1/4 restaurants; prices are 100 in January now.
    history = [(r["month"].month, r["personal_cpi"]) for r in got if r["personal_cpi"] is not None]
    assert history == [(2, 101.0), (3, 76.5)]
    assert [(r["month"].month, r["forecast"]) for r in got if r["personal_cpi"] is None] == [(4, 76.5), (5, 76.5), (6, 76.5)]


def test_only_listed_series_price_baskets(spark, folder):
    got = refresh.rebuild_with_settings(spark, folder, series=["CUUR0000SAM"], start=2019, end=2019, steps=1)
    assert {(r["cc_num"], r["month"].month, r["personal_cpi"]) for r in got.where("personal_cpi is not null").collect()} == {
        ("999", 2, 75.75), ("999", 3, 76.5)}


def test_standing_settings_rebuild_the_standing_tables(spark):
    tables = data_dir("sf0.001")
    store = TableStore(spark, f"{common.shared_dir(spark)}/standing")
    got = refresh.rebuild_with_settings(spark, tables, start=2018, end=2030, steps=12, store=store)
    assert_same_rows(got.where("forecast is null").select("cc_num", "month", "personal_cpi"), common.index(spark, tables).toPandas())
    assert got.where("personal_cpi is null").count() == store.read("personal_forecast").count() > 0


def test_every_request_gets_its_own_dashboard(spark, folder):
    store = TableStore(spark, f"{folder}/reports")
    got = scenarios.dashboard_for_requests(spark, folder, store).toPandas()
    assert sorted(got["request_id"].unique()) == [1, 2, 3, 4, 7] and not got.duplicated(["request_id", "month"]).any()
    weights, index = common.weights(spark, folder), common.index(spark, folder)
    for request, card, bucket, shock in ((1, "1001", "Gas & Transport", 20), (4, "999", "Other", -50)):
        single = S.shock_scenario(index, weights, bucket, shock, S.BUCKET).where(f"cc_num = '{card}'").toPandas()
        own = got[(got["request_id"] == request) & got["personal_cpi"].notna()]
        assert dict(zip(own["month"], own["scenario_cpi"])) == pytest.approx(dict(zip(single["month"], single["scenario_cpi"])))
    unmatched = got[got["request_id"].isin([2, 7]) & got["personal_cpi"].notna()]
    assert (unmatched["weight"] == 0).all() and (unmatched["scenario_cpi"] == unmatched["personal_cpi"]).all()
    ahead = got[(got["request_id"] == 1) & got["forecast"].notna()]
    assert len(ahead) == 12 and ahead["personal_cpi"].isna().all() and ahead["groceries"].isna().all()
    assert {r["cc_num"] for r in store.read("request_previews").select("cc_num").distinct().collect()} == {"1001", "999"}
