"""Published reports, change logs and backtests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from basketcpi.operators import forecast as FC
from basketcpi.operators import reports as R
from basketcpi.plans import common, refresh
from basketcpi.sources import inputs
from basketcpi.sources.change_log import changes, current
from basketcpi.sources.storage import TableStore
from tests.compare import data_dir

D = dt.date


def keyed(df, *keys):
    rows = df.collect()
    out = {tuple(r[k] for k in keys): r for r in rows}
    assert len(out) == len(rows)
    return out


def test_user_summary_by_hand(spark):
    # Made-up users: one with a value a year earlier and equal shares, one new user, one past the last price.
    index = spark.createDataFrame(
        [("a", D(2020, 1, 1), 100.0), ("a", D(2020, 2, 1), 101.0), ("a", D(2021, 1, 1), 110.0), ("b", D(2021, 1, 1), 90.0), ("c", D(2022, 1, 1), 5.0)],
        refresh.INDEX,
    )
    headline = spark.createDataFrame([(D(2020, 1, 1), 100.0), (D(2021, 1, 1), 104.0)], "month date, cpi_index double")
    basket = spark.createDataFrame(
        [("a", "Other", "x", 0.5), ("a", "Groceries", "y", 0.25), ("a", "Groceries", "z", 0.25), ("b", "Other", None, 1.0), ("c", "Other", None, 1.0)],
        "cc_num string, category string, detail_category string, w0 double",
    )
    ahead = spark.createDataFrame([("a", D(2022, 1, 1), 120.0, 115.0, 125.0, "sarima"), ("a", D(2021, 2, 1), 1.0, 1.0, 1.0, "sarima")], refresh.FORECAST)
    got = sorted(tuple(None if v is None else round(v, 9) if isinstance(v, float) else v for v in r) for r in R.user_summary(index, headline, basket, ahead).collect())
    assert got == [
        ("a", 0, D(2021, 1, 1), 110.0, 104.0, 6.0, 10.0, 4.0, "Groceries", D(2022, 1, 1), 120.0, 115.0, 125.0),
        ("b", 1, D(2021, 1, 1), 90.0, 104.0, -14.0, None, 4.0, "Other", D(2022, 1, 1), None, None, None),
        ("c", 2, D(2022, 1, 1), 5.0, None, None, None, None, "Other", D(2023, 1, 1), None, None, None),
    ]


def test_reports_come_from_one_finished_rebuild(spark, tmp_path, monkeypatch):
    folder = data_dir("sf0.001")
    store = TableStore(spark, str(tmp_path / "store"))
    refresh.run_refresh_all(spark, folder, store)

    def refuse(*_):
        raise AssertionError("raw transactions were read")

    monkeypatch.setattr(inputs, "card_transactions", refuse)
    first = keyed(refresh.publish_reports(store), "cc_num")
    # A rebuild under way and a refresh change nothing that is published.
    store.write(store.read("personal_index").where("cc_num < '3'"), "personal_index")
    store.append_part(store.read("transactions_raw"), "transactions_raw", "later")
    assert keyed(refresh.publish_reports(store), "cc_num") == first
    assert len(os.listdir(tmp_path / "store" / "user_reports")) == 2
    assert all(r["forecast"] is not None for r in first.values())


def test_changes_rebuild_the_table(spark, tmp_path):
    schema = "k string, m int, v double"
    old = spark.createDataFrame([("a", 1, 1.0), ("a", 2, 2.0), ("b", 1, 1.0), ("gone", 1, 1.0)], schema)
    new = spark.createDataFrame([("a", 1, 1.0), ("a", 3, 3.0), ("b", 1, 1.0), ("new", 1, 1.0)], schema)
    found = changes(old, new, ("k", "m"))
    assert sorted(map(tuple, found.collect())) == [("a", 1, 1.0), ("a", 2, None), ("a", 3, 3.0), ("gone", 1, None), ("new", 1, 1.0)]
    store = TableStore(spark, str(tmp_path))
    store.write(old, "t")
    store.append_part(found, "log", "z")
    store.append_part(changes(new, old, ("k", "m")), "log", "a")
    assert sorted(map(tuple, current(store, "t", "log", ("k", "m"), schema).collect())) == sorted(map(tuple, old.collect()))
    # The changed keys grow with the table, so they are not collected to be sent to every task.
    assert "Broadcast" not in current(store, "t", "log", ("k", "m"), schema)._jdf.queryExecution().executedPlan().toString()


def test_quarterly_changes_lead_to_the_whole_index(spark):
    folder = data_dir("sf0.001")
    log = refresh.personal_index_changes(spark, folder).cache()
    keyed(log, "refresh", "cc_num", "month")
    before, _ = refresh._split_by_landing(spark, folder, refresh.DEFAULT_CUTOFF)
    norm = refresh.normalized_prices(spark, folder)
    state = {k: r["personal_cpi"] for k, r in keyed(common.index_from(
        common.weights_from_clean(before, inputs.category_codes(spark, folder)), norm), "cc_num", "month").items()}
    for day in sorted({r["refresh"] for r in log.select("refresh").collect()}):
        users = {}
        for r in log.where(F.col("refresh") == F.lit(day)).collect():
            users.setdefault(r["cc_num"], {})[r["month"]] = r["personal_cpi"]
        for user, months in users.items():
            had = {m: v for (u, m), v in state.items() if u == user}
            # A changed user has a difference, and each old month is restated or dropped.
            assert had != months and set(had) <= set(months)
            for m, v in months.items():
                state.pop((user, m), None)
                if v is not None:
                    state[user, m] = v
    assert state == {k: r["personal_cpi"] for k, r in keyed(common.index(spark, folder), "cc_num", "month").items()}


def test_backtest_never_sees_what_it_predicts(spark):
    def month(i):
        return D(2018 + i // 12, i % 12 + 1, 1)

    # Made-up users: a long series, a short one with a gap in the held-out part, and one without anything to learn from.
    rows = [("long", month(i), 100.0 + i + i % 12) for i in range(48)]
    rows += [("short", month(i), 100.0 + i) for i in range(15) if i != 6] + [("new", month(i), 1.0) for i in range(12)]
    tested = keyed(FC.backtest(spark.createDataFrame(rows, refresh.INDEX)), "cc_num", "month")
    changed = [(u, m, v + 50 if m >= (month(36) if u == "long" else month(3)) else v) for u, m, v in rows]
    again = keyed(FC.backtest(spark.createDataFrame(changed, refresh.INDEX)), "cc_num", "month")
    assert tested.keys() == again.keys() == {("long", month(i)) for i in range(36, 48)} | {("short", month(i)) for i in range(3, 15) if i != 6}
    for k, r in tested.items():
        assert [r[c] for c in ("flat", "method", "forecast", "lower", "upper")] == [again[k][c] for c in ("flat", "method", "forecast", "lower", "upper")]
        assert r["error"] == r["forecast"] - r["actual"] and again[k]["actual"] == r["actual"] + 50
    short = tested["short", month(4)]
    assert (short["horizon"], short["method"], short["flat"], short["forecast"], short["covered"]) == (2, "naive_short", 102.0, 102.0, False)
    accuracy = keyed(FC.forecast_accuracy(spark.createDataFrame(list(tested.values()))), "method", "horizon")
    assert accuracy["naive_short", 2]["mean_absolute_error"] == pytest.approx(2.0)
