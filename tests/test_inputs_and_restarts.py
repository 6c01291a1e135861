"""Landed input that must not get lost, and jobs that go on after a rebuild or a stop."""

import json
import os
import time

import pytest
from pyspark.sql import functions as F

from basketcpi.functions import is_decimal_text, is_purchase_time
from basketcpi.operators import baskets as B
from basketcpi.operators import reports
from basketcpi.plans import dashboard, refresh
from basketcpi.sources import inputs
from basketcpi.sources.csv_files import read_transactions_csv
from basketcpi.sources.price_payloads import flatten_cpi_payloads, rejected_cpi_payloads
from basketcpi.sources.storage import TableStore
from basketcpi.streaming import landed_stream
from basketcpi.streaming.jobs import claim_table

USED = ["trans_date_trans_time", "cc_num", "category", "amt"]


def test_wide_files_and_repeated_headers(spark, tmp_path):
    wide = [f"x{i}" for i in range(96)] + USED
    (tmp_path / "a.csv").write_text("\n".join([",".join(wide), ",".join(["v"] * 96 + ["t1", "1", "home", "5"])]))
    narrow = ",".join(reversed(USED))
    (tmp_path / "b.csv").write_text("\n".join([narrow, "6,home,2,t2", narrow, '7,"a\nb",3,t3']))
    got = sorted(map(tuple, read_transactions_csv(spark, str(tmp_path)).select(*USED).collect()))
    assert got == [("t1", "1", "home", "5"), ("t2", "2", "home", "6"), ("t3", "3", "a\nb", "7")]


def test_file_without_the_header_is_an_error(spark, tmp_path):
    (tmp_path / "a.csv").write_text("t1,1,home,5\n")
    with pytest.raises(ValueError, match="no column"):
        read_transactions_csv(spark, str(tmp_path))


def test_old_backfill_files_are_streamed(spark, tmp_path, sf001):
    rows = inputs.card_transactions(spark, sf001).limit(4)
    for i in range(2):
        rows.coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        files = [f for f in os.listdir(tmp_path / "in") if f.endswith(".parquet")]
        if i == 0:
            run(spark, tmp_path)
            first = set(files)
    run(spark, tmp_path)
    old = next(f for f in files if f not in first)
    assert old and spark.read.parquet(str(tmp_path / "out")).count() == 8


def run(spark, tmp_path):
    for f in os.listdir(tmp_path / "in"):
        if f.endswith(".parquet") and os.path.exists(tmp_path / "out"):
            past = time.time() - 30 * 86400
            os.utime(tmp_path / "in" / f, (past, past))
    stream = landed_stream(spark, str(tmp_path / "in"))
    query = stream.writeStream.format("parquet").option("path", str(tmp_path / "out"))
    query.option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start().awaitTermination()


def test_a_trailing_line_break_is_not_part_of_a_value(spark):
    row = spark.range(1).select(
        is_decimal_text(F.lit("12.50\n")), is_purchase_time(F.lit("2020-01-02 03:04:05\n")), is_decimal_text(F.lit("12.50"))
    ).first()
    assert tuple(row) == (False, False, True)


def test_a_malformed_series_costs_only_itself(spark):
    good = {"seriesID": "A", "data": [{"year": "2019", "period": "M01", "value": "1.5"}]}
    bodies = [
        json.dumps({"status": "ok", "Results": {"series": [good, {"seriesID": "B", "data": 7}]}}),
        json.dumps({"status": "refused", "Results": {"series": {"seriesID": "A"}}}),
        json.dumps({"status": "odd", "Results": []}),
        "{'status': 'single quotes'}",
        '{"status": "cut',
        *(json.dumps({"Results": {"series": [good]}}) + after for after in (" junk", "] junk", "} junk", ", 5", ', "b": 5')),
        json.dumps({"Results": {"series": [good]}}) + " \n",
    ]
    responses = spark.createDataFrame(list(enumerate(bodies)), "response_id bigint, body string").withColumn(
        "fetched_at", F.lit("2024-01-01").cast("timestamp_ntz")
    )
    assert [tuple(r) for r in flatten_cpi_payloads(responses).collect()] == [(i, "A", "2019", "M01", "1.5") for i in (0, 10)]
    rejected = {r["response_id"]: r["status"] for r in rejected_cpi_payloads(responses).collect()}
    assert rejected == {1: "refused", 2: "odd", **dict.fromkeys(range(3, 10))}


def test_refresh_after_a_rebuild_covers_all_rows(spark, tmp_path, sf001):
    """A rebuild over the older rows, then a refresh with the rest, equals one pass over all."""
    folder = tmp_path / "older"
    for name in ("category_codes", "price_responses", "series_buckets"):
        inputs.read_input(spark, sf001, name).write.parquet(str(folder / f"{name}.parquet"))
    landed = inputs.card_transactions(spark, sf001)
    at = F.lit(refresh.DEFAULT_CUTOFF).cast("timestamp_ntz")
    landed.where(F.col("landed_at") < at).write.parquet(str(folder / "card_transactions.parquet"))
    store = TableStore(spark, str(tmp_path / "store"))
    stages = [s for s in refresh.STAGES if s != "personal_forecast"]
    refresh.run_refresh_all(spark, str(folder), store, stages=stages)
    _, newer = refresh._split_by_landing(spark, sf001, refresh.DEFAULT_CUTOFF)
    norm = refresh.normalized_prices(spark, sf001)
    # The id of a stream's first batch sorts before any rebuild's.
    refresh.refresh_index(store, newer, inputs.category_codes(spark, sf001), norm, "000000000000")
    whole = dashboard.common.index(spark, sf001)
    got = refresh.current_index(store)
    assert got.exceptAll(whole.select(*got.columns)).isEmpty() and whole.select(*got.columns).exceptAll(got).isEmpty()
    assert store.read("transactions_raw").count() == dashboard.common.cleaned(spark, sf001).count()
    assert store.read("transactions").count() == dashboard.common.categorized(spark, sf001).count()
    weights = dashboard.common.weights(spark, sf001)
    assert refresh.current_table(store, "monthly_weights").count() == weights.count()
    assert refresh.current_table(store, "base_weights").count() == B.base_weights(weights).count()


def test_a_table_keeps_its_checkpoint(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    claim_table(store, "t", "/one/")
    claim_table(store, "t", "/one")
    with pytest.raises(ValueError, match="/one"):
        claim_table(store, "t", "/two")


def test_dashboard_of_a_chosen_user(spark, sf001):
    index = dashboard.common.index(spark, sf001)
    card = index.agg(F.max("cc_num")).first()[0]
    view = dashboard.dashboard_user_view(spark, sf001, users=[card], bucket="Groceries", shock_pct=-10)
    assert {r["cc_num"] for r in view.select("cc_num").distinct().collect()} == {card}
    assert reports.chart_numbers(index, []).isEmpty()
