"""Versioned tables, resumable rebuilds and name-bound CSV reading."""

import csv
import os
import tempfile
from glob import glob

from pyspark.sql import functions as F

from basketcpi.operators import baskets as B
from basketcpi.plans import refresh as RF
from basketcpi.sources import inputs
from basketcpi.sources.csv_files import read_transactions_csv
from basketcpi.sources.storage import TableStore
from tests.compare import data_dir


def test_newest_complete_version_wins(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.write(spark.range(3), "t")
    store.write(spark.range(5), "t")
    # A version without its commit marker (a stopped write) is never read.
    os.makedirs(os.path.join(store.root, "t", "v=99999999999999999999-deadbeef"))
    assert store.read("t").count() == 5


def test_parts_are_added_once(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="parts-"))
    assert store.append_part(spark.range(3), "log", "b1")
    assert not store.append_part(spark.range(3), "log", "b1")
    store.append_part(spark.range(2), "log", "b2")
    assert store.read_parts("log").count() == 5
    assert store.read_parts("log", only=["b2"]).count() == 2


def test_stored_ids_take_little_more_than_they_hold(spark):
    # Made-up ids of 32 hexadecimal digits, which hold 16 bytes each.
    ids = spark.range(20_000).select(F.md5(F.col("id").cast("string")).alias("id"))
    store = TableStore(spark, tempfile.mkdtemp(prefix="small-"))
    store.write(ids, "t")
    store.append_part(ids, "log", "b1")
    for name in ("t", "log"):
        assert sum(map(os.path.getsize, glob(f"{store.root}/{name}/*/*.parquet"))) < 1.3 * 16 * 20_000


def test_refresh_resumes_after_a_stop(spark):
    folder = data_dir("sf0.001")
    whole = TableStore(spark, tempfile.mkdtemp(prefix="whole-"))
    RF.run_refresh_all(spark, folder, whole)
    resumed = TableStore(spark, tempfile.mkdtemp(prefix="resumed-"))
    run = RF.run_refresh_all(spark, folder, resumed, stages=["transactions_raw", "transactions"])
    first = resumed.path_of("transactions")
    RF.run_refresh_all(spark, folder, resumed, run_id=run)
    assert resumed.path_of("transactions") == first
    for name in RF.STORED_TABLES:
        a, b = whole.read(name), resumed.read(name)
        assert a.count() == b.count()
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_columns_bound_by_each_files_header(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up rows with quotes, commas, line breaks and spaces in the fields.
    rows = [
        {"trans_date_trans_time": "2019-01-01 10:00:00", "cc_num": "0093", "merchant": 'Shop "A", Ltd',
         "category": "grocery_pos ", "amt": "1,204.50"},
        {"trans_date_trans_time": "2019-01-02T11:00:00", "cc_num": "93", "merchant": "Café\nBar",
         "category": "travel", "amt": " 12.00"},
    ]
    orders = [["cc_num", "merchant", "amt", "category", "trans_date_trans_time"],
              ["trans_date_trans_time", "category", "amt", "merchant", "cc_num", "extra"]]
    paths = []
    for i, order in enumerate(orders):
        path = os.path.join(folder, f"f {i} 100%.csv")
        with open(path, "w", newline="") as fh:
            writer = csv.DictWriter(fh, fieldnames=order, extrasaction="ignore", restval="x")
            writer.writeheader()
            writer.writerows(rows)
        paths.append(path)
    got = sorted(tuple(r) for r in read_transactions_csv(spark, paths).collect())
    expected = sorted(
        (r["trans_date_trans_time"], r["cc_num"], r["category"], r["amt"]) for r in rows for _ in orders
    )
    assert got == expected


def _index_rows(df):
    return sorted((r["cc_num"], r["month"], r["personal_cpi"]) for r in df.collect())


def test_incremental_refresh_is_idempotent_and_resumes_between_writes(spark):
    folder = data_dir("sf0.001")
    codes = inputs.category_codes(spark, folder)
    norm = RF.normalized_prices(spark, folder)
    before, after = RF._split_by_landing(spark, folder, RF.DEFAULT_CUTOFF)

    clean = TableStore(spark, tempfile.mkdtemp(prefix="clean-"))
    RF.refresh_index(clean, before, codes, norm, "first")
    RF.refresh_index(clean, after, codes, norm, "second")
    expected = _index_rows(RF.current_index(clean))
    # Running the same batch again changes nothing.
    RF.refresh_index(clean, after, codes, norm, "second")
    assert _index_rows(RF.current_index(clean)) == expected
    assert clean.read("transactions_raw").count() == before.count() + after.count()

    # Spend of all batches is shuffled once on its way to the weights.
    plan = B.monthly_weights(RF.current_spend(clean))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1

    # A run stopped after the batch's spend was logged, before the index was.
    stopped = TableStore(spark, tempfile.mkdtemp(prefix="stopped-"))
    RF.refresh_index(stopped, before, codes, norm, "first")
    stopped.append_part(after, "transactions_raw", "second")
    stopped.append_part(clean.read_parts(RF.SPEND_LOG, only=["second"]), RF.SPEND_LOG, "second")
    RF.refresh_index(stopped, after, codes, norm, "second", snapshot_every=2)
    assert stopped.exists("personal_index") and not clean.exists("personal_index")
    got = _index_rows(RF.current_index(stopped))
    assert [(c, m) for c, m, _ in got] == [(c, m) for c, m, _ in expected]
    assert all(abs(a[2] - b[2]) < 1e-9 for a, b in zip(got, expected))
