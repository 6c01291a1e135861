"""Streaming jobs end equal to their batch results, across stops and restarts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from basketcpi.plans import common
from basketcpi.plans.refresh import current_index, normalized_prices, store_prices
from basketcpi.sources import inputs
from basketcpi.sources.storage import TableStore
from basketcpi.streaming import (
    current_monthly_spend,
    ingest_transactions,
    landed_stream,
    maintain_monthly_spend,
    maintain_personal_index,
)
from basketcpi.operators import baskets as B
from tests.compare import data_dir


def land(spark, folder, landing, step, first, last):
    """Write the rows whose files landed in [first, last) as one landed file, after all earlier files."""
    rows = inputs.card_transactions(spark, folder)
    files = rows.groupBy("source_file").agg(F.min("landed_at").alias("_t"))
    chunk = rows.join(files, "source_file").where((F.col("_t") >= first) & (F.col("_t") < last)).drop("_t")
    target = os.path.join(landing, f"step-{step:03d}")
    chunk.coalesce(1).write.parquet(target)
    for name in os.listdir(target):
        os.utime(os.path.join(target, name), (1_600_000_000 + step, 1_600_000_000 + step))


CUTS = ["2000-01-01", "2020-06-01", "2022-01-01", "2024-07-01", "2100-01-01"]


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def run_in_steps(spark, folder, start):
    """Land files in steps; after each step run the stream to the end, then restart it."""
    landing = tempfile.mkdtemp(prefix="landing-")
    pattern = os.path.join(landing, "step-*", "*.parquet")
    for i in range(len(CUTS) - 1):
        land(spark, folder, landing, i, CUTS[i], CUTS[i + 1])
        start(landed_stream(spark, pattern, files_per_batch=1)).awaitTermination()


def test_ingest_equals_batch_cleaning(spark, folder):
    work = tempfile.mkdtemp(prefix="ingest-")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    run_in_steps(spark, folder, lambda s: ingest_transactions(s, out, ckpt))
    got, expected = spark.read.parquet(out), common.cleaned(spark, folder)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


@pytest.mark.parametrize("snapshot_every", [1, 3, 1000])
def test_monthly_spend_equals_batch(spark, folder, snapshot_every):
    work = tempfile.mkdtemp(prefix="spend-")
    store = TableStore(spark, os.path.join(work, "tables"))
    codes = inputs.category_codes(spark, folder)
    run_in_steps(
        spark, folder,
        lambda s: maintain_monthly_spend(s, codes, store, os.path.join(work, "ckpt"), snapshot_every=snapshot_every),
    )
    assert store.exists("monthly_spend") == (snapshot_every < 1000)
    got = current_monthly_spend(store).withColumn("spend", F.round("spend", 6))
    expected = B.monthly_spend(common.bucketed(spark, folder)).withColumn("spend", F.round("spend", 6))
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_personal_index_equals_batch(spark, folder):
    work = tempfile.mkdtemp(prefix="pindex-")
    store = TableStore(spark, os.path.join(work, "tables"))
    codes = inputs.category_codes(spark, folder)
    norm = store_prices(store, normalized_prices(spark, folder))
    run_in_steps(spark, folder, lambda s: maintain_personal_index(s, codes, norm, store, os.path.join(work, "ckpt")))
    got, expected = current_index(store), common.index(spark, folder)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0
