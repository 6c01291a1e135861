"""Invariants of weights and the index, on generated baskets."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketcpi import schemas
from basketcpi.operators import baskets as B
from basketcpi.operators import index as I
from basketcpi.operators import transactions as T
from basketcpi.taxonomy import CATEGORY_CODES

CODES = sorted(CATEGORY_CODES) + ["unlisted"]
BUCKETS = ["Groceries", "Restaurants & Dining", "Gas & Transport", "Health & Fitness", "Other"]

purchase = st.tuples(
    st.sampled_from(["1", "2", "03"]),
    st.integers(min_value=0, max_value=17),
    st.sampled_from(CODES),
    st.integers(min_value=1, max_value=100_000),
)


def codes_frame(spark):
    return spark.createDataFrame([(k, d, b) for k, (d, b) in CATEGORY_CODES.items()],
                                 "raw_code string, detail_category string, bucket string")


def weights_of(spark, rows, scale=1.0):
    txns = [(dt.datetime(2019 + m // 12, m % 12 + 1, 3, 12), u, c, a / 100.0 * scale) for u, m, c, a in rows]
    df = spark.createDataFrame(txns, schemas.TRANSACTIONS_RAW.simpleString().replace("struct<", "").rstrip(">"))
    codes = codes_frame(spark)
    return B.monthly_weights(B.monthly_spend(T.assign_bucket(T.categorize(T.positive_spend(df), codes), codes)))


def flat_prices(spark, level=1.0):
    months = [dt.date(2019 + m // 12, m % 12 + 1, 1) for m in range(18)]
    return spark.createDataFrame([(b, mo, 100.0 * level) for b in BUCKETS for mo in months],
                                 "category string, month date, cpi_index double")


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(purchase, min_size=1, max_size=30))
def test_weights_sum_to_one(spark, rows):
    w = weights_of(spark, rows)
    sums = w.groupBy("cc_num", "month").agg(F.sum("weight").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums)


@SETTINGS
@given(st.lists(purchase, min_size=1, max_size=30), st.sampled_from([0.5, 3.0, 1000.0]))
def test_scaling_amounts_leaves_index_unchanged(spark, rows, scale):
    prices = flat_prices(spark).withColumn("cpi_index", F.col("cpi_index") + F.dayofyear("month"))
    a = {(r.cc_num, r.month): r.personal_cpi for r in I.personal_index(weights_of(spark, rows), prices).collect()}
    b = {(r.cc_num, r.month): r.personal_cpi for r in I.personal_index(weights_of(spark, rows, scale), prices).collect()}
    assert a == b


@SETTINGS
@given(st.lists(purchase, min_size=1, max_size=30))
def test_flat_fully_priced_prices_give_100(spark, rows):
    idx = I.personal_index(weights_of(spark, rows), flat_prices(spark)).collect()
    assert idx and all(r.personal_cpi == 100.0 for r in idx)


@SETTINGS
@given(st.lists(purchase, min_size=1, max_size=30))
def test_partitioning_does_not_matter(spark, rows):
    w = weights_of(spark, rows)
    prices = flat_prices(spark).withColumn("cpi_index", F.col("cpi_index") * (1 + F.month("month") / 50))
    a = sorted(I.personal_index(w, prices).collect())
    b = sorted(I.personal_index(w.repartition(7), prices.repartition(3)).collect())
    assert a == b
