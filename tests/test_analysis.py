"""What explains indexes and spending, worked out by hand on small invented rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketcpi.operators import analysis as A
from basketcpi.operators import transactions as T
from basketcpi.operators.prices import monthly_observations

D = dt.date
NORM = "category string, month date, cpi_index double"
BASKET = "cc_num string, category string, detail_category string, w0 double"
INDEX = "cc_num string, month date, personal_cpi double"


@pytest.fixture(scope="module")
def norm(spark):
    return spark.createDataFrame([
        ("Groceries", D(2020, 1, 1), 100.0), ("Groceries", D(2021, 1, 1), 110.0), ("Other", D(2020, 1, 1), 200.0),
        ("Other", D(2021, 1, 1), 190.0), ("Health & Fitness", D(2021, 1, 1), 100.0),
    ], NORM)


def rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def test_drivers_add_up(spark, norm):
    index = spark.createDataFrame([("a", D(2021, 1, 1), 1.0), ("a", D(2020, 1, 1), 1.0), ("h", D(2021, 1, 1), 1.0)], INDEX)
    basket = spark.createDataFrame([("a", "Groceries", "x", 0.25), ("a", "Groceries", "y", 0.25), ("a", "Other", None, 0.25),
                                    ("a", "Health & Fitness", "z", 0.25), ("h", "Health & Fitness", "z", 1.0)], BASKET)
    # Last year the priced part cost 0.5 * 100 + 0.25 * 200 = 100.
    assert rows(A.inflation_drivers(index, basket, norm)) == [
        ("a", D(2021, 1, 1), "Groceries", 0.5, 10.0, 5.0, 2.5), ("a", D(2021, 1, 1), "Other", 0.25, -5.0, -2.5, 2.5)]


def test_growth_splits_into_price_and_volume(spark, norm):
    spend = [("a", D(2020, 1, 1), "Groceries", 100.0), ("a", D(2021, 1, 1), "Groceries", 60.0), ("a", D(2021, 1, 1), "Groceries", 70.0),
             ("a", D(2020, 1, 1), "Other", 10.0), ("a", D(2021, 1, 1), "Health & Fitness", 5.0), ("b", D(2021, 1, 1), "Other", 5.0)]
    weights = spark.createDataFrame(spend, "cc_num string, month date, category string, spend double")
    assert rows(A.spend_growth_split(weights, norm)) == [
        ("a", D(2021, 1, 1), "Groceries", 130.0, 100.0, 10.0, 20.0), ("a", D(2021, 1, 1), "Health & Fitness", 5.0, 0.0, None, None),
        ("a", D(2021, 1, 1), "Other", 0.0, 10.0, -0.5, -9.5)]


def test_growth_is_not_merged_into_few_tasks(spark, norm):
    # Made-up users whose rows are so few that adaptive execution would give them all to one task.
    weights = spark.range(400).selectExpr(
        "string(id % 100) AS cc_num", "make_date(int(2020 + id % 2), 1, 1) AS month", "if(id < 200, 'Other', 'Groceries') AS category", "1.0D AS spend"
    )
    weights = weights.unionByName(weights.withColumn("month", F.add_months("month", 12)))
    users = A.spend_growth_split(weights, norm).select("cc_num", F.spark_partition_id().alias("task")).distinct().collect()
    assert len({r["cc_num"] for r in users}) == len(users) == 100 and len({r["task"] for r in users}) == 8


def test_regions_pool_their_cards(spark, norm):
    bought = [("NY", "1", D(2020, 1, 1), "Groceries", 30.0), ("NY", "2", D(2020, 1, 5), "Other", 10.0), ("NY", "1", D(2021, 1, 2), "Other", 1.0),
              (None, "1", D(2021, 1, 2), "Groceries", 1.0), (None, "nan", D(2021, 1, 2), "Groceries", 1.0), (None, "nan", D(2021, 1, 3), "Groceries", 1.0)]
    purchases = spark.createDataFrame(bought, "state string, cc_num string, date date, bucket string, spend double")
    headline = norm.where("category = 'Other'")
    assert rows(A.regional_index(purchases, norm, headline)) == [
        ("NY", D(2020, 1, 1), 125.0, 200.0, 2), ("NY", D(2021, 1, 1), 130.0, 190.0, 1), (None, D(2021, 1, 1), 110.0, 190.0, 2)]


def test_dispersion_by_share(spark):
    months = [("a", 1, 100.0), ("b", 1, 110.0), ("a", 2, 5.0), ("a", 3, 7.0), ("b", 3, 7.0)]
    index = spark.createDataFrame([(u, D(2020, m, 1), v) for u, m, v in months], INDEX)
    basket = spark.createDataFrame([("a", "Other", "x", 1.0), ("b", "Other", "x", 0.5), ("b", "Groceries", "y", 0.5)], BASKET)
    found = {(r["month"].month, r["category"]): r for r in A.index_dispersion(index, basket).collect()}
    assert len(found) == 15
    groceries = found[1, "Groceries"]
    assert [groceries[c] for c in ("users", "index_stddev", "mean_share", "slope", "correlation")] == pytest.approx([2, 5.0, 0.25, 20.0, 1.0])
    assert found[1, "Other"]["slope"] == pytest.approx(-20.0)
    assert [found[k]["slope"] for k in ((1, "Gas & Transport"), (2, "Other"), (3, "Other"))] == [None, None, 0.0]
    assert [found[k]["correlation"] for k in ((1, "Gas & Transport"), (2, "Other"), (3, "Other"))] == [None] * 3


def test_first_published_and_latest_prices(spark):
    # Made-up fetches: a revision, a repeated value, an invalid one, and two fetches at one time.
    flat = [(1, "s", "M01", "10", 1), (2, "s", "M01", "11", 2), (1, "s", "M02", "5", 1), (2, "s", "M02", "5", 2), (3, "s", "M02", "-", 3),
            (7, "s", "M03", "1", 4), (6, "s", "M03", "2", 4)]
    frame = spark.createDataFrame(flat, "response_id bigint, series_id string, period string, value string, fetched_at int").withColumn("year", F.lit("2020"))
    first, latest = ({r["month"].month: r["value"] for r in monthly_observations(frame, f).collect()} for f in (True, False))
    assert (first, latest) == ({1: 10.0, 2: 5.0, 3: 2.0}, {1: 11.0, 2: 5.0, 3: 1.0})


def test_audit_finds_the_first_delivery(spark):
    t = dt.datetime(2020, 1, 1)
    later = dt.datetime(2020, 2, 1)
    # Made-up landed rows: exact copies, a resent file, nulls and unusable amounts.
    landed = [("2020-01-01 10:00:00", "1", "5", "a", t), ("2020-01-01 10:00:00", "1", "5", "a", t), ("2020-01-01 10:00:00", "1", "5", "b", later),
              (None, None, "5", "b", later), (None, None, "5", "b", later), ("2019-12-31 10:00:00", "1", "-2", "b", later), ("2019-12-31 10:00:00", "1", "-2", "c", later)]
    frame = spark.createDataFrame(landed, "trans_date_trans_time string, cc_num string, amt string, source_file string, landed_at timestamp_ntz")
    assert rows(T.landing_audit(frame)) == [
        ("a", 2, 0, 1, 5.0, D(2020, 1, 1), D(2020, 1, 1)), ("b", 4, 2, 2, 5.0, D(2019, 12, 1), D(2020, 1, 1)),
        ("c", 1, 0, 1, 0.0, D(2019, 12, 1), D(2019, 12, 1))]


def test_chained_basket_follows_spending(spark, norm):
    shares = [("a", D(2020, 1, 1), "Groceries", 1.0), ("a", D(2021, 1, 1), "Groceries", 0.5), ("a", D(2021, 1, 1), "Other", 0.5),
              ("a", D(2022, 5, 1), "Other", 1.0), ("b", D(2020, 6, 1), "Health & Fitness", 1.0), ("b", D(2021, 6, 1), "Health & Fitness", 1.0)]
    weights = spark.createDataFrame(shares, "cc_num string, month date, category string, weight double")
    index = spark.createDataFrame([("a", D(2021, 1, 1), 110.0)], INDEX)
    # Prices stay after their last month; an unpriced start leaves the index where it is.
    moved = 100 * 1.1 ** 0.75 * 0.95 ** 0.25
    got = sorted(tuple(r) for r in A.chained_index(weights, norm, index).collect())
    assert [r[2] for r in got] == pytest.approx([100, moved, moved, 100, 100])
    assert [r[3] for r in got] == [None, 110.0, None, None, None]


def test_late_spend_grows_like_earlier_months(spark):
    def at(month, spend, landed):
        return ("Other", dt.datetime(2024, month, 3), spend, dt.datetime(2024, landed, 20))

    # March grew from 10 to 15 within a month and April from 30 to 45; May and June still lack some.
    rows_ = [at(3, 10.0, 3), at(3, 5.0, 4), at(4, 30.0, 4), at(4, 15.0, 5), at(5, 8.0, 5), at(5, 4.0, 6), at(6, 6.0, 6), at(6, 3.5, 7), at(7, 1.0, 6)]
    frame = spark.createDataFrame(rows_, "bucket string, date timestamp_ntz, spend double, landed_at timestamp_ntz")
    assert rows(A.late_spend_estimate(frame, "2024-07-01")) == [
        ("Other", D(2024, 3, 1), 15.0, 15.0, 15.0), ("Other", D(2024, 4, 1), 45.0, 45.0, 45.0), ("Other", D(2024, 5, 1), 12.0, 12.0, 12.0),
        ("Other", D(2024, 6, 1), 6.0, 9.0, 9.5)]


def test_repaired_deliveries(spark):
    t = [dt.datetime(2020, m, 1) for m in (1, 2)]
    # Made-up rows: one resent under a card number with a space, one with leading zeros, two that differ in amount.
    landed = [("x", "93 ", "5", "b", t[1]), ("x", "93", "5", "a", t[0]), ("x", "0093", "5", "a", t[0]), ("y", None, "1", "a", t[0]),
              ("y", None, "1", "a", t[0]), ("y", None, "2", "a", t[0])]
    frame = spark.createDataFrame(landed, "trans_num string, cc_num string, amt string, source_file string, landed_at timestamp_ntz")
    assert sorted(map(str, (tuple(r)[:4] for r in T.repair_deliveries(frame).collect()))) == sorted(map(str, [
        ("x", "93", "5", "a"), ("x", "0093", "5", "a"), ("y", None, "1", "a"), ("y", None, "2", "a")]))
