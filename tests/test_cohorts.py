"""Index distribution by base-month cohort, checked against a brute-force pandas version."""

import datetime as dt
import math

import pandas as pd
import pytest

from basketcpi.operators import index as I
from basketcpi.operators import reports as R
from basketcpi.plans import common
from basketcpi.plans import index as index_plans
from tests.compare import data_dir

D = dt.date


def _brute_force(index_rows: pd.DataFrame, headline: dict) -> dict:
    out = {}
    for (cohort, month), g in index_rows.groupby(["base_month", "month"]):
        vals = sorted(g["personal_cpi"])
        n = len(vals)
        head = headline.get(month)
        gaps = [v - head for v in vals] if head is not None else []
        out[(cohort, month)] = {
            "users": n,
            "mean_cpi": sum(vals) / n,
            **{name: vals[max(1, math.ceil(p * n)) - 1] for p, name in zip(R.COHORT_QUANTILES, R.COHORT_QUANTILE_NAMES)},
            "headline_cpi": head,
            "mean_gap": sum(gaps) / n if gaps else None,
            "share_above_headline": sum(g > 0 for g in gaps) / n if gaps else None,
        }
    return out


def test_cohort_distribution_matches_brute_force(spark):
    # Index values made up for the test: a cohort of one, tied values, and a
    # month (2020-03) that has no headline value.
    rows = [
        ("a", D(2020, 1, 1), 100.0, D(2020, 1, 1)),
        ("b", D(2020, 1, 1), 102.0, D(2020, 1, 1)),
        ("c", D(2020, 1, 1), 102.0, D(2020, 1, 1)),
        ("d", D(2020, 1, 1), 97.5, D(2020, 1, 1)),
        ("a", D(2020, 2, 1), 101.0, D(2020, 1, 1)),
        ("b", D(2020, 2, 1), 99.0, D(2020, 1, 1)),
        ("a", D(2020, 3, 1), 103.0, D(2020, 1, 1)),
        ("e", D(2020, 2, 1), 110.0, D(2020, 2, 1)),
        ("e", D(2020, 3, 1), 111.0, D(2020, 2, 1)),
    ]
    headline = {D(2020, 1, 1): 101.0, D(2020, 2, 1): 100.0}
    index = spark.createDataFrame(rows, "cc_num string, month date, personal_cpi double, base_month date")
    head = spark.createDataFrame(list(headline.items()), "month date, cpi_index double")
    got = {(r["cohort"], r["month"]): r.asDict() for r in R.index_by_cohort(index, head).collect()}
    want = _brute_force(pd.DataFrame(rows, columns=["cc_num", "month", "personal_cpi", "base_month"]), headline)
    assert got.keys() == want.keys()
    for key, expected in want.items():
        for col, value in expected.items():
            if value is None:
                assert got[key][col] is None, (key, col)
            else:
                assert got[key][col] == pytest.approx(value), (key, col)


def test_cohorts_cover_every_index_row(spark):
    folder = data_dir("sf0.001")
    norm = common.cpi_norm(spark, folder)
    weights = common.weights(spark, folder)
    with_base = I.personal_index_with_base(weights, norm)
    cohorts = index_plans.index_by_cohort(spark, folder)
    assert cohorts.agg({"users": "sum"}).first()[0] == with_base.count()
    # The base month is each user's first month of spending, never after their first index month.
    assert with_base.where("base_month > month").count() == 0
