"""The size of like purchases against a plain least-squares fit, on random small rows."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from basketcpi.operators import tickets as K
from basketcpi.plans import analysis

PURCHASES = "date timestamp_ntz, cc_num string, detail_category string, bucket string, spend double"


def month(i):
    return dt.date(2020 + i // 12, i % 12 + 1, 1)


def plain_fit(rows):
    """Month effects with one dummy variable for every group and month."""
    groups = sorted({(r[1], str(r[2])) for r in rows})
    months = sorted({r[0].date().replace(day=1) for r in rows})
    x = np.zeros((len(rows), len(groups) + len(months)))
    for i, r in enumerate(rows):
        x[i, groups.index((r[1], str(r[2])))] = x[i, len(groups) + months.index(r[0].date().replace(day=1))] = 1
    effects = np.linalg.lstsq(x, np.array([math.log(r[4]) for r in rows]), rcond=None)[0][len(groups):]
    return dict(zip(months, 100 * np.exp(effects - effects[0]), strict=True))


def test_equals_a_fit_with_dummy_variables(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(300):
        i = rng.randrange(14)
        at = dt.datetime.combine(month(i), dt.time(9)) + dt.timedelta(days=rng.randrange(28))
        rows.append((at, rng.choice("abcdef"), rng.choice(["x", "y", None]), "Other", rng.lognormvariate(3 + i / 20, 1)))
    rows.append(rows[0])
    norm = spark.createDataFrame([("Other", month(0), 50.0), ("Other", month(3), 60.0)], "category string, month date, cpi_index double")
    found = {r["month"]: r for r in K.ticket_inflation(spark.createDataFrame(rows, PURCHASES).repartition(4), norm).collect()}
    expected = plain_fit(rows)
    assert {m: r["ticket_index"] for m, r in found.items()} == {m: pytest.approx(v) for m, v in expected.items()}
    assert sum(r["purchases"] for r in found.values()) == len(rows)
    assert found[month(3)]["official_index"] == pytest.approx(120) and found[month(1)]["official_index"] is None


def test_months_linked_through_others(spark):
    def bought(i, card, spend):
        return dt.datetime.combine(month(i), dt.time()), card, "x", "Groceries", spend

    # "a" links the first two months, "b" the second and third; only "c" bought in the last two.
    rows = [bought(0, "a", 10.0), bought(1, "a", 20.0), bought(1, "b", 5.0), bought(2, "b", 15.0), bought(3, "c", 1.0), bought(4, "c", 9.0)]
    none = spark.createDataFrame([], "category string, month date, cpi_index double")
    found = K.ticket_inflation(spark.createDataFrame(rows, PURCHASES), none).orderBy("month").collect()
    assert [r["ticket_index"] for r in found] == [100.0, pytest.approx(200), pytest.approx(600), None, None]
    assert K.ticket_inflation(spark.createDataFrame([], PURCHASES), none).collect() == []


def test_job_has_every_bucket(spark, sf001):
    found = analysis.ticket_inflation(spark, sf001).collect()
    assert len({r["category"] for r in found}) == 5
    # Some months have no official price.
    assert all(r["ticket_index"] > 0 and (r["official_index"] or 1) > 0 for r in found)
    assert sum(r["official_index"] is not None for r in found) > len(found) / 2
