"""Price outlook and spending segments on small invented rows."""

import datetime as dt
import itertools
import random

import pytest

from basketcpi.operators import outlook as O
from basketcpi.operators import segments as S

NORM = "category string, month date, cpi_index double"


def month(i):
    return dt.date(2020 + i // 12, i % 12 + 1, 1)


def test_outlook_starts_after_the_latest_month_of_any_bucket(spark):
    # Groceries rise by one each month, Other was last priced earlier and is too short for a model.
    prices = [("Groceries", month(i), 100.0 + i) for i in range(40) if i != 20] + [("Other", month(i), 50.0 + i) for i in (30, 32)]
    outlook = O.bucket_outlook(spark.createDataFrame(prices, NORM), steps=3)
    found = {(r["category"], r["month"]): r for r in outlook.collect()}
    assert set(found) == {(c, month(i)) for c in ("Groceries", "Other") for i in (40, 41, 42)}
    assert all(r["now"] == r["forecast"] == r["lower"] == r["upper"] == 82.0 for (c, _), r in found.items() if c == "Other")
    assert found["Groceries", month(40)]["now"] == 139.0
    assert found["Groceries", month(42)]["forecast"] == pytest.approx(142, abs=1)


def test_baskets_are_priced_without_unpriced_buckets(spark):
    outlook = spark.createDataFrame(
        [("Groceries", month(0), 100.0, 110.0, 105.0, 115.0), ("Other", month(0), 200.0, 190.0, 180.0, 200.0)],
        "category string, month date, now double, forecast double, lower double, upper double",
    )
    basket = spark.createDataFrame(
        [("a", "Groceries", 0.5), ("a", "Other", 0.25), ("a", "Health & Fitness", 0.25), ("h", "Health & Fitness", 1.0)],
        "cc_num string, category string, w0 double",
    )
    assert [tuple(r) for r in O.price_outlook(basket, outlook).collect()] == [
        ("a", month(0), 100.0, 102.5, 97.5, 107.5, pytest.approx(2.5))
    ]


def segments(mixes):
    assigned = S.assign_segments(mixes, S.mix_centres(mixes))
    return S.spending_segments(assigned, S.segment_profiles(assigned)).collect()


def test_few_mixes_are_segments_of_their_own(spark):
    spend = [("a", "Groceries", 3.0), ("a", "Other", 1.0), ("b", "Groceries", 300.0), ("b", "Other", 100.0), ("c", "Other", 5.0)]
    mixes = S.spending_mix(spark.createDataFrame(spend, "cc_num string, bucket string, spend double"))
    found = {r["cc_num"]: (r["groceries"], r["other"], r["segment"], r["distance"]) for r in segments(mixes)}
    assert found == {"a": (0.75, 0.25, 1, 0.0), "b": (0.75, 0.25, 1, 0.0), "c": (0.0, 1.0, 2, 0.0)}
    assert segments(mixes.limit(0)) == []


def test_well_separated_groups_are_found(spark):
    rng = random.Random(5)
    pairs = list(itertools.combinations(range(5), 2))[:8]
    rows = []
    for n, pair in enumerate(pairs):
        for i in range(10 + 3 * n):
            first = 0.5 + rng.uniform(-0.02, 0.02)
            shares = [0.0] * 5
            shares[pair[0]], shares[pair[1]] = first, 1 - first
            rows.append((f"{n}-{i}", *shares))
    found = segments(spark.createDataFrame(rows, ["cc_num", *S.MIX]))
    # The largest group comes first.
    assert {(r["cc_num"].split("-")[0], r["segment"]) for r in found} == {(str(n), 8 - n) for n in range(8)}
    assert max(r["distance"] for r in found) < 0.06
