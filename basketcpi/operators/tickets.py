"""Whether people's own purchases get dearer: average purchase size, for like cards and categories.

The logarithm of a purchase is taken as an effect of its group (card and detail
category) plus an effect of its month, fitted by least squares. Group effects
drop out of the normal equations, group by group. What is left is a sum over
groups with one row and column per month: tasks add up their own groups, the
sums are added again, and one small system per bucket is solved exactly,
however many cards there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketcpi.functions import month_of

SUMS = "bucket string, month date, other date, shared double, own double, purchases double"
KEYS = ["bucket", "month", "other"]


def month_sums(purchases: DataFrame) -> DataFrame:
    """The normal equations of every bucket, one row per pair of months that a group bought in.

    ``shared`` is the groups' purchases in both months over all of theirs, added
    up. On the diagonal, ``purchases`` is the month's number of purchases and
    ``own`` what their logarithms exceed their groups' means by.
    """
    monthly = purchases.groupBy("bucket", "cc_num", "detail_category", month_of("date").alias("month")).agg(
        F.count("*").cast("double").alias("n"), F.sum(F.ln("spend")).alias("s")
    )
    groups = monthly.groupBy("bucket", "cc_num", "detail_category").agg(F.collect_list(F.struct("month", "n", "s")).alias("months"))

    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for frame in frames:
            for bucket, months in frame.groupby("bucket")["months"]:
                flat = pd.DataFrame([(g, *(m[k] for k in ("month", "n", "s"))) for g, own in enumerate(months) for m in own], columns=["g", "month", "n", "s"])
                place, dates = pd.factorize(flat["month"], sort=True)
                n, s = np.zeros((2, len(months), len(dates)))
                n[flat["g"], place] = flat["n"]
                s[flat["g"], place] = flat["s"]
                size = n.sum(axis=1, keepdims=True)
                shared = n.T @ (n / size)
                a, b = np.nonzero(shared)
                on = a == b
                part = pd.DataFrame({
                    "bucket": bucket, "month": np.asarray(dates)[a], "other": np.asarray(dates)[b], "shared": shared[a, b],
                    "own": np.where(on, (s - n * s.sum(axis=1, keepdims=True) / size).sum(axis=0)[a], 0.0),
                    "purchases": np.where(on, n.sum(axis=0)[a], 0.0),
                })
                total = part if total is None else pd.concat([total, part]).groupby(KEYS, as_index=False).sum()
        if total is not None:
            yield total

    added = groups.select("bucket", "months").mapInPandas(add_up, SUMS)
    return added.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in ("shared", "own", "purchases")])


def ticket_inflation(purchases: DataFrame, cpi_norm: DataFrame) -> DataFrame:
    """Per bucket and month, the size of like purchases beside official prices, both 100 in the bucket's first month.

    ``purchases`` are bucketed purchases. Months that no chain of groups links to
    the first one cannot be compared with it and have no ``ticket_index``.
    """

    def solve(frame: pd.DataFrame) -> pd.DataFrame:
        shared = frame.pivot(index="month", columns="other", values="shared").fillna(0.0).sort_index().sort_index(axis=1)
        own = frame[frame["month"] == frame["other"]].sort_values("month")
        k = shared.to_numpy()
        linked = k[0] > 0
        while (more := (k[linked] > 0).any(axis=0)).sum() > linked.sum():
            linked = more
        rest = np.flatnonzero(linked)[1:]
        effect = np.full(len(k), np.nan)
        effect[0] = 0.0
        left = np.diag(own["purchases"].to_numpy()) - k
        effect[rest] = np.linalg.solve(left[np.ix_(rest, rest)], own["own"].to_numpy()[rest])
        return pd.DataFrame({
            "category": own["bucket"], "month": own["month"], "purchases": own["purchases"].round().astype("int64"),
            "ticket_index": 100 * np.exp(effect),
        })

    # A bucket's rows are pairs of calendar months, so their number does not follow the purchases.
    fitted = month_sums(purchases).groupBy("bucket").applyInPandas(
        solve, "category string, month date, purchases bigint, ticket_index double"
    )
    by_month = Window.partitionBy("category").orderBy("month")
    official = 100 * F.col("cpi_index") / F.first("cpi_index").over(by_month)
    return fitted.join(cpi_norm.select("category", "month", "cpi_index"), ["category", "month"], "left").select(
        "category", "month", "purchases", "ticket_index", official.alias("official_index")
    )
