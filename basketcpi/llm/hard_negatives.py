"""Hard-negative mining with STR-packed R-trees.

Vectors are tiled: Spark sorts them into blocks by label and first component, and
each block sorts and halves its rows component by component into leaves (the
sort-tile-recursive packing). Every node keeps its minimum bounding box, which
bounds the inner product of a query with all vectors below it: each coordinate
adds an interval.

A query opens boxes from a queue, greatest upper bound first. It skips boxes that
lie outside its score windows or strictly below the k-th best score found, so
the result is exact, ties included.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketcpi.llm.common import stored, tasks

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
# A negative's score lies between these hundredths of its positive's.
LEAST, MOST = 30, 90
LEAF_ROWS, FAN_OUT = 64, 8
# Rows of a block, and anchors that search it in one task.
BLOCK_ROWS = QUERY_ROWS = 32_768
INT = np.iinfo(np.int64)


def labelled_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, label, v`` with ``v`` the components times ``scale``, rounded down.

    Rows with a null id, label or vector, or a null or non-finite component take
    no part. Where rows repeat an id, the greatest vector stands for it.
    """
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    return (
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & fine)
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.max(F.struct(scaled.alias("v"), F.col("label").cast("bigint").alias("label"))).alias("_row"))
        .select("vec_id", "_row.label", "_row.v")
    )


def packed_order(data: np.ndarray, leaf_rows: int = LEAF_ROWS) -> np.ndarray:
    """Rows in sort-tile-recursive order: each slab is sorted by the next component and cut again."""
    slabs, dimension = [np.arange(len(data))], 0
    width = data.shape[1]
    while max(map(len, slabs)) > leaf_rows:
        leaves = -(-max(map(len, slabs)) // leaf_rows)
        cuts = max(2, int(np.ceil(leaves ** (1 / max(1, width - dimension)))))
        cut = []
        for rows in slabs:
            if len(rows) <= leaf_rows:
                cut.append(rows)
                continue
            rows = rows[np.argsort(data[rows, dimension % width], kind="stable")]
            # Whole leaves, so that all but the last are full.
            step = -(-len(rows) // (cuts * leaf_rows)) * leaf_rows
            cut += [rows[a:a + step] for a in range(0, len(rows), step)]
        slabs, dimension = cut, dimension + 1
    return np.concatenate(slabs)


class RTree:
    """Bounding boxes over packed rows; level 0 holds the leaves, the last level one root."""

    def __init__(self, ids: np.ndarray, data: np.ndarray, leaf_rows: int = LEAF_ROWS):
        order = packed_order(data, leaf_rows)
        self.ids, self.data, self.leaf_rows = ids[order], data[order], leaf_rows
        starts = np.arange(0, len(data), leaf_rows)
        low, high = np.minimum.reduceat(self.data, starts), np.maximum.reduceat(self.data, starts)
        self.levels = [(low, high)]
        while len(low) > 1:
            starts = np.arange(0, len(low), FAN_OUT)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            self.levels.append((low, high))

    def search(self, query: np.ndarray, best: list[Best], own: int) -> None:
        """Add the rows that belong to ``best``, one for each score window, but for the query's own."""
        up, down = np.maximum(query, 0), np.minimum(query, 0)
        queue = [(INT.min, len(self.levels) - 1, 0)]
        while queue:
            upper, level, node = heapq.heappop(queue)
            if not any(-upper >= b.least for b in best):
                # No box left in the queue has a greater upper bound.
                return
            if level:
                children = slice(node * FAN_OUT, (node + 1) * FAN_OUT)
                low, high = (side[children] for side in self.levels[level - 1])
                upper, lower = high @ up + low @ down, low @ up + high @ down
                useful = np.zeros(len(upper), bool)
                for b in best:
                    useful |= (upper >= b.least) & (lower <= b.most)
                for i in np.flatnonzero(useful).tolist():
                    heapq.heappush(queue, (-int(upper[i]), level - 1, node * FAN_OUT + i))
                continue
            rows = slice(node * self.leaf_rows, (node + 1) * self.leaf_rows)
            ids, scores = self.ids[rows], self.data[rows] @ query
            for b in best:
                b.add(ids, scores, own)


class Best:
    """The ``k`` best rows of one score window; ``least`` is what a further one must reach."""

    def __init__(self, k: int, least: int = INT.min + 1, most: int = INT.max):
        self.k, self.least, self.most = k, least, most
        self.ids = self.scores = np.empty(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray, own: int) -> None:
        fits = (scores >= self.least) & (scores <= self.most) & (ids != own)
        if fits.any():
            ids, scores = np.concatenate([self.ids, ids[fits]]), np.concatenate([self.scores, scores[fits]])
            order = np.lexsort((ids, -scores))[:self.k]
            self.ids, self.scores = ids[order], scores[order]
            if len(order) == self.k:
                self.least = int(self.scores[-1])


def _matrix(column: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(column), width), np.int64)
    for i, v in enumerate(column):
        out[i, :len(v)] = v
    return out


def _search(blocks: DataFrame, queries: DataFrame, same_label: bool, k: int, window: Callable) -> DataFrame:
    """The first ``k`` rows of each query's score windows in each block.

    ``queries`` holds ``block, vec_id, label, v, scores``; ``window`` turns a score
    into the least and the greatest score wanted. Blocks meet their queries in
    parts of bounded size.
    """
    parts = max(1, -(-queries.select("vec_id").distinct().count() // QUERY_ROWS))
    columns = ("vec_id", "label", "v", "scores")
    data = blocks.withColumn("scores", F.lit(None).cast("array<bigint>")).select(
        "block", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), *columns
    )
    asked = queries.select("block", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"), *columns)

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        asks = frame["scores"].notna().to_numpy()
        ids, labels = frame["vec_id"].to_numpy(np.int64), frame["label"].to_numpy(np.int64)
        vectors = _matrix(frame["v"], int(frame["v"].map(len).max()))
        trees = {
            label: RTree(ids[rows], vectors[rows])
            for label in np.unique(labels[~asks]) if len(rows := np.flatnonzero(~asks & (labels == label)))
        }
        found = [np.empty((0, 4), np.int64)]
        for i in np.flatnonzero(asks):
            best = [Best(k, *window(int(score))) for score in frame["scores"].iloc[i]]
            for label, tree in trees.items():
                if (label == labels[i]) == same_label:
                    tree.search(vectors[i], best, ids[i])
            found += [np.column_stack([np.full((len(b.ids), 2), (ids[i], w)), b.ids, b.scores]) for w, b in enumerate(best)]
        return pd.DataFrame(np.concatenate(found), columns=["anchor_id", "window", "vec_id", "score"])

    return data.unionByName(asked).groupBy("block", "part").applyInPandas(
        run, "anchor_id bigint, window bigint, vec_id bigint, score bigint"
    )


def _first(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
    least: int = LEAST, most: int = MOST,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` are those of :func:`labelled_vectors`; ``is_anchor`` selects the
    anchors. An anchor's positives are the first ``positives`` other rows of its
    label. For each, the first ``negatives`` rows of other labels are returned
    whose score lies between ``least`` and ``most`` hundredths of the positive's.
    Higher scores come first, ties go to the smaller id. Where there are fewer
    rows, all are returned. Shorter vectors count as padded with zeros.
    """
    vectors = stored(vectors, "vectors")
    n = vectors.count()
    blocks = max(min(tasks(vectors.sparkSession), -(-n // 1024)), -(-n // BLOCK_ROWS), 1)
    # Ids part rows that are alike, so that copies of one vector fill no block.
    tiled = stored(
        vectors.repartitionByRange(blocks, "label", F.get("v", F.lit(0)), "vec_id").withColumn("block", F.spark_partition_id()),
        "vector-blocks",
    )
    anchors = vectors.where(is_anchor)

    asked = anchors.join(tiled.select("block", "label").distinct(), "label").withColumn("scores", F.array(F.lit(0).cast("bigint")))
    near = _first(_search(tiled, asked, True, positives, lambda _: (INT.min + 1, INT.max)), positives)
    near = stored(near.select(
        "anchor_id", F.col("rank").cast("bigint").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
    ), "positives")

    scores = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "positive_score"))), lambda p: p["positive_score"]).alias("scores")
    )
    last = tiled.agg(F.max("block")).first()[0] or 0
    asked = anchors.join(scores, "vec_id").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(last))))
    far = _first(_search(tiled, asked, False, negatives, lambda score: (-(-least * score // 100), most * score // 100)), negatives)
    return (
        far.withColumn("place", F.col("window") + 1).join(near, ["anchor_id", "place"])
        .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
    )
