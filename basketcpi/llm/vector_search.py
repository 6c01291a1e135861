"""Exact top-k inner-product search with vector-approximation files.

Vectors are dealt into blocks. For each block the components are quantised to
a few bits, and a scan of these cells gives every query bounds on its score
with every vector. Exact vectors are then read in the order of their upper
bounds, until no unread one can still reach the k-th best score. The blocks'
results are merged per query.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketcpi.llm.common import tasks

K = 10
SCALE = 1024
CELL_BITS = 5
# Rows of one cell of the grid of data blocks and query blocks.
BLOCK_ROWS = 65_536
QUERY_ROWS = 4_096
# Exact vectors read at a time, in bound order.
READ_ROWS = 32


def integer_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, v`` with ``v`` the components times ``scale``, rounded down.

    Rows with a null id, a null vector, or a null or non-finite component take
    no part. Where rows repeat an id, the greatest vector stands for it.
    """
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    return (
        vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & fine)
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(F.max(scaled).alias("v"))
    )


def _matrix(column: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(column), width), np.int64)
    for i, v in enumerate(column):
        out[i, :len(v)] = v
    return out


def search_block(ids: np.ndarray, data: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """``(query_id, vec_id, score)`` arrays: the best ``k`` of one block for each query."""
    low = data.min(axis=0)
    width = np.maximum(1, -(-(data.max(axis=0) - low + 1) // (1 << CELL_BITS)))
    cells = ((data - low) // width).astype(np.uint8)
    floor = (cells * width + low).astype(np.float64)
    ceiling = floor + (width - 1)
    found = []
    for i in range(0, len(queries), 64):
        q = queries[i:i + 64].astype(np.float64)
        up, down = np.maximum(q, 0), np.minimum(q, 0)
        upper = up @ ceiling.T + down @ floor.T
        lower = up @ floor.T + down @ ceiling.T
        upper += np.abs(upper) * 1e-12
        own = query_ids[i:i + 64, None] == ids[None, :]
        upper[own] = lower[own] = -np.inf
        kth = np.partition(lower, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(q), -np.inf)
        for j in range(len(q)):
            near = np.flatnonzero((upper[j] >= kth[j] - abs(kth[j]) * 1e-12) & ~own[j])
            near = near[np.argsort(-upper[j, near], kind="stable")]
            read = np.empty(0, np.int64)
            scores = np.empty(0, np.int64)
            for a in range(0, len(near), READ_ROWS):
                if len(scores) >= k and upper[j, near[a]] < scores[k - 1]:
                    break
                part = near[a:a + READ_ROWS]
                read = np.concatenate([read, part])
                scores = np.concatenate([scores, data[part] @ queries[i + j]])
                best = np.lexsort((ids[read], -scores))[:k]
                read, scores = read[best], scores[best]
            found.append((np.full(len(read), query_ids[i + j]), ids[read], scores))
    return [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.empty(0, np.int64)] * 3


def nearest(vectors: DataFrame, is_query: Column, k: int = K) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` highest inner products.

    ``vectors`` are those of :func:`integer_vectors`; ``is_query`` selects the
    queries. A query is never its own result, ties go to the smaller id, and a
    query with fewer than ``k`` others gets all of them. Shorter vectors count
    as padded with zeros.
    """
    spark = vectors.sparkSession
    n, n_queries = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    blocks = max(min(tasks(spark), -(-n // 1024)), -(-n // BLOCK_ROWS), 1)
    query_blocks = max(-(-n_queries // QUERY_ROWS), 1)

    def deal(by: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(by)).cast("int")

    def each(by: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(by - 1)))

    data = vectors.select(
        deal(blocks).alias("block"), each(query_blocks).alias("part"), "vec_id", "v", F.lit(False).alias("query")
    )
    queries = vectors.where(is_query).select(
        each(blocks).alias("block"), deal(query_blocks).alias("part"), "vec_id", "v", F.lit(True).alias("query")
    )

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        width = int(frame["v"].map(len).max())
        asked = frame["query"].to_numpy(bool)
        ids, matrix = frame["vec_id"].to_numpy(np.int64), _matrix(frame["v"], width)
        if asked.all() or not asked.any():
            return pd.DataFrame({c: np.empty(0, np.int64) for c in ("query_id", "vec_id", "score")})
        found = search_block(ids[~asked], matrix[~asked], ids[asked], matrix[asked], k)
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    found = data.unionByName(queries).groupBy("block", "part").applyInPandas(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
