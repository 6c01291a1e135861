"""Similarity join on word n-grams with Bayesian candidate pruning.

Documents are sets of hashed word n-grams. Banded MinHash values bring documents
together that may be similar. Within such a neighbourhood every pair's MinHash
values are compared a few at a time, and a pair is dropped as soon as the
posterior probability that its Jaccard similarity reaches the threshold falls
below a tolerance (Satuluri and Parthasarathy, 2012). The rest is verified on
the full sets.

Copies with equal sets are joined once. Large neighbourhoods are cut into a
grid of blocks that separate tasks compare, and a task returns link counts and
one edge for each document, never the pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcpi.llm.common import stored, tasks
from basketcpi.llm.components import connected_components

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# A pair just at the threshold meets in none of the bands once in 7,000 cases.
BANDS, BAND_ROWS = 48, 8
TOLERANCE = 1e-6
# MinHash values compared at a time, and at most.
STEP, COMPARED = 32, 128
BLOCK_DOCS = 1024

rng = np.random.default_rng(20)
MULTIPLY = (rng.integers(1, 2**32, BANDS * BAND_ROWS, dtype=np.uint64) | np.uint64(1)).astype(np.uint32)
ADD = rng.integers(0, 2**32, BANDS * BAND_ROWS, dtype=np.uint64).astype(np.uint32)
del rng


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each text's sorted set of 32-bit n-gram hashes; a text of fewer words is one n-gram."""
    split = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    coded = split.flatten().dictionary_encode()
    names = coded.dictionary.to_pylist()
    hashed = pd.util.hash_array(np.array(names, dtype=object), categorize=False) if names else np.zeros(0, np.uint64)
    hashed = hashed[coded.indices.to_numpy()]
    offsets = split.offsets.to_numpy() - split.offsets[0].as_py()
    out = []
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        n = min(words, b - a)
        grams = np.full(max(1, b - a - n + 1), n, np.uint64)
        for i in range(n):
            grams = mix(grams + hashed[a + i:a + i + len(grams)])
        out.append(np.unique((grams >> np.uint64(32)).astype(np.uint32)))
    return out


def min_hashes(grams: np.ndarray, count: int = BANDS * BAND_ROWS) -> np.ndarray:
    out = np.full(count, 2**32 - 1, np.uint32)
    for a in range(0, len(grams), 2048):
        part = grams[a:a + 2048, None] * MULTIPLY[:count] + ADD[:count]
        np.minimum(out, (part ^ (part >> np.uint32(15))).min(axis=0), out=out)
    return out


def fewest_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> dict[int, int]:
    """For each number of compared values, the fewest matches with which a pair stays.

    With a uniform prior, the posterior probability that the similarity reaches
    the threshold after ``m`` matches in ``n`` is that of at most ``m``
    successes in ``n + 1`` trials at the threshold.
    """
    out = {}
    for n in range(STEP, COMPARED + 1, STEP):
        total = 0.0
        for m in range(n + 1):
            total += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
            if total >= tolerance:
                break
        out[n] = m
    return out


def similar_pairs(
    left: list[np.ndarray], right: list[np.ndarray] | None = None, threshold: float = THRESHOLD,
) -> tuple[np.ndarray, np.ndarray]:
    """Index arrays of the similar pairs of two blocks, or of one with itself."""
    a = np.array([min_hashes(g, COMPARED) for g in left])
    b = a if right is None else np.array([min_hashes(g, COMPARED) for g in right])
    fewest = fewest_matches(threshold)
    matches = np.zeros((len(a), len(b)), np.int16)
    for k in range(STEP):
        matches += a[:, k, None] == b[None, :, k]
    i, j = np.nonzero(matches >= fewest[STEP])
    if right is None:
        i, j = i[i < j], j[i < j]
    found = matches[i, j].astype(np.int64)
    for n in range(2 * STEP, COMPARED + 1, STEP):
        for s in range(0, len(i), 1 << 20):
            p = slice(s, s + (1 << 20))
            found[p] += (a[i[p], n - STEP:n] == b[j[p], n - STEP:n]).sum(axis=1)
        stays = found >= fewest[n]
        i, j, found = i[stays], j[stays], found[stays]
    if not len(i):
        return i, j
    return _verify(left, left if right is None else right, i, j, threshold)


def _verify(left: list, right: list, i: np.ndarray, j: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs whose exact Jaccard similarity reaches the threshold."""
    size_i, size_j = (np.array([len(g) for g in side])[k] for side, k in ((left, i), (right, j)))
    rows, cols = np.unique(i), np.unique(j)
    if len(i) < 4 * (len(rows) + len(cols)):
        shared = np.array([len(np.intersect1d(left[x], right[y], assume_unique=True)) for x, y in zip(i, j, strict=True)])
    else:
        # Many pairs among few documents: count all intersections as a product of 0/1 matrices.
        shared = np.zeros((len(rows), len(cols)), np.float32)
        x, y = (np.concatenate([side[k] for k in of]) for side, of in ((left, rows), (right, cols)))
        common = np.intersect1d(x, y)
        owner = [np.repeat(np.arange(len(of)), [len(side[k]) for k in of]) for side, of in ((left, rows), (right, cols))]
        for s in range(0, len(common), 4096):
            part = common[s:s + 4096]
            sides = []
            for grams, own, of in ((x, owner[0], rows), (y, owner[1], cols)):
                at = np.searchsorted(part, grams)
                hit = part[np.minimum(at, len(part) - 1)] == grams
                held = np.zeros((len(of), len(part)), np.float32)
                held[own[hit], at[hit]] = 1
                sides.append(held)
            shared += sides[0] @ sides[1].T
        shared = shared[np.searchsorted(rows, i), np.searchsorted(cols, j)]
    similar = shared >= threshold * (size_i + size_j - shared) - 1e-9
    return i[similar], j[similar]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a in range(0, batch.num_rows, 1000):
            part = batch.slice(a, 1000)
            sets = shingle_sets(part.column("text"))
            hashes = np.array([min_hashes(g) for g in sets]).reshape(len(sets), BANDS, BAND_ROWS)
            band = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sets), 1))
            for k in range(BAND_ROWS):
                band = mix(band * np.uint64(0x9E3779B97F4A7C15) + hashes[:, :, k])
            keys = [int(mix(mix(g.astype(np.uint64)) + np.uint64(len(g))).sum(dtype=np.uint64).view(np.int64)) for g in sets]
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), part.column("text_hash"), pa.array(keys, pa.int64()),
                pa.ListArray.from_arrays(np.arange(0, band.size + 1, BANDS, dtype=np.int32), band.view(np.int64).ravel()),
                pa.array([g.tobytes() for g in sets], pa.binary()),
            ], names=["doc_id", "text_hash", "key", "bands", "grams"])


def _compare(frame: pd.DataFrame) -> pd.DataFrame:
    """``key, links, root`` for the documents of one cell that have similar ones in it."""
    found = []
    for _, group in frame.groupby("root", sort=False):
        group = group.sort_values("key", ignore_index=True)
        sets = [np.frombuffer(g, np.uint32) for g in group["grams"]]
        key, copies, block = (group[c].to_numpy() for c in ("key", "copies", "block"))
        if group["i"].iloc[0] == group["j"].iloc[0]:
            i, j = similar_pairs(sets)
        else:
            one, two = (np.flatnonzero(block == group[c].iloc[0]) for c in ("i", "j"))
            if not len(one) or not len(two):
                continue
            i, j = similar_pairs([sets[k] for k in one], [sets[k] for k in two])
            i, j = one[i], two[j]
        links = np.bincount(i, copies[j], len(sets)) + np.bincount(j, copies[i], len(sets))
        # The smallest similar document, followed until nothing changes.
        root = np.arange(len(sets))
        while True:
            low = root.copy()
            np.minimum.at(low, i, root[j])
            np.minimum.at(low, j, root[i])
            low = low[low]
            if (low == root).all():
                break
            root = low
        linked = links > 0
        found.append(pd.DataFrame({"key": key[linked], "links": links[linked].astype(np.int64), "root": key[root[linked]]}))
    return pd.concat(found) if found else pd.DataFrame({c: np.zeros(0, np.int64) for c in ("key", "links", "root")})


def similarity_classes(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, class_id, n_links``: every document's class and its number of similar documents.

    Similar means that the sets of five-word n-grams have a Jaccard similarity
    of 0.8 or more. A class joins documents over chains of links; its id is its
    smallest ``doc_id``. A null text is an empty one, and empty texts are copies
    of each other. Repeated rows count as documents of their own; null ids stay
    null. ``text_hash`` tells apart the texts of rows that repeat an id. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    sketches = stored(
        docs.select(
            F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
            F.xxhash64("text").alias("text_hash"),
        ).mapInArrow(_sketch, "doc_id bigint, text_hash bigint, key bigint, bands array<bigint>, grams binary"),
        "shingles",
    )
    sets = sketches.groupBy("key").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first"))
    banded = sketches.select("key", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low <> high")
    near = connected_components(
        banded.join(shared.select("band", "low"), "band").select(F.col("key").alias("a"), F.col("low").alias("b"))
    )

    sizes = near.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("blocks"))
    placed = (
        near.select(F.col("node").alias("key"), "root").join(sizes, "root").join(sets, "key")
        .withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
    )
    members = placed.join(sketches.select("key", "grams"), "key").dropDuplicates(["key"])
    cells = members.select(
        "root", "key", "copies", "block", "grams",
        # Small neighbourhoods share a task; large ones have a task for each pair of blocks.
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("root"), F.lit(4 * tasks(spark)))).otherwise(F.col("root")).alias("cell"),
        F.explode(F.transform(
            F.sequence(F.lit(0), F.col("blocks") - 1),
            lambda x: F.struct(F.least(x, "block").alias("i"), F.greatest(x, "block").alias("j")),
        )).alias("_p"),
    ).select("*", "_p.i", "_p.j").drop("_p")
    found = stored(cells.groupBy("cell", "i", "j").applyInPandas(_compare, "key bigint, links bigint, root bigint"), "links")

    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    classes = connected_components(found.select(F.col("key").alias("a"), F.col("root").alias("b")))
    classed = sets.join(classes.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    class_ids = classed.groupBy("root").agg(F.min("first").alias("class_id"))
    return (
        sketches.select("doc_id", "text_hash", "key")
        .join(classed.join(class_ids, "root").join(links, "key", "left").select("key", "copies", "class_id", "links"), "key")
        .select("doc_id", "text_hash", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    )


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each class of :func:`similarity_classes`.

    A class joins documents over chains of links, so one that goes may resemble
    the one that stays only over others that go with it.

    Rows equal in id and text are one document. Rows without an id stay.
    """
    later = (
        similarity_classes(docs).where(F.col("doc_id") > F.col("class_id"))
        .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    )
    return docs.join(later, (docs["doc_id"] == later["_id"]) & (F.xxhash64(docs["text"]) == later["_hash"]), "left_anti")
