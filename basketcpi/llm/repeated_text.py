"""Removing repeated passages with a difference-cover suffix sort of bounded depth.

A byte goes when a 50-byte string that covers it also starts in a document with
a smaller id. Only the first 50 bytes of suffixes matter, so the difference-cover
algorithm ends after a fixed number of turns:

1. Words of 4 bytes are joined in triples to names of 10 and then of 30 bytes.
   The names at the positions of a difference cover are sorted across all texts.
   Of any two equal 50-byte strings, some pair of aligned cover positions has
   equal names, so text without such a neighbour is out.
2. The recursion on names ends with triples of 30-byte names, which name 50-byte
   prefixes. These are made for all remaining suffixes and sorted.
3. In that order equal prefixes are adjacent, and the smallest document id among
   them decides.

Whole copies of a document with a smaller id are found first and need none of this.

Texts stay where they are, in chunks. What is shuffled are packed arrays of the
chunks' distinct names and, back to the chunk, one bit for each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketcpi.llm.common import stored, tasks
from basketcpi.sources.storage import new_token

LENGTH = 50
# Every number is a difference of two members modulo the period.
PERIOD, COVER = 21, (3, 6, 7, 12, 14)
NAMED = 30
CHUNK_BYTES = 1 << 20
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
ASKED_SQL = "part int, chunk bigint, names binary, ids binary, runs binary"
ASKED = pa.schema([
    ("part", pa.int32()), ("chunk", pa.int64()), ("names", pa.binary()), ("ids", pa.binary()), ("runs", pa.binary())
])
LAST_ID = np.iinfo(np.int64).max


def _triples(names: np.ndarray, second: int, third: int) -> np.ndarray:
    """Names of the triples of names that start at each position and at two later ones."""
    n = len(names) - third
    x = names[:n] * FACTORS[0] + names[second:second + n] * FACTORS[1] + names[third:] * FACTORS[2]
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class Chunk:
    """The texts of a chunk as one byte array; rows are in the order of their ids."""

    def __init__(self, packed: bytes):
        self.batch = pa.ipc.open_stream(packed).read_next_batch()
        texts = self.batch.column("_text")
        self.offsets = np.frombuffer(texts.buffers()[1], np.int32)[:len(texts) + 1].astype(np.int64)
        data = texts.buffers()[2]
        self.bytes = np.frombuffer(data, np.uint8)[self.offsets[0]:self.offsets[-1]] if data else np.zeros(0, np.uint8)
        self.offsets -= self.offsets[0]
        self.ids = self.batch.column("_doc_id").fill_null(LAST_ID).to_numpy()
        # Equal ids share a rank.
        self.rank = np.searchsorted(np.unique(self.ids), self.ids).astype(np.int32)

    def copies(self) -> tuple[np.ndarray, np.ndarray]:
        """Rows long enough to repeat anything, and names of their whole texts."""
        rows = np.flatnonzero(np.diff(self.offsets) >= LENGTH)
        digests = [hashlib.blake2b(self.bytes[a:b], digest_size=8).digest() for a, b in zip(self.offsets[rows], self.offsets[rows + 1], strict=True)]
        return rows, np.frombuffer(b"".join(digests), np.uint64)

    def drop_copies(self, answers: list, parts: int) -> None:
        """Work out names for all rows but those that copy an earlier document."""
        rows, names = self.copies()
        distinct, at, place = np.unique(names, return_index=True, return_inverse=True)
        first = rows[at]
        order, starts = _deal(distinct, parts, first)
        self.copied = np.zeros(len(self.ids), bool)
        self.copied[rows] = _bits(answers, starts, order)[place] | (self.rank[first][place] < self.rank[rows])
        size = np.diff(self.offsets)
        self.row = np.repeat(np.arange(len(size), dtype=np.int32), size)
        self.left = (np.repeat(self.offsets[1:], size) - np.arange(len(self.bytes))).astype(np.int32)
        self.left[self.copied[self.row]] = 0
        b = np.concatenate([self.bytes, np.zeros(LENGTH, np.uint8)]).astype(np.uint64)
        b = b[:-1] << np.uint64(8) | b[1:]
        self.names = _triples(_triples(b[:-2] << np.uint64(16) | b[2:], 3, 6), 10, 20)

    def cover(self) -> np.ndarray:
        """Cover positions where a full name starts."""
        at = (np.arange(0, len(self.bytes), PERIOD)[:, None] + np.array(COVER)).ravel()
        at = at[at < len(self.bytes)]
        return at[self.left[at] >= NAMED]


def _deal(names: np.ndarray, parts: int, rows: np.ndarray | int = 0) -> tuple[np.ndarray, np.ndarray]:
    """An order of distinct names by part and row, and where each part starts."""
    part = (names % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part << 32 | rows, kind="stable")
    return order, np.searchsorted(part[order], np.arange(parts + 1))


def _bits(answers: list, starts: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The parts' answers as a boolean for each name, in the names' own order."""
    out = np.zeros(len(order), bool)
    for answer in answers or []:
        a, b = starts[answer["part"]], starts[answer["part"] + 1]
        out[order[a:b]] = np.unpackbits(np.frombuffer(answer["bits"], np.uint8), count=b - a).astype(bool)
    return out


def _suspects(chunk: Chunk, answers: list, parts: int) -> np.ndarray:
    """Positions whose 50-byte string may also stand in another document."""
    at = chunk.cover()
    order = np.argsort(chunk.names[at], kind="stable")
    ordered = chunk.names[at][order]
    new = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(ordered)])
    dealt, starts = _deal(ordered[new], parts)
    shared = _bits(answers, starts, dealt)
    # Names in several documents of this very chunk; positions come in document order.
    if len(new):
        row = chunk.row[at][order]
        shared |= row[new] != row[np.append(new[1:], len(row)) - 1]
    count = np.zeros(len(chunk.bytes) + PERIOD + 1, np.int32)
    count[at[order[np.repeat(shared, np.diff(np.append(new, len(order))))]] + 1] = 1
    count = np.cumsum(count, dtype=np.int32)
    near = count[PERIOD:len(chunk.bytes) + PERIOD] > count[:len(chunk.bytes)]
    return np.flatnonzero(near & (chunk.left >= LENGTH))


def _prefixes(chunk: Chunk, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct names of the 50-byte prefixes, each one's first row, and each suffix's place."""
    full = _triples(chunk.names, 10, LENGTH - NAMED)[at] if len(at) else np.zeros(0, np.uint64)
    order = np.argsort(full, kind="stable")
    ordered = full[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(ordered)]
    place = np.empty(len(at), np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], chunk.row[at[order[new]]], place


def _pack(docs: DataFrame, chunk_bytes: int) -> DataFrame:
    """``chunk, packed``: rows of documents, written next to each other."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd")

        def written(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            rows = table.take(pc.sort_indices(table["_doc_id"])).combine_chunks().to_batches()[0]
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=options) as out:
                out.write_batch(rows)
            return pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["packed"])

        held, size = [], 0
        for batch in batches:
            lengths = pc.binary_length(batch.column("_text")).to_numpy()
            cut = np.flatnonzero(np.diff((size + np.cumsum(lengths)) // chunk_bytes, prepend=size // chunk_bytes))
            for a, b in zip([0, *cut + 1], [*cut + 1, batch.num_rows], strict=True):
                if a < b:
                    held.append(batch.slice(a, b - a))
                if held and b - 1 in cut:
                    yield written(held)
                    held = []
            size = (size + int(lengths.sum())) % chunk_bytes
        if held:
            yield written(held)

    return docs.mapInArrow(pack, "packed binary").select(F.monotonically_increasing_id().alias("chunk"), "packed")


def _answers(asked: DataFrame, answer: Callable[[pd.DataFrame], pd.DataFrame], name: str) -> DataFrame:
    """The parts' answers collected for each chunk."""
    return (
        asked.groupBy("part").applyInPandas(answer, "chunk bigint, part int, bits binary")
        .groupBy("chunk").agg(F.collect_list(F.struct("part", "bits")).alias(name))
    )


def _shared_names(frame: pd.DataFrame) -> pd.DataFrame:
    """For each chunk's names, whether another chunk has them too."""
    names = np.concatenate([np.frombuffer(n, np.uint32) for n in frame["names"]])
    ordered = np.sort(names)
    several = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    at = np.minimum(np.searchsorted(several, names), max(0, len(several) - 1))
    return _replies(frame, several[at] == names if len(several) else np.zeros(len(names), bool), 4)


def _earlier_names(frame: pd.DataFrame) -> pd.DataFrame:
    """For each chunk's names, whether a document with a smaller id than the chunk's first one has them."""
    names = np.concatenate([np.frombuffer(n, np.uint64) for n in frame["names"]])
    ids = np.concatenate([
        np.repeat(np.frombuffer(i, np.int64), np.frombuffer(n, np.int32)) for i, n in zip(frame["ids"], frame["runs"], strict=True)
    ])
    order = np.argsort(names)
    new = np.concatenate([[True], names[order][1:] != names[order][:-1]])
    earlier = np.empty(len(names), bool)
    earlier[order] = np.minimum.reduceat(ids[order], np.flatnonzero(new))[np.cumsum(new) - 1] < ids[order]
    return _replies(frame, earlier, 8)


def _replies(frame: pd.DataFrame, bits: np.ndarray, width: int) -> pd.DataFrame:
    ends = np.cumsum([len(n) // width for n in frame["names"]])
    packed = [np.packbits(part).tobytes() for part in np.split(bits, ends[:-1])]
    return pd.DataFrame({"chunk": frame["chunk"], "part": frame["part"], "bits": packed})


def _ask_earlier(number: int, names: np.ndarray, first: np.ndarray, ids: np.ndarray, parts: int) -> pa.RecordBatch:
    """Distinct names by part, with the id of the first row of the chunk that has each."""
    dealt, starts = _deal(names, parts, first)
    out = []
    for p, (a, b) in enumerate(zip(starts[:-1], starts[1:], strict=True)):
        if a < b:
            # Names are in the order of their rows, so runs of one id take little room.
            own = ids[first[dealt[a:b]]]
            at = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
            runs = np.diff(np.append(at, len(own))).astype(np.int32)
            out.append({
                "part": p, "chunk": number, "names": names[dealt[a:b]].tobytes(), "ids": own[at].tobytes(), "runs": runs.tobytes()
            })
    return pa.RecordBatch.from_pylist(out, schema=ASKED)


def remove_repeats(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, as_text: bool = False) -> DataFrame:
    """``docs`` with ``kept``, the remaining bytes of each text, and ``removed``, the spans that went.

    ``kept`` is binary, since a span may end inside a character; ``removed``
    holds ``(start, end)`` in bytes of the UTF-8 text. All rows and columns
    stay. A null text is an empty one. Rows that repeat an id never remove each
    other's text; null ids count as one id after all others.

    With ``as_text`` there are no such columns: what is left replaces ``text``,
    without the rest of a cut character, and a null text stays null.
    """
    spark = docs.sparkSession
    parts = tasks(spark)
    texts = docs.withColumns({
        "_doc_id": F.col("doc_id").cast("bigint"), "_text": F.coalesce("text", F.lit("")).cast("binary")
    })
    # Bucketed by chunk, so that answers come to the texts and not the other way round.
    table = f"text_chunks_{new_token()}".replace("-", "_")
    _pack(texts, chunk_bytes).write.option("compression", "none").bucketBy(parts, "chunk").saveAsTable(table)
    chunks = spark.table(table)

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Chunk]]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                yield row, Chunk(row.pop("packed"))

    def ask_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, chunk in opened(batches):
            rows, names = chunk.copies()
            distinct, first = np.unique(names, return_index=True)
            yield _ask_earlier(row["chunk"], distinct, rows[first], chunk.ids, parts)

    copies = stored(_answers(chunks.mapInArrow(ask_copies, ASKED_SQL), _earlier_names, "copies"), "copies")
    told = chunks.join(copies, "chunk", "left")

    def ask_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, chunk in opened(batches):
            chunk.drop_copies(row["copies"], parts)
            names = np.unique(chunk.names[chunk.cover()])
            order, starts = _deal(names, parts)
            # The part tells the rest of a name's bits.
            short = (names[order] >> np.uint64(32)).astype(np.uint32)
            yield pa.RecordBatch.from_pylist([
                {"part": p, "chunk": row["chunk"], "names": short[a:b].tobytes()}
                for p, (a, b) in enumerate(zip(starts[:-1], starts[1:], strict=True)) if a < b
            ], schema=pa.schema([ASKED.field(i) for i in range(3)]))

    shared = stored(
        _answers(told.mapInArrow(ask_names, "part int, chunk bigint, names binary"), _shared_names, "shared"), "names"
    )
    told = told.join(shared, "chunk", "left")

    def ask_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, chunk in opened(batches):
            chunk.drop_copies(row["copies"], parts)
            names, first, _ = _prefixes(chunk, _suspects(chunk, row["shared"], parts))
            yield _ask_earlier(row["chunk"], names, first, chunk.ids, parts)

    earlier = stored(_answers(told.mapInArrow(ask_prefixes, ASKED_SQL), _earlier_names, "earlier"), "prefixes")

    fields = [f for f in docs.schema.fields if as_text or f.name not in ("kept", "removed")]
    schema = T.StructType([*fields])
    if not as_text:
        schema = schema.add("kept", "binary").add("removed", SPANS)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, chunk in opened(batches):
            chunk.drop_copies(row["copies"], parts)
            at = _suspects(chunk, row["shared"], parts)
            names, first, place = _prefixes(chunk, at)
            order, starts = _deal(names, parts, first)
            gone = _bits(row["earlier"], starts, order)[place] | (chunk.rank[first][place] < chunk.rank[chunk.row[at]])
            kept, removed = _without(chunk, at[gone])
            columns = {f.name: chunk.batch.column(f.name) for f in fields}
            if as_text:
                null = columns["text"].is_null().to_pylist()
                columns["text"] = pa.array([None if n else k.decode("utf-8", "ignore") for n, k in zip(null, kept, strict=True)], pa.string())
            else:
                columns |= {"kept": pa.array(kept, pa.binary()), "removed": removed}
            yield pa.RecordBatch.from_pydict(columns)

    result = stored(told.join(earlier, "chunk", "left").mapInArrow(remove, schema), "kept")
    # The result no longer reads the chunks, which this call alone has made.
    spark.sql(f"DROP TABLE {table}")
    return result


def _without(chunk: Chunk, gone: np.ndarray) -> tuple[list[bytes], pa.Array]:
    """Each row's bytes but those covered by the strings that start at ``gone``, and the covered spans."""
    edge = np.zeros(len(chunk.bytes) + 1, np.int32)
    edge[gone] += 1
    np.subtract.at(edge, gone + LENGTH, 1)
    covered = (np.cumsum(edge[:-1]) > 0) | chunk.copied[chunk.row]
    kept, removed = [], []
    for a, b in zip(chunk.offsets[:-1], chunk.offsets[1:], strict=True):
        own = covered[a:b]
        turns = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]).astype(np.int8)))
        removed.append([{"start": int(s), "end": int(e)} for s, e in turns.reshape(-1, 2)])
        kept.append(chunk.bytes[a:b][~own].tobytes())
    return kept, pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated passages taken out of ``text``."""
    return remove_repeats(docs, as_text=True)
