"""Packing token sequences with vector best-fit.

Texts are tokenised into pieces of at most one sequence, and pieces are placed
into sequences that have three capacities: tokens, documents, and attention
cost (the sum of squared piece lengths, since attention stays within a
document). A piece goes to the open sequence that scores best among those with
room in every dimension.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcpi.llm.common import stored

MAX_TOKENS = 4096
END_ID = 1
# Pieces packed together in one task. Each such group can leave one sequence
# partly filled, which is under a thousandth of them.
GROUP_PIECES = 16_384
# Words whose ids a task remembers; it starts anew beyond that.
REMEMBERED = 1_000_000

# Texts tokenised at once.
SLICE_ROWS = 4000

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]
PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]


class WordTokenizer:
    """Token ids of whole texts, encoding each distinct word once.

    Suits tokenizers that never join characters across white space: a text's
    ids are then those of its words, one after the other. Texts are split at
    plain spaces and line feeds only; rarer white space stays inside a "word"
    and is left to the tokenizer.
    """

    def __init__(self, path: str, special_as_text: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = special_as_text
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and where each text's ids start, with the end of the last."""
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > REMEMBERED:
            self.forget()
        new = [w for w in distinct if w not in self.known]
        for word, encoded in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self.known[word] = np.array(encoded.ids, "<u4").tobytes()
        ids = [self.known[w] for w in distinct]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        index = coded.indices.to_numpy()
        counts = lengths[index]
        ends = np.concatenate([[0], np.cumsum(counts)])
        # The place of every id among those of the distinct words.
        source = np.repeat((np.cumsum(lengths) - lengths)[index] - ends[:-1], counts) + np.arange(ends[-1])
        starts = ends[words.offsets.to_numpy() - words.offsets[0].as_py()]
        return np.frombuffer(b"".join(ids), "<u4")[source], starts


@functools.cache
def _tokenizer(path: str, special_as_text: bool) -> WordTokenizer:
    """One tokenizer for each worker process."""
    return WordTokenizer(path, special_as_text)


def token_pieces(
    docs: DataFrame, tokenizer_path: str, max_tokens: int = MAX_TOKENS, end_id: int = END_ID, special_as_text: bool = False
) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: every document's ids cut to sequence length.

    A document's ids are its text's and then ``end_id``. Only longer ones are
    cut, into full pieces and a last one that may be shorter. A null text is an
    empty one; repeated rows and null ids each keep their own pieces. A text's
    own control strings, such as an end mark, get the tokenizer's special ids, or
    those of plain text with ``special_as_text``.
    """
    end = np.array([end_id], "<u4")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path, special_as_text)
        for batch in batches:
            for a in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(a, SLICE_ROWS)
                ids, starts = tokenizer.encode(part.column("text"))
                rows = []
                for doc_id, s, e in zip(part.column("doc_id").to_pylist(), starts[:-1], starts[1:], strict=True):
                    own = np.concatenate([ids[s:e], end])
                    for i, b in enumerate(range(0, len(own), max_tokens)):
                        piece = own[b:b + max_tokens]
                        rows.append((doc_id, i, b, len(piece), zlib.crc32(piece)))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), PIECE_TYPES, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=PIECE_COLUMNS)
        # An idle worker holds no words.
        tokenizer.forget()

    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    ).mapInArrow(cut, PIECES)


def fit(
    lengths: np.ndarray,
    capacity: tuple[int, int, int],
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01),
    rule: str = "norm",
) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece: vector best-fit over tokens, documents and attention cost.

    ``rule`` picks among the bins with room in every dimension: ``norm`` takes
    the one whose weighted residual after placing is smallest, ``dot`` the one
    whose residual has the largest weighted dot product with the piece. Longer
    pieces go first; ties go to the bin opened first.
    """
    limit = np.array(capacity, np.float64)
    scale = np.asarray(weights, np.float64)
    bins = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    # Full bins are swapped out of the scanned part.
    open_bins: list[int] = []
    rooms = np.empty((64, 3))
    n_bins = 0
    for i in np.argsort(-lengths, kind="stable"):
        item = np.array([lengths[i], 1.0, float(lengths[i]) ** 2])
        after = rooms[:len(open_bins)] - item
        room = np.flatnonzero((after >= 0).all(axis=1))
        if len(room):
            if rule == "norm":
                score = (scale * (after[room] / limit) ** 2).sum(axis=1)
            else:
                score = -(scale * (rooms[room] / limit) * (item / limit)).sum(axis=1)
            at = room[np.argmin(score)]
        else:
            if len(open_bins) == len(rooms):
                rooms = np.concatenate([rooms, np.empty_like(rooms)])
            at = len(open_bins)
            open_bins.append(n_bins)
            rooms[at] = limit
            n_bins += 1
        b = open_bins[at]
        bins[i] = b
        offsets[i] = limit[0] - rooms[at, 0]
        rooms[at] -= item
        if (rooms[at] < (1, 1, 1)).any():
            last = len(open_bins) - 1
            rooms[at] = rooms[last]
            open_bins[at] = open_bins[last]
            open_bins.pop()
    return bins, offsets


def pack(
    pieces: DataFrame,
    max_tokens: int = MAX_TOKENS,
    max_docs: int | None = None,
    max_attention: int | None = None,
    rule: str = "norm",
) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, its place in that sequence.

    Pieces are dealt into groups of about :data:`GROUP_PIECES`, which are packed
    side by side. By default only tokens bind: a sequence may hold as many
    documents and as much attention cost as fit its tokens.
    """
    capacity = (max_tokens, max_docs or max_tokens, max_attention or max_tokens**2)
    kept = stored(pieces, "packing").withColumn("_row", F.monotonically_increasing_id())
    groups = max(1, round(kept.count() / GROUP_PIECES))
    dealt = kept.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(
        _packer(capacity, rule), f"{PIECES}, sequence_id bigint, offset bigint"
    )


def _packer(capacity: tuple[int, int, int], rule: str) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("_row", ignore_index=True)
        bins, offsets = fit(frame["length"].to_numpy(np.int64), capacity, rule=rule)
        out = frame[PIECE_COLUMNS].copy()
        out["sequence_id"] = (frame["_group"].to_numpy(np.int64) << 32) + bins
        out["offset"] = offsets
        return out

    return run
