"""SentencePiece segmentations varied by seeded merge-dropout.

A byte-pair model builds pieces by merging neighbours, best merge first, from an
agenda. Here a keyed hash decides for every candidate merge of every word in
every text whether the agenda skips it, so texts get varied segmentations that a
seed reproduces. The pieces of any segmentation decode to exactly the text.

The hash draws how many merges an agenda takes before it skips the next one. A
word's pieces follow from the word and the turns at which merges were skipped,
so they are remembered by these. Segmentation runs over many words at once: the
agenda's next merge is taken in every word in the same numpy step.
"""

from __future__ import annotations

import functools
import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "\u2581"
DROPOUT = 0.1
SLICE_ROWS = 2000
# Bytes of segmentations that a task remembers; it starts anew beyond that.
REMEMBERED_BYTES = 100_000_000
# Bytes that one takes besides its pieces: its name, its number and their places.
ENTRY_BYTES = 250
# Words of more letters hardly ever get the same pieces twice, so theirs are not remembered.
LONG = 32
# Letters, with padding, that are merged side by side.
CELLS = 1 << 19
NEVER = 1 << 62
# A merge is its rank and, in the lower half, the piece it makes; no merge ranks last.
NONE = np.iinfo(np.int64).max
MERGED = (1 << 32) - 1
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each number."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def taken(keys: np.ndarray, skipped: np.ndarray | int, dropout: float) -> np.ndarray:
    """How many merges each word's agenda takes between its last skip, of ``skipped`` so far, and the next."""
    if dropout <= 0:
        return np.full(len(keys), NEVER >> 1)
    if dropout >= 1:
        return np.zeros(len(keys), np.int64)
    with np.errstate(over="ignore"):
        drawn = mix(keys + (np.asarray(skipped, np.uint64) + np.uint64(1)) * GOLDEN)
    even = ((drawn >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53
    return np.minimum(np.log(even) / math.log1p(-dropout), NEVER >> 1).astype(np.int64)


class PieceModel:
    """Vocabulary and merges of a SentencePiece byte-pair model with byte fallback."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        self.byte_ids = np.zeros(256, np.int64)
        self.bytes: list[bytes] = [b""] * n
        ids: dict[str, int] = {}
        for i in range(n):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                ids[piece] = i
                self.bytes[i] = piece.replace(SPACE, " ").encode()
        # A text's spaces have the piece of the mark; the mark itself has none.
        self.letters = np.full(sys.maxunicode + 1, -1, np.int32)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.letters[ord(" " if piece == SPACE else piece)] = i
        # A merge of two pieces is possible where the whole is a piece; the
        # piece with the higher score, which is the smaller rank, goes first.
        score = {i: model.get_score(i) for i in ids.values()}
        pairs = sorted(
            (ids[p[:k]] << 32 | ids[p[k:]], -score[i], i)
            for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids
        )
        self.pair = np.array([x[0] for x in pairs], np.int64)
        order = {s: r for r, s in enumerate(sorted({x[1] for x in pairs}))}
        self.merge = np.array([order[x[1]] << 32 | x[2] for x in pairs], np.int64)

    def start(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words' characters, and where each word's start, with the end of the last.

        Spaces are marked, and what has no piece falls back to bytes.
        """
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        ends = np.cumsum([0, *map(len, words)])
        ids = self.letters[codes]
        if len(missing := np.flatnonzero(ids < 0)):
            coded = [chr(c).encode() for c in codes[missing].tolist()]
            size = np.ones(len(ids), np.int64)
            size[missing] = list(map(len, coded))
            ids = np.repeat(ids, size)
            ids[ids < 0] = self.byte_ids[np.frombuffer(b"".join(coded), np.uint8)]
            ends = np.concatenate([[0], np.cumsum(size)])[ends]
        return ids, ends

    def segment(self, words: list[str], keys: np.ndarray, skips: np.ndarray, dropout: float) -> tuple[list[bytes], np.ndarray]:
        """Piece ids of each word as 32-bit numbers, and the turns its agenda took.

        A word's key draws the merges to skip, of which only the first ``skips`` count.
        """
        out: list = [None] * len(words)
        turns = np.zeros(len(words), np.int64)
        letters, ends = self.start(words)
        sizes = np.diff(ends)
        # Words of like length share an array; a very long one has its own.
        order = np.argsort(sizes, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(np.ceil(np.log2(sizes[order] + 1)))) + 1):
            rows = max(1, CELLS // int(sizes[group].max(initial=1)))
            for a in range(0, len(group), rows):
                part = group[a:a + rows]
                ids, lengths, turns[part] = self._merge(letters, ends[part], sizes[part], keys[part], skips[part], dropout)
                whole, stops = ids.tobytes(), np.cumsum(lengths) * 4
                for i, b, e in zip(part.tolist(), (stops - lengths * 4).tolist(), stops.tolist(), strict=True):
                    out[i] = whole[b:e]
        return out, turns

    def _merge(
        self, letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray, keys: np.ndarray, skips: np.ndarray, dropout: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All words' ids in order, how many each has, and the turns its agenda took."""
        place = np.arange(sizes.max(initial=0) + 1)
        held = place < sizes[:, None]
        ids = np.full(held.shape, -1, np.int64)
        ids[held] = letters[(starts[:, None] + place)[held]]
        # A merged piece stands where its left part stood; the places left of and after it are linked.
        before = np.tile(place - 1, (len(ids), 1))
        after = before + 2
        # Candidates are looked up once; a merge changes only those around it.
        best = np.full(held.shape, NONE)
        best[:, :-1] = self._candidates(ids[:, :-1], ids[:, 1:])
        live = np.arange(len(ids))
        turns, skipped = np.zeros((2, len(ids)), np.int64)
        skip_at = np.where(skips > 0, taken(keys, 0, dropout), NEVER)
        while len(live):
            at = best.argmin(axis=1)
            found = best[np.arange(len(live)), at]
            on = np.flatnonzero(found != NONE)
            if len(on) < 0.7 * len(live):
                live, best, at, found = live[on], best[on], at[on], found[on]
                on = np.arange(len(live))
            row, at, found = live[on], at[on], found[on]
            skip = skip_at[row] == turns[row]
            turns[row] += 1
            if skip.any():
                own = row[skip]
                best[on[skip], at[skip]] = NONE
                skipped[own] += 1
                skip_at[own] = np.where(
                    skipped[own] < skips[own], turns[own] + taken(keys[own], skipped[own], dropout), NEVER
                )
                on, row, at, found = on[~skip], row[~skip], at[~skip], found[~skip]
            right = after[row, at]
            behind = after[row, right]
            made = found & MERGED
            ids[row, at], ids[row, right] = made, -1
            after[row, at], before[row, behind] = behind, at
            best[on, right] = NONE
            best[on, at] = self._candidates(made, ids[row, behind])
            left = before[row, at]
            ok = left >= 0
            best[on[ok], left[ok]] = self._candidates(ids[row[ok], left[ok]], made[ok])
        kept = ids >= 0
        return ids[kept].astype(np.int32), kept.sum(axis=1), turns

    def _candidates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank and result of merging neighbours in one number; what is no merge ranks last."""
        pair = (left << 32) | np.maximum(right, 0)
        at = np.minimum(np.searchsorted(self.pair, pair), len(self.pair) - 1)
        return np.where((self.pair[at] == pair) & (left >= 0) & (right >= 0), self.merge[at], NONE)

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids stand for, without the space the encoder put first."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode()[1:]


@functools.cache
def load_model(path: str) -> PieceModel:
    """One model for each worker process."""
    return PieceModel(path)


class Memory:
    """Segmentations already met, for one model, seed and dropout.

    Each has a number. It is found by its word if no merge was skipped, and else
    by the segmentation with one skip less and the turn of the last skip.
    """

    def __init__(self, model: PieceModel, seed: int, dropout: float):
        self.model, self.seed, self.dropout = model, seed, dropout
        self.forget()

    def forget(self) -> None:
        self.number: dict[str | int, int] = {}
        self.pieces: list[bytes] = []
        self.turns = np.zeros(0, np.int64)
        self.bytes = 0

    def _numbers(self, names: list, words: Callable[[list[int]], list[str]], keys: np.ndarray, skips: int) -> np.ndarray:
        """Numbers of the segmentations found by ``names``; ``words`` and ``keys`` make those not met yet."""
        new = [i for i, name in enumerate(names) if name not in self.number]
        if new:
            pieces, turns = self.model.segment(words(new), keys[new], np.full(len(new), skips), self.dropout)
            self.number.update(zip([names[i] for i in new], range(len(self.pieces), len(self.pieces) + len(new)), strict=True))
            self.pieces += pieces
            self.bytes += sum(map(len, pieces)) + ENTRY_BYTES * len(pieces)
            self.turns = np.append(self.turns, turns)
        return np.fromiter(map(self.number.__getitem__, names), np.int64, len(names))

    def segment(self, words: list[str], index: np.ndarray, keys: np.ndarray) -> tuple[list[bytes], np.ndarray]:
        """Distinct segmentations, and which of them each occurrence has.

        ``index`` tells an occurrence's word, and ``keys`` draws its skips.
        """
        if self.bytes > REMEMBERED_BYTES:
            self.forget()
        with np.errstate(over="ignore"):
            keys = mix(keys + np.uint64(self.seed % 2**64) * GOLDEN)
        long = np.fromiter(map(len, words), np.int64, len(words)) > LONG
        short = np.flatnonzero(~long)
        own = np.zeros(len(words), np.int64)
        own[short] = self._numbers([words[i] for i in short], lambda new: [words[short[i]] for i in new], np.zeros(len(short), np.uint64), 0)
        number = own[index]
        # Follow each occurrence from skip to skip, until its agenda ends before the next.
        at = np.flatnonzero(~long[index])
        skip_at, skips = taken(keys[at], 0, self.dropout), 0
        while (on := skip_at < self.turns[number[at]]).any():
            at, skip_at, skips = at[on], skip_at[on], skips + 1
            names, first, inverse = np.unique(number[at] << 32 | skip_at, return_index=True, return_inverse=True)
            first = at[first]
            number[at] = self._numbers(names.tolist(), lambda new, f=first: [words[i] for i in index[f[new]]], keys[first], skips)[inverse]
            skip_at += 1 + taken(keys[at], skips, self.dropout)
        distinct, inverse = np.unique(number, return_inverse=True)
        pieces = [self.pieces[i] for i in distinct.tolist()] if len(self.pieces) else [b""] * len(distinct)
        if len(at := np.flatnonzero(long[index])):
            inverse[at] = np.arange(len(pieces), len(pieces) + len(at))
            pieces += self.model.segment([words[i] for i in index[at]], keys[at], np.full(len(at), NEVER), self.dropout)[0]
        return pieces, inverse


def encode_slice(memory: Memory, texts: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the texts in order, and where each text's ids start, with the end of the last."""
    # The model reads a text as if a space stood before it.
    texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
    # Words start at a space that follows another character, so none splits a piece.
    gap = next(c for c in map(chr, range(0xE000, 0xF8FF)) if not pc.any(pc.match_substring(texts, c)).as_py())
    words = pc.split_pattern(pc.replace_substring_regex(texts, r"([^ ])( )", f"\\1{gap}\\2"), gap)
    coded = words.flatten().dictionary_encode()
    index = coded.indices.to_numpy().astype(np.int64)
    offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
    place = np.arange(len(index)) - np.repeat(offsets[:-1], np.diff(offsets))
    with np.errstate(over="ignore"):
        drawn = mix(np.repeat(keys, np.diff(offsets)) * GOLDEN + place.astype(np.uint64))
    ids, inverse = memory.segment(coded.dictionary.to_pylist(), index, drawn)
    lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    counts = lengths[inverse]
    ends = np.concatenate([[0], np.cumsum(counts)])
    source = np.repeat((np.cumsum(lengths) - lengths)[inverse] - ends[:-1], counts) + np.arange(ends[-1])
    return np.frombuffer(b"".join(ids), np.int32)[source], ends[offsets]


def encode(docs: DataFrame, model_path: str, seed: int = 0, dropout: float = DROPOUT, decoded: bool = False) -> DataFrame:
    """``docs``' id and text with ``ids``, one reproducible varied segmentation of each text.

    The same id, text and seed always give the same pieces. ``dropout`` 0 gives
    the model's own merges. A null text is an empty one, whose ids are empty.
    With ``decoded``, that column holds what the ids decode to.
    """
    schema = "doc_id bigint, text string, ids array<int>" + ", decoded string" * decoded

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = Memory(load_model(model_path), seed, dropout)
        for batch in batches:
            for a in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(a, SLICE_ROWS)
                keys = part.column("key").to_numpy().view(np.uint64)
                ids, starts = encode_slice(memory, part.column("text"), keys)
                out = {
                    "doc_id": part.column("doc_id"), "text": part.column("text"),
                    "ids": pa.ListArray.from_arrays(starts.astype(np.int32), ids),
                }
                if decoded:
                    out["decoded"] = pa.array([memory.model.decode(ids[a:b]) for a, b in zip(starts[:-1], starts[1:], strict=True)], pa.string())
                yield pa.RecordBatch.from_pydict(out)

    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
        F.xxhash64("doc_id").alias("key"),
    ).mapInArrow(run, schema)


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text its ``ids`` stand for."""

    def run(ids):
        model = load_model(model_path)
        return ids.map(lambda x: model.decode(np.asarray(x)))

    return encoded.withColumn("decoded", F.pandas_udf(run, "string")("ids"))
