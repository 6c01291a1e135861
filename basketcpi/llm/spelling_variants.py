"""Spelling variants of a vocabulary, found with FM-indexes and a search scheme.

Of two words that differ by one inserted, deleted or replaced character, either
the first or the second half is the same. So words are searched twice: forwards
with the first half exact, and backwards with the second half exact. Across the
other half one error is allowed. Each direction has its own index, over the
delimited words spelt in that direction.

An index lies with the words that begin (or end) alike, since only they can share
a half; a frequent beginning is dealt into blocks that every one of its words
searches. A pattern is an interval of suffix ranks, and a step narrows the
intervals of all patterns at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcpi.llm.common import stored, tasks

LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH, MIN_COUNT = 7, 2
# How many times more frequent a form is than its variant.
MORE_FREQUENT = 10
# Words of one index, and letters of the words searched at a time.
BLOCK_WORDS, CELLS = 100_000, 1 << 18
NEAR = "word string, n_near bigint, form_n bigint, form string"


def lower_ascii(text: Column) -> Column:
    """``text`` with only A-Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, upper, upper.lower())


def document_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``doc_id, word`` for every maximal run of Latin letters that has at least ``min_length``."""
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", lower_ascii(F.col("word")))


def vocabulary(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n``: the distinct words of some length and how often they occur, if often enough."""
    return words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points, one row a word, padded with 0; and the words' lengths."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    out = np.zeros((len(words), lengths.max(initial=0) + 2), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    return out, lengths


class Index:
    """FM-index of distinct words, each between delimiters, that reads from their beginnings.

    The text holds the words spelt backwards, so a step that prepends a character
    there appends one to the pattern.
    """

    def __init__(self, words: list[str]):
        backwards = [w[::-1] for w in words]
        # The delimiter is the least character, so the words' own ranks are those of their delimiters.
        self.order = np.array(sorted(range(len(words)), key=backwards.__getitem__), np.int64)
        text = np.frombuffer(("\0" + "\0".join(backwards) + "\0").encode("utf-32-le"), np.uint32).astype(np.int64)
        suffixes = self._suffix_array(text)
        self.last = text[suffixes - 1]
        self.size = len(text)
        self.letters = np.unique(text)[1:]
        # Sorted by character and rank, occurrences stand where the suffixes with that character in front rank.
        self.steps = np.sort(self.last * self.size + np.arange(self.size))

    @staticmethod
    def _suffix_array(text: np.ndarray) -> np.ndarray:
        """Ranks by doubling; the longest repeat is hardly longer than a word."""
        rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
        width = 1
        while True:
            after = np.zeros_like(rank)
            after[:-width] = rank[width:] + 1
            key = rank * (len(text) + 1) + after
            order = np.argsort(key, kind="stable")
            changed = np.diff(key[order], prepend=-1) != 0
            rank[order] = np.cumsum(changed) - 1
            if changed.all():
                return order
            width *= 2

    def step(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of the patterns with one more letter."""
        return np.searchsorted(self.steps, letter * self.size + low), np.searchsorted(self.steps, letter * self.size + high)

    def next_letters(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which patterns can go on with which letters."""
        width = high - low
        wide = width > len(self.letters)
        narrow = np.flatnonzero(~wide)
        pattern = np.repeat(narrow, width[narrow])
        start = np.repeat(np.cumsum(width[narrow]) - width[narrow], width[narrow])
        letter = self.last[low[pattern] + np.arange(len(pattern)) - start]
        seen = np.unique((pattern << 32 | letter)[letter > 0])
        wide = np.flatnonzero(wide)
        return (
            np.concatenate([seen >> 32, np.repeat(wide, len(self.letters))]),
            np.concatenate([seen & 0xFFFFFFFF, np.tile(self.letters, len(wide))]),
        )

    def near(self, words: list[str], exact: np.ndarray, backwards: bool) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of ``words`` and indexed ones with one error after the first ``exact`` letters.

        An error in a run of equal letters has several places. Only the one that
        comes first in the word as it is written counts, so each pair is found
        once, by one direction; ``backwards`` tells that words are spelt backwards.
        """
        letters, lengths = _codes(words)
        word = np.arange(len(words))
        low, high = np.zeros(len(words), np.int64), np.full(len(words), len(self.order) + 1)
        found = []
        for at in range(letters.shape[1] - 1):
            on = np.flatnonzero(at >= exact[word])
            i, letter = self.next_letters(low[on], high[on])
            i = on[i]
            here, beside = letters[word, at], letters[word, at - 1 if backwards else at + 1]
            narrowed = self.step(letter, low[i], high[i])
            replaced = (at < lengths[word[i]]) & (letter != here[i])
            inserted = (at > exact[word[i]]) & (letter != beside[i]) if backwards else letter != here[i]
            deleted = on[(at < lengths[word[on]]) & (here[on] != beside[on])]
            branches = [
                (word[i[replaced]], *(x[replaced] for x in narrowed), at + 1),
                (word[i[inserted]], *(x[inserted] for x in narrowed), at),
                (word[deleted], low[deleted], high[deleted], at + 1),
            ]
            found += [self._finish(letters, lengths, *branch) for branch in branches]
            low, high = self.step(here, low, high)
            stay = (low < high) & (at < lengths[word])
            word, low, high = word[stay], low[stay], high[stay]
        return tuple(np.concatenate(side) for side in zip(*found, strict=True))

    def _finish(
        self, letters: np.ndarray, lengths: np.ndarray, word: np.ndarray, low: np.ndarray, high: np.ndarray, at: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Match the rest of each word and its delimiter exactly."""
        ends = []
        while len(word):
            low, high = self.step(letters[word, at], low, high)
            ended = (lengths[word] == at) & (low < high)
            ends.append((word[ended], self.order[low[ended] - 1]))
            stay = (lengths[word] > at) & (low < high)
            word, low, high, at = word[stay], low[stay], high[stay], at + 1
        return tuple(np.concatenate(side) for side in zip(*ends, strict=True)) if ends else (word, word)


def _search(frame: pd.DataFrame) -> pd.DataFrame:
    """For the asked words of one cell: how many indexed ones are near, and the most frequent."""
    backwards = bool(frame["backwards"].iloc[0])
    indexed = frame[frame["indexed"]].sort_values(["n", "word"], ascending=[False, True])
    asked = sorted(frame.loc[frame["asked"], "word"], key=len)
    found = [pd.DataFrame({"word": [], "n_near": [], "form_n": [], "form": []})]
    if len(indexed) and asked:
        spelt = [w[::-1] for w in indexed["word"]] if backwards else indexed["word"].tolist()
        index = Index(spelt)
        while asked:
            # The longest are taken first, fewer at a time.
            rows = max(1, CELLS // len(asked[-1]))
            asked, part = asked[:-rows], asked[-rows:]
            lengths = np.fromiter(map(len, part), np.int64, len(part))
            exact = lengths - lengths // 2 if backwards else lengths // 2
            word, near = index.near([w[::-1] for w in part] if backwards else part, exact, backwards)
            count = np.bincount(word, minlength=len(part))
            best = np.full(len(part), len(indexed))
            np.minimum.at(best, word, near)
            some = np.flatnonzero(count)
            form = indexed.iloc[best[some]]
            found.append(pd.DataFrame({
                "word": [part[i] for i in some], "n_near": count[some], "form_n": form["n"].to_numpy(), "form": form["word"].tolist(),
            }))
    return pd.concat(found).astype({"word": object, "form": object, "n_near": np.int64, "form_n": np.int64})


def near_words(words: DataFrame, min_length: int = MIN_LENGTH, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``word, n_near, form_n, form`` for each of the distinct ``words`` (``word, n``) with near ones.

    Near words differ by exactly one inserted, deleted or replaced character;
    ``form`` is the most frequent of them, the first in code-point order among
    equals. No word may be shorter than ``min_length``.
    """
    spark = words.sparkSession
    shared = min_length // 2
    keyed = words.select("word", "n", F.explode(F.array(
        F.struct(F.lit(False).alias("backwards"), F.substring("word", 1, shared).alias("key")),
        F.struct(F.lit(True).alias("backwards"), F.substring("word", -shared, shared).alias("key")),
    )).alias("_k")).select("word", "n", "_k.*")
    sizes = keyed.groupBy("backwards", "key").agg(F.count("*").alias("size"))
    parts = max(tasks(spark), -(-2 * words.count() // block_words))
    blocks = F.ceil(F.col("size") / block_words).cast("int")
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")

    def cell(i: Column, j: Column, indexed: Column, asked: Column) -> Column:
        return F.struct(i.alias("i"), j.alias("j"), indexed.alias("indexed"), asked.alias("asked"))

    # Every block of words with a frequent beginning or end is searched by every other.
    grid = F.concat(
        F.transform("others", lambda x: cell(F.col("own"), x, F.lit(True), x == F.col("own"))),
        F.transform(F.filter("others", lambda x: x != F.col("own")), lambda x: cell(x, F.col("own"), F.lit(False), F.lit(True))),
    )
    cells = (
        keyed.join(sizes.withColumn("blocks", blocks), ["backwards", "key"])
        .withColumn("group", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("key"), F.lit(parts))).otherwise(F.xxhash64("key")))
        .withColumns({"own": own, "others": F.sequence(F.lit(0), F.col("blocks") - 1)})
        .select("backwards", "group", "word", "n", F.explode(grid).alias("_c")).select("*", "_c.*").drop("_c")
    )
    found = cells.groupBy("backwards", "group", "i", "j").applyInPandas(_search, NEAR)
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("_b")).select(
        "word", "n_near", (-F.col("_b.less")).alias("form_n"), "_b.form"
    )


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, more_frequent: int = MORE_FREQUENT) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` for the distinct ``words`` (``word, n``).

    A word's ``form`` is its most frequent near word, if that is at least
    ``more_frequent`` times as frequent, else null. ``root`` is where forms lead
    from word to word: the word itself if it has none.
    """
    words = stored(words, "vocabulary")
    near = words.join(near_words(words, min_length), "word", "left").withColumn("n_near", F.coalesce("n_near", F.lit(0)))
    clear = F.col("form_n") >= more_frequent * F.col("n")
    near = stored(near.withColumns({"form": F.when(clear, F.col("form")), "form_n": F.when(clear, F.col("form_n"))}), "near-words")
    # Each turn doubles the steps that a root is away; forms get more frequent, so chains are short.
    roots = near.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        turn = stored(roots.join(further, "root", "left"), "roots")
        roots = turn.select("word", F.coalesce("_next", "root").alias("root"))
        if turn.where("_next is not null").isEmpty():
            break
    return near.join(roots, "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root")
    )
