"""Toxicity scores from a bidirectional recurrent network over words and characters.

Every word enters the network as a learned vector for the word, the mean of
learned vectors for its character n-grams, and how strongly both lean towards
toxic texts among the training rows. A bidirectional gated recurrent layer reads
a window of words, attention pools its states, and a logistic unit scores the
window. All overlapping windows of a text are scored, and the text's score is
that of its worst window. The network is trained with numpy.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled rows the network is fitted on at most.
TRAINING_ROWS = 3_000
WINDOW, STRIDE = 32, 24
HIDDEN, EMBEDDED = 6, 6
NGRAM_BUCKETS = 1 << 15
STEPS, BATCH, RATE = 240, 128, 0.02
# Words whose n-grams are worked out at once.
SLICE_WORDS = 8192
# Texts read, and windows scored, at once.
TEXTS, CHUNK = 1024, 1024
# Marked words are read in parts of this many characters, which overlap by one less than the longest n-gram.
PART, OVERLAP = 64, 4
WORD = re.compile(r"\w+")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def ngrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words' character n-grams of 3 to 5 characters, and which word each belongs to.

    A word's start and end are marked.
    """
    if len(words) > SLICE_WORDS:
        parts = [ngrams(words[a:a + SLICE_WORDS]) for a in range(0, len(words), SLICE_WORDS)]
        return (
            np.concatenate([grams for grams, _ in parts]),
            np.concatenate([owner + i * SLICE_WORDS for i, (_, owner) in enumerate(parts)], dtype=np.int32),
        )
    marked = [f"^{w}$" for w in words]
    word, begin = np.arange(len(words)), np.zeros(len(words), np.int64)
    if max(map(len, marked), default=0) > PART:
        cuts = [(i, a) for i, w in enumerate(marked) for a in range(0, max(1, len(w) - OVERLAP), PART - OVERLAP)]
        marked = [marked[i][a:a + PART] for i, a in cuts]
        word, begin = np.array(cuts).T
    width = max(3, max(map(len, marked), default=0))
    code = np.array(marked, dtype=f"<U{width}").view(np.uint32).reshape(len(marked), width).astype(np.uint64)
    size = (code != 0).sum(axis=1)
    buckets, owners = [], []
    for n in range(3, min(5, width) + 1):
        mixed = np.full((len(marked), width - n + 1), n, np.uint64)
        for i in range(n):
            mixed = mixed * np.uint64(1_000_003) + code[:, i:width - n + 1 + i]
        # Even an empty word has one n-gram, its two marks.
        ends = np.arange(width - n + 1) + n
        # What lies in the overlap was read with the part before.
        row, at = np.nonzero((ends <= (np.maximum(size, 3) if n == 3 else size)[:, None]) & (ends > np.where(begin, OVERLAP, 0)[:, None]))
        buckets.append((mixed[row, at] >> np.uint64(9)) % np.uint64(NGRAM_BUCKETS))
        owners.append(word[row])
    buckets, owners = np.concatenate(buckets).astype(np.int32), np.concatenate(owners).astype(np.int32)
    order = np.argsort(owners, kind="stable")
    return buckets[order], owners[order]


@dataclass
class Network:
    """Parameters and vocabulary of a fitted network."""

    words: dict[str, int]
    lean: np.ndarray
    gram_lean: np.ndarray
    p: dict[str, np.ndarray]

    def inputs(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Input vectors of distinct words, their vocabulary numbers, and their n-grams with owners."""
        number = np.array([self.words.get(w, 0) for w in words])
        grams, owner = ngrams(words)
        starts = np.searchsorted(owner, np.arange(len(words)))
        size = np.diff(np.append(starts, len(owner)))[:, None]
        x = np.concatenate([
            self.p["word"][number],
            np.add.reduceat(self.p["gram"][grams], starts) / size,
            self.lean[number][:, None],
            np.maximum.reduceat(self.gram_lean[grams], starts)[:, None],
            np.add.reduceat(self.gram_lean[grams], starts)[:, None] / size,
        ], axis=1)
        return x.astype(np.float32), number, grams, owner


def windows(n: int) -> np.ndarray:
    """Where the windows of a text of ``n`` words start; each overlaps the next."""
    if n <= WINDOW:
        return np.zeros(1, np.int64)
    return np.append(np.arange(0, n - WINDOW, STRIDE), n - WINDOW)


def run(x: np.ndarray, u: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, list]:
    """States of a gated recurrent layer over gate inputs ``(time, 3 * HIDDEN, batch)``."""
    h = np.zeros((HIDDEN, x.shape[2]), np.float32)
    states = np.empty((x.shape[0], HIDDEN, x.shape[2]), np.float32)
    kept = []
    shortest = length.min()
    for t in range(x.shape[0]):
        a = u @ h
        gates = sigmoid(x[t, :2 * HIDDEN] + a[:2 * HIDDEN])
        r, z, c = gates[:HIDDEN], gates[HIDDEN:], a[2 * HIDDEN:]
        n = np.tanh(x[t, 2 * HIDDEN:] + r * c)
        new = n + z * (h - n)
        on = t < length
        if t >= shortest:
            new = np.where(on, new, h)
        kept.append((h, r, z, n, c, on))
        h = states[t] = new
    return states, kept


def run_back(grad: np.ndarray, u: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of a layer's gate inputs and recurrent weights."""
    dx = np.empty((grad.shape[0], 3 * HIDDEN, grad.shape[2]), np.float32)
    du = np.zeros_like(u)
    dh = np.zeros(grad.shape[1:], np.float32)
    for t in range(len(kept) - 1, -1, -1):
        h, r, z, n, c, on = kept[t]
        dh = dh + grad[t]
        live = dh * on
        dn = live * (1 - z) * (1 - n * n)
        dz = live * (h - n) * z * (1 - z)
        dr = dn * c * r * (1 - r)
        dx[t] = np.concatenate([dr, dz, dn])
        da = np.concatenate([dr, dz, dn * r])
        du += da @ h.T
        dh = dh * ~on + live * z + u.T @ da
    return dx, du


def _reverse(x: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Each sequence of a batch backwards, padding still behind it."""
    if length.min() == x.shape[0]:
        return x[::-1]
    t = np.arange(x.shape[0])[:, None]
    return np.take_along_axis(x, np.where(t < length, length - 1 - t, t)[:, None], axis=0)


def forward(p: dict, xf: np.ndarray, xb: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Logits of a batch of windows from the gate inputs of both directions."""
    hf, kf = run(xf, p["uf"], length)
    hb, kb = run(_reverse(xb, length), p["ub"], length)
    h = np.concatenate([hf, _reverse(hb, length)], axis=1)
    e = p["attend"] @ h
    e = np.where(np.arange(h.shape[0])[:, None] < length, e, -1e9)
    e = np.exp(e - e.max(axis=0))
    weight = e / e.sum(axis=0)
    pooled = (h * weight[:, None]).sum(axis=0)
    return p["out"] @ pooled + p["bias"], (h, kf, kb, weight, pooled)


def backward(p: dict, kept: tuple, length: np.ndarray, d: np.ndarray) -> tuple[dict, np.ndarray, np.ndarray]:
    """Gradients of the parameters behind the gate inputs, and of these inputs."""
    h, kf, kb, weight, pooled = kept
    g = {"out": pooled @ d, "bias": d.sum(keepdims=True)}
    dpool = p["out"][:, None] * d
    dweight = (h * dpool).sum(axis=1)
    de = weight * (dweight - (weight * dweight).sum(axis=0))
    g["attend"] = (h * de[:, None]).sum(axis=(0, 2))
    dh = weight[:, None] * dpool + de[:, None] * p["attend"][:, None]
    dxf, g["uf"] = run_back(dh[:, :HIDDEN], p["uf"], kf)
    dxb, g["ub"] = run_back(_reverse(dh[:, HIDDEN:], length), p["ub"], kb)
    return g, dxf, _reverse(dxb, length)


def _leans(inside: np.ndarray, outside: np.ndarray, toxic: int, clean: int) -> np.ndarray:
    """How surely items lean towards toxic texts, from the numbers of toxic and clean texts that hold them.

    It is the signed root of the likelihood ratio beyond three deviations, over
    the root of the number of toxic texts, so chance findings count as nothing.
    What clean texts often hold too, such as words of a language with many toxic
    texts, counts by the square of its purity.
    """
    n = inside + outside
    expected = n * toxic / (toxic + clean)
    ratio = inside * np.log(np.maximum(inside, 1e-9) / np.maximum(expected, 1e-9))
    rest = outside * np.log(np.maximum(outside, 1e-9) / np.maximum(n - expected, 1e-9))
    surprise = np.sqrt(np.maximum(0, 2 * (ratio + rest))) * (inside > expected)
    base = toxic / (toxic + clean)
    purity = np.maximum(0, inside / np.maximum(n, 1) - base) / (1 - base)
    return (np.maximum(0, surprise - 3) / math.sqrt(toxic) * purity**2).astype(np.float32)


def fit(texts: list[str], labels: list[int], seed: int = 7) -> Network:
    """Train on labelled texts. Without both labels the network scores everything alike."""
    rng = np.random.default_rng(seed)
    split = [WORD.findall(t.lower()) or [""] for t in texts]
    names = sorted({w for words in split for w in words} | {""})
    index = {w: i for i, w in enumerate(names)}
    coded = [np.array([index[w] for w in words]) for words in split]
    grams, owner = ngrams(names)
    starts = np.searchsorted(owner, np.arange(len(names) + 1))
    held, gram_held = np.zeros((2, len(names))), np.zeros((2, NGRAM_BUCKETS))
    for ids, label in zip(coded, labels, strict=True):
        own = np.unique(ids)
        held[label, own] += 1
        gram_held[label, np.unique(np.concatenate([grams[starts[i]:starts[i + 1]] for i in own]))] += 1
    toxic = sum(labels)
    clean = len(labels) - toxic
    common = np.flatnonzero(held.sum(axis=0) >= 3)
    size = 2 * EMBEDDED + 3

    def start(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) * 0.5 / math.sqrt(shape[-1])).astype(np.float32)

    p = {
        "word": np.zeros((len(common) + 1, EMBEDDED), np.float32),
        "gram": np.zeros((NGRAM_BUCKETS, EMBEDDED), np.float32),
        "wf": start(3 * HIDDEN, size), "wb": start(3 * HIDDEN, size),
        "bf": np.zeros(3 * HIDDEN, np.float32), "bb": np.zeros(3 * HIDDEN, np.float32),
        "uf": start(3 * HIDDEN, HIDDEN), "ub": start(3 * HIDDEN, HIDDEN),
        "attend": start(2 * HIDDEN), "out": start(2 * HIDDEN), "bias": np.array([-1.0], np.float32),
    }
    net = Network({names[i]: n + 1 for n, i in enumerate(common)}, np.zeros(len(common) + 1, np.float32),
                  np.zeros(NGRAM_BUCKETS, np.float32), p)
    if not toxic or not clean:
        p["bias"][0] = 5.0 if toxic else -5.0
        p["out"][:] = 0
        return net
    net.lean[1:] = _leans(held[1], held[0], toxic, clean)[common]
    net.gram_lean[:] = _leans(gram_held[1], gram_held[0], toxic, clean)
    _train(net, names, coded, labels, rng)
    return net


def _sums(group: np.ndarray, values: np.ndarray, groups: int) -> np.ndarray:
    """Rows of ``values`` summed by group."""
    return np.stack([np.bincount(group, v, groups) for v in values.T], axis=1).astype(np.float32)


def _train(net: Network, names: list[str], coded: list[np.ndarray], labels: list[int], rng: np.random.Generator) -> None:
    """Adam over windows: the two of each text that lean most towards toxic, or the first alone if it is toxic."""
    p = net.p
    strength = np.concatenate([
        net.inputs(names[a:a + SLICE_WORDS])[0][:, 2 * EMBEDDED:].sum(axis=1) for a in range(0, len(names), SLICE_WORDS)
    ])
    samples = []
    for ids, label in zip(coded, labels, strict=True):
        own = sorted((ids[a:a + WINDOW] for a in windows(len(ids))), key=lambda w: -strength[w].max())
        samples += [(w, label) for w in own[:1 if label else 2]]
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in p.items()}
    step = 0
    while step < STEPS:
        order = rng.permutation(len(samples))
        for a in range(0, len(order), BATCH):
            batch = [samples[i] for i in order[a:a + BATCH]]
            length = np.array([len(w) for w, _ in batch])
            ids = np.zeros((length.max(), len(batch)), np.int64)
            for j, (w, _) in enumerate(batch):
                ids[:len(w), j] = w
            y = np.array([label for _, label in batch], np.float32)
            used, at = np.unique(ids, return_inverse=True)
            at = at.reshape(ids.shape)
            x, number, grams, owner = net.inputs([names[i] for i in used])
            gates = [(x @ p[w].T + p[b])[at].transpose(0, 2, 1) for w, b in (("wf", "bf"), ("wb", "bb"))]
            logit, kept = forward(p, *gates, length)
            g, *dgates = backward(p, kept, length, (sigmoid(logit) - y) / np.float32(len(batch)))
            dx = np.zeros_like(x)
            for w, b, d in zip(("wf", "wb"), ("bf", "bb"), dgates, strict=True):
                total = _sums(at.ravel(), d.transpose(0, 2, 1).reshape(-1, 3 * HIDDEN), len(used))
                g |= {w: total.T @ x, b: total.sum(axis=0)}
                dx += total @ p[w]
            share = dx[:, EMBEDDED:2 * EMBEDDED] / np.bincount(owner)[:, None]
            g |= {
                "word": _sums(number, dx[:, :EMBEDDED], len(p["word"])), "gram": _sums(grams, share[owner], NGRAM_BUCKETS)
            }
            g["word"][0] = 0
            step += 1
            for k, (m, v) in moments.items():
                m += 0.1 * (g[k] - m)
                v += 0.01 * (g[k] ** 2 - v)
                rate = RATE * (0.1 if k in ("word", "gram") else 1)
                p[k] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)


def score_texts(net: Network, texts: list[str]) -> np.ndarray:
    """Each text's score: the highest among all its overlapping windows."""
    split = [WORD.findall(t.lower()) or [""] for t in texts]
    number = {w: i for i, w in enumerate(set().union(*split))}
    x = net.inputs(list(number))[0]
    table = np.concatenate([net.p["wf"] @ x.T + net.p["bf"][:, None], net.p["wb"] @ x.T + net.p["bb"][:, None]])
    out = np.full(len(texts), -np.inf, np.float32)
    full, owners = [], []
    for i, words in enumerate(split):
        ids = np.fromiter(map(number.__getitem__, words), np.int32, len(words))
        if len(ids) < WINDOW:
            gates = table[:, ids].T[:, :, None]
            out[i] = forward(net.p, gates[:, :3 * HIDDEN], gates[:, 3 * HIDDEN:], np.array([len(ids)]))[0][0]
        else:
            at = windows(len(ids))
            full.append(ids[np.arange(WINDOW)[:, None] + at])
            owners.append(np.full(len(at), i))
    if full:
        ids, owner = np.concatenate(full, axis=1), np.concatenate(owners)
        for a in range(0, len(owner), CHUNK):
            part = ids[:, a:a + CHUNK]
            gates = np.stack([table[:, row] for row in part])
            logit, _ = forward(net.p, gates[:, :3 * HIDDEN], gates[:, 3 * HIDDEN:], np.full(part.shape[1], WINDOW))
            np.maximum.at(out, owner[a:a + CHUNK], logit)
    return sigmoid(out.astype(np.float64))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Network:
    """Fit on at most ``rows`` labelled documents, chosen by a hash of their id.

    Rows without an id, label or match take no part; a null text is an empty
    one. Of rows that repeat an id, the greatest text and label count.
    """
    chosen = (
        labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    found = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
        .groupBy("doc_id").agg(F.max("text").alias("text"), F.max("toxic").alias("toxic")).orderBy("doc_id").toPandas()
    )
    return fit(found["text"].tolist(), found["toxic"].tolist())


def score_toxicity(docs: DataFrame, net: Network) -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1; a null or empty text gets a score too."""
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            known = part.tolist()
            yield pd.Series(np.concatenate([score_texts(shared.value, known[a:a + TEXTS]) for a in range(0, len(known), TEXTS)]))

    return docs.withColumn("toxicity", F.pandas_udf(score, "double")(F.coalesce("text", F.lit(""))))
