"""Classes and link counts against all pairs."""

import random
from itertools import combinations

import pyarrow as pa

from basketcpi.llm import similarity_join as S


def test_classes_and_links_equal_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(6):
        base = rng.choices(words, k=120)
        for _ in range(12):
            edited = list(base)
            for at in rng.sample(range(120), rng.randint(0, 4)):
                edited[at] = rng.choice(words)
            texts.append(" ".join(edited))
    texts += [texts[0], texts[0], "two words", "two words", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in S.similarity_classes(docs).collect()}
    sets = [set(g.tolist()) for g in S.shingle_sets(pa.array([t or "" for t in texts]))]
    links = [0] * len(texts)
    root = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            links[i] += 1
            links[j] += 1
            low, high = sorted((root[i], root[j]))
            root = [low if r == high else r for r in root]
    assert got == {i: (root[i], links[i]) for i in range(len(texts))}
    kept = {r["doc_id"] for r in S.one_of_each_class(docs).collect()}
    assert kept == set(root)


def test_blocks_of_one_neighbourhood_agree():
    rng = random.Random(1)
    sets = S.shingle_sets(pa.array([" ".join(str(x + (x == k)) for x in range(60)) for k in rng.sample(range(60), 30)]))
    i, j = S.similar_pairs(sets)
    a, b = S.similar_pairs(sets[:15], sets[15:])
    across = {(x, y) for x, y in zip(i.tolist(), j.tolist(), strict=True) if x < 15 <= y}
    assert across == {(x, y + 15) for x, y in zip(a.tolist(), b.tolist(), strict=True)}


def test_no_rows(spark):
    assert S.similarity_classes(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
