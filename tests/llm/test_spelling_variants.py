"""Spelling variants against the edit distance of all pairs."""

import random

import pytest
from pyspark.sql import functions as F

from basketcpi.llm.spelling_variants import document_words, near_words, spelling_variants, vocabulary


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and (a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:])


def expected(counts):
    out = {}
    for w in counts:
        near = [v for v in counts if abs(len(v) - len(w)) < 2 and one_edit(w, v)]
        if near:
            form = min(near, key=lambda v: (-counts[v], v))
            out[w] = (w, len(near), counts[form], form)
    return sorted(out.values())


def made_up_words(n):
    """Words of few letters, so that many are near and many letters repeat."""
    rng = random.Random(5)
    words = {"".join(rng.choices("aabé", k=rng.randint(7, 9))) for _ in range(n)}
    return {w: rng.randint(2, 40) for w in words} | {"aaaaaaa": 500, "unrelated": 3}


@pytest.mark.parametrize("block_words", [100_000, 50])
def test_near_words_equal_all_pairs(spark, block_words):
    counts = made_up_words(700)
    words = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    assert sorted(map(tuple, near_words(words, block_words=block_words).collect())) == expected(counts)


def test_forms_lead_to_roots(spark):
    counts = {"kittens": 2, "kitchens": 30, "kitchen": 900, "kitchenn": 90, "letters": 5, "lettere": 5}
    found = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n bigint"))
    rows = {r["word"]: (r["n_near"], r["form"], r["form_n"], r["root"]) for r in found.collect()}
    assert rows == {
        "kittens": (0, None, None, "kittens"), "kitchens": (2, "kitchen", 900, "kitchen"), "kitchen": (2, None, None, "kitchen"),
        "kitchenn": (2, "kitchen", 900, "kitchen"), "letters": (1, None, None, "letters"), "lettere": (1, None, None, "lettere"),
    }
    chain = {"aaaaaaa": 2, "aaaaaaab": 20, "aaaaaaabc": 200, "aaaaaaabcd": 2000, "aaaaaaabcde": 20000}
    found = spelling_variants(spark.createDataFrame(list(chain.items()), "word string, n bigint"))
    assert {r["root"] for r in found.collect()} == {"aaaaaaabcde"}


def test_words_of_documents(spark):
    # Made up for the test: other scripts, capitals with accents, runs that are too short, nulls.
    texts = [("Straßen, STRASSEN ÉCOUTER écouter x1abcdefg abcdefg", 1), (None, 2), ("", None), ("w" * 50_000, 3), ("w" * 50_000, 3)]
    docs = spark.createDataFrame([(t, i, "n") for t, i in texts], "text string, doc_id bigint, word string")
    words = document_words(docs)
    assert sorted(r["word"] for r in words.collect())[:3] == ["abcdefg", "abcdefg", "strassen"]
    assert {r["word"]: r["n"] for r in vocabulary(words).collect()} == {"abcdefg": 2, "w" * 50_000: 2}
    assert spelling_variants(vocabulary(words.where(F.lit(False)))).collect() == []
