"""Repeated passages against a brute-force reading of the rule."""

import random

from pyspark.sql import functions as F

from basketcpi.llm import repeated_text as R


def brute_force(rows):
    last = R.LAST_ID
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for a in range(len(data) - R.LENGTH + 1):
            key = data[a:a + R.LENGTH]
            first[key] = min(first.get(key, last), last if i is None else i)
    out = []
    for i, text in rows:
        data = (text or "").encode()
        keep = [True] * len(data)
        for a in range(len(data) - R.LENGTH + 1):
            if first[data[a:a + R.LENGTH]] < (last if i is None else i):
                keep[a:a + R.LENGTH] = [False] * R.LENGTH
        out.append((i, bytes(b for b, k in zip(data, keep, strict=True) if k)))
    return sorted(out, key=str)


def test_cover_has_every_difference():
    found = {(a - b) % R.PERIOD for a in R.COVER for b in R.COVER}
    assert found == set(range(R.PERIOD)) and R.NAMED + R.PERIOD - 1 <= R.LENGTH


def test_equals_brute_force_over_many_chunks(spark):
    rng = random.Random(3)
    words = ["über", "naïve", "stone", "river", "a", "of", "thousand"]
    passages = [" ".join(rng.choices(words, k=n)) for n in (9, 12, 40, 90)]
    rows = [(None, passages[3]), (7, None), (8, ""), (9, "x" * 200), (5, passages[2]), (5, passages[2])]
    for i in range(60):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 30))), rng.choice(passages)]
        rows.append((i, " ".join(rng.sample(parts, 2))))
    docs = spark.createDataFrame([(i, t, "z") for i, t in rows], "doc_id bigint, text string, kept string").repartition(3)
    for chunk_bytes in (700, 1 << 20):
        got = R.remove_repeats(docs, chunk_bytes).select("doc_id", "kept").collect()
        assert sorted(((r[0], bytes(r[1])) for r in got), key=str) == brute_force(rows)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert R.without_repeats(docs.withColumn("extra", F.lit(1))).collect() == []


def test_extra_columns_named_like_results_stay(spark):
    # Made up for the test: the passage repeats, and one text is null.
    passage = "a passage of more than fifty bytes that two documents of this test share, "
    rows = [(1, passage + "first", True, "x"), (2, "é" + passage + "é", False, "y"), (3, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, kept boolean, removed string")
    found = sorted(map(tuple, R.without_repeats(docs).collect()))
    assert found == [rows[0], (2, "éé", False, "y"), rows[2]]
