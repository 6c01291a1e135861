"""Exact deduplication against a plain grouping of the texts."""

import hashlib
import string

import pytest

from basketcpi.llm.exact_copies import exact_copies

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "text string, doc_id bigint, keep string, key string"
# Made up for the test: copies in other case, accents that keep theirs, nulls, repeated ids and rows.
FIRST = [("Same text", 1), ("same TEXT", 9), ("same text ", 2), ("É", 3), ("é", 4), (None, 5), ("", 6), ("x" * 300_000, 7),
         ("once", 8), ("same text", None), ("dup", 11), ("dup", 11)]
LATER = [("SAME text", 12), ("new", 13), ("Once", 10)]


def expected(rows):
    groups = {}
    for text, doc_id in rows:
        groups.setdefault((text or "").translate(LOWER), []).append(doc_id)
    return sorted(
        ((doc_id, max(ids, key=lambda i: (i is not None, i or 0)), len(ids), hashlib.sha256(text.encode()).digest())
         for text, ids in groups.items() for doc_id in ids), key=str,
    )


def write(spark, rows, path, mode="overwrite"):
    spark.createDataFrame([(t, i, "a", "b") for t, i in rows], SCHEMA).repartition(3).write.mode(mode).parquet(path)


def read(found):
    rows = found.collect()
    kept = [r for r in rows if r["kept"]]
    assert len(kept) == len({(r["sha256"], r["keep_id"]) for r in rows})
    assert all(r["doc_id"] == r["keep_id"] for r in kept)
    return sorted(((r["doc_id"], r["keep_id"], r["group_size"], bytes(r["sha256"])) for r in rows), key=str)


@pytest.mark.parametrize("key_bytes", [16, 0])
def test_groups_equal_texts_whatever_the_digest(spark, tmp_path, key_bytes):
    path = f"{tmp_path}/documents.parquet"
    write(spark, FIRST, path)
    # A key of no bytes brings all texts together, so only their comparison tells them apart.
    assert read(exact_copies(spark, path, key_bytes=key_bytes)) == expected(FIRST)


def test_state_finds_originals_of_files_that_come_later(spark, tmp_path):
    path, state = f"{tmp_path}/documents.parquet", f"{tmp_path}/state"
    write(spark, FIRST, path)
    exact_copies(spark, path, state)
    write(spark, LATER, path, "append")
    assert read(exact_copies(spark, path, state)) == expected(FIRST + LATER)
    assert read(exact_copies(spark, path, state)) == expected(FIRST + LATER)


def test_empty_table(spark, tmp_path):
    write(spark, [], f"{tmp_path}/documents.parquet")
    assert exact_copies(spark, f"{tmp_path}/documents.parquet").collect() == []
