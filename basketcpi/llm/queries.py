"""The text operators applied to whole tables, with comparable columns."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcpi.llm import (
    exact_copies,
    html_text,
    merge_dropout,
    packing,
    pii,
    repeated_text,
    similarity_join,
    toxicity,
    vector_search,
)
from basketcpi.llm.common import read_table


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data or secrets; ``n_found`` counts what only its context gave away."""
    found = pii.find_identifiers(read_table(spark, folder, "documents"))
    kinds = F.array(*map(F.lit, pii.KINDS))
    listed = F.transform(
        F.array_sort(F.concat("base", "found")),
        lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"]),
    )

    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{pii.KINDS[kind]}")

    return found.select(
        "doc_id", *map(count, range(pii.SECRET)), "base_sha256", F.array_join(listed, ",").alias("spans"),
        F.size("found").cast("bigint").alias("n_found"),
        F.size(F.filter("found", lambda s: s["kind"] == pii.SECRET)).cast("bigint").alias("n_secret"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    vectors = vector_search.integer_vectors(read_table(spark, folder, "embeddings"))
    return vector_search.nearest(vectors, F.col("vec_id") % 100 == 0)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near copies and its number of links."""
    return similarity_join.similarity_classes(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, from a network that never saw the held-out fifth of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    net = toxicity.train(docs, read_table(spark, folder, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, net).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def varied_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's varied segmentation, summed up, and whether it decodes to the very text."""
    path = tokenizer_file("piece_bpe_32k.model")
    return merge_dropout.encode(read_table(spark, folder, "documents"), path, seed=1, decoded=True).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_pieces"), F.xxhash64("ids").alias("ids_hash"),
        (F.col("decoded") == F.col("text")).alias("lossless"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' tokens packed into sequences of at most 4,096 tokens."""
    docs = read_table(spark, folder, "documents")
    return packing.pack(packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, blocks joined by an empty line."""
    text = F.array_join("blocks", "\n\n")
    return html_text.main_text(read_table(spark, folder, "pages")).select(
        "page_id", "url", text.alias("text"), F.length(text).cast("bigint").alias("n_chars")
    )


def text_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of smaller ids are taken out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return repeated_text.remove_repeats(docs).select(
        "doc_id", (F.length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_copies.exact_copies(spark, f"{folder.rstrip('/')}/documents.parquet").select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("sha256")).alias("text_sha256")
    )
