"""Exact deduplication of a growing folder of documents, with state on disk.

New files are read as a stream. A RocksDB store, checkpointed to the shared
folder, remembers for every digest ever seen which document stays and where its
content lies: the file and the row. Nothing expires, so a copy that arrives years
later still finds its original, and a second call reads only what is new.

Digests only suggest copies. Of every digest met more than once, all texts are
compared in full: they are equal exactly if the least of them is the greatest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from basketcpi.llm.common import stored
from basketcpi.session import run_folder

# Bytes of a text's SHA-256 that the state knows it by.
KEY_BYTES = 16
# Files of one micro-batch, after which a stopped run resumes.
FILES_PER_BATCH = 10_000
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Else each of many small stores reserves megabytes for its logs.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
DOCUMENTS = "doc_id bigint, text string"
# A row's id and where its content lies.
PLACE = ("doc_id", "file", "row")
DIGESTS = "doc_id bigint, file string, row bigint, sha256 binary"
DIGEST_COLUMNS = [*PLACE, "sha256"]


def normalized(texts: pa.Array) -> tuple[pa.Array, pa.Array, list[bytes]]:
    """The distinct texts with A-Z in lower case, which of them each row has, and their SHA-256."""
    coded = pc.ascii_lower(texts).dictionary_encode()
    distinct = coded.dictionary.cast(pa.binary())
    digests = [hashlib.sha256(text.as_buffer()).digest() for text in distinct]
    return coded.dictionary, coded.indices, digests


def _keep_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, index, digests = normalized(batch.column("text"))
        columns = [*map(batch.column, PLACE), pa.array(digests, pa.binary()).take(index), texts.take(index)]
        yield pa.RecordBatch.from_arrays(columns, names=[*DIGEST_COLUMNS, "text"])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, index, digests = normalized(batch.column("text"))
        columns = [*map(batch.column, PLACE), pa.array(digests, pa.binary()).take(index)]
        yield pa.RecordBatch.from_arrays(columns, names=DIGEST_COLUMNS)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct text of a batch once, so that a text with very many copies travels seldom."""
    for batch in batches:
        texts, _, digests = normalized(batch.column("text"))
        yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), texts], names=["sha256", "text"])


def _placed(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id", F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"), F.coalesce("text", F.lit("")).alias("text"),
    )


def _key(key_bytes: int) -> Column:
    return F.substring("sha256", 1, key_bytes)


def _run(spark: SparkSession, writer: DataStreamWriter, folder: str) -> None:
    """Take a stream through all that is new since its last run."""
    before = {name: spark.conf.get(name, None) for name in STATE_CONF}
    for name, value in STATE_CONF.items():
        spark.conf.set(name, value)
    try:
        # A query keeps the settings it was started with.
        query = writer.option("checkpointLocation", folder).trigger(availableNow=True).start()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    query.awaitTermination()


def remember(spark: SparkSession, path: str, folder: str, key_bytes: int = KEY_BYTES) -> tuple[DataFrame, DataFrame]:
    """Bring the state under ``folder`` up to date with the Parquet documents at ``path``.

    Returns the digests of all rows so far (``doc_id, file, row, sha256``) and
    the state: for each ``key`` the row that stays, ``keep``, and the number of
    rows, ``n``.
    """
    docs = spark.readStream.schema(DOCUMENTS).option("maxFilesPerTrigger", FILES_PER_BATCH)
    # A stream takes a single file only by a pattern.
    rows = _placed(docs.parquet(f"{path[:-1]}[{path[-1]}]")).mapInArrow(_digest, DIGESTS)
    _run(spark, rows.writeStream.format("parquet").option("path", f"{folder}/digests"), f"{folder}/read")

    seen = spark.readStream.schema(DIGESTS).parquet(f"{folder}/digests")
    state = seen.withColumn("key", _key(key_bytes)).groupBy("key").agg(F.max(F.struct(*PLACE)).alias("keep"), F.count("*").alias("n"))
    _run(spark, state.writeStream.format("noop").outputMode("update"), f"{folder}/state")
    return spark.read.schema(DIGESTS).parquet(f"{folder}/digests"), (
        spark.read.format("statestore").load(f"{folder}/state")
        .select("key.key", F.col("value.max").alias("keep"), F.col("value.count").alias("n"))
    )


def exact_copies(spark: SparkSession, path: str, folder: str | None = None, key_bytes: int = KEY_BYTES) -> DataFrame:
    """``doc_id, file, row, keep_id, group_size, kept, sha256`` for every row of the documents at ``path``.

    Texts are equal when identical after lower-casing A-Z only; a null text is an
    empty one. Of equal texts the row with the largest ``doc_id`` stays; null ids
    are the smallest, and among rows that repeat an id the last by file and place
    stays. Other columns are ignored, and an empty table gives no rows.

    With a ``folder``, a later call for the same documents goes on from the state
    left there. Files are told apart by their names, so they must not change.
    """
    rows, state = remember(spark, path, folder or run_folder(spark, "exact-copies"), key_bytes)
    hits = stored(state.where("n > 1"), "digests-met-again")
    docs = _placed(spark.read.schema(DOCUMENTS).parquet(path))

    compared = (
        docs.mapInArrow(_texts, "sha256 binary, text string").withColumn("key", _key(key_bytes))
        # The texts are dealt by key, whatever the number of hits, and need no sorting.
        .join(hits.select("key").hint("shuffle_hash"), "key", "left_semi")
        .groupBy("key").agg((F.min("text") == F.max("text")).alias("equal"))
    )
    hits = stored(hits.join(compared, "key"), "compared-texts")
    joined = rows.withColumn("key", _key(key_bytes)).join(hits, "key", "left")
    found = joined.where(F.coalesce("equal", F.lit(True))).select(
        *DIGEST_COLUMNS, F.coalesce("keep", F.struct(*PLACE)).alias("keep"), F.coalesce("n", F.lit(1)).alias("n")
    )
    if not (mixed := hits.where("not equal").select("key")).isEmpty():
        # Different texts met under one key: these, and only these, are told apart by their whole texts.
        same = Window.partitionBy("text")
        found = found.unionByName(
            docs.mapInArrow(_keep_text, f"{DIGESTS}, text string").withColumn("key", _key(key_bytes)).join(mixed, "key", "left_semi")
            .select(*DIGEST_COLUMNS, F.max(F.struct(*PLACE)).over(same).alias("keep"), F.count("*").over(same).alias("n"))
        )
    return found.select(
        *PLACE, F.col("keep.doc_id").alias("keep_id"), F.col("n").alias("group_size"),
        (F.struct("file", "row") == F.struct("keep.file", "keep.row")).alias("kept"), "sha256",
    )
