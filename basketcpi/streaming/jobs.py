"""Streaming ingestion and incremental maintenance of spend and the personal index."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketcpi import schemas
from basketcpi.functions import month_of
from basketcpi.operators import transactions as T
from basketcpi.plans.refresh import refresh_index
from basketcpi.sources.storage import TableStore

# Files per micro-batch: bounds the work of one batch however far behind the job is.
DEFAULT_FILES_PER_BATCH = 8


def landed_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    """Landed Parquet files of card transactions as a stream, oldest files first."""
    return (
        spark.readStream.schema(schemas.CARD_TRANSACTIONS)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        # Backfills copied with their old times must not count as long seen.
        .option("maxFileAge", "36500d")
        .parquet(landing_dir)
    )


def _start(writer, checkpoint_dir: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def ingest_transactions(
    stream: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Clean landed rows and append them to ``transactions_raw`` at ``output_dir``.

    The Parquet file sink commits each micro-batch in its own log together
    with the checkpoint, so after any stop and restart every kept row is
    written exactly once; readers of ``output_dir`` see only committed files.
    """
    cleaned = T.clean_transactions(T.raw_text(stream))
    writer = cleaned.writeStream.format("parquet").option("path", output_dir).outputMode("append")
    return _start(writer, checkpoint_dir, available_now, processing_time)


def claim_table(store: TableStore, name: str, checkpoint_dir: str) -> None:
    """Tie a maintained table to one checkpoint; another one would repeat or skip its batches."""
    owner = f"{name}_stream"
    checkpoint_dir = checkpoint_dir.rstrip("/")
    if not store.exists(owner):
        store.write(store.spark.createDataFrame([(checkpoint_dir,)], "checkpoint string"), owner)
    elif (known := store.read(owner).first()["checkpoint"]) != checkpoint_dir:
        raise ValueError(f"{name} under {store.root} is maintained with the checkpoint {known}")


# Grouping columns of monthly spend; together they identify a row.
SPEND_GROUP = ("cc_num", "month", "category", "detail_category")
SPEND_TABLE = "monthly_spend"
SPEND_CHANGES = "monthly_spend_changes"
# Micro-batches between snapshots of the whole table.
DEFAULT_SNAPSHOT_EVERY = 20


def _batch_tag(batch_id: int) -> str:
    return f"{batch_id:012d}"


def current_monthly_spend(store: TableStore) -> DataFrame:
    """``monthly_spend`` as of the last committed micro-batch.

    The newest snapshot plus every change part written after it; for each
    group the row of the latest batch wins. The changes since a snapshot are
    bounded by the snapshot interval, so the read stays close to one scan of
    the snapshot.
    """
    snapshot = store.latest_run_id(SPEND_TABLE)
    later = [p for p in store.part_ids(SPEND_CHANGES) if snapshot is None or p > snapshot]
    frames = []
    if snapshot is not None:
        frames.append(store.read(SPEND_TABLE).withColumn("batch_id", F.lit(-1).cast("long")))
    if later:
        frames.append(store.read_parts(SPEND_CHANGES, schemas.MONTHLY_SPEND_CHANGES, only=later))
    if not frames:
        return store.spark.createDataFrame([], schemas.MONTHLY_SPEND)
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    latest = rows.groupBy(*SPEND_GROUP).agg(F.max_by("spend", "batch_id").alias("spend"))
    return latest.select("cc_num", "month", "category", "detail_category", "spend")


def maintain_monthly_spend(
    stream: DataFrame,
    codes: DataFrame,
    store: TableStore,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
    snapshot_every: int = DEFAULT_SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Keep ``monthly_spend`` current as transactions land.

    A stateful aggregation without watermark holds the running total of every
    (user, month, detail category) in the state store, so a purchase landing
    years late still updates its month. In update mode a micro-batch emits
    only the groups it changed, with their new totals; they are appended to
    ``monthly_spend_changes`` as one part per batch id, so a batch replayed
    after a stop adds nothing. Every ``snapshot_every`` batches the current
    table is written whole as a new version of ``monthly_spend``, tagged by
    batch id. A batch thus costs work in proportion to what it changed, plus
    one table rewrite per snapshot interval. Read the table with
    :func:`current_monthly_spend`.
    """
    if snapshot_every < 1:
        raise ValueError("snapshot_every must be at least 1")
    claim_table(store, SPEND_TABLE, checkpoint_dir)
    bucketed = T.categorize_with_bucket(T.positive_spend(T.clean_transactions(T.raw_text(stream))), codes)
    totals = bucketed.groupBy(
        "cc_num", month_of("date").alias("month"), "detail_category", F.col("bucket").alias("category")
    ).agg(F.sum("spend").alias("spend")).select("cc_num", "month", "category", "detail_category", "spend")

    def commit(batch: DataFrame, batch_id: int) -> None:
        tag = _batch_tag(batch_id)
        changes = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        if not store.append_part(changes, SPEND_CHANGES, tag):
            # A replayed batch must still run, or its aggregation state is never committed.
            changes.write.format("noop").mode("overwrite").save()
        if (batch_id + 1) % snapshot_every == 0 and not store.written_in_run(SPEND_TABLE, tag):
            store.write(current_monthly_spend(store), SPEND_TABLE, run_id=tag)

    writer = totals.writeStream.outputMode("update").foreachBatch(commit)
    return _start(writer, checkpoint_dir, available_now, processing_time)


# Spend by landing quarter, one part per micro-batch, and the log of changes made from it.
SPEND_BY_LANDING = "spend_by_landing"
QUARTERLY_CHANGES = "quarterly_spend_changes"


def collect_spend_by_landing(
    stream: DataFrame,
    codes: DataFrame,
    store: TableStore,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Add up landed purchases per spend group and calendar quarter of landing.

    Each micro-batch appends its own sums once, whatever files it happens to
    hold; since sums add up, neither the files' layout nor a stop matters.
    """
    claim_table(store, SPEND_BY_LANDING, checkpoint_dir)
    clean = T.clean_transactions(T.raw_text(stream, "landed_at"), "landed_at")
    purchases = T.categorize_with_bucket(T.positive_spend(clean, "landed_at"), codes, "landed_at")

    def commit(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy(
            F.trunc("landed_at", "quarter").alias("batch"), "cc_num", month_of("date").alias("month"),
            F.col("bucket").alias("category"), "detail_category",
        ).agg(F.sum("spend").alias("spend"))
        store.append_part(sums, SPEND_BY_LANDING, _batch_tag(batch_id))

    return _start(purchases.writeStream.foreachBatch(commit), checkpoint_dir, available_now, processing_time)


def log_spend_changes(store: TableStore, before: date | None = None) -> DataFrame:
    """Append the changes of quarters not logged yet to the log, and return the whole log.

    A row holds a group's new total at the end of a quarter in which it gained a
    purchase. Only quarters that began ``before`` a date are logged, all by
    default. A quarter's files must have landed by then: what comes later for a
    logged quarter counts in the totals of later ones only.
    """
    sums = store.read(SPEND_BY_LANDING).groupBy("batch", *SPEND_GROUP).agg(F.sum("spend").alias("spend"))
    total = F.sum("spend").over(Window.partitionBy(*SPEND_GROUP).orderBy("batch"))
    changes = sums.withColumn("spend", total).select("batch", *SPEND_GROUP, "spend")
    new = F.lit(True)
    if logged := store.part_ids(QUARTERLY_CHANGES):
        new &= F.col("batch") > F.lit(logged[-1]).cast("date")
    if before is not None:
        new &= F.col("batch") < F.lit(before)
    if (last := sums.where(new).agg(F.max("batch")).first()[0]) is not None:
        store.append_part(changes.where(new), QUARTERLY_CHANGES, last.isoformat())
    return store.read_parts(QUARTERLY_CHANGES, changes.schema)


def maintain_personal_index(
    stream: DataFrame,
    codes: DataFrame,
    cpi_norm: DataFrame,
    store: TableStore,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep ``personal_index`` current as transactions land.

    Each micro-batch is one refresh (see :func:`basketcpi.plans.refresh.refresh_index`),
    logged once per batch id, so replays add nothing. Read the table with
    :func:`basketcpi.plans.refresh.current_index`.
    """
    claim_table(store, "personal_index", checkpoint_dir)
    cleaned = T.clean_transactions(T.raw_text(stream))

    def commit(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            refresh_index(store, batch, codes, cpi_norm, f"{batch_id:012d}")

    writer = cleaned.writeStream.foreachBatch(commit)
    return _start(writer, checkpoint_dir, available_now, processing_time)
