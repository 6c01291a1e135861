"""Rebuilding and incrementally refreshing the stored relations.

``refresh_all`` rebuilds every stored table from the landed inputs in
dependency order. Each table is replaced atomically (see
:class:`basketcpi.sources.storage.TableStore`), and each later stage reads the
stored output of the stage before it, which also cuts the lineage of long
plans. A run has an id; rerunning with the same id after a stop skips the
tables that run already finished, and since every stage is deterministic the
tables end the same as after an uninterrupted run.

The incremental refreshes restate only the users that new data touches, and
write only what changes for them (see :mod:`basketcpi.sources.change_log`). A
late purchase can move a user's base month, which changes the basket and so
every month of that user, so touched users are recomputed from all of their
rows, never patched. Read a refreshed table with :func:`current_table`.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcpi import schemas
from basketcpi.operators import baskets as B
from basketcpi.operators import forecast as FC
from basketcpi.operators import index as I
from basketcpi.operators import prices as P
from basketcpi.operators import reports as R
from basketcpi.operators import transactions as T
from basketcpi.plans import common
from basketcpi.plans.common import INDEX_CTE
from basketcpi.session import run_folder
from basketcpi.sources import inputs
from basketcpi.sources.change_log import changes, current
from basketcpi.sources.price_payloads import flatten_cpi_payloads
from basketcpi.sources.storage import TableStore, new_token
from basketcpi.taxonomy import FORECAST_STEPS, PRICE_END_YEAR, PRICE_START_YEAR

STAGES = (
    "transactions_raw",
    "transactions",
    "baskets",
    "cpi_series",
    "personal_index",
    "personal_forecast",
)

STORED_TABLES = (
    "transactions_raw",
    "transactions",
    "monthly_weights",
    "base_month",
    "base_weights",
    "cpi_series",
    "personal_index",
    "personal_forecast",
)

# Names the version of every table that one finished rebuild wrote.
MANIFEST = "rebuild_manifest"

# Landing time that splits the initial load from the refresh in the sample jobs.
DEFAULT_CUTOFF = "2024-07-01 00:00:00"
# Batch id of the refresh in the sample jobs.
REFRESH_BATCH = "refresh"


def table_counts(store: TableStore, names: Iterable[str] = STORED_TABLES) -> DataFrame:
    """Row count of each stored table, one row per table."""
    parts = [store.read(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.col("row_count").cast("bigint").alias("row_count"))


def run_refresh_all(
    spark: SparkSession,
    folder: str,
    store: TableStore,
    run_id: str | None = None,
    stages: Iterable[str] | None = None,
    series: Iterable[str] | None = None,
    start: int = PRICE_START_YEAR,
    end: int = PRICE_END_YEAR,
    steps: int = FORECAST_STEPS,
) -> str:
    """Rebuild the stored tables from the landed inputs under ``folder``; returns the run id.

    ``stages`` limits the run to some stages (in dependency order); with a
    reused ``run_id``, stages the run already finished are skipped. Prices are
    those of the listed ``series`` (default: all mapped ones) in the years
    ``start`` to ``end``, and forecasts reach ``steps`` months ahead.
    """
    run_id = run_id or new_token()
    wanted = list(stages) if stages is not None else list(STAGES)
    unknown = set(wanted) - set(STAGES)
    if unknown:
        raise ValueError(f"unknown stages: {sorted(unknown)}")
    codes = inputs.category_codes(spark, folder)

    def done(table: str) -> bool:
        return store.written_in_run(table, run_id)

    for stage in STAGES:
        if stage not in wanted:
            continue
        if stage == "transactions_raw" and not done("transactions_raw"):
            landed = inputs.card_transactions(spark, folder)
            store.write(T.clean_transactions(T.raw_text(landed)), "transactions_raw", run_id=run_id)
        elif stage == "transactions" and not done("transactions"):
            raw = store.read("transactions_raw")
            store.write(T.categorize(T.positive_spend(raw), codes), "transactions", run_id=run_id)
        elif stage == "baskets" and not done("base_weights"):
            tx = store.read("transactions")
            weights = B.monthly_weights(B.monthly_spend(T.assign_bucket(tx, codes)))
            if not done("monthly_weights"):
                store.write(weights, "monthly_weights", run_id=run_id)
            stored = store.read("monthly_weights")
            if not done("base_month"):
                store.write(B.base_month(stored), "base_month", run_id=run_id)
            store.write(B.base_weights(stored), "base_weights", run_id=run_id)
        elif stage == "cpi_series" and not done("cpi_series"):
            store.write(common.cpi_series(spark, folder, series=series, start=start, end=end), "cpi_series", run_id=run_id)
        elif stage == "personal_index" and not done("personal_index"):
            norm = P.normalize_cpi(store.read("cpi_series"))
            index = I.personal_index(store.read("monthly_weights"), norm)
            store.write(index, "personal_index", run_id=run_id)
        elif stage == "personal_forecast" and not done("personal_forecast"):
            store.write(FC.forecast_all_users(store.read("personal_index"), steps), "personal_forecast", run_id=run_id)
    paths = [(name, store.path_in_run(name, run_id)) for name in STORED_TABLES]
    if all(path for _, path in paths) and not done(MANIFEST):
        store.write(spark.createDataFrame(paths, "table_name string, path string"), MANIFEST, run_id=run_id)
    return run_id


def refresh_all(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Rebuild every stored relation and report row counts."""
    store = store or common.warehouse(spark)
    run_refresh_all(spark, folder, store)
    return table_counts(store)


def rebuild_with_settings(
    spark: SparkSession,
    folder: str,
    series: Iterable[str] | None = None,
    start: int = 2020,
    end: int = 2023,
    steps: int = 6,
    store: TableStore | None = None,
) -> DataFrame:
    """Rebuild everything for a chosen price range and horizon; each user's index and then their forecast.

    The tables go to a folder of their own unless a ``store`` is given, so the
    shared ones keep the standing settings. Buckets are 100 in their first month
    from ``start`` on, while baskets still come from all transactions.
    """
    store = store or TableStore(spark, run_folder(spark, "rebuild_with_settings"))
    run_refresh_all(spark, folder, store, series=series, start=start, end=end, steps=steps)
    ahead = store.read("personal_forecast").drop("method")
    return store.read("personal_index").unionByName(ahead, allowMissingColumns=True).select(
        "cc_num", "month", "personal_cpi", "forecast", "lower", "upper"
    )


def rebuilt_tables(store: TableStore) -> dict[str, DataFrame]:
    """The stored tables as the last finished rebuild left them, all from that one run."""
    return {row["table_name"]: store.spark.read.parquet(row["path"]) for row in store.read(MANIFEST).collect()}


def publish_reports(store: TableStore) -> DataFrame:
    """Replace ``user_reports`` with one summary row per user of the last finished rebuild.

    Only stored relations are read, all of one run. So publishing again gives the
    same rows, whatever has landed or is being rebuilt or refreshed meanwhile.
    """
    tables = rebuilt_tables(store)
    headline = P.headline_cpi(P.normalize_cpi(tables["cpi_series"]))
    report = R.user_summary(tables["personal_index"], headline, tables["base_weights"], tables["personal_forecast"])
    store.write(report, "user_reports")
    return store.read("user_reports")


def publish_user_reports(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Rebuild the stored tables and publish the users' reports from them."""
    store = store or common.warehouse(spark)
    run_refresh_all(spark, folder, store)
    return publish_reports(store)


# ---------------------------------------------------------------------------
# Incremental refresh of the personal index and of forecasts
# ---------------------------------------------------------------------------

# A group of monthly spend; together its columns identify a row.
SPEND_GROUP = ("cc_num", "month", "category", "detail_category")
SPEND = "cc_num string, month date, category string, detail_category string, spend double"
INDEX = "cc_num string, month date, personal_cpi double"
FORECAST = "cc_num string, month date, forecast double, lower double, upper double, method string"
SPEND_LOG = "monthly_weights_additions"
INDEX_LOG = "personal_index_changes"
FORECAST_LOG = "personal_forecast_changes"
# Refreshes after which the changed tables are written whole again.
SNAPSHOT_EVERY = 20


def current_spend(store: TableStore, users: DataFrame | None = None) -> DataFrame:
    """Spend per user, month and detail category over all rows so far, of everyone or of ``users``.

    Batches log what they add to a group, so the rows of a group add up.
    """
    spark = store.spark
    empty = spark.createDataFrame([], SPEND)
    rows = store.read("monthly_weights").select(*empty.columns) if store.exists("monthly_weights") else empty
    added = store.parts_since(SPEND_LOG, "monthly_weights")
    if added:
        rows = rows.unionByName(spark.read.schema(empty.schema).parquet(*added))
    if users is not None:
        rows = T.for_users(rows, users)
    # Dealt by user, the rows also lie right for the weights and the index.
    return rows.repartition("cc_num").groupBy(*SPEND_GROUP).agg(F.sum("spend").alias("spend")) if added else rows


def current_index(store: TableStore, users: DataFrame | None = None) -> DataFrame:
    """``personal_index`` over all rows so far, of everyone or of ``users``."""
    return current(store, "personal_index", INDEX_LOG, ("cc_num", "month"), INDEX, users)


def current_forecast(store: TableStore, users: DataFrame | None = None) -> DataFrame:
    """``personal_forecast`` for the index as of the last forecast refresh, of everyone or of ``users``."""
    return current(store, "personal_forecast", FORECAST_LOG, ("cc_num", "month"), FORECAST, users)


def current_table(store: TableStore, name: str) -> DataFrame:
    """Any of the stored tables, with every refresh since the last rebuild applied."""
    if name == "personal_index":
        return current_index(store)
    if name == "personal_forecast":
        return current_forecast(store)
    if name in ("monthly_weights", "base_month", "base_weights"):
        weights = B.monthly_weights(current_spend(store))
        return weights if name == "monthly_weights" else getattr(B, name)(weights)
    return store.read(name)


def write_snapshot(store: TableStore) -> None:
    """Write the baskets and the index whole, so that reads need no longer apply their changes."""
    # The weights come last: what replaces them is derived from their own log.
    for name in ("personal_index", "base_month", "base_weights", "monthly_weights"):
        store.write(current_table(store, name), name)


def refresh_index(
    store: TableStore, new_clean: DataFrame, codes: DataFrame, norm: DataFrame, batch_id: str,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> DataFrame:
    """Append a batch of cleaned transactions and log the index rows it changes.

    The batch goes to ``transactions_raw`` and ``transactions``, and what it
    adds to spend groups goes to a log beside ``monthly_weights``. Each user
    with a new purchase is then restated from all of their
    spend, since a late purchase can move the base month. Users whose
    index differs go to the log ``personal_index_changes`` with their whole new
    index, a month they lost with a null value; nobody else's rows are written.

    Every write is tagged by ``batch_id``, so running a batch again changes
    nothing, also after a stop between two writes. Returns the batch's changes.
    """
    store.append_part(new_clean, "transactions_raw", batch_id)
    batch = store.read_parts("transactions_raw", schemas.TRANSACTIONS_RAW, only=[batch_id])
    store.append_part(T.categorize(T.positive_spend(batch), codes), "transactions", batch_id)
    store.append_part(B.monthly_spend(T.categorize_with_bucket(T.positive_spend(batch), codes)), SPEND_LOG, batch_id)
    if not store.has_part(INDEX_LOG, batch_id):
        touched = store.read_parts(SPEND_LOG, only=[batch_id]).select("cc_num").distinct()
        fresh = I.personal_index(B.monthly_weights(current_spend(store, touched)), norm)
        store.append_part(changes(current_index(store, touched), fresh, ("cc_num", "month")), INDEX_LOG, batch_id)
        if len(store.parts_since(INDEX_LOG, "personal_index")) >= snapshot_every:
            write_snapshot(store)
    return store.read_parts(INDEX_LOG, only=[batch_id])


def refresh_forecasts(store: TableStore, changed: DataFrame, batch_id: str) -> None:
    """Forecast the users of ``changed``, the logged changes of their index, anew.

    Users that lost every index row lose their forecasts. Everyone else keeps
    theirs, which are not written again.
    """
    if not store.has_part(FORECAST_LOG, batch_id):
        users = changed.select("cc_num").distinct()
        fresh = FC.forecast_all_users(current_index(store, users))
        store.append_part(changes(current_forecast(store, users), fresh, ("cc_num", "month")), FORECAST_LOG, batch_id)


def _split_by_landing(spark: SparkSession, folder: str, cutoff: str) -> tuple[DataFrame, DataFrame]:
    landed = inputs.card_transactions(spark, folder)
    at = F.lit(cutoff).cast("timestamp_ntz")
    before = T.clean_transactions(T.raw_text(landed.where(F.col("landed_at") < at)))
    after = T.clean_transactions(T.raw_text(landed.where(F.col("landed_at") >= at)))
    return before, after


def normalized_prices(spark: SparkSession, folder: str) -> DataFrame:
    flat = flatten_cpi_payloads(inputs.price_responses(spark, folder), keep_fetched_at=True)
    return P.normalize_cpi(P.load_prices(flat, inputs.series_buckets(spark, folder)))


def store_start(store: TableStore, clean: DataFrame, codes: DataFrame, norm: DataFrame) -> None:
    """Store whole tables for cleaned transactions, as the state that refreshes start from."""
    store.write(clean, "transactions_raw")
    store.write(T.categorize(T.positive_spend(store.read("transactions_raw")), codes), "transactions")
    store.write(common.weights_from_clean(store.read("transactions_raw"), codes), "monthly_weights")
    store.write(I.personal_index(store.read("monthly_weights"), norm), "personal_index")


def refresh_index_incremental(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Store the index of rows landed before ``cutoff``, then refresh it with the rest."""
    store = TableStore(spark, run_folder(spark, "refresh_index_incremental"))
    codes = inputs.category_codes(spark, folder)
    norm = store_prices(store, normalized_prices(spark, folder))
    before, after = _split_by_landing(spark, folder, cutoff)
    store_start(store, before, codes, norm)
    refresh_index(store, after, codes, norm, REFRESH_BATCH)
    return current_index(store)


def refresh_forecast_incremental(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Forecast the index of rows landed before ``cutoff``, then only the users whose index the rest changes."""
    store = TableStore(spark, run_folder(spark, "refresh_forecast_incremental"))
    codes = inputs.category_codes(spark, folder)
    norm = store_prices(store, normalized_prices(spark, folder))
    before, after = _split_by_landing(spark, folder, cutoff)
    store_start(store, before, codes, norm)
    store.write(FC.forecast_all_users(store.read("personal_index")), "personal_forecast")
    refresh_forecasts(store, refresh_index(store, after, codes, norm, REFRESH_BATCH), REFRESH_BATCH)
    return current_forecast(store)


def personal_index_changes(spark: SparkSession, folder: str, start: str = DEFAULT_CUTOFF) -> DataFrame:
    """The log of quarterly refreshes that follow an index of the rows landed before ``start``.

    For each refresh, named by its quarter's first day, and each user whose index
    it changed: the whole new index, and null for months that are gone.
    """
    store = TableStore(spark, run_folder(spark, "personal_index_changes"))
    codes = inputs.category_codes(spark, folder)
    norm = store_prices(store, normalized_prices(spark, folder))
    before, _ = _split_by_landing(spark, folder, start)
    store_start(store, before, codes, norm)
    landed = inputs.card_transactions(spark, folder).where(F.col("landed_at") >= F.lit(start).cast("timestamp_ntz"))
    quarter = F.trunc("landed_at", "quarter")
    log = []
    for day in sorted(row[0] for row in landed.select(quarter).distinct().collect()):
        new = T.clean_transactions(T.raw_text(landed.where(quarter == F.lit(day))))
        log.append(refresh_index(store, new, codes, norm, day.isoformat()).withColumn("refresh", F.lit(day)))
    empty = spark.createDataFrame([], INDEX).withColumn("refresh", F.lit(None).cast("date"))
    return reduce(DataFrame.unionByName, log, empty).select("refresh", "cc_num", "month", "personal_cpi")


def store_prices(store: TableStore, norm: DataFrame) -> DataFrame:
    """Store normalised prices once so that every refresh prices users alike."""
    store.write(norm, "cpi_norm")
    return store.read("cpi_norm")


REFRESH_ALL_SQL = "WITH " + INDEX_CTE + """
SELECT 'transactions_raw' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM transactions_raw
UNION ALL SELECT 'transactions', CAST(count(*) AS BIGINT) FROM transactions
UNION ALL SELECT 'monthly_weights', CAST(count(*) AS BIGINT) FROM monthly_weights
UNION ALL SELECT 'base_month', CAST(count(*) AS BIGINT) FROM base_month
UNION ALL SELECT 'base_weights', CAST(count(*) AS BIGINT) FROM base_weights
UNION ALL SELECT 'cpi_series', CAST(count(*) AS BIGINT) FROM cpi_series
UNION ALL SELECT 'personal_index', CAST(count(*) AS BIGINT) FROM personal_index
UNION ALL SELECT 'personal_forecast', CAST(12 * count(DISTINCT cc_num) AS BIGINT) FROM personal_index"""

REFRESH_INDEX_INCREMENTAL_SQL = "WITH " + INDEX_CTE + """
SELECT cc_num, month, personal_cpi FROM personal_index"""
