"""Stored tables kept current by a log of changed rows.

A table has whole versions and, beside them, a log to which every update
appends only the rows it changed. The current table is the newest version with
the later changes applied: for each key the latest row counts, and a row without
values says that the key is gone. An update thus writes what it changes, and
rows it does not touch stay as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketcpi.operators.transactions import for_users
from basketcpi.sources.storage import TableStore


def current(
    store: TableStore, table: str, log: str, keys: tuple[str, ...], schema: str, owners: DataFrame | None = None
) -> DataFrame:
    """``table`` with the changes appended to ``log`` since its newest version.

    ``schema`` lists the keys and then the values; keys may be null. With
    ``owners``, only rows whose first key is among theirs. The table and its
    changes are one relation of which the latest row per key is taken, so the
    changed keys, which grow with the table, are never sent to every task.
    """
    spark = store.spark
    empty = spark.createDataFrame([], schema)
    names = empty.columns

    def owned(rows: DataFrame) -> DataFrame:
        return rows if owners is None else for_users(rows, owners, keys[0])

    whole = store.read(table).select(*names) if store.exists(table) else empty
    parts = [
        spark.read.schema(empty.schema).parquet(path).withColumn("_at", F.lit(i))
        for i, path in enumerate(store.parts_since(log, table))
    ]
    if not parts:
        return owned(whole)
    values = [n for n in names if n not in keys]
    rows = owned(reduce(DataFrame.unionByName, parts, whole.withColumn("_at", F.lit(-1))))
    latest = rows.repartition(keys[0]).groupBy(*keys).agg(*(F.max_by(v, "_at").alias(v) for v in values))
    return latest.where(F.col(values[0]).isNotNull())


def changes(old: DataFrame, new: DataFrame, keys: tuple[str, str]) -> DataFrame:
    """What turns ``old`` into ``new``: all new rows of every owner with a difference, and null values for lost keys.

    The first of the ``keys`` is the owner. Owners whose rows are all as before give no rows.
    Both sides are dealt by owner once, which serves the comparison of rows and of owners.
    """
    values = [c for c in new.columns if c not in keys]
    both = old.select(*keys, *values, F.lit(False).alias("_new")).unionByName(new.select(*keys, *values, F.lit(True).alias("_new")))
    differs = F.min("_new") == F.max("_new")  # on one side only
    for v in values:
        differs |= ~F.max(F.when(~F.col("_new"), F.col(v))).eqNullSafe(F.max(F.when(F.col("_new"), F.col(v))))
    sides = both.repartition(keys[0]).groupBy(*keys).agg(
        *(F.max(F.when(F.col("_new"), F.col(v))).alias(v) for v in values), differs.alias("_differs")
    )
    return sides.withColumn("_differs", F.max("_differs").over(Window.partitionBy(keys[0]))).where("_differs").select(*keys, *values)
