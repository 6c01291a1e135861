"""Jobs that read the landed card transactions as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketcpi.session import run_folder
from basketcpi.sources import inputs
from basketcpi.sources.storage import TableStore
from basketcpi.streaming.jobs import collect_spend_by_landing, landed_stream, log_spend_changes


def monthly_spend_changes(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """The change log of monthly spend, one batch per landing quarter.

    With a ``store``, a later call goes on from the files and quarters it has
    taken in before.
    """
    store = store or TableStore(spark, run_folder(spark, "monthly_spend_changes"))
    path = f"{folder.rstrip('/')}/card_transactions.parquet"
    # A stream takes a single file only by a pattern.
    stream = landed_stream(spark, f"{path[:-1]}[{path[-1]}]")
    collect_spend_by_landing(stream, inputs.category_codes(spark, folder), store, f"{store.root}/checkpoint").awaitTermination()
    return log_spend_changes(store)


MONTHLY_SPEND_CHANGES_SQL = r"""WITH landed AS (
  SELECT CAST(date_trunc('quarter', landed_at) AS DATE) AS batch, coalesce(cc_num, 'nan') AS cc_num, category, amt,
         CAST(date_trunc('month', try_strptime(replace(trans_date_trans_time, 'T', ' '), '%Y-%m-%d %H:%M:%S')) AS DATE) AS month
  FROM card_transactions
  WHERE regexp_full_match(trans_date_trans_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND regexp_full_match(amt, '[+-]?[0-9]+(\.[0-9]+)?')
),
sums AS (
  SELECT l.batch, l.cc_num, l.month, coalesce(c.bucket, 'Other') AS category, c.detail_category, sum(CAST(l.amt AS DOUBLE)) AS spend
  FROM landed l LEFT JOIN category_codes c ON c.raw_code = l.category
  WHERE l.month IS NOT NULL AND CAST(l.amt AS DOUBLE) > 0 AND isfinite(CAST(l.amt AS DOUBLE))
  GROUP BY ALL
)
SELECT batch, cc_num, month, category, detail_category,
       sum(spend) OVER (PARTITION BY cc_num, month, category, detail_category ORDER BY batch) AS spend
FROM sums"""
