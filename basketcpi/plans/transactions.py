"""Jobs over card transactions: load, quarantine, categorise, slice, preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketcpi.operators import transactions as T
from basketcpi.plans import common
from basketcpi.plans.common import PURCHASES_CTE, TRANSACTIONS_CTE, TRANSACTIONS_RAW_CTE
from basketcpi.sources import inputs
from basketcpi.sources.storage import TableStore
from basketcpi.taxonomy import PREVIEW_ROWS


def load_transactions(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Parse landed transactions and store them whole as ``transactions_raw``."""
    store = store or common.warehouse(spark)
    store.write(common.cleaned(spark, folder), "transactions_raw")
    return store.read("transactions_raw")


def invalid_transactions(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Store the rows cleaning drops in a quarantine table, flagged by cause."""
    store = store or common.warehouse(spark)
    store.write(T.invalid_transactions(inputs.card_transactions(spark, folder)), "transactions_quarantine")
    return store.read("transactions_quarantine")


def categorize_transactions(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Purchases with detail categories, stored whole as ``transactions``."""
    store = store or common.warehouse(spark)
    store.write(common.categorized(spark, folder), "transactions")
    return store.read("transactions")


def purchase_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Every categorised purchase with its price bucket."""
    return common.bucketed(spark, folder)


def first_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's preview: each user's earliest purchases."""
    return T.first_transactions(common.categorized(spark, folder), PREVIEW_ROWS)


def transactions_for_requesting_users(spark: SparkSession, folder: str) -> DataFrame:
    """Bucketed purchases of the cards that asked for a what-if scenario."""
    return T.for_users(common.bucketed(spark, folder), inputs.scenario_requests(spark, folder))


def landing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile every landed file: what is unusable and what had been delivered before."""
    return T.landing_audit(inputs.card_transactions(spark, folder))


LOAD_TRANSACTIONS_SQL = f"WITH {TRANSACTIONS_RAW_CTE} SELECT date, cc_num, category, amt FROM transactions_raw"

INVALID_TRANSACTIONS_SQL = r"""
WITH flags AS (
  SELECT trans_num, trans_date_trans_time, cc_num, category, amt, source_file,
    (CASE WHEN regexp_full_match(trans_date_trans_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
          THEN try_strptime(replace(trans_date_trans_time, 'T', ' '), '%Y-%m-%d %H:%M:%S') END) IS NULL AS bad_time,
    (CASE WHEN regexp_full_match(amt, '[+-]?[0-9]+(\.[0-9]+)?') AND isfinite(TRY_CAST(amt AS DOUBLE))
          THEN TRY_CAST(amt AS DOUBLE) END) IS NULL AS bad_amount
  FROM card_transactions
)
SELECT * FROM flags WHERE bad_time OR bad_amount"""

CATEGORIZE_TRANSACTIONS_SQL = f"WITH {TRANSACTIONS_CTE} SELECT date, cc_num, category, spend FROM transactions"

PURCHASE_BUCKETS_SQL = f"WITH {PURCHASES_CTE} SELECT date, cc_num, detail_category, bucket, spend FROM purchases"

FIRST_TRANSACTIONS_SQL = f"""WITH {TRANSACTIONS_CTE},
ranked AS (
  SELECT cc_num, CAST(row_number() OVER (PARTITION BY cc_num ORDER BY date, category NULLS FIRST, spend) AS INTEGER) AS rank,
         date, category, spend
  FROM transactions
)
SELECT cc_num, rank, date, category, spend FROM ranked WHERE rank <= {PREVIEW_ROWS}"""

TRANSACTIONS_FOR_REQUESTING_USERS_SQL = f"""WITH {PURCHASES_CTE}
SELECT date, cc_num, detail_category, bucket, spend FROM purchases
WHERE cc_num IN (SELECT cc_num FROM scenario_requests WHERE cc_num IS NOT NULL)"""


LANDING_AUDIT_SQL = r"""
WITH placed AS (
  SELECT source_file,
    row_number() OVER (PARTITION BY trans_num, trans_date_trans_time, cc_num, merchant, category, amt, city, state, zip
                       ORDER BY landed_at, source_file) > 1 AS repeated,
    CASE WHEN regexp_full_match(trans_date_trans_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(replace(trans_date_trans_time, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS t,
    CASE WHEN regexp_full_match(amt, '[+-]?[0-9]+(\.[0-9]+)?') AND isfinite(TRY_CAST(amt AS DOUBLE)) THEN TRY_CAST(amt AS DOUBLE) END AS a
  FROM card_transactions
)
SELECT source_file, count(*) AS row_count, count(*) FILTER (t IS NULL OR a IS NULL) AS rejected,
       count(*) FILTER (repeated) AS repeated,
       coalesce(sum(a) FILTER (repeated AND t IS NOT NULL AND a > 0), 0.0) AS repeated_spend,
       CAST(date_trunc('month', min(t) FILTER (a IS NOT NULL)) AS DATE) AS first_month,
       CAST(date_trunc('month', max(t) FILTER (a IS NOT NULL)) AS DATE) AS last_month
FROM placed GROUP BY source_file"""
