"""Jobs over the personal index and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketcpi.operators import index as I
from basketcpi.operators import prices as P
from basketcpi.operators import reports as R
from basketcpi.operators import transactions as T
from basketcpi.plans import common
from basketcpi.plans.common import INDEX_CTE
from basketcpi.sources import inputs
from basketcpi.sources.storage import TableStore

# Seed of the repeatable random user pick.
DEFAULT_PICK_SEED = 42


def personal_index(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Clean, categorise, build baskets, load prices and store ``personal_index``."""
    store = store or common.warehouse(spark)
    store.write(common.index(spark, folder), "personal_index")
    return store.read("personal_index")


def personal_vs_headline(spark: SparkSession, folder: str) -> DataFrame:
    norm = common.cpi_norm(spark, folder)
    return R.personal_vs_headline(common.index_from(common.weights(spark, folder), norm), P.headline_cpi(norm))


def headline_gap_latest(spark: SparkSession, folder: str) -> DataFrame:
    norm = common.cpi_norm(spark, folder)
    return R.headline_gap_latest(common.index_from(common.weights(spark, folder), norm), P.headline_cpi(norm))


def index_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Who inflation hits hardest: the index distribution of each base-month cohort against the headline."""
    norm = common.cpi_norm(spark, folder)
    return R.index_by_cohort(I.personal_index_with_base(common.weights(spark, folder), norm), P.headline_cpi(norm))


def history_span(spark: SparkSession, folder: str) -> DataFrame:
    return R.history_span(common.index(spark, folder))


def user_ids(spark: SparkSession, folder: str) -> DataFrame:
    return R.user_ids(common.index(spark, folder))


def pick_first_user(spark: SparkSession, folder: str) -> DataFrame:
    return R.pick_first_user(common.index(spark, folder))


def pick_random_users(spark: SparkSession, folder: str) -> DataFrame:
    return R.pick_random_users(common.index(spark, folder), n=1, seed=DEFAULT_PICK_SEED)


def index_for_requesting_users(spark: SparkSession, folder: str) -> DataFrame:
    return T.for_users(common.index(spark, folder), inputs.scenario_requests(spark, folder))


PERSONAL_INDEX_SQL = f"WITH {INDEX_CTE} SELECT cc_num, month, personal_cpi FROM personal_index"

PERSONAL_VS_HEADLINE_SQL = f"""WITH {INDEX_CTE},
span AS (SELECT cc_num, min(month) AS first, max(month) AS last FROM personal_index GROUP BY cc_num),
months AS (
  SELECT cc_num, CAST(unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS DATE) AS month FROM span
),
headline AS (SELECT month, cpi_index FROM cpi_norm WHERE category = 'Other')
SELECT m.cc_num, m.month, p.personal_cpi, h.cpi_index AS headline_cpi
FROM months m
LEFT JOIN personal_index p ON p.cc_num = m.cc_num AND p.month = m.month
LEFT JOIN headline h ON h.month = m.month
WHERE p.personal_cpi IS NOT NULL OR h.cpi_index IS NOT NULL"""

HEADLINE_GAP_LATEST_SQL = f"""WITH {INDEX_CTE},
latest AS (SELECT cc_num, max(month) AS month, arg_max(personal_cpi, month) AS personal_cpi FROM personal_index GROUP BY cc_num),
headline AS (SELECT month, cpi_index FROM cpi_norm WHERE category = 'Other')
SELECT l.cc_num, l.month, l.personal_cpi, h.cpi_index AS headline_cpi, l.personal_cpi - h.cpi_index AS gap
FROM latest l LEFT JOIN headline h ON h.month = l.month"""

HISTORY_SPAN_SQL = f"""WITH {INDEX_CTE}
SELECT cc_num, min(month) AS first_month, max(month) AS last_month, arg_max(personal_cpi, month) AS last_value,
       CAST(date_diff('month', min(month), max(month)) + 1 AS INTEGER) AS n_months
FROM personal_index GROUP BY cc_num"""

USER_IDS_SQL = f"""WITH {INDEX_CTE}
SELECT cc_num, CAST(row_number() OVER (ORDER BY cc_num) - 1 AS BIGINT) AS user_id
FROM (SELECT DISTINCT cc_num FROM personal_index)"""

PICK_FIRST_USER_SQL = f"WITH {INDEX_CTE} SELECT min(cc_num) AS cc_num FROM personal_index"

INDEX_FOR_REQUESTING_USERS_SQL = f"""WITH {INDEX_CTE}
SELECT cc_num, month, personal_cpi FROM personal_index
WHERE cc_num IN (SELECT cc_num FROM scenario_requests WHERE cc_num IS NOT NULL)"""
