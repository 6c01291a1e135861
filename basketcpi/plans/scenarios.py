"""What-if scenario jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketcpi.operators import baskets as B
from basketcpi.operators import forecast as FC
from basketcpi.operators import prices as P
from basketcpi.operators import scenarios as S
from basketcpi.operators import transactions as T
from basketcpi.plans import common
from basketcpi.plans.common import INDEX_CTE
from basketcpi.session import run_folder
from basketcpi.sources import inputs
from basketcpi.sources.storage import TableStore
from basketcpi.taxonomy import PREVIEW_ROWS

# The standing scenario the reports show: transport prices up 20%.
DEFAULT_SHOCK_BUCKET = "Gas & Transport"
DEFAULT_SHOCK_PCT = 20


def _index_and_weights(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Weights are read twice (for the index and for the shock), so they are written once first."""
    weights = common.materialized(spark, common.weights(spark, folder), "monthly_weights")
    return common.index_from(weights, common.cpi_norm(spark, folder)), weights


def shock_scenario_detail(spark: SparkSession, folder: str) -> DataFrame:
    index, weights = _index_and_weights(spark, folder)
    return S.shock_scenario(index, weights, DEFAULT_SHOCK_BUCKET, DEFAULT_SHOCK_PCT, grain=S.DETAIL)


def shock_scenario_bucket(spark: SparkSession, folder: str) -> DataFrame:
    index, weights = _index_and_weights(spark, folder)
    return S.shock_scenario(index, weights, DEFAULT_SHOCK_BUCKET, DEFAULT_SHOCK_PCT, grain=S.BUCKET)


def scenario_latest_detail(spark: SparkSession, folder: str) -> DataFrame:
    return S.scenario_latest(shock_scenario_detail(spark, folder))


def scenario_latest_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return S.scenario_latest(shock_scenario_bucket(spark, folder))


def valid_scenario_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Keep usable requests; store the rest, with reasons, in a rejection table."""
    requests = inputs.scenario_requests(spark, folder)
    store = TableStore(spark, run_folder(spark, "valid_scenario_requests"))
    store.write(S.rejected_scenario_requests(requests), "rejected_scenario_requests")
    return S.valid_scenario_requests(requests)


def rejected_scenario_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests validation sets aside (missing, zero or out-of-range shock), each with its reason."""
    return S.rejected_scenario_requests(inputs.scenario_requests(spark, folder))


def scenario_requests_latest(spark: SparkSession, folder: str) -> DataFrame:
    index, weights = _index_and_weights(spark, folder)
    requests = S.valid_scenario_requests(inputs.scenario_requests(spark, folder))
    return S.answer_requests_latest(requests, index, weights)


def scenario_request_timelines(spark: SparkSession, folder: str) -> DataFrame:
    index, weights = _index_and_weights(spark, folder)
    requests = S.valid_scenario_requests(inputs.scenario_requests(spark, folder))
    return S.request_timelines(requests, index, weights)


def dashboard_for_requests(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """The dashboard's data for every valid what-if request, in one job.

    The preview of the requested cards' transactions is stored beside it, as
    ``request_previews``.
    """
    store = store or common.warehouse(spark)
    requests = S.valid_scenario_requests(inputs.scenario_requests(spark, folder))
    asked = T.for_users(common.bucketed(spark, folder), requests)
    store.write(T.first_transactions(asked.withColumnRenamed("detail_category", "category"), PREVIEW_ROWS), "request_previews")
    weights = common.materialized(spark, B.monthly_weights(B.monthly_spend(asked)), "requested_weights")
    norm = common.cpi_norm(spark, folder)
    index = common.materialized(spark, common.index_from(weights, norm), "requested_index")
    return S.dashboard_for_requests(requests, index, P.headline_cpi(norm), weights, FC.forecast_all_users(index))


def shock_sensitivity_grid(spark: SparkSession, folder: str) -> DataFrame:
    index, weights = _index_and_weights(spark, folder)
    return S.shock_sensitivity_grid(index, weights)


_SCENARIO_DETAIL_CTE = INDEX_CTE + r""",
scenario_detail AS (
  SELECT p.cc_num, p.month, 'Gas & Transport' AS category, w.detail_category, CAST(20 AS INTEGER) AS shock_pct,
         coalesce(w.weight, 0.0) AS weight, p.personal_cpi,
         p.personal_cpi * (1.0 + coalesce(w.weight, 0.0) * (20 / 100.0)) AS scenario_cpi,
         p.personal_cpi * (1.0 + coalesce(w.weight, 0.0) * (20 / 100.0)) - p.personal_cpi AS delta
  FROM personal_index p
  LEFT JOIN monthly_weights w ON w.cc_num = p.cc_num AND w.month = p.month AND w.category = 'Gas & Transport'
),
bucket_weights AS (
  SELECT cc_num, month, sum(weight) AS weight FROM monthly_weights WHERE category = 'Gas & Transport' GROUP BY cc_num, month
),
scenario_bucket AS (
  SELECT p.cc_num, p.month, 'Gas & Transport' AS category, CAST(20 AS INTEGER) AS shock_pct,
         coalesce(w.weight, 0.0) AS weight, p.personal_cpi,
         p.personal_cpi * (1.0 + coalesce(w.weight, 0.0) * (20 / 100.0)) AS scenario_cpi,
         p.personal_cpi * (1.0 + coalesce(w.weight, 0.0) * (20 / 100.0)) - p.personal_cpi AS delta
  FROM personal_index p LEFT JOIN bucket_weights w ON w.cc_num = p.cc_num AND w.month = p.month
)"""

_VALID_REQUESTS_WHERE = "shock_pct IS NOT NULL AND shock_pct <> 0 AND shock_pct BETWEEN -50 AND 50"

SHOCK_SCENARIO_DETAIL_SQL = f"WITH {_SCENARIO_DETAIL_CTE} SELECT * FROM scenario_detail"
SHOCK_SCENARIO_BUCKET_SQL = f"WITH {_SCENARIO_DETAIL_CTE} SELECT * FROM scenario_bucket"

SCENARIO_LATEST_DETAIL_SQL = f"""WITH {_SCENARIO_DETAIL_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cc_num ORDER BY month DESC, detail_category DESC NULLS LAST) AS r
  FROM scenario_detail
)
SELECT cc_num, month, category, shock_pct, personal_cpi, scenario_cpi, delta FROM ranked WHERE r = 1"""

SCENARIO_LATEST_BUCKET_SQL = f"""WITH {_SCENARIO_DETAIL_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY cc_num ORDER BY month DESC) AS r FROM scenario_bucket)
SELECT cc_num, month, category, shock_pct, personal_cpi, scenario_cpi, delta FROM ranked WHERE r = 1"""

VALID_SCENARIO_REQUESTS_SQL = f"SELECT * FROM scenario_requests WHERE {_VALID_REQUESTS_WHERE}"

REJECTED_SCENARIO_REQUESTS_SQL = """
SELECT *, CASE WHEN shock_pct IS NULL THEN 'missing shock'
               WHEN shock_pct = 0 THEN 'zero shock'
               ELSE 'shock out of range' END AS reason
FROM scenario_requests
WHERE shock_pct IS NULL OR shock_pct = 0 OR shock_pct NOT BETWEEN -50 AND 50"""

SCENARIO_REQUESTS_LATEST_SQL = f"""WITH {INDEX_CTE},
valid AS (SELECT * FROM scenario_requests WHERE {_VALID_REQUESTS_WHERE}),
latest AS (SELECT cc_num, max(month) AS month, arg_max(personal_cpi, month) AS personal_cpi FROM personal_index GROUP BY cc_num),
candidates AS (
  SELECT r.request_id, r.cc_num, r.category, r.shock_pct, l.month, l.personal_cpi, w.detail_category, w.weight,
         row_number() OVER (PARTITION BY r.request_id ORDER BY w.detail_category DESC NULLS LAST) AS rk
  FROM valid r JOIN latest l ON l.cc_num = r.cc_num
  LEFT JOIN monthly_weights w ON w.cc_num = r.cc_num AND w.month = l.month AND w.category = r.category
)
SELECT request_id, cc_num, category, shock_pct, month, coalesce(weight, 0.0) AS weight, personal_cpi,
       personal_cpi * (1.0 + coalesce(weight, 0.0) * (shock_pct / 100.0)) AS scenario_cpi,
       personal_cpi * (1.0 + coalesce(weight, 0.0) * (shock_pct / 100.0)) - personal_cpi AS delta
FROM candidates WHERE rk = 1"""

SCENARIO_REQUEST_TIMELINES_SQL = f"""WITH {INDEX_CTE},
valid AS (SELECT * FROM scenario_requests WHERE {_VALID_REQUESTS_WHERE})
SELECT r.request_id, r.cc_num, p.month, w.detail_category, r.shock_pct, coalesce(w.weight, 0.0) AS weight, p.personal_cpi,
       p.personal_cpi * (1.0 + coalesce(w.weight, 0.0) * (r.shock_pct / 100.0)) AS scenario_cpi,
       p.personal_cpi * (1.0 + coalesce(w.weight, 0.0) * (r.shock_pct / 100.0)) - p.personal_cpi AS delta
FROM valid r JOIN personal_index p ON p.cc_num = r.cc_num
LEFT JOIN monthly_weights w ON w.cc_num = r.cc_num AND w.month = p.month AND w.category = r.category"""

SHOCK_SENSITIVITY_GRID_SQL = f"""WITH {INDEX_CTE},
latest AS (SELECT cc_num, max(month) AS month, arg_max(personal_cpi, month) AS personal_cpi FROM personal_index GROUP BY cc_num),
buckets AS (SELECT DISTINCT cc_num, category FROM monthly_weights),
sums AS (
  SELECT w.cc_num, w.category, sum(w.weight) AS weight
  FROM monthly_weights w JOIN latest l ON l.cc_num = w.cc_num AND l.month = w.month GROUP BY w.cc_num, w.category
),
ladder AS (SELECT CAST(s AS INTEGER) AS shock_pct FROM (VALUES (-50), (-40), (-30), (-20), (-10), (10), (20), (30), (40), (50)) v(s))
SELECT l.cc_num, b.category, d.shock_pct, l.month, coalesce(s.weight, 0.0) AS weight, l.personal_cpi,
       l.personal_cpi * (1.0 + coalesce(s.weight, 0.0) * (d.shock_pct / 100.0)) AS scenario_cpi,
       l.personal_cpi * (1.0 + coalesce(s.weight, 0.0) * (d.shock_pct / 100.0)) - l.personal_cpi AS delta
FROM latest l JOIN buckets b ON b.cc_num = l.cc_num
LEFT JOIN sums s ON s.cc_num = l.cc_num AND s.category = b.category
CROSS JOIN ladder d"""
