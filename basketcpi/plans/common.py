"""Shared chains from landed inputs to the core relations."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcpi.operators import baskets as B
from basketcpi.operators import index as I
from basketcpi.operators import prices as P
from basketcpi.operators import transactions as T
from basketcpi.sources import inputs
from basketcpi.session import run_folder, shared_dir
from basketcpi.sources.price_payloads import flatten_cpi_payloads
from basketcpi.sources.storage import TableStore
from basketcpi.taxonomy import PRICE_END_YEAR, PRICE_START_YEAR


def warehouse(spark: SparkSession) -> TableStore:
    """The tables that jobs share when they are given no store: each job replaces its own."""
    return TableStore(spark, f"{shared_dir(spark)}/basketcpi/warehouse")


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """``transactions_raw``: parsed card transactions."""
    return T.clean_transactions(T.raw_text(inputs.card_transactions(spark, folder)))


def categorized_from(clean: DataFrame, codes: DataFrame) -> DataFrame:
    return T.categorize(T.positive_spend(clean), codes)


def categorized(spark: SparkSession, folder: str) -> DataFrame:
    """``transactions``: purchases with their detail category."""
    return categorized_from(cleaned(spark, folder), inputs.category_codes(spark, folder))


def bucketed(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases with detail category and price bucket."""
    codes = inputs.category_codes(spark, folder)
    return T.categorize_with_bucket(T.positive_spend(cleaned(spark, folder)), codes)


def weights_from_clean(clean: DataFrame, codes: DataFrame) -> DataFrame:
    return B.monthly_weights(B.monthly_spend(T.categorize_with_bucket(T.positive_spend(clean), codes)))


def weights(spark: SparkSession, folder: str) -> DataFrame:
    """``monthly_weights``."""
    return weights_from_clean(cleaned(spark, folder), inputs.category_codes(spark, folder))


def observations(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly observations of every series in the landed responses."""
    flat = flatten_cpi_payloads(inputs.price_responses(spark, folder), keep_fetched_at=True)
    return P.monthly_observations(flat)


def cpi_series(
    spark: SparkSession,
    folder: str,
    first_published: bool = False,
    series: Iterable[str] | None = None,
    start: int = PRICE_START_YEAR,
    end: int = PRICE_END_YEAR,
) -> DataFrame:
    """``cpi_series``: mapped series, or those of them in ``series``, from ``start`` to ``end``, with buckets."""
    flat = flatten_cpi_payloads(inputs.price_responses(spark, folder), keep_fetched_at=True)
    buckets = inputs.series_buckets(spark, folder)
    if series is not None:
        buckets = buckets.where(F.col("series_id").isin(list(series)))
    return P.load_prices(flat, buckets, start, end, first_published=first_published)


def cpi_norm(spark: SparkSession, folder: str) -> DataFrame:
    """``cpi_norm``: each bucket's prices normalised to 100 in its first month."""
    return P.normalize_cpi(cpi_series(spark, folder))


def materialized(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a table under a fresh run folder and read it back.

    Jobs use it for a relation they read more than once, so its upstream plan
    (the scan and aggregation of all transactions) runs once, and the lineage
    of later stages starts at the written table.
    """
    store = TableStore(spark, run_folder(spark, f"work-{name}"))
    store.write(df, name)
    return store.read(name)


def index_from(weights_df: DataFrame, norm: DataFrame) -> DataFrame:
    return I.personal_index(weights_df, norm)


def index(spark: SparkSession, folder: str) -> DataFrame:
    """``personal_index`` computed from the landed inputs."""
    return I.personal_index(weights(spark, folder), cpi_norm(spark, folder))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the same chains, over the landed tables
# registered as views under their names. Jobs' tests compare against it.
# ---------------------------------------------------------------------------

TRANSACTIONS_RAW_CTE = r"""
parsed AS (
  SELECT
    CASE WHEN regexp_full_match(trans_date_trans_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(replace(trans_date_trans_time, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS date,
    coalesce(cc_num, 'nan') AS cc_num,
    coalesce(category, 'nan') AS category,
    CASE WHEN regexp_full_match(amt, '[+-]?[0-9]+(\.[0-9]+)?') AND isfinite(TRY_CAST(amt AS DOUBLE))
         THEN TRY_CAST(amt AS DOUBLE) END AS amt
  FROM card_transactions
),
transactions_raw AS (
  SELECT CAST(date AS TIMESTAMP) AS date, cc_num, category, amt FROM parsed
  WHERE date IS NOT NULL AND amt IS NOT NULL
)"""

TRANSACTIONS_CTE = TRANSACTIONS_RAW_CTE + r""",
transactions AS (
  SELECT t.date, t.cc_num, c.detail_category AS category, t.amt AS spend
  FROM transactions_raw t LEFT JOIN category_codes c ON t.category = c.raw_code
  WHERE t.amt > 0
)"""

PURCHASES_CTE = TRANSACTIONS_CTE + r""",
detail_buckets AS (SELECT detail_category, min(bucket) AS bucket FROM category_codes GROUP BY detail_category),
purchases AS (
  SELECT t.date, t.cc_num, t.category AS detail_category, coalesce(d.bucket, 'Other') AS bucket, t.spend
  FROM transactions t LEFT JOIN detail_buckets d ON t.category = d.detail_category
)"""

WEIGHTS_CTE = PURCHASES_CTE + r""",
monthly_spend AS (
  SELECT cc_num, CAST(date_trunc('month', date) AS DATE) AS month, bucket AS category, detail_category,
         sum(spend) AS spend
  FROM purchases GROUP BY cc_num, CAST(date_trunc('month', date) AS DATE), bucket, detail_category
),
monthly_weights AS (
  SELECT *, sum(spend) OVER (PARTITION BY cc_num, month) AS total_month,
         spend / sum(spend) OVER (PARTITION BY cc_num, month) AS weight
  FROM monthly_spend
),
base_month AS (SELECT cc_num, min(month) AS month FROM monthly_weights GROUP BY cc_num),
base_weights AS (
  SELECT w.cc_num, w.category, w.detail_category, w.weight AS w0
  FROM monthly_weights w JOIN base_month b ON w.cc_num = b.cc_num AND w.month = b.month
)"""

OBSERVATIONS_CTE = r"""
accepted AS (
  SELECT response_id, fetched_at, body FROM price_responses
  WHERE coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.Results.series') = 'ARRAY' END, false)
),
series_rows AS (
  SELECT response_id, fetched_at, unnest(json_extract(body, '$.Results.series[*]')) AS s FROM accepted
),
data_rows AS (
  SELECT response_id, fetched_at, s ->> 'seriesID' AS series_id, unnest(json_extract(s, '$.data[*]')) AS d
  FROM series_rows
),
flat AS (
  SELECT response_id, fetched_at, series_id, d ->> 'year' AS year, d ->> 'period' AS period, d ->> 'value' AS value
  FROM data_rows
),
valid_obs AS (
  SELECT series_id,
         make_date(CAST(year AS INTEGER), CAST(substr(period, 2, 2) AS INTEGER), 1) AS month,
         CAST(value AS DOUBLE) AS value, fetched_at, response_id
  FROM flat
  WHERE regexp_full_match(period, 'M(0[1-9]|1[0-2])') AND regexp_full_match(year, '[0-9]{4}')
    AND regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?') AND isfinite(TRY_CAST(value AS DOUBLE))
),
monthly_obs AS (
  SELECT series_id, month, arg_max(value, (fetched_at, response_id)) AS value
  FROM valid_obs GROUP BY series_id, month
)"""

PRICES_CTE = OBSERVATIONS_CTE + r""",
cpi_series AS (
  SELECT o.month, o.series_id, b.bucket AS category, o.value
  FROM monthly_obs o JOIN series_buckets b ON o.series_id = b.series_id
  WHERE year(o.month) BETWEEN 2018 AND 2030
),
cpi_base AS (
  SELECT category, min(month) AS base_month, arg_min(value, month) AS base_val FROM cpi_series GROUP BY category
),
cpi_norm AS (
  SELECT c.category, c.month, c.value / b.base_val * 100.0 AS cpi_index
  FROM cpi_series c JOIN cpi_base b ON c.category = b.category
)"""

INDEX_CTE = WEIGHTS_CTE + "," + PRICES_CTE + r""",
active_months AS (SELECT DISTINCT cc_num, month FROM monthly_weights),
personal_index AS (
  SELECT u.cc_num, u.month,
         CAST(round(CAST(sum(b.w0 * n.cpi_index) AS DECIMAL(38,10)), 2) AS DOUBLE) AS personal_cpi
  FROM active_months u
  JOIN base_weights b ON u.cc_num = b.cc_num
  JOIN cpi_norm n ON n.category = b.category AND n.month = u.month
  GROUP BY u.cc_num, u.month
)"""
