"""Jobs over landed price-API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketcpi.operators import prices as P
from basketcpi.plans import common
from basketcpi.plans.common import OBSERVATIONS_CTE, PRICES_CTE
from basketcpi.sources import inputs
from basketcpi.sources import price_payloads as PP
from basketcpi.sources.storage import TableStore


def load_prices(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Set rejected responses aside and store the monthly price table ``cpi_series``."""
    store = store or common.warehouse(spark)
    responses = inputs.price_responses(spark, folder)
    store.write(PP.rejected_cpi_payloads(responses), "rejected_price_responses")
    store.write(common.cpi_series(spark, folder), "cpi_series")
    return store.read("cpi_series")


def flatten_cpi_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """One row per reported observation of every accepted response."""
    return PP.flatten_cpi_payloads(inputs.price_responses(spark, folder))


def rejected_cpi_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Responses without usable results."""
    return PP.rejected_cpi_payloads(inputs.price_responses(spark, folder))


def monthly_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly observations, latest fetch winning, for every series and year."""
    return common.observations(spark, folder)


def select_series(spark: SparkSession, folder: str) -> DataFrame:
    """Observations of the mapped series within the loaded year range."""
    return P.select_series(common.observations(spark, folder), inputs.series_buckets(spark, folder))


def label_series(spark: SparkSession, folder: str) -> DataFrame:
    """Every monthly observation with its bucket; unmapped series are Other."""
    return P.label_series(common.observations(spark, folder), inputs.series_buckets(spark, folder))


def cpi_base_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each bucket's first priced month."""
    return P.cpi_base_month(common.cpi_series(spark, folder))


def cpi_base_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each bucket's value in its first priced month."""
    return P.cpi_base_values(common.cpi_series(spark, folder))


def normalize_cpi(spark: SparkSession, folder: str) -> DataFrame:
    """``cpi_norm``."""
    return common.cpi_norm(spark, folder)


def headline_cpi(spark: SparkSession, folder: str) -> DataFrame:
    """The official all-items index by month."""
    return P.headline_cpi(common.cpi_norm(spark, folder))


FLATTEN_CPI_PAYLOADS_SQL = f"WITH {OBSERVATIONS_CTE} SELECT response_id, series_id, year, period, value FROM flat"

REJECTED_CPI_PAYLOADS_SQL = """
SELECT response_id, fetched_at,
       CASE WHEN json_valid(body) THEN json_extract_string(body, '$.status') END AS status
FROM price_responses
WHERE NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.Results.series') = 'ARRAY' END, false)"""

MONTHLY_OBSERVATIONS_SQL = f"WITH {OBSERVATIONS_CTE} SELECT series_id, month, value FROM monthly_obs"

SELECT_SERIES_SQL = f"""WITH {OBSERVATIONS_CTE}
SELECT series_id, month, value FROM monthly_obs
WHERE series_id IN (SELECT series_id FROM series_buckets) AND year(month) BETWEEN 2018 AND 2030"""

LABEL_SERIES_SQL = f"""WITH {OBSERVATIONS_CTE}
SELECT o.series_id, o.month, coalesce(b.bucket, 'Other') AS category, o.value
FROM monthly_obs o LEFT JOIN series_buckets b ON o.series_id = b.series_id"""

LOAD_PRICES_SQL = f"WITH {PRICES_CTE} SELECT month, series_id, category, value FROM cpi_series"

CPI_BASE_MONTH_SQL = f"WITH {PRICES_CTE} SELECT category, base_month FROM cpi_base"

CPI_BASE_VALUES_SQL = f"WITH {PRICES_CTE} SELECT category, base_month, base_val FROM cpi_base"

NORMALIZE_CPI_SQL = f"WITH {PRICES_CTE} SELECT category, month, cpi_index FROM cpi_norm"

HEADLINE_CPI_SQL = f"WITH {PRICES_CTE} SELECT month, cpi_index FROM cpi_norm WHERE category = 'Other'"
