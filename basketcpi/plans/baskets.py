"""Jobs over spending weights and baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketcpi.operators import baskets as B
from basketcpi.plans import common
from basketcpi.plans.common import WEIGHTS_CTE
from basketcpi.sources.storage import TableStore

BASKET_TABLES = ("monthly_weights", "base_month", "base_weights")


def store_baskets(store: TableStore, weights: DataFrame) -> None:
    """Write the three basket relations, then read them back by name."""
    store.write(weights, "monthly_weights")
    stored = store.read("monthly_weights")
    store.write(B.base_month(stored), "base_month")
    store.write(B.base_weights(stored), "base_weights")


def build_baskets(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Store monthly weights, base months and base baskets; return the baskets.

    The three relations are also registered as temporary views by name.
    """
    store = store or common.warehouse(spark)
    store_baskets(store, common.weights(spark, folder))
    store.register_views(BASKET_TABLES)
    return store.read("base_weights")


def monthly_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per user, month and detail category."""
    return B.monthly_spend(common.bucketed(spark, folder))


def monthly_weights(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Store and return ``monthly_weights``."""
    store = store or common.warehouse(spark)
    store.write(common.weights(spark, folder), "monthly_weights")
    return store.read("monthly_weights")


def base_month(spark: SparkSession, folder: str) -> DataFrame:
    return B.base_month(common.weights(spark, folder))


def active_months(spark: SparkSession, folder: str) -> DataFrame:
    return B.active_months(common.weights(spark, folder))


def user_categories(spark: SparkSession, folder: str) -> DataFrame:
    return B.user_categories(common.weights(spark, folder))


def monthly_bucket_weights(spark: SparkSession, folder: str) -> DataFrame:
    return B.monthly_bucket_weights(common.weights(spark, folder))


def weights_pivot_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean weight per bucket and month, gaps filled with 0 (the static chart)."""
    return B.weights_pivot(common.weights(spark, folder), agg="mean", fill=0.0)


def weights_pivot_sum(spark: SparkSession, folder: str) -> DataFrame:
    """True bucket shares per month, gaps filled with 0."""
    return B.weights_pivot(common.weights(spark, folder), agg="sum", fill=0.0)


def weights_pivot_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Mean weight per bucket and month, gaps left null (the dashboard)."""
    return B.weights_pivot(common.weights(spark, folder), agg="mean", fill=None)


def base_basket_by_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return B.base_basket_by_bucket(B.base_weights(common.weights(spark, folder)))


def _pivot_sql(fn: str, fill: bool) -> str:
    cols = []
    for bucket, name in (("Groceries", "groceries"), ("Restaurants & Dining", "restaurants_dining"),
                         ("Gas & Transport", "gas_transport"), ("Health & Fitness", "health_fitness"),
                         ("Other", "other")):
        expr = f"{fn}(CASE WHEN category = '{bucket}' THEN weight END)"
        cols.append(f"coalesce({expr}, 0.0) AS {name}" if fill else f"{expr} AS {name}")
    return f"WITH {WEIGHTS_CTE} SELECT cc_num, month, {', '.join(cols)} FROM monthly_weights GROUP BY cc_num, month"


BUILD_BASKETS_SQL = f"WITH {WEIGHTS_CTE} SELECT cc_num, category, detail_category, w0 FROM base_weights"
MONTHLY_SPEND_SQL = f"WITH {WEIGHTS_CTE} SELECT cc_num, month, category, detail_category, spend FROM monthly_spend"
MONTHLY_WEIGHTS_SQL = f"WITH {WEIGHTS_CTE} SELECT * FROM monthly_weights"
BASE_MONTH_SQL = f"WITH {WEIGHTS_CTE} SELECT cc_num, month FROM base_month"
ACTIVE_MONTHS_SQL = f"WITH {WEIGHTS_CTE} SELECT DISTINCT cc_num, month FROM monthly_weights"
USER_CATEGORIES_SQL = f"""WITH {WEIGHTS_CTE}
SELECT cc_num, list_sort(list(DISTINCT category)) AS categories FROM monthly_weights GROUP BY cc_num"""
MONTHLY_BUCKET_WEIGHTS_SQL = f"""WITH {WEIGHTS_CTE}
SELECT cc_num, month, category, sum(weight) AS weight FROM monthly_weights GROUP BY cc_num, month, category"""
WEIGHTS_PIVOT_MEAN_SQL = _pivot_sql("avg", True)
WEIGHTS_PIVOT_SUM_SQL = _pivot_sql("sum", True)
WEIGHTS_PIVOT_DASHBOARD_SQL = _pivot_sql("avg", False)
BASE_BASKET_BY_BUCKET_SQL = f"""WITH {WEIGHTS_CTE}
SELECT cc_num, category, sum(w0) AS w0 FROM base_weights GROUP BY cc_num, category"""
