"""Monthly official price series, labelled by bucket and normalised to 100."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketcpi.functions import parse_decimal_text
from basketcpi.taxonomy import DEFAULT_BUCKET, HEADLINE_BUCKET, PRICE_END_YEAR, PRICE_START_YEAR

_MONTHLY_PERIOD = r"^M(0[1-9]|1[0-2])\z"
_YEAR = r"^[0-9]{4}\z"


def monthly_observations(flat: DataFrame, first_published: bool = False) -> DataFrame:
    """Monthly periods with numeric values, one per series and month.

    Input is ``flatten_cpi_payloads(..., keep_fetched_at=True)``. Only periods
    ``M01``..``M12`` are kept (annual ``M13`` and half-year ``S01``/``S02`` are
    not months); values must be finite decimal text (``'-'`` is dropped). When
    several responses report the same series and month, the latest fetch wins,
    ties going to the larger response id; with ``first_published`` the earliest
    one wins, and the smaller id.
    """
    valid = flat.where(F.col("period").rlike(_MONTHLY_PERIOD) & F.col("year").rlike(_YEAR)).select(
        "series_id",
        F.make_date(
            F.col("year").cast("int"), F.substring("period", 2, 2).cast("int"), F.lit(1)
        ).alias("month"),
        parse_decimal_text("value").alias("value"),
        F.struct("fetched_at", "response_id").alias("_fetch"),
    ).where(F.col("value").isNotNull())
    pick = F.min_by if first_published else F.max_by
    return valid.groupBy("series_id", "month").agg(pick("value", "_fetch").alias("value"))


def _series_ids_frame(series: DataFrame | Iterable[str], spark) -> DataFrame:
    if isinstance(series, DataFrame):
        return series.select("series_id")
    return spark.createDataFrame([(s,) for s in series], "series_id string")


def select_series(
    obs: DataFrame,
    series: DataFrame | Iterable[str],
    start: int = PRICE_START_YEAR,
    end: int = PRICE_END_YEAR,
) -> DataFrame:
    """Observations of the listed series within the inclusive year range.

    The range decides each bucket's first loaded month and so its price base.
    """
    ids = _series_ids_frame(series, obs.sparkSession).distinct()
    in_range = obs.where(F.year("month").between(start, end))
    return in_range.join(ids, "series_id", "left_semi")


def label_series(obs: DataFrame, series_map: DataFrame, default: str = DEFAULT_BUCKET) -> DataFrame:
    """Attach the bucket of each observation's series; unlisted series get ``default``."""
    lookup = series_map.select("series_id", F.col("bucket").alias("_bucket"))
    return obs.join(lookup, "series_id", "left").select(
        "series_id", "month", F.coalesce("_bucket", F.lit(default)).alias("category"), "value"
    )


def load_prices(
    flat: DataFrame,
    series_map: DataFrame,
    start: int = PRICE_START_YEAR,
    end: int = PRICE_END_YEAR,
    first_published: bool = False,
) -> DataFrame:
    """The stored ``cpi_series``: one value per mapped series and month, with its bucket."""
    selected = select_series(monthly_observations(flat, first_published), series_map, start, end)
    return label_series(selected, series_map).select("month", "series_id", "category", "value")


def cpi_base_month(cpi_series: DataFrame) -> DataFrame:
    """Each bucket's first priced month: its price base."""
    return cpi_series.groupBy("category").agg(F.min("month").alias("base_month"))


def cpi_base_values(cpi_series: DataFrame) -> DataFrame:
    """Each bucket's base month and its value there, the divisor of normalisation."""
    return cpi_series.groupBy("category").agg(
        F.min("month").alias("base_month"), F.min_by("value", "month").alias("base_val")
    )


def normalize_cpi(cpi_series: DataFrame) -> DataFrame:
    """``cpi_norm``: each bucket's value over its base value, times 100, unrounded.

    The base (first month) and its value come from windows over the bucket, so
    the prices are read once. Two series priced into one bucket would give one
    bucket two values in a month; that is an error, not two rows.
    """
    bucket = Window.partitionBy("category")
    per_month = Window.partitionBy("category", "month")
    checked = cpi_series.withColumn("_n", F.count(F.lit(1)).over(per_month)).withColumn(
        "value",
        F.when(F.col("_n") == 1, F.col("value")).otherwise(
            F.raise_error(F.concat(F.lit("two price series in one bucket: "), F.col("category")))
        ),
    )
    based = checked.withColumn("_base_val", F.min_by("value", "month").over(bucket))
    return based.select(
        "category", "month", (F.try_divide(F.col("value"), F.col("_base_val")) * F.lit(100.0)).alias("cpi_index")
    )


def headline_cpi(cpi_norm: DataFrame, category: str = HEADLINE_BUCKET) -> DataFrame:
    """The official all-items index by month."""
    return cpi_norm.where(F.col("category") == category).select("month", "cpi_index")
