"""Per-user forecasts of the personal index.

Plan shape: the index is gap-filled with Spark windows, each user's filled
series becomes one array (one value per calendar month of their span, so its
size is bounded by the calendar, not by how much the user spends), and a single
``mapInPandas`` stage, spread evenly over the cores, fits and forecasts every
series of an Arrow batch at once with the vectorised kernel in
:mod:`basketcpi.operators.sarima`. The arrays are then exploded back to rows. Routing (flat forecast for short or failed series)
happens inside the same pass, so there is no union or re-join of methods.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketcpi.operators import sarima
from basketcpi.operators.reports import history_span
from basketcpi.taxonomy import FORECAST_STEPS, MIN_FIT_POINTS, MIN_POINTS, Z_95

SARIMA = "sarima"
NAIVE_SHORT = "naive_short"
NAIVE_FALLBACK = "naive_fallback"

# Points needed for a forecast with given coefficients: one differenced value.
MIN_FIXED_POINTS = sarima.DIFF_LAG + 1

KERNEL_OUTPUT = T.StructType([
    T.StructField("cc_num", T.StringType()),
    T.StructField("first_month", T.DateType()),
    T.StructField("n_points", T.IntegerType()),
    T.StructField("method", T.StringType()),
    T.StructField("fitted", T.BooleanType()),
    T.StructField("last_value", T.DoubleType()),
    T.StructField("phi", T.DoubleType()),
    T.StructField("theta", T.DoubleType()),
    T.StructField("seasonal_theta", T.DoubleType()),
    T.StructField("sigma2", T.DoubleType()),
    T.StructField("forecast", T.ArrayType(T.DoubleType())),
    T.StructField("lower", T.ArrayType(T.DoubleType())),
    T.StructField("upper", T.ArrayType(T.DoubleType())),
])

FORECAST_COLUMNS = ("cc_num", "month", "forecast", "lower", "upper", "method")


def fill_months(index: DataFrame) -> DataFrame:
    """Every month from each user's first to last index month, carrying values forward."""
    by_user = Window.partitionBy("cc_num").orderBy("month")
    nxt = index.select("cc_num", "month", "personal_cpi", F.lead("month").over(by_user).alias("_next"))
    until = F.coalesce(F.add_months("_next", -1), F.col("month"))
    return nxt.select(
        "cc_num", F.explode(F.sequence("month", until, F.expr("INTERVAL 1 MONTH"))).alias("month"), "personal_cpi"
    )


def series_arrays(filled: DataFrame) -> DataFrame:
    """One row per user: first month and the month-ordered values of the filled series."""
    grouped = filled.groupBy("cc_num").agg(
        F.min("month").alias("first_month"),
        F.sort_array(F.collect_list(F.struct("month", "personal_cpi"))).alias("_pts"),
    )
    return grouped.select("cc_num", "first_month", F.col("_pts.personal_cpi").alias("values"))


def naive_forecast(index: DataFrame, steps: int = FORECAST_STEPS) -> DataFrame:
    """The last value repeated for ``steps`` months, with a zero-width band."""
    if steps < 1:
        raise ValueError("steps must be at least 1")
    span = history_span(index)
    ahead = span.select("cc_num", "last_month", "last_value", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("h"))
    return ahead.select(
        "cc_num",
        F.add_months("last_month", F.col("h")).alias("month"),
        F.col("last_value").alias("forecast"),
        F.col("last_value").alias("lower"),
        F.col("last_value").alias("upper"),
    )


def _kernel(steps: int, min_points: int, min_fit: int, params: tuple[float, float, float] | None, z: float):
    """Batch function for ``mapInPandas``: route, fit and forecast every series."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            values = [np.asarray(v, dtype=np.float64) for v in pdf["values"]]
            n = np.array([len(v) for v in values], dtype=np.int64)
            last = np.array([v[-1] if len(v) else np.nan for v in values])
            count = len(values)
            method = np.where(n < min_points, NAIVE_SHORT, NAIVE_FALLBACK).astype(object)
            fitted = np.zeros(count, dtype=bool)
            est = np.full((count, 4), np.nan)
            fc = np.repeat(last[:, None], steps, axis=1)
            lo = fc.copy()
            up = fc.copy()
            eligible = np.flatnonzero(n >= min_fit)
            if eligible.size:
                y, lengths = sarima.pad([values[i] for i in eligible])
                with np.errstate(all="ignore"):
                    if params is None:
                        phi, theta, stheta, sigma2, ok = sarima.fit(y, lengths)
                    else:
                        k = eligible.size
                        phi, theta, stheta = (np.full(k, float(p)) for p in params)
                        w, m = sarima.difference(y, lengths)
                        sigma2 = sarima.time_sum(w * w) / np.maximum(m, 1)
                        ok = m > 0
                    f, lower, upper = sarima.forecast(y, lengths, phi, theta, stheta, np.where(ok, sigma2, 0.0), steps, z)
                ok = ok & np.isfinite(f).all(axis=1) & np.isfinite(lower).all(axis=1) & np.isfinite(upper).all(axis=1)
                ok = ok & (lower <= f).all(axis=1) & (f <= upper).all(axis=1)
                good = eligible[ok]
                fitted[good] = True
                method[good] = SARIMA
                est[good] = np.column_stack([phi, theta, stheta, sigma2])[ok]
                fc[good] = f[ok]
                lo[good] = lower[ok]
                up[good] = upper[ok]
            yield pd.DataFrame({
                "cc_num": pdf["cc_num"].to_numpy(),
                "first_month": pdf["first_month"].to_numpy(),
                "n_points": n.astype(np.int32),
                "method": method,
                "fitted": fitted,
                "last_value": last,
                "phi": est[:, 0],
                "theta": est[:, 1],
                "seasonal_theta": est[:, 2],
                "sigma2": est[:, 3],
                "forecast": list(fc),
                "lower": list(lo),
                "upper": list(up),
            })

    return run


def _ship_package() -> None:
    """Let Python workers run the kernel without the package being installed on them."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["basketcpi"])


def fit_partitions(index: DataFrame) -> int:
    """Partitions for the model stage: at least one per core of the cluster.

    Fitting is CPU-bound while its input (one short array per user) is small,
    so adaptive execution would otherwise merge it into a few partitions and
    leave most cores idle. An explicit partition count is never merged, and a
    round-robin spread gives every task the same number of series. Spark
    sorts rows before a round-robin exchange, so a retried task after a lost
    executor gets the same rows again.
    """
    spark = index.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(shuffle, spark.sparkContext.defaultParallelism)


def run_kernel(index: DataFrame, *, steps: int = FORECAST_STEPS, partitions: int | None = None, **options) -> DataFrame:
    """Fill, fit and forecast every user's series in one pass; see :func:`forecast_series`."""
    return forecast_series(series_arrays(fill_months(index)), steps=steps, partitions=partitions, **options)


def forecast_series(
    series: DataFrame,
    steps: int = FORECAST_STEPS,
    min_points: int = MIN_POINTS,
    min_fit: int = MIN_FIT_POINTS,
    params: tuple[float, float, float] | None = None,
    z: float = Z_95,
    partitions: int | None = None,
) -> DataFrame:
    """Fit and forecast the ``values`` of every user's regular monthly series; one row per user.

    ``partitions`` sets how many tasks the model stage has; by default
    :func:`fit_partitions`. A report on a handful of users passes a small
    number so it starts no idle Python tasks.
    """
    if steps < 1:
        raise ValueError("steps must be at least 1")
    if partitions is not None and partitions < 1:
        raise ValueError("partitions must be at least 1")
    _ship_package()
    return series.repartition(partitions or fit_partitions(series)).mapInPandas(_kernel(steps, min_points, min_fit, params, z), KERNEL_OUTPUT)


def explode_forecasts(kernel_rows: DataFrame) -> DataFrame:
    """One row per user and forecast month from the kernel's arrays."""
    last = F.add_months("first_month", F.col("n_points") - 1)
    zipped = kernel_rows.select(
        "cc_num", last.alias("_last"), "method",
        F.posexplode(F.arrays_zip("forecast", "lower", "upper")).alias("_h", "_v"),
    )
    return zipped.select(
        "cc_num",
        F.add_months("_last", F.col("_h") + 1).alias("month"),
        F.col("_v.forecast").alias("forecast"),
        F.col("_v.lower").alias("lower"),
        F.col("_v.upper").alias("upper"),
        "method",
    )


def forecast_all_users(
    index: DataFrame, steps: int = FORECAST_STEPS, min_points: int = MIN_POINTS, partitions: int | None = None
) -> DataFrame:
    """Seasonal forecast for every user, flat for short or failed series.

    ``method`` is ``sarima``, ``naive_short`` (under ``min_points`` filled
    months) or ``naive_fallback`` (too short to fit, or a non-finite fit).
    ``partitions`` is passed to :func:`run_kernel`.
    """
    return explode_forecasts(run_kernel(index, steps=steps, min_points=min_points, partitions=partitions))


def backtest(index: DataFrame, steps: int = FORECAST_STEPS) -> DataFrame:
    """Forecasts of every user's last ``steps`` months from the months before, beside what happened.

    Takes users with more than ``steps`` gap-filled months. The held-out part is
    cut off before the model sees a series. Only months with an index row are
    scored. ``flat`` is the last value before, the simplest forecast there is.
    """
    series = series_arrays(fill_months(index)).where(F.size("values") > steps)
    known = series.withColumn("values", F.slice("values", F.lit(1), F.size("values") - steps))
    run = forecast_series(known, steps=steps)
    ahead = run.select(
        "cc_num", "method", F.col("last_value").alias("flat"), F.add_months("first_month", F.col("n_points")).alias("_next"),
        F.posexplode(F.arrays_zip("forecast", "lower", "upper")).alias("_h", "_v"),
    ).select(
        "cc_num", F.add_months("_next", F.col("_h")).alias("month"), (F.col("_h") + 1).alias("horizon"), "flat", "method", "_v.*"
    )
    return ahead.join(index.select("cc_num", "month", F.col("personal_cpi").alias("actual")), ["cc_num", "month"]).select(
        "cc_num", "month", "horizon", "actual", "flat", "method", "forecast", "lower", "upper",
        (F.col("forecast") - F.col("actual")).alias("error"),
        F.col("actual").between(F.col("lower"), F.col("upper")).alias("covered"),
    )


def forecast_accuracy(tested: DataFrame) -> DataFrame:
    """Mean absolute error and band coverage of a backtest per method and horizon, beside the flat forecast's error."""
    return tested.groupBy("method", "horizon").agg(
        F.count("*").alias("months"), F.avg(F.abs("error")).alias("mean_absolute_error"),
        F.avg(F.abs(F.col("flat") - F.col("actual"))).alias("flat_absolute_error"), F.avg(F.col("covered").cast("double")).alias("coverage"),
    )


def forecast_routing(index: DataFrame) -> DataFrame:
    """The method each user's forecast uses and the length that decided it."""
    return run_kernel(index).select("cc_num", "n_points", "method")


def fit_sarima(index: DataFrame) -> DataFrame:
    """Estimated coefficients and innovation variance of every fitted series."""
    return run_kernel(index).where(F.col("fitted")).select(
        "cc_num", "n_points", "phi", "theta", "seasonal_theta", "sigma2"
    )


def sarima_forecast(index: DataFrame, steps: int = FORECAST_STEPS, params: tuple[float, float, float] | None = None) -> DataFrame:
    """Model forecasts and bands of the fitted users (no flat rows).

    With ``params`` the coefficients are fixed instead of estimated and every
    series with at least one differenced point gets a forecast.
    """
    min_fit = MIN_FIT_POINTS if params is None else MIN_FIXED_POINTS
    rows = run_kernel(index, steps=steps, min_points=min_fit, min_fit=min_fit, params=params)
    return explode_forecasts(rows.where(F.col("fitted"))).drop("method")


def zero_param_forecast(index: DataFrame, steps: int = FORECAST_STEPS, z: float = Z_95) -> DataFrame:
    """Closed-form forecast with all coefficients zero, in Spark alone.

    ``forecast[h] = y[n+h-12] + y[n] - y[n-12]`` for ``h <= 12`` and a band of
    ``z * sigma * sqrt(h)`` with ``sigma^2`` the mean squared differenced value.
    Every step is a window over the user's filled series; nothing leaves the JVM.
    """
    if not 1 <= steps <= sarima.SEASON:
        raise ValueError("the closed form holds for 1..12 steps")
    filled = fill_months(index)
    by_user = Window.partitionBy("cc_num").orderBy("month")
    whole = Window.partitionBy("cc_num")
    s = sarima.SEASON
    y = F.col("personal_cpi")
    w = y - F.lag(y, 1).over(by_user) - F.lag(y, s).over(by_user) + F.lag(y, s + 1).over(by_user)
    rows = filled.select(
        "cc_num", "month", "personal_cpi",
        F.row_number().over(by_user).alias("t"),
        F.count(F.lit(1)).over(whole).alias("n"),
        F.max("month").over(whole).alias("last"),
        w.alias("w"),
    )
    stats = rows.select(
        "*",
        F.avg(F.col("w") * F.col("w")).over(whole).alias("sigma2"),
        F.max_by("personal_cpi", "t").over(whole).alias("y_n"),
        F.max(F.when(F.col("t") == F.col("n") - s, F.col("personal_cpi"))).over(whole).alias("y_n_s"),
    )
    h = F.col("t") - F.col("n") + s
    ahead = stats.where((F.col("n") >= s + 2) & (h >= 1) & (h <= steps))
    mean = F.col("personal_cpi") + F.col("y_n") - F.col("y_n_s")
    half = F.lit(z) * F.sqrt("sigma2") * F.sqrt(h.cast("double"))
    return ahead.select(
        "cc_num",
        F.add_months("last", h.cast("int")).alias("month"),
        mean.alias("forecast"),
        (mean - half).alias("lower"),
        (mean + half).alias("upper"),
    )
