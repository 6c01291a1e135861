"""Landed responses of the official price-index API.

Each response row carries the JSON body as text. Bodies are parsed as variants,
so one cut off mid-text or of the wrong shape is recognised without failing the
job, and only the fields used are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

class RejectedPayloads(RuntimeError):
    """Raised in strict mode when some responses carry no usable results."""


def decode_payloads(responses: DataFrame, body: str = "body") -> DataFrame:
    """Add ``accepted``, ``series`` and ``status`` to every response row.

    A response is accepted when its whole body is one valid JSON value with a list at
    ``Results.series``; an empty list is still accepted. Each entry of the list
    is decoded on its own, so a malformed one costs only itself. ``status`` is
    the top-level status text, whatever else the body holds.
    """
    # Parsing stops where a value ends. What follows it can close an array or an
    # object around it too early, or go on with another item, but not both.
    alone = (F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit("}"))).isNotNull())
    json = F.when(alone, F.try_parse_json(F.col(body)))
    series = F.try_variant_get(json, "$.Results.series", "array<variant>")
    return responses.withColumns({
        "series": series, "accepted": series.isNotNull(), "status": F.try_variant_get(json, "$.status", "string")
    })


def rejected_cpi_payloads(responses: DataFrame) -> DataFrame:
    """Responses without usable results, with their top-level status text."""
    return decode_payloads(responses).where(~F.col("accepted")).select("response_id", "fetched_at", "status")


def flatten_cpi_payloads(responses: DataFrame, strict: bool = False, keep_fetched_at: bool = False) -> DataFrame:
    """One row per reported observation of every accepted response.

    ``year``, ``period`` and ``value`` stay text exactly as reported, annual and
    half-year periods included. Rejected responses give no rows; with
    ``strict=True`` the job fails on the first one instead.
    """
    decoded = decode_payloads(responses)
    if strict:
        decoded = decoded.withColumn(
            "accepted",
            F.when(F.col("accepted"), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("price response without results: "), F.col("response_id").cast("string")))
            ),
        )
    extra = ["fetched_at"] if keep_fetched_at else []
    series = decoded.where(F.col("accepted")).select(
        "response_id", *extra, F.explode("series").alias("s")
    )
    obs = series.select(
        "response_id", *extra, F.try_variant_get("s", "$.seriesID", "string").alias("series_id"),
        F.explode(F.try_variant_get("s", "$.data", "array<variant>")).alias("d"),
    )
    return obs.select(
        "response_id",
        "series_id",
        *(F.try_variant_get("d", f"$.{name}", "string").alias(name) for name in ("year", "period", "value")),
        *extra,
    )
