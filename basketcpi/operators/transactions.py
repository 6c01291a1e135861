"""Cleaning and categorising card transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketcpi.functions import is_decimal_text, is_purchase_time, month_of, parse_amount, parse_purchase_time, text_or_nan
from basketcpi.schemas import RAW_TEXT_COLUMNS
from basketcpi.taxonomy import DEFAULT_BUCKET


def raw_text(landed: DataFrame, *more: str) -> DataFrame:
    """The four used columns of landed transactions, bound by name, as text, and ``more`` as they are."""
    return landed.select(*[F.col(c).cast("string").alias(c) for c in RAW_TEXT_COLUMNS], *more)


def clean_transactions(raw: DataFrame, *more: str) -> DataFrame:
    """Parse time and amount, keep ids and codes verbatim, drop rows that fail.

    There is no deduplication, trimming or case folding: repeated rows are
    separate purchases, and ``'93..'`` and ``'0093..'`` are different cards.
    A missing card number or code becomes the text ``'nan'``. Columns named in
    ``more`` pass unchanged, here and in the steps that follow.

    The validity test runs first and the kept rows are then cast without
    further checks, so each regular expression is evaluated once per row even
    after the optimizer pushes later filters (such as ``amt > 0``) into the
    scan stage.
    """
    valid = raw.where(is_purchase_time("trans_date_trans_time") & is_decimal_text("amt"))
    return valid.select(
        F.col("trans_date_trans_time").try_cast("timestamp_ntz").alias("date"),
        text_or_nan("cc_num").alias("cc_num"),
        text_or_nan("category").alias("category"),
        F.col("amt").try_cast("double").alias("amt"),
        *more,
    )


def invalid_transactions(landed: DataFrame) -> DataFrame:
    """Landed rows that cleaning drops, with which of time and amount failed."""
    flagged = landed.select(
        "trans_num",
        "trans_date_trans_time",
        "cc_num",
        "category",
        "amt",
        "source_file",
        parse_purchase_time("trans_date_trans_time").isNull().alias("bad_time"),
        parse_amount("amt").isNull().alias("bad_amount"),
    )
    return flagged.where(F.col("bad_time") | F.col("bad_amount"))


def positive_spend(txns: DataFrame, *more: str) -> DataFrame:
    """Purchases only: ``amt > 0`` becomes ``spend``; refunds are dropped, not netted."""
    return txns.where(F.col("amt") > 0).select("date", "cc_num", "category", F.col("amt").alias("spend"), *more)


def code_lookup(codes: DataFrame) -> DataFrame:
    """``raw_code -> detail_category`` from the code table."""
    return codes.select("raw_code", "detail_category")


def detail_bucket_lookup(codes: DataFrame) -> DataFrame:
    """``detail_category -> bucket``, one bucket per detail category."""
    return codes.groupBy("detail_category").agg(F.min("bucket").alias("bucket"))


def code_bucket_lookup(codes: DataFrame) -> DataFrame:
    """``raw_code -> (detail_category, bucket)``: both lookups in one small table."""
    return code_lookup(codes).join(detail_bucket_lookup(codes), "detail_category", "left")


def categorize_with_bucket(purchases: DataFrame, codes: DataFrame, *more: str, default: str = DEFAULT_BUCKET) -> DataFrame:
    """:func:`categorize` then :func:`assign_bucket`, as one lookup join.

    The code table is small, so the combined lookup is broadcast whenever its
    size estimate is under Spark's broadcast threshold and the purchases are
    never shuffled for it. An unknown code gets a null detail category and the
    ``default`` bucket, exactly as the two-step chain gives.
    """
    lookup = code_bucket_lookup(codes)
    joined = purchases.join(lookup, purchases["category"] == lookup["raw_code"], "left")
    return joined.select(
        "date",
        "cc_num",
        lookup["detail_category"].alias("detail_category"),
        F.coalesce(lookup["bucket"], F.lit(default)).alias("bucket"),
        "spend",
        *more,
    )


def categorize(purchases: DataFrame, codes: DataFrame) -> DataFrame:
    """Replace the raw code in ``category`` by its detail category.

    Matching is exact (case and spaces count); unknown codes give a null
    category and the row stays.
    """
    lookup = code_lookup(codes)
    joined = purchases.join(lookup, purchases["category"] == lookup["raw_code"], "left")
    return joined.select("date", "cc_num", F.col("detail_category").alias("category"), "spend")


def assign_bucket(categorized: DataFrame, codes: DataFrame, default: str = DEFAULT_BUCKET) -> DataFrame:
    """Attach the price bucket of each purchase's detail category.

    A null or unlisted detail category goes to ``default``.
    """
    lookup = detail_bucket_lookup(codes)
    joined = categorized.join(lookup, categorized["category"] == lookup["detail_category"], "left")
    return joined.select(
        "date",
        "cc_num",
        categorized["category"].alias("detail_category"),
        F.coalesce(lookup["bucket"], F.lit(default)).alias("bucket"),
        "spend",
    )


def for_users(df: DataFrame, users: DataFrame, key: str = "cc_num") -> DataFrame:
    """Rows of ``df`` whose ``key`` equals, exactly, a ``key`` of ``users``.

    A semi join: each row appears once however often its user is listed.
    """
    return df.join(users.select(key).where(F.col(key).isNotNull()), key, "left_semi")


def first_transactions(categorized: DataFrame, n: int = 50) -> DataFrame:
    """Each user's earliest ``n`` purchases, ranked by date, category (nulls first), spend.

    The rank filter becomes a per-partition group limit before the shuffle, so
    a card with millions of purchases ships at most ``n`` rows per input
    partition.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    order = Window.partitionBy("cc_num").orderBy(
        F.col("date").asc(), F.col("category").asc_nulls_first(), F.col("spend").asc()
    )
    ranked = categorized.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= n).select(
        "cc_num", F.col("rank").cast("int").alias("rank"), "date", "category", "spend"
    )


def repair_deliveries(landed: DataFrame) -> DataFrame:
    """Landed transactions with split card numbers joined and repeated deliveries taken out.

    White space around a card number goes; leading zeros stay. Of rows that then
    agree in all but file and landing time, one stays, with its first delivery.
    Equal rows are combined before the shuffle, so a very common one weighs little.
    """
    whole = landed.withColumn("cc_num", F.regexp_replace("cc_num", r"^\s+|\s+\z", ""))
    content = [c for c in landed.columns if c not in ("source_file", "landed_at")]
    first = F.min(F.struct("landed_at", "source_file")).alias("_first")
    return whole.groupBy(*content).agg(first).select(*content, "_first.source_file", "_first.landed_at")


def landing_audit(landed: DataFrame) -> DataFrame:
    """Per landed file: rows received, unusable or delivered before, what repeats add to spend, and months reached.

    Rows with the same content in all columns but file and landing time are one
    delivery and its repeats; the first by landing time and then file name is the
    delivery. Equal rows of a file are counted before contents are compared, so a
    very common row weighs no more than the number of files that hold it.
    """
    content = [c for c in landed.columns if c not in ("source_file", "landed_at")]
    counted = landed.groupBy(*content, "source_file", "landed_at").agg(F.count("*").alias("n"))
    place = F.row_number().over(Window.partitionBy(*content).orderBy("landed_at", "source_file"))
    time, amount = parse_purchase_time("trans_date_trans_time"), parse_amount("amt")
    usable = F.col("_time").isNotNull() & F.col("_amount").isNotNull()
    rows = counted.withColumns({"_time": time, "_amount": amount, "_repeated": F.col("n") - (place == 1).cast("int")})
    return rows.groupBy("source_file").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(usable, 0).otherwise(F.col("n"))).alias("rejected"),
        F.sum("_repeated").alias("repeated"),
        F.sum(F.when(usable & (F.col("_amount") > 0), F.col("_repeated") * F.col("_amount")).otherwise(0.0)).alias("repeated_spend"),
        F.min(F.when(usable, month_of("_time"))).alias("first_month"),
        F.max(F.when(usable, month_of("_time"))).alias("last_month"),
    )
