"""Headered CSV files of card transactions, as exported by the card network.

Spark binds a header to columns by position, using the first file's header for
every file, so exports whose column order differs would silently shift. Here
each file's own header is read first; files with the same header are then read
together, with the columns that their header gives.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketcpi.schemas import RAW_TEXT_COLUMNS


def _header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Column names in the first line of a file, compressed or not."""
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    stream = jpath.getFileSystem(conf).open(jpath)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(jpath)
    reader = jvm.java.io.BufferedReader(
        jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
    )
    try:
        line = reader.readLine()
    finally:
        reader.close()
    return tuple(next(csv.reader([(line or "").removeprefix("﻿")]), ()))


def read_transactions_csv(spark: SparkSession, paths: str | Iterable[str], multi_line: bool = True) -> DataFrame:
    """Read headered CSV files and keep the four used columns as raw text.

    Quoted fields may hold commas, doubled quotes and line breaks; leading and
    trailing spaces are kept; other columns are ignored, however many. A header
    that comes again inside a file is no data. A file whose first line lacks a
    used name is an error; an empty file has no rows. With ``multi_line`` off,
    large files are split among tasks, which needs fields without line breaks.
    """
    files = spark.read.text([paths] if isinstance(paths, str) else list(paths)).inputFiles()
    by_header = defaultdict(list)
    for uri in files:
        # Spark lists files as encoded URIs but takes plain paths.
        path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri)).toString()
        by_header[_header(spark, path)].append(path)
    by_header.pop((), None)
    parts = []
    for header, members in by_header.items():
        if missing := [name for name in RAW_TEXT_COLUMNS if name not in header]:
            raise ValueError(f"{members[0]} has no column {', '.join(missing)} in its first line")
        positional = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(header))])
        rows = (
            spark.read.schema(positional)
            .option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", multi_line)
            .option("maxColumns", max(20_480, 2 * len(header)))
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(members)
            .select(*(F.col(f"_c{header.index(name)}").alias(name) for name in RAW_TEXT_COLUMNS))
        )
        again = reduce(lambda a, b: a & b, (F.col(name).eqNullSafe(F.lit(name)) for name in RAW_TEXT_COLUMNS))
        parts.append(rows.where(~again))
    if not parts:
        return spark.createDataFrame([], T.StructType([T.StructField(n, T.StringType()) for n in RAW_TEXT_COLUMNS]))
    return reduce(DataFrame.unionByName, parts)
