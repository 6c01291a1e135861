"""Jobs: operators composed over a folder of landed input tables.

Every job takes ``(spark, folder)`` where ``folder`` holds one Parquet dataset
per input table (``card_transactions``, ``category_codes``,
``price_responses``, ``series_buckets``, ``scenario_requests``) and returns a
lazy ``DataFrame``. Jobs that store relations write them under a fresh run
folder below ``spark.checkpoint.dir``.
"""
