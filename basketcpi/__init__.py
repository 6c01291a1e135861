"""Personal price indexes over card spending, built on Spark DataFrames.

The package turns raw card transactions into per-user spending baskets, prices
them with official consumer price series, forecasts each user's index and
answers what-if price shocks, for every user at once.

Layout:

- ``functions``: column expressions (strict parsing, rounding, size-checked lookups).
- ``sources``: readers for landed inputs and the versioned table store.
- ``operators``: ``DataFrame -> DataFrame`` building blocks.
- ``plans``: jobs that compose operators over a folder of input tables.
- ``streaming``: Structured Streaming ingestion and incremental maintenance.
"""

__version__ = "0.1.0"
