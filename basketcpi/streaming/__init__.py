"""Structured Streaming jobs over landed card-transaction files.

Landed files are read as a file stream, oldest first, a bounded number of
files per micro-batch. Progress lives in the query's checkpoint folder, so a
stopped job restarted on the same folders resumes where it stopped. No
watermark is set anywhere: purchases can land months after they were made, and
every late row must still count.
"""

from basketcpi.streaming.jobs import (
    current_monthly_spend,
    ingest_transactions,
    landed_stream,
    maintain_monthly_spend,
    maintain_personal_index,
)

__all__ = [
    "current_monthly_spend",
    "ingest_transactions",
    "landed_stream",
    "maintain_monthly_spend",
    "maintain_personal_index",
]
