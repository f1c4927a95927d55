"""Broadcast hints behind a check of the size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a table that may be broadcast: 2 million hashes take some 50 MB.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``table`` with a broadcast hint when its counted rows fit ``max_rows``; else left to ordinary joins."""
    return F.broadcast(table) if table.limit(max_rows + 1).count() <= max_rows else table
