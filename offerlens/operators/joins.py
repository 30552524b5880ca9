"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when a count proves it holds at most ``max_rows`` rows.

    The count runs one small job on the candidate side only.  A larger side is
    returned unmarked and joined by shuffle; adaptive execution may still
    broadcast it if its shuffled size turns out small.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
