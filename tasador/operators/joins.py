"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count we hand to every executor as a broadcast side.
DEFAULT_BROADCAST_ROWS = 2_000_000


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Marks ``df`` for broadcast if it has at most ``max_rows`` rows.

    The count is one cheap aggregate job over a side that is expected to be
    small; beyond the bound the frame is returned unmarked, and the join falls
    back to a shuffle join (with adaptive skew handling). Returns the frame and
    whether it was marked.
    """
    n = df.limit(max_rows + 1).count()
    if n <= max_rows:
        return F.broadcast(df), True
    return df, False
