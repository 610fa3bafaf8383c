"""Joins against a small side: broadcast only when its size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest table broadcast on the library's own decision (rows).
BROADCAST_ROWS = 100_000


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``small`` marked for broadcast if it holds at most ``max_rows`` rows, else unchanged.

    The size is checked by counting at most ``max_rows + 1`` rows; beyond the bound the
    join is left to the planner (a shuffle join, or a runtime broadcast under Spark's own
    byte threshold).
    """
    return F.broadcast(small) if small.limit(max_rows + 1).count() <= max_rows else small
