"""Joins against a side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast to every task. The
# dimension tables are far below it; beyond it the join shuffles both sides
# and adaptive execution splits skewed keys.
BROADCAST_ROW_LIMIT = 1_000_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows.

    Counts at most ``max_rows + 1`` rows, so the check stays cheap even when
    the frame turns out to be large.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows."""
    return F.broadcast(df) if is_small(df, max_rows) else df
