"""Putting a small per-group statistic back on every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest statistics table that is broadcast to every task; above it the join shuffles.
BROADCAST_ROW_LIMIT = 200_000


def attach_group_stats(
    df: DataFrame, stats: DataFrame, on: list[str] | Column, limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Left-join ``stats`` (one row per key) to ``df``.

    The statistics are computed once and kept; their row count is checked before they are
    broadcast, so the large side is never shuffled for a small table and a large table is never
    broadcast. Rows with a null key keep null statistics.
    """
    stats = stats.persist()
    n = stats.count()
    side = F.broadcast(stats) if n <= limit else stats
    return df.join(side, on=on, how="left")
