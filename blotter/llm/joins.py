"""Joins whose smaller side is broadcast only after its rows were counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import cut_lineage

BROADCAST_ROWS = 500_000


def written(rows: DataFrame) -> tuple[DataFrame, bool]:
    """`rows` written to the shared folder, and whether they are few enough to broadcast (narrow rows only)."""
    rows = cut_lineage(rows)
    return rows, rows.count() <= BROADCAST_ROWS


def join_counted(large: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join `small` by broadcast if it has at most BROADCAST_ROWS rows, else by a shuffle that Spark can split."""
    small, few = written(small)
    return large.join(F.broadcast(small) if few else small, on, how)
