"""Counts of the same rows by many groupings, from one scan."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.session import new_folder


class Tallies:
    """Aggregates of `rows` for each set of columns in `sets`, computed together.

    Every task adds up its rows for all sets before anything is shuffled. The
    result is written once to the shared folder; `by` reads one set's part of it.
    Spark sees from the files how small it is, so rows that are joined with it
    needn't be shuffled.
    """

    def __init__(self, rows: DataFrame, sets: Iterable[Sequence[str]], measures: Sequence[Column]):
        self.sets = [tuple(s) for s in sets]
        self.columns = list(dict.fromkeys(c for s in self.sets for c in s))
        counted = rows.groupingSets([[F.col(c) for c in s] for s in self.sets], *self.columns).agg(
            F.grouping_id().alias("_set"), *measures)
        self.measures = [c for c in counted.columns if c not in (*self.columns, "_set")]
        path = new_folder(rows.sparkSession, "tallies")
        counted.write.parquet(path)
        self.counted = rows.sparkSession.read.schema(counted.schema).parquet(path)

    def by(self, *keys: str) -> DataFrame:
        """`keys` and the measures, one row per group; the keys must be one of the sets, in any order."""
        if not any(set(keys) == set(s) for s in self.sets):
            raise KeyError(f"not counted by {keys}")
        left_out = sum(1 << i for i, c in enumerate(reversed(self.columns)) if c not in keys)
        return self.counted.where(F.col("_set") == left_out).select(*keys, *self.measures)
