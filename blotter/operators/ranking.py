"""Keyed selection and ranking operators.

`first_per_key` is an aggregate, not a window: Spark combines it map-side
(partial aggregation), so a key that holds a third of all rows never lands
whole in one task. The windowed helpers below run only on aggregated,
small results (one row per group or per category).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from blotter.functions import col, surrogate_key
from blotter.session import cut_lineage

_EPOCH = dt.datetime(1970, 1, 1)
# Keys of 64 bits that are sent to every task at most, about 200 MB in memory.
SENT_KEYS = 5_000_000


def _descending(df: DataFrame, c: Column, name: str | None) -> Column:
    dtype = df.select(c).schema.fields[0].dataType
    if isinstance(dtype, TimestampNTZType):
        return -F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), c)
    if isinstance(dtype, TimestampType):
        return -F.unix_micros(c)
    if isinstance(dtype, DateType):
        return -F.unix_date(c)
    return -c


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, str]] = (),
                  tie_columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the first in `order`, then the smallest remaining values.

    `order` holds (column, "asc"|"desc") pairs; NULLs sort last in either
    direction. Ties are broken by the other columns ascending, in
    `tie_columns` order (default: the frame's column order). Keys with NULLs
    group together. Expressed as min(struct) so it aggregates partially.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    ties = list(tie_columns) if tie_columns is not None else rest
    ties += [c for c in rest if c not in ties]
    sort_fields = []
    for i, (name, direction) in enumerate(order):
        c = F.col(name)
        sort_fields.append(c.isNull().alias(f"__null{i}"))
        value = c if direction == "asc" else _descending(df, c, name)
        sort_fields.append(value.alias(f"__ord{i}"))
    payload = F.struct(*sort_fields, *[F.col(c).alias(c) for c in ties])
    best = df.groupBy(*keys).agg(F.min(payload).alias("__best"))
    return best.select(*[F.col(k) for k in keys], *[F.col(f"__best.{c}").alias(c) for c in rest]).select(*df.columns)


def sent_to_tasks(keys: DataFrame) -> DataFrame:
    """Materialised 64-bit keys, marked to be sent to every task unless there are too many.

    Spark guesses their number from the table that they were taken from. For a large
    one it would rather shuffle all rows that are joined with them.
    """
    return F.broadcast(keys) if keys.count() <= SENT_KEYS else keys


def first_where_repeated(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, str]] = (),
                         tie_columns: Sequence[str] | None = None) -> DataFrame:
    """first_per_key for large tables in which few keys repeat.

    Only a hash of each key is counted at once; whole rows are compared where it
    repeats, and all others stay where they are, without a shuffle or a sort.
    """
    key = surrogate_key(*keys).alias("_key")
    repeated = cut_lineage(df.select(key).groupBy("_key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_key"))
    if repeated.isEmpty():
        return df
    repeated, marked = sent_to_tasks(repeated), df.select("*", key)
    some = marked.join(repeated, "_key", "left_semi").select(*df.columns)
    return marked.join(repeated, "_key", "left_anti").select(*df.columns).unionByName(first_per_key(some, keys, order, tie_columns))


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first `n` rows of each group in `order`, with their 1-based rank."""
    w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first `n` rows overall, ranked 1..n.

    A sort with a limit keeps the top n per partition before merging, so only
    n rows per partition travel; the rank is numbered over those n rows.
    """
    kept = df.orderBy(*order).limit(n)
    return kept.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def mark_extremes(df: DataFrame, value: str, tie_key: str, high: str, low: str) -> DataFrame:
    """Flag the single largest and smallest `value`; ties go to the smaller `tie_key`."""
    whole = Window.partitionBy()
    top = F.min_by(F.col(tie_key), F.struct(-F.col(value), F.col(tie_key))).over(whole)
    bottom = F.min_by(F.col(tie_key), F.struct(F.col(value), F.col(tie_key))).over(whole)
    return df.withColumn(high, F.col(tie_key) == top).withColumn(low, F.col(tie_key) == bottom)


def minmax_scale(df: DataFrame, value: str, out: str = "scaled") -> DataFrame:
    """(v − min) ÷ (max − min) over the whole series; a flat series divides by 1."""
    whole = Window.partitionBy()
    lo, hi = F.min(value).over(whole), F.max(value).over(whole)
    span = F.when(hi == lo, F.lit(1)).otherwise(hi - lo)
    return df.withColumn(out, (col(value) - lo).cast("double") / span.cast("double"))
