"""Quick-look operators over any table: counts, one aggregate, profiles, lookups.

They work on any DataFrame, so the same calls serve bronze, silver, the star
and the marts. Nothing is collected: a match count is a one-row aggregate
cross-joined back, not a driver-side loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import simple_type_name

AGGREGATES = {
    "sum": F.sum, "mean": F.avg, "avg": F.avg, "min": F.min, "max": F.max,
    "count": F.count, "stddev": F.stddev_samp,
}


def value_counts(df: DataFrame, column: str | None = None, n: int = 20) -> DataFrame:
    """The `n` most frequent values of a column as text (NULL counted, first on ties),
    or without a column one row with the table's row count."""
    if column is None:
        return df.agg(F.count(F.lit(1)).alias("count")).select(F.lit(None).cast("string").alias("value"), "count")
    counts = df.groupBy(F.col(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.desc("count"), F.col("value").asc_nulls_first()).limit(n)


def column_aggregate(df: DataFrame, column: str, fn: str = "count") -> DataFrame:
    """One aggregate over a column's non-NULL values; an unknown name means count."""
    fn = fn if fn in AGGREGATES else "count"
    value = AGGREGATES[fn](F.col(column))
    value = value.cast("double") if fn == "count" else value.try_cast("double")
    return df.agg(value.alias("value")).select(F.lit(f"{fn}_{column}").alias("name"), "value")


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count, column count and `name:type` list per table."""
    parts = []
    for name, df in tables.items():
        cols = [f"{f.name}:{simple_type_name(f.dataType)}" for f in df.schema.fields]
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(cols)).alias("column_count"),
            F.array(*[F.lit(c) for c in cols]).alias("columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def equality_filter(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose column equals `value` read as the column's type, with the match count.

    A value that does not convert matches nothing; NULLs never match.
    """
    dtype = df.schema[column].dataType
    typed = F.lit(value).try_cast(dtype)
    hits = df.where(F.col(column) == typed)
    count = hits.agg(F.count(F.lit(1)).alias("match_count"))
    return hits.crossJoin(F.broadcast(count))


def text_search(df: DataFrame, column: str, term: str) -> DataFrame:
    """Rows whose text column contains `term` as a literal, ignoring letter case."""
    return df.where(F.lower(F.col(column)).contains(F.lower(F.lit(term))))


def table_head(df: DataFrame, n: int = 5) -> DataFrame:
    """Any `n` rows of a table."""
    return df.limit(n)
