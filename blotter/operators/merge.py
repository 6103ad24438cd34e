"""Upserting newer incident versions into a table partitioned by year and month.

The winner per id is an aggregate (min over an ordering struct), so a hot id
never gathers in one task. Every stored row keeps the time its extract was pulled,
so extracts may arrive in any order and any number of batches: the same version
wins. Only the year-month partitions that lose or gain a row are rewritten: their
new content is materialised in the shared checkpoint folder (cutting lineage to
the table being replaced) and written with dynamic partition overwrite.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from blotter.config import CITY_BOX, DATE_SPAN
from blotter.operators.ranking import first_per_key, first_where_repeated, sent_to_tasks
from blotter.operators.silver import SILVER_COLUMNS, clean_rows, enrich, in_scope
from blotter.session import cut_lineage, path_exists, read_text, write_text

PARTITIONS = ("year", "month")
# Ids per entry of the index from ids to files.
ID_RANGE = 4096
# Ordering of competing versions of one id: newest update, then latest extract; rows of the
# full extract have no extract time and come last. Remaining values break any tie.
VERSION_ORDER = (("updated_on_ts", "desc"), ("extracted_at", "desc"))


def change_versions(changes: DataFrame, span=DATE_SPAN, box=CITY_BOX) -> DataFrame:
    """Bronze-typed change rows cleaned, filtered and enriched like silver; exact repeats once.

    A change row without an extract time counts as pulled in 1970, before all others.
    """
    rows = enrich(clean_rows(changes).where(in_scope(span, box)))
    pulled = F.coalesce("extracted_at", F.timestamp_micros(F.lit(0))).alias("extracted_at")
    return rows.select(*SILVER_COLUMNS, pulled).dropDuplicates()


def newest_per_id(versions: DataFrame, choose=first_per_key) -> DataFrame:
    """One row per id: the winning version under VERSION_ORDER."""
    return choose(versions, ["id"], VERSION_ORDER, tie_columns=list(SILVER_COLUMNS))


def in_months(months) -> Column:
    """Filter on literal (year, month) pairs, which Spark uses to skip other partitions."""
    by_year: dict[int, list[int]] = {}
    for year, month in months:
        by_year.setdefault(year, []).append(month)
    found = F.lit(False)
    for year, inside in sorted(by_year.items()):
        found = found | ((F.col("year") == year) & F.col("month").isin(sorted(inside)))
    return found


def _months(rows: DataFrame) -> set[tuple[int, int]]:
    """The year-month pairs of some rows: at most twelve for each year of the date span."""
    return {(row["year"], row["month"]) for row in rows.select(*PARTITIONS).distinct().collect()}


def read_versions(spark: SparkSession, table_path: str) -> DataFrame:
    """The table's rows with their extract time; null in files written before the first merge."""
    rows = spark.read.parquet(table_path)
    if "extracted_at" not in rows.columns:
        rows = spark.read.schema(rows.schema.add("extracted_at", TimestampType())).parquet(table_path)
    return rows


def months_near(spark: SparkSession, table_path: str, ids: DataFrame) -> set[tuple[int, int]]:
    """Months that may hold some of `ids`, from an index beside the table of which ranges of ids each file has.

    Sources number incidents as they come in, so a merge of recent changes finds few
    months and reads no others. The index tells files by their path in the table,
    which Spark never gives twice: files it doesn't know yet are read and added first,
    whoever wrote them, and those that are gone are passed over.
    """
    rows, path = spark.read.parquet(table_path), f"{table_path}_id_ranges"
    in_table = r"year=(\d+)/month=(\d+)/[^/]+$"
    files = {m[0]: (int(m[1]), int(m[2])) for m in (re.search(in_table, f) for f in rows.inputFiles()) if m}
    known = path_exists(spark, path)
    new = set(files) - ({r[0] for r in spark.read.parquet(path).select("file").distinct().collect()} if known else set())
    id_range = F.floor(F.col("id") / ID_RANGE).alias("id_range")
    if new:
        unread = rows.where(in_months({files[f] for f in new})).select(F.regexp_extract("_metadata.file_path", in_table, 0).alias("file"), id_range).distinct()
        unread.coalesce(1).write.mode("append").parquet(path)
    wanted = ids.select(id_range).distinct()
    found = spark.read.parquet(path).join(wanted, "id_range", "left_semi").select("file").distinct().collect() if files else []
    return {files[r[0]] for r in found if r[0] in files}


def start_table(silver: DataFrame, table_path: str) -> None:
    """Write a silver table with one row per id, ready for merges."""
    rows = silver.select(*SILVER_COLUMNS, F.lit(None).cast("timestamp").alias("extracted_at"))
    # Silver's files hold one month each, so its rows are written where they are read.
    newest_per_id(rows, first_where_repeated).write.option("compression", "zstd").partitionBy(*PARTITIONS).parquet(table_path)


@dataclass(frozen=True)
class Upsert:
    """What merging some versions would do to a table: rows of the ids concerned before and after, and whole months."""

    months: set[tuple[int, int]]
    before: DataFrame
    after: DataFrame
    content: DataFrame


def plan_upsert(spark: SparkSession, table_path: str, versions: DataFrame, repeated: DataFrame | None = None) -> Upsert:
    """Work out a merge without changing the table.

    Every row of an id that has a version in `versions` is replaced by the id's
    single winner among its table rows and its versions; other ids stay as they
    are. `repeated` names further ids (column id) whose table rows are to become one.
    """
    versions = cut_lineage(versions.select(*SILVER_COLUMNS, "extracted_at"))
    ids, months = versions.select("id").distinct(), _months(versions)
    if repeated is not None:
        ids = ids.union(repeated.select("id")).distinct()
    ids = sent_to_tasks(cut_lineage(ids))
    if not path_exists(spark, table_path):
        after = newest_per_id(versions)
        return Upsert(months, versions.limit(0), after, after)
    current = read_versions(spark, table_path)
    extra = [c for c in current.columns if c not in (*SILVER_COLUMNS, "extracted_at")]
    near = current.where(in_months(months_near(spark, table_path, ids)))
    months |= _months(near.select("id", *PARTITIONS).join(ids, "id", "left_semi"))
    there = current.where(in_months(months))
    before = cut_lineage(there.join(ids, "id", "left_semi").select(*SILVER_COLUMNS, "extracted_at"))
    after = cut_lineage(newest_per_id(before.unionByName(versions)))
    kept = there.join(ids, "id", "left_anti")
    content = kept.unionByName(after.select("*", *[F.lit(None).cast("string").alias(c) for c in extra]))
    return Upsert(months, before, after, content)


def upsert_versions(spark: SparkSession, table_path: str, versions: DataFrame, before_write=None) -> set[tuple[int, int]]:
    """Merge change versions into the table at `table_path`; returns the touched (year, month) pairs.

    Merging the same versions twice changes nothing. `before_write` is called with
    the touched months before the table changes, so that a caller can note them.
    """
    plan = plan_upsert(spark, table_path, versions)
    if before_write:
        before_write(plan.months)
    replace_partitions(spark, table_path, cut_lineage(plan.content.hint("rebalance", *PARTITIONS)), plan.months)
    return plan.months


def replace_partitions(spark: SparkSession, table_path: str, content: DataFrame, parts: set[tuple],
                       by: tuple[str, ...] = PARTITIONS) -> None:
    """Rewrite the partitions `parts` with `content`, which must not read the table itself, and no others.

    Dynamic overwrite leaves a partition alone for which there is no row, so one
    that ends up empty is overwritten by itself, with an empty file.
    """
    (content.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
     .partitionBy(*by).parquet(table_path))
    filled = {tuple(row) for row in content.select(*by).distinct().collect()}
    for part in sorted(parts - filled):
        folder = "/".join([table_path, *[f"{name}={value}" for name, value in zip(by, part)]])
        if path_exists(spark, folder):
            content.drop(*by).limit(0).coalesce(1).write.mode("overwrite").parquet(folder)


def unmerged_extracts(spark: SparkSession, changes: DataFrame, state_path: str) -> tuple[DataFrame, int, str]:
    """Change rows of the extract days that are new or differ from what was merged, their number, and the next state.

    The state remembers each day (UTC) by its row count and a sum of row hashes, so
    rows of a day that arrive late are found, and the last merged `extracted_at` in
    microseconds since 1970. It means the same in every time zone.
    """
    pulled = F.coalesce(F.unix_micros("extracted_at"), F.lit(0))
    day = F.floor(pulled / 86_400_000_000)
    known = json.loads(read_text(spark, state_path) or "{}")
    days = known.get("days", {})
    found = changes.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*changes.columns).cast("decimal(38,0)")).alias("rows"),
        F.max(pulled).alias("last")).collect()
    new = {str(r["day"]): [r["n"], str(r["rows"])] for r in found if days.get(str(r["day"])) != [r["n"], str(r["rows"])]}
    last = max([known.get("last", 0), *[r["last"] for r in found]])
    return (changes.where(day.isin([int(d) for d in new])), sum(n for n, _ in new.values()),
            json.dumps({"last": last, "days": {**days, **new}}))


def merge_extracts(spark: SparkSession, table_path: str, changes: DataFrame, state_path: str) -> int:
    """Merge the change extracts that were not merged yet; returns rows merged.

    The state is stored beside the table, so a restart skips extracts already merged.
    """
    pending, n, state = unmerged_extracts(spark, changes, state_path)
    if n:
        upsert_versions(spark, table_path, change_versions(pending))
        write_text(spark, state_path, state)
    return n
