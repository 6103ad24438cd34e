"""Bringing silver, the star and the marts up to date from change extracts, without rebuilding them.

A refresh works on the rows of the incidents that changed, before and after. Beside
each dimension and mart lies a table of totals, which tells how many incidents
stand behind each of its rows. The changed rows are taken out of these totals and
put in again, and what nothing stands behind any more goes.

All new content is written to a staging folder first, then a note names that
folder, then the tables are replaced. A run that is stopped before the note leaves
everything as it was; one stopped later is finished by the next call.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import surrogate_key
from blotter.operators.merge import PARTITIONS, change_versions, plan_upsert, replace_partitions, unmerged_extracts
from blotter.operators.ranking import first_per_key, first_where_repeated
from blotter.operators.silver import SILVER_COLUMNS
from blotter.operators.star import (
    FACT_COLUMNS, LOCATION_KEY, dim_case, dim_location, dim_offense, fact_rows, incident_keys, newest_incidents, place_facts,
)
from blotter.plans.layers import STAR_TABLES, LakePaths, read_star, serving_rows
from blotter.plans.marts import AREA_KEYS, MART_NAMES, TOTALS, area_rates, hour_counts, type_rates, ward_rates, weekday_rates
from blotter.session import cut_lineage, path_exists, read_text, write_text

REPORT = "table_name string, row_count bigint, inserted bigint, updated bigint, deleted bigint"
COUNT = TOTALS[0]


@dataclass(frozen=True)
class Derived:
    """A table made from totals.

    `counted` are the columns by which incidents are totalled; `key` tells the
    table's rows apart. Only the rows of `group` values that occur among the changed
    incidents are made anew; without `group`, a table of bounded size is made whole.
    """

    name: str
    key: tuple[str, ...]
    counted: tuple[str, ...]
    build: Callable[[DataFrame, dict[str, DataFrame]], DataFrame]
    measures: tuple[str, ...] = TOTALS
    group: tuple[str, ...] = ()


def _with_types(totals: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    types = tables["dim_offense"].select("iucr", "primary_type")
    return type_rates(totals.join(types, "iucr", "left"))


DIMENSIONS = (
    Derived("dim_offense", ("iucr",), ("iucr", "primary_type", "description", "fbi_code"), lambda t, _: dim_offense(t), (COUNT,)),
    Derived("dim_location", LOCATION_KEY, LOCATION_KEY, lambda t, _: dim_location(t), (COUNT,), LOCATION_KEY),
    Derived("dim_case", ("case_number",), ("case_number", "updated_on", "updated_on_ts"), lambda t, _: dim_case(t), (COUNT,),
            ("case_number",)),
)
MARTS = (
    Derived("mart_kpi_weekday", ("date_dow",), ("date_dow", "location_id"), lambda t, _: weekday_rates(t)),
    Derived("mart_arrest_summary", ("district", "ward"), ("district", "ward"), lambda t, _: ward_rates(t)),
    Derived("mart_type_summary", ("primary_type", "iucr"), ("iucr",), _with_types),
    Derived("mart_geo_summary", AREA_KEYS, AREA_KEYS, lambda t, _: area_rates(t), TOTALS, AREA_KEYS),
    Derived("mart_temporal_heatmap", ("date", "hour"), ("time_id",), lambda t, tables: hour_counts(tables["dim_time"], t)),
)


def _located(silver: DataFrame, choose=first_per_key) -> DataFrame:
    """One row per incident and case that has a place, with the columns that marts total by.

    `choose` is as for `newest_incidents`.
    """
    keys = incident_keys()
    rows = newest_incidents(silver, choose).withColumns({"location_id": keys["location_id"], "time_id": keys["time_id"], **place_facts()})
    return rows.where("location_id is not null")


def _sum_up(rows: DataFrame, counted: tuple[str, ...], measures: tuple[str, ...], sign: Column | int = 1) -> DataFrame:
    value = {"total_crimes": F.lit(1), "total_arrests": F.col("arrest").cast("int"), "total_domestic": F.col("domestic").cast("int"),
             "hours": F.coalesce("hours_to_update", F.lit(0)), "hours_known": F.col("hours_to_update").isNotNull().cast("int")}
    return rows.groupBy(*counted).agg(*[F.sum(value[m] * sign).cast("bigint").alias(m) for m in measures])


def _among(rows: DataFrame, columns: tuple[str, ...], keys: DataFrame, how: str) -> DataFrame:
    """Rows whose `columns` are among `keys` (`left_semi`) or not (`left_anti`), nulls equal."""
    wanted = keys.select(surrogate_key(*columns).alias("_among")).distinct()
    return rows.withColumn("_among", surrogate_key(*columns)).join(wanted, "_among", how).drop("_among")


def compare_rows(before: DataFrame, after: DataFrame, key: tuple[str, ...], ignore: tuple[str, ...] = ()) -> DataFrame:
    """Keys whose rows differ, nulls equal, with `change`: inserted, updated or deleted."""
    others = F.struct(*[c for c in before.columns if c not in (*key, *ignore)])
    side = lambda rows, n: rows.select(*key, F.lit(n).alias("side"), others.alias("row"))
    row = lambda n: F.max(F.when(F.col("side") == n, F.col("row")))
    both = side(before, 0).unionByName(side(after, 1)).groupBy(*key).agg(
        F.min("side").alias("first"), F.max("side").alias("last"), row(0).alias("old"), row(1).alias("new"))
    change = F.when(F.col("first") == 1, "inserted").when(F.col("last") == 0, "deleted").when(
        ~F.col("old").eqNullSafe(F.col("new")), "updated")
    return both.withColumn("change", change).where("change is not null").drop("first", "last", "old", "new")


class _Refresh:
    """One refresh of a lake: what it reads, and the folder in which it lays out new content."""

    def __init__(self, spark: SparkSession, paths: LakePaths, run_ts: dt.datetime):
        self.spark, self.paths, self.run_ts = spark, paths, run_ts
        self.stage = f"{paths.refreshes}/{uuid.uuid4().hex}"
        self.tables = {"dim_time": spark.read.parquet(paths.gold("dim_time"))}
        self.report: list[tuple] = []

    def put(self, rows: DataFrame, name: str) -> DataFrame:
        rows.write.option("compression", "zstd").parquet(f"{self.stage}/{name}")
        return self.spark.read.schema(rows.schema).parquet(f"{self.stage}/{name}")

    def note(self, name: str, changes: DataFrame) -> bool:
        """Add a table's changes to the report; whether there are any."""
        found = {r["change"]: r["n"] for r in changes.groupBy("change").agg(F.count(F.lit(1)).alias("n")).collect()}
        self.report.append((name, *[found.get(c, 0) for c in ("inserted", "updated", "deleted")]))
        return bool(found)

    def rows_changed(self, before: DataFrame, after: DataFrame) -> DataFrame:
        """All rows of the incidents that differ in any silver column: before with sign -1, after with sign 1."""
        both = before.select(F.lit(-1).alias("sign"), *SILVER_COLUMNS).unionByName(after.select(F.lit(1).alias("sign"), *SILVER_COLUMNS))
        differ = both.groupBy(*SILVER_COLUMNS).agg(F.sum("sign").alias("n")).where("n != 0").select("id").distinct()
        return self.put(both.join(differ, "id", "left_semi"), "rows")

    def fact(self, rows: DataFrame) -> list[int]:
        """Lay out the fact's changed years; returns them."""
        old, new = (fact_rows(newest_incidents(rows.where(F.col("sign") == s).drop("sign")), self.run_ts) for s in (-1, 1))
        key = ("id", "case_number")
        changes = cut_lineage(compare_rows(old, new, key, ("_gold_ingest_ts",)))
        self.note("fact_crime", changes)
        there = self.spark.read.parquet(self.paths.gold("fact_crime")).select(*FACT_COLUMNS)
        years = sorted({r[0] for side in (old, new) for r in _among(side, key, changes, "left_semi").select("year").distinct().collect()})
        if years:
            kept = _among(there.where(F.col("year").isin(years)), key, changes, "left_anti")
            self.put(kept.unionByName(_among(new, key, changes, "left_semi")).hint("rebalance", "year"), "fact_crime")
        return years

    def derived(self, table: Derived, rows: DataFrame, path: str) -> None:
        """Lay out a table and its totals, where they change."""
        known = self.spark.read.parquet(self.paths.totals(table.name))
        moved = _sum_up(rows, table.counted, table.measures, F.col("sign"))
        moved = cut_lineage(moved.where(" or ".join(f"{m} != 0" for m in table.measures)))
        touched = _among(known, table.counted, moved, "left_semi").unionByName(moved).groupBy(*table.counted).agg(
            *[F.sum(m).alias(m) for m in table.measures]).where(F.col(COUNT) > 0)
        totals = self.put(_among(known, table.counted, moved, "left_anti").unionByName(touched), f"totals/{table.name}")
        before = there = self.spark.read.parquet(path)
        if table.group:
            totals, before = _among(totals, table.group, rows, "left_semi"), _among(there, table.group, rows, "left_semi")
        after = cut_lineage(table.build(totals, self.tables).select(*there.columns))
        self.tables[table.name] = after
        if self.note(table.name, compare_rows(before, after, table.key)):
            whole = _among(there, table.group, rows, "left_anti").unionByName(after) if table.group else after
            self.put(whole, table.name)


def _table_path(paths: LakePaths, name: str) -> str:
    return f"{paths.marts}/{name}" if name in MART_NAMES else paths.gold(name)


def start_totals(spark: SparkSession, paths: LakePaths) -> None:
    """Write the totals behind each dimension and mart of a star built from the lake's silver."""
    silver = spark.read.parquet(paths.silver).select(*SILVER_COLUMNS)
    located = _located(silver, first_where_repeated)
    for table in (*DIMENSIONS, *MARTS):
        _sum_up(silver if table in DIMENSIONS else located, table.counted, table.measures).write.mode("overwrite").option(
            "compression", "zstd").parquet(paths.totals(table.name))


def _stamp(spark: SparkSession, paths: LakePaths) -> str:
    """Which build or refresh wrote the fact last."""
    return str(spark.read.parquet(paths.gold("fact_crime")).agg(F.unix_micros(F.max("_gold_ingest_ts"))).first()[0])


def _finish(spark: SparkSession, paths: LakePaths, note: dict) -> None:
    """Replace the tables by what was laid out; doing it again gives the same tables."""
    stage = note["stage"]
    months, years = {tuple(m) for m in note["months"]}, {(y,) for y in note["years"]}
    if months:
        replace_partitions(spark, paths.silver, spark.read.parquet(f"{stage}/silver"), months)
    if years:
        replace_partitions(spark, paths.gold("fact_crime"), spark.read.parquet(f"{stage}/fact_crime"), years, ("year",))
    for table in (*DIMENSIONS, *MARTS):
        for folder, target in ((f"{stage}/totals/{table.name}", paths.totals(table.name)), (f"{stage}/{table.name}", _table_path(paths, table.name))):
            if path_exists(spark, folder):
                spark.read.parquet(folder).write.mode("overwrite").option("compression", "zstd").parquet(target)
                spark.catalog.refreshByPath(target)
    if path_exists(spark, paths.gold("incident_wide")):
        star = read_star(spark, paths, with_serving=False)
        # A code that now stands for another type changes the rows of all years.
        years = {tuple(r) for r in star.fact.select("year").distinct().collect()} | years if note["types_changed"] else years
        if years:
            rows = serving_rows(star).where(F.col("year").isin([y for y, in years]))
            replace_partitions(spark, paths.gold("incident_wide"),
                               cut_lineage(rows.hint("rebalance", "year").sortWithinPartitions("date")), years, ("year",))
    write_text(spark, f"{paths.refreshes}/extracts", note["extracts"])
    write_text(spark, f"{paths.refreshes}/stamp", _stamp(spark, paths))
    write_text(spark, f"{paths.refreshes}/unfinished", "")


def refresh(spark: SparkSession, paths: LakePaths, changes: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Merge change extracts into the lake's silver, and carry the changes on to its star, serving table and marts.

    `changes` are bronze-typed rows with `extracted_at`. Afterwards each table holds
    the rows that a full build from the merged silver would give, run times aside.
    Silver then has one row per id. Fact years without changes are not written.
    Extracts merged before change nothing. Returns one row per star table and mart:
    its rows, and how many keys were inserted, updated and deleted.
    """
    unfinished = json.loads(read_text(spark, f"{paths.refreshes}/unfinished") or "{}")
    if not unfinished:
        unfinished = _lay_out(spark, paths, changes, run_ts or dt.datetime.now(dt.timezone.utc))
    if unfinished["stage"]:
        _finish(spark, paths, unfinished)
    counted = {name: spark.read.parquet(_table_path(paths, name)).count() for name in (*STAR_TABLES, *MART_NAMES)}
    found = {name: numbers for name, *numbers in unfinished["report"]}
    return spark.createDataFrame([(name, n, *found.get(name, (0, 0, 0))) for name, n in counted.items()], REPORT)


def _lay_out(spark: SparkSession, paths: LakePaths, changes: DataFrame, run_ts: dt.datetime) -> dict:
    """Write all new content beside the tables, then the note that says so."""
    first = read_text(spark, f"{paths.refreshes}/stamp") != _stamp(spark, paths)
    pending, n, extracts = unmerged_extracts(spark, changes, f"{paths.refreshes}/extracts")
    repeated = None
    if first:  # the star was built anew: extracts merged before are gone, and silver may hold several rows per id
        start_totals(spark, paths)
        pending, extracts = changes, unmerged_extracts(spark, changes, f"{paths.refreshes}/none")[2]
        repeated = spark.read.parquet(paths.silver).groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    elif not n:
        return {"stage": "", "report": []}
    run = _Refresh(spark, paths, run_ts)
    plan = plan_upsert(spark, paths.silver, change_versions(pending), repeated)
    rows = run.rows_changed(plan.before, plan.after)
    run.put(plan.content.hint("rebalance", *PARTITIONS), "silver")
    years = run.fact(rows)
    for table in DIMENSIONS:
        run.derived(table, rows, _table_path(paths, table.name))
    types_changed = run.report[1][2] > 0
    sides = [_located(rows.where(F.col("sign") == s).drop("sign")).withColumn("sign", F.lit(s)) for s in (-1, 1)]
    located = cut_lineage(sides[0].unionByName(sides[1]))
    for table in MARTS:
        run.derived(table, located, _table_path(paths, table.name))
    note = {"stage": run.stage, "months": sorted(plan.months), "years": years, "types_changed": types_changed,
            "extracts": extracts, "report": run.report}
    write_text(spark, f"{paths.refreshes}/unfinished", json.dumps(note))
    return note
