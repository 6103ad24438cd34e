"""Batch build of the lake: raw extract → bronze → silver → gold star.

Each stage is a pure DataFrame transform between an explicit read and an
explicit write, so a stage can be rerun on its own. Incident rows are shuffled
once, by day, when silver is built. Its files then hold one month each, and the
fact and the serving table are derived from them file by file.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from blotter.config import CITY_BOX, DATE_SPAN, DEDUP_KEY, MIN_EXTRACT_RECORDS, Box
from blotter.operators.ranking import first_where_repeated
from blotter.operators.silver import silver_rows
from blotter.operators.star import (
    DIM_CASE_COLUMNS, DIM_LOCATION_COLUMNS, DIM_OFFENSE_COLUMNS, DIM_TIME_COLUMNS, FACT_COLUMNS,
    dim_case, dim_location, dim_offense, dim_time, fact_rows, newest_incidents, with_own_places,
)
from blotter.session import observed_count, open_folders
from blotter.sources.bronze import latest_snapshot, write_bronze

# Incidents that a task sorts in memory when silver is built.
TASK_ROWS = 500_000
STAR_TABLES = ("fact_crime", "dim_time", "dim_offense", "dim_location", "dim_case")


@dataclass(frozen=True)
class LakePaths:
    """Folder layout of one lake under a root URI."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    def gold(self, table: str) -> str:
        return f"{self.root}/gold/{table}"

    @property
    def reports(self) -> str:
        return f"{self.root}/reports"

    @property
    def drift_reports(self) -> str:
        return f"{self.root}/drift_reports"

    @property
    def warehouse(self) -> str:
        return f"{self.root}/warehouse"

    @property
    def marts(self) -> str:
        return f"{self.root}/marts"

    @property
    def runs(self) -> str:
        return f"{self.root}/runs"

    @property
    def allowed_districts(self) -> str:
        return f"{self.root}/allowed_districts"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def refreshes(self) -> str:
        return f"{self.root}/refreshes"

    def totals(self, table: str) -> str:
        return f"{self.root}/totals/{table}"


@dataclass(frozen=True)
class Star:
    """The five gold tables as DataFrames."""

    fact: DataFrame
    dim_time: DataFrame
    dim_offense: DataFrame
    dim_location: DataFrame
    dim_case: DataFrame
    wide: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        return {"fact_crime": self.fact, "dim_time": self.dim_time, "dim_offense": self.dim_offense,
                "dim_location": self.dim_location, "dim_case": self.dim_case}[name]


def ingest(extract: DataFrame, paths: LakePaths, run_date: dt.date, run_ts: dt.datetime | None = None,
           minimum: int = MIN_EXTRACT_RECORDS) -> int:
    """Bronze stage: land `extract` as the `run_date` snapshot; returns rows written."""
    return write_bronze(extract, paths.bronze, run_date, run_ts, minimum)


def write_counted(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), name: str = "rows") -> int:
    """Overwrite a Parquet table and return its row count from the same job.

    Rows are written by the tasks that hold them: give rows in the order of `partition_by`, or at
    least few of its values to a task, else there are many small files.
    """
    obs = Observation(name)
    observed = df.observe(obs, F.count(F.lit(1)).alias("n"))
    writer = observed.write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return observed_count(obs, df.sparkSession.read.schema(df.schema).parquet(path))


def silver_frame(spark: SparkSession, paths: LakePaths, ingest_date: dt.date | None = None,
                 span=DATE_SPAN, box: Box = CITY_BOX, key=DEDUP_KEY) -> DataFrame:
    bronze = latest_snapshot(spark, paths.bronze, ingest_date)
    return silver_rows(bronze, span, box, key, bronze.count() // TASK_ROWS)


def build_silver(spark: SparkSession, paths: LakePaths, ingest_date: dt.date | None = None,
                 span=DATE_SPAN, box: Box = CITY_BOX) -> int:
    """Silver stage: replace silver from the newest (or named) bronze snapshot."""
    rows = silver_frame(spark, paths, ingest_date, span, box)
    return write_counted(rows, paths.silver, ("year", "month"))


def read_silver(spark: SparkSession, paths: LakePaths) -> DataFrame:
    return spark.read.parquet(paths.silver)


def star_frames(spark: SparkSession, silver: DataFrame, run_ts: dt.datetime, span=DATE_SPAN,
                null_safe: bool = False) -> Star:
    return Star(
        fact=fact_rows(newest_incidents(silver, first_where_repeated), run_ts, null_safe),
        dim_time=dim_time(spark, span),
        dim_offense=dim_offense(silver),
        dim_location=dim_location(silver),
        dim_case=dim_case(silver),
    )


def build_gold(spark: SparkSession, paths: LakePaths, run_ts: dt.datetime | None = None,
               span=DATE_SPAN, silver: DataFrame | None = None, null_safe: bool = False) -> dict[str, int]:
    """Gold stage: write the star from silver; row counts per table plus `silver`.

    Silver is read from the lake unless another silver frame is given. With
    `null_safe`, incidents with an unknown place field keep their place, so marts,
    maps and place lists count them too.
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    silver = silver if silver is not None else read_silver(spark, paths)
    star = star_frames(spark, silver, run_ts, span, null_safe)
    counts = {"silver": silver.count()}
    with open_folders(spark):
        counts["fact_crime"] = write_counted(star.fact, paths.gold("fact_crime"), ("year",))
    for name in STAR_TABLES[1:]:
        counts[name] = write_counted(star.table(name), paths.gold(name))
    return counts


WIDE_COLUMNS = (
    "id", "case_number", "crime_id", "time_id", "offense_id", "case_id", "location_id", "arrest", "domestic",
    "beat", "fbi_code", "is_arrested", "is_domestic", "is_domestic_arrest", "hours_to_update", "date_dow", "year",
    "_gold_ingest_ts", "date", "hour", "dow", "offense_known", "primary_type", "iucr", "located", "district", "ward",
    "community_area", "location_description", "latitude", "longitude", "is_downtown", "distance_to_downtown_km",
    "geom_wkt",
)


def copy_lake(spark: SparkSession, source: LakePaths, target: LakePaths) -> None:
    """Copy silver and the star to another lake."""
    tables = [(source.silver, target.silver, ("year", "month")), (source.gold("fact_crime"), target.gold("fact_crime"), ("year",))]
    tables += [(source.gold(name), target.gold(name), ()) for name in STAR_TABLES[1:]]
    with open_folders(spark):  # the files hold few months or years each, so rows are written where they are read
        for old, new, parts in tables:
            spark.read.parquet(old).write.option("compression", "zstd").partitionBy(*parts).parquet(new)


def serving_rows(star: Star) -> DataFrame:
    """The fact with the calendar, offense and place attributes queries filter and group on.

    Joined once per gold build, so dashboard queries and marts scan one table
    (pruned by year and by date statistics) instead of joining the fact to its
    places every time. Left joins throughout; `date` is NULL when the calendar
    lacks the hour, and `offense_known` / `located` tell whether the code and
    the place resolved.
    """
    loc = star.dim_location.select("location_id", "district", "ward", "community_area", "location_description",
                                   "latitude", "longitude", "is_downtown", "distance_to_downtown_km", "geom_wkt",
                                   F.lit(True).alias("located"))
    # Rows without a place have nothing to join; together they would all go to one task.
    placed = star.fact.where("location_id is not null").join(loc, "location_id", "left")
    return _described(placed.unionByName(star.fact.where("location_id is null"), allowMissingColumns=True), star)


def _described(placed: DataFrame, star: Star) -> DataFrame:
    """Fact rows that have their place's columns, with the calendar and offense attributes too."""
    cal = star.dim_time.select("time_id", "date", "hour", F.col("date_dow").alias("dow"))
    off = star.dim_offense.select("offense_id", "primary_type", F.col("iucr").alias("offense_iucr"),
                                  F.lit(True).alias("offense_known"))
    # The calendar holds 24 rows per day of its span: a bounded broadcast.
    rows = placed.join(F.broadcast(cal), "time_id", "left").join(off, "offense_id", "left")
    flags = ("offense_known", "located")
    return rows.select(*[F.coalesce(F.col(c), F.lit(False)).alias(c) if c in flags
                         else F.col("offense_iucr").alias("iucr") if c == "iucr" else F.col(c)
                         for c in WIDE_COLUMNS])


def build_serving(spark: SparkSession, paths: LakePaths, silver: DataFrame | None = None, null_safe: bool = False) -> int:
    """Serving stage: write the denormalised fact, partitioned by year, in the order of dates.

    `silver` and `null_safe` are what the star was built with. Given silver, places are
    taken from the incidents themselves; without it the fact is joined to them.
    """
    star = read_star(spark, paths, with_serving=False)
    if silver is not None:
        run_ts = star.fact.agg(F.max("_gold_ingest_ts")).first()[0]
        rows = _described(with_own_places(newest_incidents(silver, first_where_repeated), run_ts, null_safe), star)
        with open_folders(spark):  # silver's files are in the order of dates already
            return write_counted(rows, paths.gold("incident_wide"), ("year",), "serving")
    rows = serving_rows(star)
    obs = Observation("serving")
    observed = rows.observe(obs, F.count(F.lit(1)).alias("n")).hint("rebalance", "year")
    # Static: years that the fact has lost must go, whatever the session's own setting is.
    (observed.sortWithinPartitions("date").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("year").parquet(paths.gold("incident_wide")))
    return observed_count(obs, spark.read.schema(rows.schema).parquet(paths.gold("incident_wide")))


def read_star(spark: SparkSession, paths: LakePaths, with_serving: bool = True) -> Star:
    fact = spark.read.parquet(paths.gold("fact_crime"))
    wide = None
    if with_serving:
        from blotter.session import path_exists
        if path_exists(spark, paths.gold("incident_wide")):
            wide = spark.read.parquet(paths.gold("incident_wide")).select(*WIDE_COLUMNS)
    return Star(
        wide=wide,
        fact=fact.select(*FACT_COLUMNS),
        dim_time=spark.read.parquet(paths.gold("dim_time")).select(*DIM_TIME_COLUMNS),
        dim_offense=spark.read.parquet(paths.gold("dim_offense")).select(*DIM_OFFENSE_COLUMNS),
        dim_location=spark.read.parquet(paths.gold("dim_location")).select(*DIM_LOCATION_COLUMNS),
        dim_case=spark.read.parquet(paths.gold("dim_case")).select(*DIM_CASE_COLUMNS),
    )
