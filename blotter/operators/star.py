"""Star schema: the hourly calendar, three dimensions and the incident fact.

Surrogate keys are content hashes of natural keys, computed the same way on
both sides. The fact therefore needs no join to get its keys: each row
hashes its own date and hour, code, case and place. No dimension is
broadcast into the fact build, and nothing here grows a driver-side list.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.config import DATE_SPAN, DOWNTOWN_BOX, Box
from blotter.functions import haversine_km, in_box, key_or_null, point_wkt, surrogate_key
from blotter.operators.ranking import first_per_key

LOCATION_KEY = ("block", "location_description", "district", "ward", "community_area",
                "latitude", "longitude")

FACT_COLUMNS = (
    "id", "case_number", "crime_id", "time_id", "offense_id", "case_id", "location_id", "arrest",
    "domestic", "beat", "fbi_code", "is_arrested", "is_domestic", "is_domestic_arrest",
    "is_unassigned_district", "is_unassigned_community", "is_unassigned_ward", "hours_to_update",
    "date_dow", "year", "_gold_ingest_ts",
)
DIM_TIME_COLUMNS = ("time_id", "date", "year", "month", "day", "hour", "weekday", "is_weekend", "date_dow")
DIM_OFFENSE_COLUMNS = ("offense_id", "iucr", "primary_type", "description", "fbi_code")
DIM_LOCATION_COLUMNS = ("location_id",) + LOCATION_KEY + ("is_downtown", "distance_to_downtown_km", "geom_wkt")
DIM_CASE_COLUMNS = ("case_id", "case_number", "updated_on")


def time_key(date_col, hour_col):
    return surrogate_key(F.col(date_col).cast("date") if isinstance(date_col, str) else date_col.cast("date"),
                         (F.col(hour_col) if isinstance(hour_col, str) else hour_col).cast("int"))


def dim_time(spark: SparkSession, span=DATE_SPAN) -> DataFrame:
    """One row per hour of the span, both end days included.

    Weekday names are English; `date_dow` counts Sunday as 0. Built from a
    distributed range, independent of any time zone.
    """
    start, end = span
    days = (end - start).days + 1
    hours = spark.range(0, days * 24)
    base = hours.select(
        F.date_add(F.lit(start), (F.col("id") / 24).cast("int")).alias("date"),
        (F.col("id") % 24).cast("int").alias("hour"),
    )
    return base.select(
        time_key("date", "hour").alias("time_id"),
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        "hour",
        F.date_format("date", "EEEE").alias("weekday"),
        F.dayofweek("date").isin(1, 7).alias("is_weekend"),
        (F.dayofweek("date") - 1).alias("date_dow"),
    )


def time_enriched(dim_time_df: DataFrame) -> DataFrame:
    """The calendar with cyclic encodings of month and hour."""
    import math
    m = F.lit(2 * math.pi) * (F.col("month") - 1) / 12
    h = F.lit(2 * math.pi) * F.col("hour") / 24
    return dim_time_df.select("*", F.sin(m).alias("month_sin"), F.cos(m).alias("month_cos"),
                              F.sin(h).alias("hour_sin"), F.cos(h).alias("hour_cos"))


def dim_offense(silver: DataFrame) -> DataFrame:
    """One row per exact non-NULL code; the alphabetically first type, description, class."""
    rows = silver.where(F.col("iucr").isNotNull()).select("iucr", "primary_type", "description", "fbi_code")
    first = first_per_key(rows, ["iucr"], order=[("primary_type", "asc"), ("description", "asc"),
                                                 ("fbi_code", "asc")])
    return first.select(surrogate_key("iucr").alias("offense_id"), "iucr", "primary_type",
                        "description", "fbi_code")


def dim_location(silver: DataFrame, downtown: Box = DOWNTOWN_BOX) -> DataFrame:
    """Distinct place tuples (NULLs equal) with downtown flag, distance and point text."""
    places = silver.select(*LOCATION_KEY).distinct()
    return places.select(
        surrogate_key(*LOCATION_KEY).alias("location_id"),
        *LOCATION_KEY,
        in_box("latitude", "longitude", downtown).alias("is_downtown"),
        haversine_km("latitude", "longitude").alias("distance_to_downtown_km"),
        point_wkt("latitude", "longitude").alias("geom_wkt"),
    )


def dim_case(silver: DataFrame) -> DataFrame:
    """One row per non-NULL case number with the text of its newest update."""
    rows = silver.where(F.col("case_number").isNotNull()).select("case_number", "updated_on", "updated_on_ts")
    first = first_per_key(rows, ["case_number"], order=[("updated_on_ts", "desc"), ("updated_on", "asc")])
    return first.select(surrogate_key("case_number").alias("case_id"), "case_number", "updated_on")


def newest_incidents(silver: DataFrame, choose=first_per_key) -> DataFrame:
    """One row per (id, case_number): the newest version, unknown update last, then the smallest remaining values.

    `choose` may be `first_where_repeated`, which suits a whole silver table.
    """
    columns = [c for c in silver.columns if not c.startswith("_")]
    return choose(silver.select(*columns), ["id", "case_number"], order=[("updated_on_ts", "desc")])


def incident_keys(null_safe: bool = False) -> dict:
    """The fact's keys as expressions over silver columns, by name."""
    return {
        "crime_id": surrogate_key("id", "case_number"),
        "time_id": time_key("date", F.hour("occurred_at")),
        "offense_id": key_or_null("iucr"),
        "case_id": key_or_null("case_number"),
        "location_id": (surrogate_key if null_safe else key_or_null)(*LOCATION_KEY),
    }


def fact_incident(silver: DataFrame, run_ts: dt.datetime, null_safe: bool = False) -> DataFrame:
    """One row per (id, case_number) with keys to the four dimensions.

    The newest version of a pair wins (unknown update last, then smallest
    remaining values). A key part that is NULL gives a NULL foreign key; the
    location key is NULL when any of its seven columns is, unless `null_safe`
    gives every incident the place whose columns are NULL where its own are.
    """
    return fact_rows(newest_incidents(silver), run_ts, null_safe)


def fact_rows(newest: DataFrame, run_ts: dt.datetime, null_safe: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows of incidents that hold one row per pair already, with further columns to `keep`."""
    made = {**incident_keys(null_safe), "year": F.year("date"), "_gold_ingest_ts": F.lit(run_ts).cast("timestamp")}
    return newest.select(*[made[c].alias(c) if c in made else F.col(c) for c in FACT_COLUMNS], *keep)


def with_own_places(newest: DataFrame, run_ts: dt.datetime, null_safe: bool = False) -> DataFrame:
    """Fact rows with their place's columns, as a join to the place dimension gives them.

    A place is made of columns that its incidents hold themselves, so no join is needed.
    """
    rows = fact_rows(newest, run_ts, null_safe, LOCATION_KEY)
    placed = F.col("location_id").isNotNull()
    place = {**{c: F.col(c) for c in LOCATION_KEY}, **place_facts(), "geom_wkt": point_wkt("latitude", "longitude")}
    return rows.withColumns({**{c: F.when(placed, value) for c, value in place.items()}, "located": placed})


def place_facts() -> dict:
    """What the place dimension derives from a position, as expressions by name."""
    return {"is_downtown": in_box("latitude", "longitude", DOWNTOWN_BOX), "distance_to_downtown_km": haversine_km("latitude", "longitude")}
