"""Staged views, the enriched fact and the five marts.

Staged models are projections of the star; the enriched fact joins located
fact rows to their place and offense once, and every mart aggregates it
(partial aggregation before the shuffle). The marts are saved as tables;
staged and intermediate models are exposed as temporary views.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import pct, point_struct
from blotter.operators.star import (
    DIM_CASE_COLUMNS, DIM_LOCATION_COLUMNS, DIM_OFFENSE_COLUMNS, DIM_TIME_COLUMNS, FACT_COLUMNS, time_enriched,
)
from blotter.plans.layers import Star
from blotter.plans.quality import ModelTests, run_model_tests

STAGED_FACT_COLUMNS = tuple(c for c in FACT_COLUMNS if c not in ("id", "case_number"))
ENRICHED_COLUMNS = (
    "id", "case_number", "crime_id", "time_id", "offense_id", "case_id", "location_id", "arrest", "domestic",
    "beat", "fbi_code", "is_arrested", "is_domestic", "is_domestic_arrest", "hours_to_update", "date_dow",
    "year", "_gold_ingest_ts", "latitude", "longitude", "is_downtown", "distance_to_downtown_km", "geom_wkt",
    "geometry", "primary_type", "iucr",
)
MART_NAMES = ("mart_kpi_weekday", "mart_arrest_summary", "mart_type_summary", "mart_geo_summary",
              "mart_temporal_heatmap")


def staged_fact(star: Star) -> DataFrame:
    """Fact rows that have a place (non-NULL location_id)."""
    return star.fact.where(F.col("location_id").isNotNull())


def staged_dims(star: Star) -> dict[str, DataFrame]:
    return {
        "stg_dim_time": star.dim_time.select(*DIM_TIME_COLUMNS),
        "stg_dim_location": star.dim_location.select(*DIM_LOCATION_COLUMNS),
        "stg_dim_offense": star.dim_offense.select(*DIM_OFFENSE_COLUMNS),
        "stg_dim_case": star.dim_case.select(*DIM_CASE_COLUMNS),
    }


def enriched_with_areas(star: Star) -> DataFrame:
    """Located fact rows with place and offense attributes, plus district, ward and area.

    Read from the serving table when the star has one (no join), else joined.
    """
    if star.wide is not None:
        rows = star.wide.where(F.col("location_id").isNotNull())
        return rows.withColumn("geometry", point_struct("latitude", "longitude"))
    loc = star.dim_location.select("location_id", "latitude", "longitude", "is_downtown",
                                   "distance_to_downtown_km", "geom_wkt", "district", "ward", "community_area")
    off = star.dim_offense.select("offense_id", "primary_type", "iucr")
    rows = staged_fact(star).join(loc, "location_id", "left").join(off, "offense_id", "left")
    return rows.withColumn("geometry", point_struct("latitude", "longitude"))


def fact_enriched(star: Star) -> DataFrame:
    """Located fact rows with coordinates, downtown flag, distance, point text and struct, type and code."""
    return enriched_with_areas(star).select(*ENRICHED_COLUMNS)


def totals(rows: DataFrame, *keys: str) -> DataFrame:
    """Incidents, arrests, domestic incidents and known update delays per group.

    All of them add up over any division of the rows, so totals can be combined,
    and a mart can be brought up to date from the rows that changed.
    """
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_crimes"), F.count_if("arrest").alias("total_arrests"),
        F.count_if("domestic").alias("total_domestic"), F.sum("hours_to_update").alias("hours"),
        F.count("hours_to_update").alias("hours_known"))


TOTALS = ("total_crimes", "total_arrests", "total_domestic", "hours", "hours_known")
AREA_KEYS = ("district", "ward", "community_area", "is_downtown", "distance_to_downtown_km")


def _rate(part: str, name: str) -> Column:
    return pct(part, "total_crimes").alias(name)


def _mean_hours() -> Column:
    mean = F.try_divide(F.col("hours").cast("decimal(38,12)"), F.col("hours_known").cast("decimal(38,12)"))
    return F.round(mean, 1).cast("double").alias("avg_hours_to_update")


def weekday_rates(by_place: DataFrame) -> DataFrame:
    """The weekday mart from totals per weekday and place."""
    agg = by_place.groupBy("date_dow").agg(*[F.sum(c).alias(c) for c in TOTALS], F.count("location_id").alias("unique_locations"))
    return agg.select("date_dow", "total_crimes", "total_arrests", _rate("total_arrests", "arrest_rate_pct"), "total_domestic", _rate("total_domestic", "domestic_rate_pct"),
                      "unique_locations", _mean_hours())


def ward_rates(by_ward: DataFrame) -> DataFrame:
    return by_ward.select("district", "ward", "total_crimes", "total_arrests", _rate("total_arrests", "arrest_rate_pct"), _rate("total_domestic", "domestic_rate_pct"))


def type_rates(by_code: DataFrame) -> DataFrame:
    return by_code.select("primary_type", "iucr", "total_crimes", "total_arrests", _rate("total_arrests", "arrest_rate_pct"), _mean_hours())


def area_rates(by_area: DataFrame) -> DataFrame:
    return by_area.select(*AREA_KEYS, "total_crimes", "total_arrests", _rate("total_arrests", "arrest_rate_pct"))


def hour_counts(calendar: DataFrame, by_hour: DataFrame) -> DataFrame:
    """Every calendar hour with its incidents (`total_crimes` per time_id), 0 where there are none."""
    rows = calendar.join(by_hour.select("time_id", "total_crimes"), "time_id", "left")
    return rows.select("date", "year", "month", "day", "hour", "weekday", "is_weekend",
                       F.coalesce("total_crimes", F.lit(0)).cast("bigint").alias("crime_count"))


def mart_kpi_weekday(enriched: DataFrame) -> DataFrame:
    """Headline counts and rates per weekday (Sunday 1)."""
    return weekday_rates(totals(enriched, "date_dow", "location_id")).orderBy("date_dow")


def kpi_weekday_approx(enriched: DataFrame, lg_k: int = 14) -> DataFrame:
    """mart_kpi_weekday with a mergeable HLL sketch instead of an exact distinct count.

    The sketch keeps exact coupons while a weekday has few locations and
    switches to HLL registers (about 0.8% standard error at lg_k 14) beyond;
    sketches merge across partitions, so no exact distinct shuffle is needed.
    """
    agg = enriched.groupBy("date_dow").agg(
        F.count(F.lit(1)).alias("total_crimes"), F.count_if("arrest").alias("total_arrests"),
        F.hll_sketch_estimate(F.hll_sketch_agg("location_id", lg_k)).alias("unique_locations_approx"),
        F.sum("hours_to_update").alias("hours"), F.count("hours_to_update").alias("hours_known"))
    return agg.select("date_dow", "total_crimes", "total_arrests", _rate("total_arrests", "arrest_rate_pct"),
                      F.col("unique_locations_approx").cast("bigint"), _mean_hours()).orderBy("date_dow")


def mart_arrest_summary(enriched_areas: DataFrame) -> DataFrame:
    """Counts and rates per district and ward, largest first."""
    return ward_rates(totals(enriched_areas, "district", "ward")).orderBy(F.desc("total_crimes"), "district", "ward")


def mart_type_summary(enriched: DataFrame) -> DataFrame:
    """Counts, rate and mean update delay per type and code (no time axis)."""
    return type_rates(totals(enriched, "primary_type", "iucr")).orderBy(F.desc("total_crimes"), "primary_type", "iucr")


def mart_geo_summary(enriched_areas: DataFrame) -> DataFrame:
    """Counts and rate per district, ward, area, downtown flag and distance."""
    return area_rates(totals(enriched_areas, *AREA_KEYS)).orderBy(F.desc("total_crimes"), *AREA_KEYS)


def mart_temporal_heatmap(star: Star) -> DataFrame:
    """Located incident counts for every calendar hour, zeros included."""
    return hour_counts(star.dim_time, totals(staged_fact(star), "time_id")).orderBy("date", "hour")


def build_models(star: Star) -> dict[str, DataFrame]:
    """Every model by name: staged, intermediate and marts (lazy)."""
    areas = enriched_with_areas(star)
    enriched = areas.select(*ENRICHED_COLUMNS)
    models = {"stg_fact_crime": staged_fact(star).select(*STAGED_FACT_COLUMNS), **staged_dims(star),
              "int_fact_with_geom": enriched, "int_time_enriched": time_enriched(star.dim_time)}
    models["mart_kpi_weekday"] = mart_kpi_weekday(enriched)
    models["mart_arrest_summary"] = mart_arrest_summary(areas)
    models["mart_type_summary"] = mart_type_summary(enriched)
    models["mart_geo_summary"] = mart_geo_summary(areas)
    models["mart_temporal_heatmap"] = mart_temporal_heatmap(star)
    return models


# Declared model tests: not-NULL on every key and count column, unique on
# dimension keys, the fact's crime_id and each mart's group columns together.
MODEL_TESTS = {
    "stg_fact_crime": ModelTests(("crime_id", "time_id", "offense_id", "case_id", "location_id"), (("crime_id",),)),
    "stg_dim_time": ModelTests(("time_id", "date", "hour"), (("time_id",),)),
    "stg_dim_location": ModelTests(("location_id",), (("location_id",),)),
    "stg_dim_offense": ModelTests(("offense_id", "iucr"), (("offense_id",),)),
    "stg_dim_case": ModelTests(("case_id", "case_number"), (("case_id",),)),
    "int_fact_with_geom": ModelTests(("crime_id", "time_id", "offense_id", "case_id", "location_id"),
                                     (("crime_id",),)),
    "int_time_enriched": ModelTests(("time_id", "date", "hour"), ()),
    "mart_kpi_weekday": ModelTests(("date_dow", "total_crimes", "total_arrests", "total_domestic",
                                    "unique_locations"), (("date_dow",),)),
    "mart_arrest_summary": ModelTests(("district", "ward", "total_crimes", "total_arrests"), (("district", "ward"),)),
    "mart_type_summary": ModelTests(("primary_type", "iucr", "total_crimes", "total_arrests"),
                                    (("primary_type", "iucr"),)),
    "mart_geo_summary": ModelTests(("district", "ward", "community_area", "is_downtown", "distance_to_downtown_km",
                                    "total_crimes", "total_arrests"),
                                   (("district", "ward", "community_area", "is_downtown",
                                     "distance_to_downtown_km"),)),
    "mart_temporal_heatmap": ModelTests(("date", "hour", "crime_count"), (("date", "hour"),)),
}


def model_tests(models: dict[str, DataFrame]) -> DataFrame:
    """Run the declared not-NULL and unique tests on the given models."""
    return run_model_tests({name: (models[name], MODEL_TESTS[name]) for name in MODEL_TESTS if name in models})


def write_marts(star: Star, marts_root: str) -> None:
    """Write the five marts under one folder, without tables, views or tests."""
    models = build_models(star)
    for name in MART_NAMES:
        models[name].hint("rebalance").write.mode("overwrite").option("compression", "zstd").parquet(f"{marts_root}/{name}")


def mart_database(marts_root: str) -> str:
    """The database of the marts under one folder, so that two lakes don't share table names."""
    return f"marts_{hashlib.sha256(marts_root.encode()).hexdigest()[:12]}"


def build_marts(spark: SparkSession, star: Star, marts_root: str, database: str | None = None) -> DataFrame:
    """Expose staged and intermediate models as views, save the marts as tables, then test all models.

    Each mart is a table of its name in `database` (by default one that belongs to
    `marts_root`, see `mart_database`), with its files under `marts_root`.

    Returns one row per saved mart with its row count and a `model_tests` row
    counting failed tests.
    """
    models = build_models(star)
    for name, df in models.items():
        if not name.startswith("mart_"):
            df.createOrReplaceTempView(name)
    counts = []
    saved = {}
    database = database or mart_database(marts_root)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in MART_NAMES:
        # A rebalance makes Spark drop the model's own sort: whoever reads a mart sorts what they need.
        (models[name].hint("rebalance").write.mode("overwrite").option("path", f"{marts_root}/{name}")
         .saveAsTable(f"{database}.{name}"))
        saved[name] = spark.table(f"{database}.{name}")
        counts.append((name, saved[name].count()))
    tested = model_tests({**models, **saved})
    failed = tested.where(F.col("status") == "FAIL").count()
    counts.append(("model_tests", failed))
    return spark.createDataFrame(counts, "model_name string, row_count bigint")
