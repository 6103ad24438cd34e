"""Ready-to-run jobs over a folder of input tables, with default parameters.

Every function takes a SparkSession and the folder holding the input tables
(`incident_raw`, `incident_change`, `quality_rule`, `allowed_district`,
`type_label`, each as `<name>.parquet`) and returns the job's result as a
DataFrame. Jobs that need the lake (bronze, silver, the gold star) build it
once per Spark application and state of the input files, in a fresh folder under the
session's shared checkpoint folder, then read it like any serving query.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.config import BRONZE_COLUMNS, MIN_EXTRACT_RECORDS
from blotter.operators.silver import SILVER_COLUMNS
from blotter.operators.star import FACT_COLUMNS
from blotter.plans import dashboard as dash
from blotter.plans import archetypes, explore, insights, marts, pipeline, quality
from blotter.plans.layers import (
    LakePaths, STAR_TABLES, Star, build_gold, build_serving, build_silver, copy_lake, ingest, read_silver, read_star,
)
from blotter.operators import nearby
from blotter.operators.history import incident_history as history_of, read_history, write_history
from blotter.operators.merge import merge_extracts, start_table
from blotter.plans.quarantine import quarantine
from blotter.plans.refresh import refresh
from blotter.plans.warehouse import publish
from blotter.streaming import changes as streams
from blotter.streaming.files import deliver_extracts, delivery_report
from blotter.session import file_state, is_folder, new_folder
from blotter.sources.bronze import bronze_types, latest_snapshot
from blotter.sources.raw import read_extract, verify_extract

_LOCK = threading.Lock()
_LAKES: dict[tuple, LakePaths] = {}
_BUILT: set[tuple] = set()
_VALIDATED: set[tuple] = set()


def table(spark: SparkSession, src: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{src.rstrip('/')}/{name}.parquet")


def raw_extract(spark: SparkSession, src: str) -> DataFrame:
    return read_extract(spark, f"{src.rstrip('/')}/incident_raw.parquet")


def run_date() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def _key(spark: SparkSession, src: str) -> tuple:
    """What a kept result was made from: new data in the same folder makes a new one."""
    return spark.sparkContext.applicationId, src.rstrip("/"), file_state(spark, f"{src.rstrip('/')}/incident_raw.parquet")


def lake(spark: SparkSession, src: str, upto: str = "silver") -> LakePaths:
    """The lake built from `src`'s raw extract, as far as needed: silver, gold or serving (each once per app)."""
    key = _key(spark, src)
    with _LOCK:
        if key not in _LAKES:
            paths = LakePaths(new_folder(spark, "lake"))
            ingest(raw_extract(spark, src), paths, run_date(), minimum=0)
            build_silver(spark, paths)
            _LAKES[key] = paths
        paths = _LAKES[key]
        if upto != "silver" and (key, "gold") not in _BUILT:
            build_gold(spark, paths)
            _BUILT.add((key, "gold"))
        if upto == "serving" and (key, "serving") not in _BUILT:
            build_serving(spark, paths, read_silver(spark, paths))
            _BUILT.add((key, "serving"))
        return paths


def star(spark: SparkSession, src: str, upto: str = "serving") -> Star:
    return read_star(spark, lake(spark, src, upto), with_serving=upto == "serving")


def silver(spark: SparkSession, src: str) -> DataFrame:
    return read_silver(spark, lake(spark, src))


# ---- sources and layers -------------------------------------------------------------------------

def csv_verify(spark: SparkSession, src: str) -> DataFrame:
    """Count the extract's records and accept it at 1,000 or more."""
    return verify_extract(raw_extract(spark, src), MIN_EXTRACT_RECORDS)


def bronze_ingest(spark: SparkSession, src: str) -> DataFrame:
    """Land the extract as today's bronze partition in a fresh lake and return that partition."""
    paths = LakePaths(new_folder(spark, "bronze-ingest"))
    ingest(raw_extract(spark, src), paths, run_date())
    return latest_snapshot(spark, paths.bronze, run_date()).withColumn(
        "ingest_date", F.lit(run_date()).cast("date"))


def silver_build(spark: SparkSession, src: str) -> DataFrame:
    """Silver incident rows (newest bronze snapshot, cleaned, filtered, deduplicated)."""
    return silver(spark, src).select(*SILVER_COLUMNS)


def silver_quarantine(spark: SparkSession, src: str) -> DataFrame:
    """Every bronze row that silver leaves out, with the reason."""
    return quarantine(spark, lake(spark, src))


def incident_history(spark: SparkSession, src: str) -> DataFrame:
    """Write every version of each incident with the time it was valid; the history table."""
    changed = _typed_changes(spark, src)
    first = bronze_types(raw_extract(spark, src)).withColumn("extracted_at", F.lit(None).cast("timestamp"))
    path = new_folder(spark, "history")
    write_history(history_of(first.unionByName(changed)), path)
    return read_history(spark, path)


def near_repeats(spark: SparkSession, src: str) -> DataFrame:
    """Per offense type, how many incidents follow another within 200 metres and 14 days."""
    return nearby.near_repeats(silver(spark, src))


def gold_build(spark: SparkSession, src: str) -> DataFrame:
    """Write the star from silver in a fresh folder; row counts per table and of silver."""
    base = lake(spark, src)
    paths = LakePaths(new_folder(spark, "gold-build"))
    counts = build_gold(spark, paths, silver=spark.read.parquet(base.silver))
    order = list(STAR_TABLES) + ["silver"]
    return spark.createDataFrame([(n, int(counts[n])) for n in order], "table_name string, row_count bigint")


def dim_offense(spark: SparkSession, src: str) -> DataFrame:
    """One row per offense code with its alphabetically first type, description and class."""
    return star(spark, src).dim_offense


def dim_location(spark: SparkSession, src: str) -> DataFrame:
    """Distinct place tuples with downtown flag, distance to downtown and point text."""
    return star(spark, src).dim_location


def dim_case(spark: SparkSession, src: str) -> DataFrame:
    """One row per case number with the text of its newest update."""
    return star(spark, src).dim_case


def fact_incident(spark: SparkSession, src: str) -> DataFrame:
    """One row per incident and case with keys to the calendar, offense, case and place."""
    return star(spark, src).fact.select(*FACT_COLUMNS)


def fact_enriched(spark: SparkSession, src: str) -> DataFrame:
    """Located facts with coordinates, downtown flag, distance, point text and struct, type and code."""
    return marts.fact_enriched(star(spark, src))


def warehouse_publish(spark: SparkSession, src: str) -> DataFrame:
    """Check star keys and publish the star to a fresh warehouse folder."""
    return publish(spark, star(spark, src, "gold"), new_folder(spark, "warehouse"))


def marts_build(spark: SparkSession, src: str) -> DataFrame:
    """Save the five marts in a fresh folder and run the model tests."""
    return marts.build_marts(spark, star(spark, src), new_folder(spark, "marts"))


def daily_refresh(spark: SparkSession, src: str) -> DataFrame:
    """The whole daily chain on a fresh lake, gates included."""
    paths = LakePaths(new_folder(spark, "daily"))
    return pipeline.daily_refresh(spark, raw_extract(spark, src), table(spark, src, "quality_rule"),
                                  table(spark, src, "allowed_district"), paths, run_date())


def _silver_copy(spark: SparkSession, src: str, name: str) -> str:
    path = new_folder(spark, name)
    start_table(spark.read.parquet(lake(spark, src).silver), path)
    return path


def _typed_changes(spark: SparkSession, src: str) -> DataFrame:
    return bronze_types(table(spark, src, "incident_change"), keep=("extracted_at",))


CHANGE_MERGE_COLUMNS = ("id", "case_number", "date", "occurred_at", "primary_type", "iucr", "arrest", "domestic",
                        "district", "latitude", "longitude", "updated_on_ts", "hours_to_update")


def change_merge(spark: SparkSession, src: str) -> DataFrame:
    """Upsert the change extracts into a copy of silver; the merged rows."""
    path = _silver_copy(spark, src, "merged-silver")
    merge_extracts(spark, path, _typed_changes(spark, src), f"{path}_merged_until")
    return spark.read.parquet(path).select(*CHANGE_MERGE_COLUMNS)


def incremental_refresh(spark: SparkSession, src: str) -> DataFrame:
    """Carry the change extracts through a copy of the star and its marts; what changed in each table."""
    paths = LakePaths(new_folder(spark, "refreshed-lake"))
    copy_lake(spark, lake(spark, src, "gold"), paths)
    marts.write_marts(star(spark, src), paths.marts)
    return refresh(spark, paths, _typed_changes(spark, src))


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _stop_after(query, batches: int) -> None:
    """Stop a stream once that many of its batches had rows, or when it has ended by itself."""
    while query.isActive and sum(p["numInputRows"] > 0 for p in query.recentProgress) < batches:
        query.awaitTermination(0.1)
    query.stop()


def _change_stream(spark: SparkSession, src: str) -> DataFrame:
    name = "incident_change.parquet"
    if is_folder(spark, f"{src}/{name}"):
        return streams.read_changes(spark, f"{src}/{name}")
    return streams.read_changes(spark, src.rstrip("/"), file_glob=name)


def stream_bronze_ingest(spark: SparkSession, src: str) -> DataFrame:
    """Land the change extracts through a checkpointed stream; the bronze change table."""
    out = new_folder(spark, "bronze-changes")
    _await(streams.land_changes(_change_stream(spark, src), out, f"{out}_checkpoint"))
    return spark.read.parquet(out).select(*streams.CHANGE_BRONZE_COLUMNS)


def stream_extract_files(spark: SparkSession, src: str) -> DataFrame:
    """Deliver the change extracts as one file per day and land them one by one, with a stop and a restart."""
    base = new_folder(spark, "extract-files")
    days = deliver_extracts(table(spark, src, "incident_change"), f"{base}/landing")

    def land():
        return streams.land_changes(streams.read_changes(spark, f"{base}/landing", files_per_batch=1), f"{base}/changes",
                                    f"{base}/checkpoint")

    _stop_after(land(), len(days) // 2)
    _await(land())
    return delivery_report(spark, f"{base}/landing", f"{base}/changes")


def stream_change_upsert(spark: SparkSession, src: str) -> DataFrame:
    """Merge the change stream into a copy of silver, batch by batch; the merged rows."""
    path = _silver_copy(spark, src, "streamed-silver")
    _await(streams.upsert_changes(_change_stream(spark, src), path, f"{path}_checkpoint"))
    return spark.read.parquet(path).select("id", "case_number", "date", "primary_type", "iucr", "arrest",
                                           "updated_on_ts")


def stream_daily_counts(spark: SparkSession, src: str) -> DataFrame:
    """Daily incident and arrest counts maintained from the change stream."""
    base = new_folder(spark, "change-counts")
    _await(streams.maintain_daily_counts(_change_stream(spark, src), f"{base}/latest", f"{base}/counts",
                                         f"{base}/checkpoint"))
    return streams.read_counts(spark, f"{base}/counts")


# ---- dashboard ----------------------------------------------------------------------------------

def overview(spark, src):
    """Incidents, arrest rate, domestic share and change against the previous comparison window."""
    return dash.overview(star(spark, src))


def overview_district_slice(spark, src):
    """The headline numbers for every district, community area and pair of them, from one scan."""
    return dash.overview_by_area(star(spark, src))


def district_archetypes(spark, src):
    """Districts in four groups of similar offense mix and arrest rate."""
    return archetypes.district_archetypes(marts.enriched_with_areas(star(spark, src)))


def overview_presets(spark, src):
    """Headline numbers for every trailing-period preset and every offense type."""
    return dash.overview_presets(star(spark, src))


def timeseries(spark, src):
    """Incident and arrest counts per day."""
    return dash.timeseries(star(spark, src))


# Default offense types for the trend charts.
TREND_TYPES = ("THEFT", "BATTERY", "ASSAULT")


def type_trend(spark, src):
    """Daily incident and arrest counts for the default offense type."""
    return dash.type_trend(star(spark, src), TREND_TYPES[0])


def multi_type_trend(spark, src):
    """Daily incident and arrest counts per default trend type."""
    return dash.multi_type_trend(star(spark, src), TREND_TYPES)


def trend_pivot(spark, src):
    """Per-day counts of the default trend types side by side, as a map."""
    return dash.trend_pivot(star(spark, src), TREND_TYPES)


def forecast(spark, src):
    """Daily history and a flat 14-day forecast with a one-sd band."""
    return dash.forecast(star(spark, src))


def anomalies(spark, src):
    """Days whose count is more than three sample sds from the mean."""
    return dash.anomalies(star(spark, src))


def series_with_anomalies(spark, src):
    """The daily series with each anomalous day marked."""
    return dash.series_with_anomalies(star(spark, src))


def heatmap(spark, src):
    """Weekday by hour counts, zero-filled 7 x 24 grid."""
    return dash.heatmap(star(spark, src))


def geo_clusters(spark, src):
    """Grid clusters of located incidents at zoom 8: count and mean position per cell."""
    return dash.geo_clusters(star(spark, src))


def choropleth(spark, src):
    """Incident count per district with its incident-weighted centre."""
    return dash.choropleth(star(spark, src))


def arrests_by_district(spark, src):
    """Arrest rate and incident count per district of located incidents."""
    return dash.arrests_by_district(star(spark, src))


def arrests_by_type(spark, src):
    """Arrest rate per offense type."""
    return dash.arrests_by_type(star(spark, src))


def top_types(spark, src):
    """The ten most frequent offense types."""
    return dash.top_types(star(spark, src))


def type_table(spark, src):
    """Top types with their arrest rates, largest first."""
    return dash.type_table(star(spark, src))


def domestic_split(spark, src):
    """Domestic and other incident counts with their shares."""
    return dash.domestic_split(star(spark, src))


def filter_options(spark, src):
    """Calendar bounds, types in use, districts and community areas for the filters."""
    return dash.filter_options(star(spark, src))


def top_places(spark, src):
    """The fifteen most frequent place descriptions of located incidents."""
    return dash.top_places(star(spark, src))


def place_table(spark, src):
    """The top places list, sorted by count."""
    return dash.place_table(star(spark, src))


def headline_ratios(spark, src):
    """Leader over runner-up type, one arrest in N, busiest over last listed place."""
    return dash.headline_ratios(star(spark, src))


def rank_vs_leader(spark, src):
    """The ten leading places with position and share of the leader's count."""
    return dash.rank_vs_leader(star(spark, src))


def daily_minmax_scale(spark, src):
    """The daily series scaled to 0..1 for sparklines."""
    return dash.daily_minmax_scale(star(spark, src))


def geojson_features(spark, src):
    """Cluster and district rows as GeoJSON point features."""
    return dash.geojson_features(star(spark, src))


def incident_export(spark, src):
    """Write the newest located incidents as one headed CSV; return the exported rows."""
    rows = dash.latest_incidents(star(spark, src))
    dash.export_csv(rows, new_folder(spark, "export"))
    return rows


def display_labels(spark, src):
    """Display labels for offense types (label table or title case) and places."""
    from blotter.plans.labels import display_labels as labels
    return labels(star(spark, src), table(spark, src, "type_label"))


# ---- marts --------------------------------------------------------------------------------------

def mart_kpi_weekday(spark, src):
    """Headline counts and rates per weekday over located incidents."""
    return marts.mart_kpi_weekday(marts.fact_enriched(star(spark, src)))


def kpi_weekday_approx(spark, src):
    """The weekday mart with a sketch-based distinct location count."""
    return marts.kpi_weekday_approx(marts.fact_enriched(star(spark, src)))


def mart_arrest_summary(spark, src):
    """Counts, arrest and domestic rates per district and ward."""
    return marts.mart_arrest_summary(marts.enriched_with_areas(star(spark, src)))


def mart_type_summary(spark, src):
    """Counts, arrest rate and mean update delay per type and code."""
    return marts.mart_type_summary(marts.fact_enriched(star(spark, src)))


def mart_geo_summary(spark, src):
    """Counts and arrest rate per district, ward, area, downtown flag and distance."""
    return marts.mart_geo_summary(marts.enriched_with_areas(star(spark, src)))


def mart_temporal_heatmap(spark, src):
    """Located incident counts for every calendar date and hour."""
    return marts.mart_temporal_heatmap(star(spark, src))


def model_tests(spark, src):
    """Not-null and unique tests of the staged, intermediate and mart models."""
    return marts.model_tests(marts.build_models(star(spark, src)))


# ---- quality ------------------------------------------------------------------------------------

def _rules(spark, src):
    return table(spark, src, "quality_rule")


def bronze_validation(spark, src):
    """The bronze suite's report, which is also saved; the gate that stops the chain is in daily_refresh."""
    paths = lake(spark, src)
    report = pipeline.bronze_report(spark, paths, _rules(spark, src))
    return pipeline.saved_report(report, paths, "bronze", dt.datetime.now(dt.timezone.utc)).drop("suite")


def silver_validation(spark, src):
    """The silver suite, the column-set check and district drift as one report; saved, drift also by itself."""
    paths, allowed, now = lake(spark, src), table(spark, src, "allowed_district"), dt.datetime.now(dt.timezone.utc)
    pipeline.save_drift(spark, paths, allowed, now.date())
    report = pipeline.silver_report(spark, paths, _rules(spark, src), allowed)
    return pipeline.saved_report(report, paths, "silver", now).drop("suite")


def gold_validation(spark, src):
    """The gold suite's report on the fact table, which is also saved."""
    paths = lake(spark, src, "gold")
    report = pipeline.gold_report(spark, paths, _rules(spark, src))
    return pipeline.saved_report(report, paths, "gold", dt.datetime.now(dt.timezone.utc)).drop("suite")


def run_suite(spark, src):
    """The silver suite evaluated on silver rows, with the suite verdict."""
    return quality.run_suite(silver(spark, src).select(*SILVER_COLUMNS), _rules(spark, src), "silver").select(
        "suite", "rule_id", "rule_type", "column_name", "unexpected", "status", "severity", "suite_passed")


def quality_summary(spark, src):
    """Save the three suites' reports for this lake (once), then summarise them."""
    paths = lake(spark, src, "gold")
    key = _key(spark, src)
    with _LOCK:
        if key not in _VALIDATED:
            run_at = dt.datetime.now(dt.timezone.utc)
            rules = _rules(spark, src)
            allowed = table(spark, src, "allowed_district")
            for suite, report in (("bronze", pipeline.bronze_report(spark, paths, rules)),
                                  ("silver", pipeline.silver_report(spark, paths, rules, allowed)),
                                  ("gold", pipeline.gold_report(spark, paths, rules))):
                pipeline.validate(report, paths, suite, run_at, stop=False)
            _VALIDATED.add(key)
    return quality.quality_summary(quality.read_reports(spark, paths.reports))


def column_check(spark, src):
    """Missing and unexpected columns of the raw extract against the bronze columns."""
    return quality.column_check(raw_extract(spark, src), BRONZE_COLUMNS)


def district_drift(spark, src):
    """Districts present but not allowed (new) and allowed but absent (missing)."""
    return quality.district_drift(silver(spark, src), table(spark, src, "allowed_district"))


def district_allow_extend(spark, src):
    """The allowed districts extended with newly seen ones."""
    allowed = table(spark, src, "allowed_district")
    return quality.extend_allowed(allowed, quality.district_drift(silver(spark, src), allowed))


def district_remediation(spark, src):
    """Validate silver against the allowed districts, extend the list by new ones, and validate again."""
    paths = LakePaths(new_folder(spark, "remediation"))
    return pipeline.remediate_districts(silver(spark, src).select(*SILVER_COLUMNS), _rules(spark, src),
                                        table(spark, src, "allowed_district"), paths, run_date())


def orphan_keys(spark, src):
    """Fact rows whose key to each dimension is NULL or unmatched."""
    return quality.orphan_keys(star(spark, src))


# ---- exploration --------------------------------------------------------------------------------

def value_counts(spark, src):
    """The twenty most frequent offense types of the enriched fact, NULL counted."""
    return explore.value_counts(marts.fact_enriched(star(spark, src)), "primary_type")


def column_aggregate(spark, src):
    """The count of known update delays in the enriched fact."""
    return explore.column_aggregate(marts.fact_enriched(star(spark, src)), "hours_to_update", "count")


def table_profile(spark, src):
    """Row count, column count and column types of each star table."""
    s = star(spark, src)
    return explore.table_profile({name: s.table(name) for name in STAR_TABLES})


def equality_filter(spark, src):
    """Places in district 7, with their count."""
    return explore.equality_filter(star(spark, src).dim_location, "district", "7")


def text_search(spark, src):
    """Offense codes whose description contains 'assault', ignoring case."""
    return explore.text_search(star(spark, src).dim_offense, "description", "assault")


def table_head(spark, src):
    """Five rows of the raw extract."""
    return explore.table_head(raw_extract(spark, src), 5)


# ---- insights -----------------------------------------------------------------------------------

_INSIGHT_ROWS: dict[tuple, str] = {}


def _rows(spark, src):
    """Insight rows of the extract, parsed once per application and input folder."""
    key = _key(spark, src)
    with _LOCK:
        if key not in _INSIGHT_ROWS:
            path = new_folder(spark, "insight-rows")
            insights.insight_rows(raw_extract(spark, src)).write.parquet(path)
            _INSIGHT_ROWS[key] = path
    return spark.read.parquet(_INSIGHT_ROWS[key])


def rate_by_type_top(spark, src):
    """The ten offense types with the highest arrest rate."""
    return insights.rate_by_type_top(_rows(spark, src))


def rate_by_year(spark, src):
    """Arrest rate per year with the lowest and highest marked."""
    return insights.rate_by_year(_rows(spark, src))


def rate_district_extremes(spark, src):
    """The five highest and five lowest districts by arrest rate."""
    return insights.rate_district_extremes(_rows(spark, src))


def rate_by_place(spark, src):
    """The eight places with the highest arrest rate among places with 100 or more incidents."""
    return insights.rate_by_place(_rows(spark, src))


def domestic_profile(spark, src):
    """Domestic share, cohort arrest rates and the leading domestic type."""
    return insights.domestic_profile(_rows(spark, src))


def volume_by_year(spark, src):
    """Incidents per year with peak and low marked."""
    return insights.volume_by_year(_rows(spark, src))


def type_shares(spark, src):
    """The ten most frequent types with their shares."""
    return insights.type_shares(_rows(spark, src))


def hotspot_stability(spark, src):
    """Top three districts per year and whether they stay the same."""
    return insights.hotspot_stability(_rows(spark, src))


def place_seasonality(spark, src):
    """Month by place counts for the busiest places and the summer-to-winter ratio."""
    return insights.place_seasonality(_rows(spark, src))


def weekday_pattern(spark, src):
    """Incidents per weekday, peak and low, weekend and weekday arrest rates."""
    return insights.weekday_pattern(_rows(spark, src))


def hour_pattern(spark, src):
    """Incidents per hour, peak and low, night and midday shares."""
    return insights.hour_pattern(_rows(spark, src))


def type_place_pattern(spark, src):
    """Top six places for thefts and their shares."""
    return insights.type_place_pattern(_rows(spark, src))


def district_mix(spark, src):
    """Leading offense types of the five busiest districts."""
    return insights.district_mix(_rows(spark, src))


def cohort_rate_by_type(spark, src):
    """Domestic versus other arrest rate for the types with most domestic incidents."""
    return insights.cohort_rate_by_type(_rows(spark, src))


def type_change(spark, src):
    """Change from first to last year for the five most frequent types."""
    return insights.type_change(_rows(spark, src))


def monthly_seasonality(spark, src):
    """Incidents per month, peak and low, summer-to-winter ratio."""
    return insights.monthly_seasonality(_rows(spark, src))


def dataset_summary(spark, src):
    """Rows, time span, years and type count of the insight rows."""
    return insights.dataset_summary(_rows(spark, src))


def insight_report(spark, src):
    """One insight card per analysis, saved as JSON in a fresh folder; the saved cards."""
    from blotter.plans import cards
    out = new_folder(spark, "insight-cards")
    cards.save_cards(cards.insight_cards(_rows(spark, src)), out)
    order = {c[0]: i for i, c in enumerate(cards.CARDS)}
    saved = spark.read.schema("id string, title string, topic string, tag string, difficulty int, "
                              "finding string, data_points bigint").json(out)
    rank = F.element_at(F.create_map(*[x for k, i in order.items() for x in (F.lit(k), F.lit(i))]), F.col("id"))
    return saved.orderBy(rank)


def synthetic_incidents(spark, src):
    """Synthetic raw incidents over the source's date span, shaped by its silver rows."""
    from blotter.sources import synthetic
    rows = silver(spark, src)
    span = rows.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    if span["lo"] is None:
        return synthetic.generate(spark, synthetic.learn_profile(rows), dt.date(2019, 1, 1), 0)
    days = (span["hi"] - span["lo"]).days + 1
    return synthetic.generate(spark, synthetic.learn_profile(rows), span["lo"], days, seed=42)


def synthetic_profile_check(spark, src):
    """Shares of types, places, areas, hours and flags among synthetic incidents against those learned from."""
    from blotter.operators.silver import clean_rows
    from blotter.sources import synthetic
    generated = clean_rows(bronze_types(synthetic_incidents(spark, src)))
    return synthetic.compare_profiles(silver(spark, src), generated)


def null_safe_places(spark, src):
    """Every incident with its place, also where some of the place's fields are unknown."""
    from blotter.operators.star import LOCATION_KEY
    from blotter.operators.star import fact_incident as build_fact
    dims = star(spark, src)
    fact = build_fact(silver(spark, src), dt.datetime.now(dt.timezone.utc), null_safe=True)
    rows = fact.join(dims.dim_location, "location_id").join(dims.dim_offense.select("offense_id", "primary_type"),
                                                            "offense_id", "left")
    return rows.select("id", "case_number", "location_id", *LOCATION_KEY, "is_downtown", "distance_to_downtown_km",
                       "primary_type", "is_arrested")
