import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from blotter import catalog
from blotter.plans import dashboard as dash
from blotter.plans import explore, quality


def test_value_counts_counts_nulls_and_breaks_ties(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), (None,), ("a",), ("b",), ("c",)], "v string")
    got = [tuple(r) for r in explore.value_counts(df, "v", n=3).collect()]
    assert got == [(None, 2), ("a", 2), ("b", 2)]
    assert [tuple(r) for r in explore.value_counts(df).collect()] == [(None, 7)]


def test_column_aggregate_names_and_nulls(spark):
    df = spark.createDataFrame([(1,), (3,), (None,)], "h int")
    got = {fn: explore.column_aggregate(df, "h", fn).first() for fn in ("sum", "mean", "min", "count", "stddev", "bogus")}
    assert got["sum"]["value"] == 4.0 and got["mean"]["value"] == 2.0 and got["min"]["value"] == 1.0
    assert got["count"]["value"] == 2.0 and got["bogus"]["name"] == "count_h"
    assert abs(got["stddev"]["value"] - 2 ** 0.5) < 1e-12
    empty = spark.createDataFrame([(None,)], "h int")
    assert explore.column_aggregate(empty, "h", "max").first()["value"] is None
    assert explore.column_aggregate(empty, "h", "count").first()["value"] == 0.0


def test_equality_filter_and_text_search(spark):
    df = spark.createDataFrame([(7, "Assault - Simple"), (7, None), (8, "ASSAULT"), (None, "battery")],
                               "district int, description string")
    hits = explore.equality_filter(df, "district", "7").collect()
    assert len(hits) == 2 and {r["match_count"] for r in hits} == {2}
    assert explore.equality_filter(df, "district", "seven").count() == 0
    assert explore.text_search(df, "description", "assault").count() == 2
    assert explore.text_search(df, "description", "").count() == 3
    assert explore.text_search(df, "description", "a.s").count() == 0


def test_table_head_and_profile(spark):
    df = spark.createDataFrame([(i, str(i)) for i in range(10)], "a bigint, b string")
    assert explore.table_head(df, 3).count() == 3 and explore.table_head(df, 50).count() == 10
    prof = explore.table_profile({"t": df}).first()
    assert (prof["row_count"], prof["column_count"], prof["columns"]) == (10, 2, ["a:bigint", "b:string"])


@pytest.fixture(scope="module")
def star(spark, data_dir):
    return catalog.star(spark, f"{data_dir}/sf0.001")


def test_geojson_features_carry_cluster_and_area_rows(star):
    clusters = {r["cell"]: r for r in dash.geo_clusters(star).collect()}
    areas = {r["key"]: r for r in dash.choropleth(star).collect()}
    feats = dash.geojson_features(star).collect()
    assert len(feats) == len(clusters) + len(areas)
    for f in feats:
        doc = json.loads(f["feature"])
        assert doc["type"] == "Feature" and doc["geometry"]["type"] == "Point"
        if f["layer"] == "clusters":
            row = clusters[f["ref"]]
            assert doc["geometry"]["coordinates"] == [row["lng"], row["lat"]]
            assert doc["properties"] == {"count": row["count"]}
        else:
            row = areas[f["ref"]]
            assert doc["properties"] == {"key": row["key"], "label": row["label"], "value": row["value"]}


def test_fact_enriched_matches_a_direct_join(spark, star):
    from blotter.plans.marts import fact_enriched
    got = fact_enriched(star)
    located = star.fact.where(F.col("location_id").isNotNull())
    assert got.count() == located.count()
    assert "is_unassigned_ward" not in got.columns
    one = got.where(F.col("geom_wkt").isNotNull()).first()
    assert one["geometry"]["srid"] == 4326 and one["geometry"]["lon"] == one["longitude"]
    off = {r["offense_id"]: (r["primary_type"], r["iucr"]) for r in star.dim_offense.collect()}
    for r in got.select("offense_id", "primary_type", "iucr").collect():
        assert off.get(r["offense_id"], (None, None)) == (r["primary_type"], r["iucr"])


def test_quality_summary_reads_latest_run(spark, scratch):
    first = dt.datetime(2026, 1, 1, 6, 0)
    second = dt.datetime(2026, 1, 2, 6, 0)
    rows = "suite string, rule_id int, rule_type string, column_name string, unexpected bigint, status string, " \
           "severity string, detail string, suite_passed boolean"
    old = spark.createDataFrame([("silver", 1, "not_null", "id", 3, "FAIL", "critical", None, False)], rows)
    new = spark.createDataFrame([("silver", 1, "not_null", "id", 0, "PASS", "critical", None, True),
                                 ("silver", 2, "unique", "id", 0, "PASS", "critical", None, True),
                                 ("silver", None, "drift", "district", 1, "WARN", "warning", "new=[31] missing=[]", True)],
                                rows)
    quality.save_report(old, f"{scratch}/reports", first)
    quality.save_report(new, f"{scratch}/reports", second)
    got = quality.quality_summary(quality.read_reports(spark, f"{scratch}/reports")).first()
    assert (got["rules"], got["passed"], got["failed"], got["pass_pct"], got["suite_passed"]) == (3, 2, 0, 66.7, True)
    assert got["last_run"] == second
