import datetime as dt

import pytest

from blotter.plans.layers import LakePaths, build_gold, build_serving, build_silver, ingest, read_star
from blotter.sources.bronze import ExtractRejected
from rows import frame, raw


def extract(spark, n=1200):
    rows = [raw(id=i, case_number=f"HX{100000 + i}", date=f"0{1 + i % 9}/1{i % 10}/2024 0{1 + i % 9}:15:00 PM",
                district=str(1 + i % 25), location_description=("STREET", "SCHOOL, PUBLIC")[i % 2])
            for i in range(n)]
    return frame(spark, rows)


def test_small_extract_is_refused(spark, scratch):
    with pytest.raises(ExtractRejected):
        ingest(extract(spark, 10), LakePaths(scratch), dt.date(2026, 1, 1))


def test_rerun_is_idempotent_and_days_accumulate(spark, scratch):
    paths = LakePaths(scratch)
    assert ingest(extract(spark), paths, dt.date(2026, 1, 1)) == 1200
    assert ingest(extract(spark), paths, dt.date(2026, 1, 1)) == 1200
    ingest(extract(spark, 1100), paths, dt.date(2026, 1, 2))
    counts = {r[0]: r[1] for r in spark.read.parquet(paths.bronze).groupBy("ingest_date").count().collect()}
    assert counts == {dt.date(2026, 1, 1): 1200, dt.date(2026, 1, 2): 1100}
    assert build_silver(spark, paths) == 1100


def test_gold_counts_and_keys(spark, scratch):
    paths = LakePaths(scratch)
    ingest(extract(spark), paths, dt.date(2026, 1, 1))
    build_silver(spark, paths)
    counts = build_gold(spark, paths)
    assert counts["fact_crime"] == counts["silver"] == 1200 and counts["dim_time"] == 61368
    star = read_star(spark, paths)
    assert star.fact.select("crime_id").distinct().count() == 1200


def test_serving_table_loses_years_that_the_fact_has_lost(spark, scratch):
    paths = LakePaths(scratch)
    rows = [raw(id=i, case_number=f"HX2{i:05d}", date=f"01/05/{2023 + i % 2} 01:30:00 PM") for i in range(40)]
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for kept in (rows, [r for r in rows if "2024" in r["date"]]):
            ingest(frame(spark, kept), paths, dt.date(2026, 1, 1), minimum=1)
            build_silver(spark, paths)
            build_gold(spark, paths)
            assert build_serving(spark, paths) == len(kept)
            assert spark.read.parquet(paths.gold("incident_wide")).count() == len(kept)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_empty_results_count_as_zero(spark, scratch):
    from blotter.plans.layers import write_counted
    empty = spark.range(10).where("id > 100").selectExpr("id", "id % 2 AS year")
    assert write_counted(empty, f"{scratch}/a", ("year",)) == 0
    assert write_counted(spark.createDataFrame([], "id long"), f"{scratch}/b") == 0


def test_layers_are_built_when_they_are_needed(spark, scratch):
    from blotter import catalog
    from blotter.session import path_exists
    from rows import frame, raw
    frame(spark, [raw(id=i) for i in range(1, 5)]).write.parquet(f"{scratch}/incident_raw.parquet")
    assert catalog.silver(spark, scratch).count() == 4
    paths = catalog.lake(spark, scratch)
    assert not path_exists(spark, paths.gold("fact_crime"))
    assert catalog.star(spark, scratch, "gold").fact.count() == 4 and not path_exists(spark, paths.gold("incident_wide"))
    assert catalog.star(spark, scratch).wide.count() == 4
