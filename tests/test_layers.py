import datetime as dt

from pyspark.sql import functions as F

from blotter.operators.ranking import first_per_key
from blotter.operators.silver import SILVER_COLUMNS, silver_rows
from blotter.operators.star import dim_case, dim_location, dim_offense, dim_time, fact_incident
from blotter.sources.bronze import bronze_snapshot, bronze_types
from rows import frame, raw

RUN = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def bronze(spark, rows):
    return bronze_snapshot(frame(spark, rows), dt.date(2026, 1, 1), RUN).drop("ingest_date")


def test_bronze_types_keep_text_and_cast_numbers(spark):
    df = bronze_types(frame(spark, [raw(district="7.0", beat="0111", arrest="Y", domestic="True")]))
    row = df.first()
    assert row["district"] == 7 and row["beat"] == "0111" and row["arrest"] is None and row["domestic"] == 1
    assert "x_coordinate" not in df.columns and "location" not in df.columns


def test_silver_filters_trims_and_keeps_newest(spark):
    rows = [
        raw(id=1, updated_on="01/06/2024 08:00:00 AM"),
        raw(id=1, updated_on="2024-01-07T09:00:00", date="2024-01-05T13:30:00", arrest="1"),  # newer version
        raw(id=1, primary_type=" THEFT ", block=" 012XX N SAMPLE ST ", updated_on=None),  # padded copy
        raw(id=2, date="02/30/2024 01:00:00 PM"),  # impossible day
        raw(id=3, longitude="-87.940"),  # on the edge: kept
        raw(id=4, longitude=None),
        raw(id=5, date="01/01/1900 12:00:00 AM"),
    ]
    silver = silver_rows(bronze(spark, rows))
    assert tuple(c for c in silver.columns if c in SILVER_COLUMNS) == SILVER_COLUMNS
    got = {r["id"]: r for r in silver.collect()}
    assert sorted(got) == [1, 3]
    assert got[1]["arrest"] is True and got[1]["updated_on"] == "2024-01-07T09:00:00"
    assert got[1]["occurred_at"] == dt.datetime(2024, 1, 5, 13, 30) and got[1]["date_dow"] == 6
    assert got[1]["hours_to_update"] == 2 * 24 + 9


def test_first_per_key_orders_nulls_last_then_smallest(spark):
    df = spark.createDataFrame([(1, None, "b"), (1, 5, "z"), (1, 5, "a"), (2, None, "c"), (None, 1, "d")],
                               "k int, v int, s string")
    got = sorted(first_per_key(df, ["k"], [("v", "desc")]).collect(), key=lambda r: (r["k"] is None, r["k"]))
    assert [(r["k"], r["v"], r["s"]) for r in got] == [(1, 5, "a"), (2, None, "c"), (None, 1, "d")]


def test_star_keys_unique_stable_and_no_fan_out(spark):
    rows = [raw(id=i, case_number=f"HX1{i:05d}", block=f"0{i % 3}XX N SAMPLE ST", iucr=("0820", "0486")[i % 2],
                primary_type=("THEFT", "BATTERY")[i % 2], ward=None if i == 4 else "4") for i in range(1, 9)]
    rows += [raw(id=9, case_number="HX100001", updated_on="02/01/2024 08:00:00 AM"),  # a second id in a case
             raw(id=10, iucr="0820", primary_type="ASSAULT")]  # a code filed under a second type
    silver = silver_rows(bronze(spark, rows))
    fact = fact_incident(silver, RUN)
    assert fact.count() == silver.count()
    assert fact.select("crime_id").distinct().count() == fact.count()
    again = fact_incident(silver.repartition(5), RUN)
    a = {r["crime_id"]: (r["time_id"], r["location_id"], r["offense_id"]) for r in fact.collect()}
    b = {r["crime_id"]: (r["time_id"], r["location_id"], r["offense_id"]) for r in again.collect()}
    assert a == b
    offense = {r["iucr"]: r["primary_type"] for r in dim_offense(silver).collect()}
    assert offense["0820"] == "ASSAULT"
    cases = dim_case(silver)
    assert cases.count() == cases.select("case_number").distinct().count()
    assert cases.where(F.col("case_number") == "HX100001").first()["updated_on"] == "02/01/2024 08:00:00 AM"
    unlocated = fact.where(F.col("id") == 4).first()
    assert unlocated["location_id"] is None
    loc_keys = {r["location_id"] for r in dim_location(silver).collect()}
    assert {r["location_id"] for r in fact.collect() if r["location_id"] is not None} <= loc_keys
    cal = {r["time_id"] for r in dim_time(spark).collect()}
    assert {r["time_id"] for r in fact.collect()} <= cal


def test_calendar_shape(spark):
    cal = dim_time(spark)
    assert cal.count() == 61368
    sunday = cal.where((F.col("date") == dt.date(2024, 1, 7)) & (F.col("hour") == 0)).first()
    assert sunday["date_dow"] == 0 and sunday["weekday"] == "Sunday" and sunday["is_weekend"] is True


def test_null_safe_places_keep_every_incident(spark):
    from blotter.operators.star import dim_location, fact_incident
    rows = [raw(id=1), raw(id=2, ward=None), raw(id=3, ward=None, district=None)]
    silver = silver_rows(bronze_snapshot(frame(spark, rows), dt.date(2026, 1, 1), RUN).drop("ingest_date"), key=("id",))
    places = dim_location(silver)
    assert fact_incident(silver, RUN).join(places, "location_id").count() == 1
    assert fact_incident(silver, RUN, null_safe=True).join(places, "location_id").count() == 3


def test_area_filter_without_a_readable_value_matches_nothing():
    from blotter.config import Slice
    assert Slice.of(districts="").districts == ()
    assert Slice.of(districts="x").districts == (-1,)
    assert Slice.of(districts="x,7").districts == (7,)


def test_cyclic_time_puts_neighbours_close(spark):
    import math
    from blotter.operators.star import time_enriched
    day = F.col("date") == dt.date(2024, 12, 31)
    rows = {r["hour"]: r for r in time_enriched(dim_time(spark)).where(day).collect()}
    for hour, row in rows.items():
        want = [math.sin(2 * math.pi * 11 / 12), math.cos(2 * math.pi * 11 / 12), math.sin(2 * math.pi * hour / 24), math.cos(2 * math.pi * hour / 24)]
        assert all(abs(row[c] - w) < 1e-12 for c, w in zip(("month_sin", "month_cos", "hour_sin", "hour_cos"), want))


def test_silver_is_chosen_and_laid_out_in_one_shuffle(spark, scratch):
    from blotter.plans.layers import LakePaths, build_silver, ingest
    rows = [raw(id=i, date=f"0{1 + i % 3}/05/202{i % 4} 01:30:00 PM", updated_on=f"01/0{1 + i % 2}/2024 09:00:00 AM") for i in range(1, 40)]
    plan = silver_rows(bronze(spark, rows + rows))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    paths = LakePaths(scratch)
    ingest(frame(spark, rows + rows), paths, dt.date(2026, 1, 1), minimum=0)
    assert build_silver(spark, paths) == 39
    assert silver_rows(bronze(spark, rows + rows), tasks=20).count() == 39


def test_only_repeated_keys_are_compared_whole(spark):
    from blotter.operators.ranking import first_where_repeated
    schema = "k int, c string, v int, s string"
    once = [(1, "a", 5, "x"), (1, None, 5, "y"), (None, "a", 1, "d")]
    rows = spark.createDataFrame([*once, (2, None, None, "b"), (2, None, 3, "z"), (2, None, 3, "c")], schema)
    assert "Exchange" not in first_where_repeated(spark.createDataFrame(once, schema), ["k", "c"])._jdf.queryExecution().toString()
    chosen = first_where_repeated(rows, ["k", "c"], [("v", "desc")]).collect()
    assert sorted(map(str, chosen)) == sorted(map(str, first_per_key(rows, ["k", "c"], [("v", "desc")]).collect()))
    assert len(chosen) == 4


def test_serving_rows_are_alike_with_and_without_a_join_to_places(spark, scratch):
    from blotter.plans.layers import LakePaths, build_gold, build_serving, build_silver, ingest, read_silver, read_star
    rows = [raw(id=i, date=f"01/05/202{i % 4} 01:30:00 PM", block=f"0{i % 3}XX N SAMPLE ST", ward=None if i == 4 else "4",
                iucr=None if i == 5 else "0820") for i in range(1, 9)]
    paths = LakePaths(scratch)
    ingest(frame(spark, rows), paths, dt.date(2026, 1, 1), minimum=0)
    build_silver(spark, paths)
    for null_safe in (False, True):
        build_gold(spark, paths, null_safe=null_safe)
        served = []
        for silver in (None, read_silver(spark, paths)):
            assert build_serving(spark, paths, silver, null_safe) == 8
            spark.catalog.refreshByPath(paths.gold("incident_wide"))
            served.append(sorted(map(str, read_star(spark, paths).wide.collect())))
        assert served[0] == served[1]


def test_tables_are_stored_in_small_files(spark, scratch):
    from blotter.plans.layers import LakePaths, build_silver, ingest
    paths = LakePaths(scratch)
    ingest(frame(spark, [raw(id=1)]), paths, dt.date(2026, 1, 1), minimum=1)
    build_silver(spark, paths)
    for table in (paths.bronze, paths.silver):
        files = spark.read.parquet(table).inputFiles()
        assert files and all(f.endswith(".zstd.parquet") for f in files)


def test_rows_of_large_tables_stay_in_place_when_few_keys_repeat(spark):
    from blotter.operators.ranking import first_where_repeated
    rows = spark.range(40).selectExpr("id % 39 k", "id v")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the table were too large to guess that few repeat
    try:
        chosen = first_where_repeated(rows, ["k"])
        assert "SortMergeJoin" not in chosen._jdf.queryExecution().executedPlan().toString()
        assert chosen.count() == 39
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
