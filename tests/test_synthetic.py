import datetime as dt

from pyspark.sql import functions as F

from blotter.operators.silver import silver_rows
from blotter.sources import synthetic
from blotter.sources.bronze import bronze_snapshot
from rows import frame, raw

RUN = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def test_pick_follows_integer_weights_exactly(spark):
    # Made-up frequency table: two keys with their own category weights, one key without any.
    table = spark.createDataFrame([("a", "x", 1), ("a", "y", 3), ("b", "z", 5), ("b", "w", 0 + 5)],
                                  "k string, v string, weight long")
    n = 40000
    rows = spark.range(n).select(F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 3 == 1, "b")
                                 .otherwise("c").alias("k"), "id")
    got = synthetic.pick(rows, table, ["k"], ["v"], synthetic.draw(7, "t", F.col("id")), "p")
    assert got.count() == n
    freq = {(r["k"], r["v"]): r["count"] for r in got.groupBy("k", "v").count().collect()}
    a = freq[("a", "x")] + freq[("a", "y")]
    assert abs(freq[("a", "y")] / a - 0.75) < 0.02
    b = freq[("b", "z")] + freq[("b", "w")]
    assert abs(freq[("b", "z")] / b - 0.5) < 0.02
    assert freq[("c", None)] == n - a - b


def test_generation_is_repeatable_and_shaped_by_the_profile(spark):
    rows = [raw(id=i, case_number=f"HX1{i:05d}", date=f"0{1 + i % 9}/1{i % 10}/2024 0{1 + i % 9}:15:00 PM",
                primary_type=("THEFT", "BATTERY")[i % 2], iucr=("0820", "0486")[i % 2],
                district=str(1 + i % 3), location_description=("STREET", "ALLEY", "PARK")[i % 3],
                arrest=("true", "false")[i % 2])
            for i in range(300)]
    silver = silver_rows(bronze_snapshot(frame(spark, rows), dt.date(2026, 1, 1), RUN).drop("ingest_date"))
    profile = synthetic.learn_profile(silver)
    out = synthetic.generate(spark, profile, dt.date(2024, 1, 1), 60, seed=3)
    first = sorted(tuple(r) for r in out.collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(tuple(r) for r in synthetic.generate(spark, profile, dt.date(2024, 1, 1), 60, seed=3).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == again
    ids = [r[0] for r in first]
    assert ids == list(range(1, len(ids) + 1))
    assert {r[5] for r in first} <= {"THEFT", "BATTERY"}
    assert {r[7] for r in first} <= {"STREET", "ALLEY", "PARK"}
    assert {r[11] for r in first} <= {"1", "2", "3"}
    battery_arrests = [r[8] for r in first if r[5] == "BATTERY"]
    assert set(battery_arrests) == {"false"}
    other = sorted(tuple(r) for r in synthetic.generate(spark, profile, dt.date(2024, 1, 1), 60, seed=4).collect())
    assert other != first
    from blotter.functions import parse_timestamp
    parsed = out.select(parse_timestamp("date").alias("t")).where(F.col("t").isNull()).count()
    assert parsed == 0


def test_profile_comparison_tells_chance_from_bias(spark):
    rows = spark.range(2000).selectExpr("'THEFT' primary_type", "'STREET' location_description", "1 district",
                                        "id % 4 community_area", "timestamp_ntz'2024-01-01 05:00:00' occurred_at",
                                        "id % 2 = 0 arrest", "false domestic")
    same = {(r["feature"], r["value"]): r["within"] for r in synthetic.compare_profiles(rows, rows).collect()}
    assert all(same.values()) and ("community_area", "3") in same
    biased = synthetic.compare_profiles(rows, rows.where("arrest"))
    assert {r["feature"] for r in biased.where("not within").collect()} == {"arrest", "community_area"}


def test_incidents_are_generated_by_several_tasks(spark):
    rows = [raw(id=i, case_number=f"HX1{i:05d}", date=f"0{1 + i % 9}/1{i % 10}/2024 01:15:00 PM") for i in range(90)]
    silver = silver_rows(bronze_snapshot(frame(spark, rows), dt.date(2026, 1, 1), RUN).drop("ingest_date"))
    out = synthetic.generate(spark, synthetic.learn_profile(silver), dt.date(2024, 1, 1), 60)
    assert out.select(F.spark_partition_id()).distinct().count() > 1
