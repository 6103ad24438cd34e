from pyspark.sql import functions as F

from blotter.plans.marts import kpi_weekday_approx, mart_kpi_weekday


def test_approx_distinct_is_exact_when_small_and_close_when_large(spark):
    # Made-up enriched rows: weekday g has 40 * g distinct locations, each seen twice.
    rows = spark.range(0, 7).select((F.col("id") + 1).alias("date_dow")).crossJoin(
        spark.range(0, 280).select(F.col("id").alias("k"))).where(F.col("k") < F.col("date_dow") * 40)
    rows = rows.crossJoin(spark.range(2).select(F.col("id").alias("rep"))).select(
        F.col("date_dow").cast("int"), F.xxhash64("date_dow", "k").alias("location_id"),
        (F.col("k") % 3 == 0).alias("arrest"), (F.col("k") % 5 == 0).alias("domestic"),
        (F.col("k") % 7).cast("int").alias("hours_to_update"))
    exact = {r["date_dow"]: r for r in mart_kpi_weekday(rows).collect()}
    approx = {r["date_dow"]: r for r in kpi_weekday_approx(rows).collect()}
    for dow, e in exact.items():
        a = approx[dow]
        assert (a["total_crimes"], a["arrest_rate_pct"], a["avg_hours_to_update"]) == \
            (e["total_crimes"], e["arrest_rate_pct"], e["avg_hours_to_update"])
        if e["unique_locations"] < 100:
            assert a["unique_locations_approx"] == e["unique_locations"]
        assert abs(a["unique_locations_approx"] - e["unique_locations"]) <= 0.05 * e["unique_locations"]
