import datetime as dt

from blotter.plans import dashboard as dash
from blotter.plans.layers import Star


def star_of(spark, counts):
    """A tiny star whose daily counts are `counts` (made up for the test)."""
    from blotter.operators.star import dim_time
    import blotter.functions as B
    from pyspark.sql import functions as F
    rows = []
    for day, n in enumerate(counts):
        for i in range(n):
            rows.append((day * 100 + i, dt.date(2024, 1, 1) + dt.timedelta(days=day)))
    fact = spark.createDataFrame(rows, "id long, date date").select(
        "id", B.surrogate_key(F.col("date"), F.lit(12)).alias("time_id"), F.lit(None).cast("long").alias("offense_id"),
        F.lit(None).cast("long").alias("location_id"), F.lit(False).alias("is_arrested"),
        F.lit(False).alias("is_domestic"), F.year("date").alias("year"))
    empty = spark.createDataFrame([], "offense_id long, primary_type string")
    return Star(fact=fact, dim_time=dim_time(spark), dim_offense=empty, dim_location=empty, dim_case=empty)


def test_forecast_band_rounds_half_to_even(spark):
    rows = dash.forecast(star_of(spark, [2, 3]), horizon=2).collect()
    assert [r["kind"] for r in rows] == ["history", "history", "forecast", "forecast"]
    f = rows[2]
    assert (f["ts"], f["yhat"], f["yhat_lower"], f["yhat_upper"]) == (dt.date(2024, 1, 3), 2, 2, 3)


def test_no_anomalies_for_single_or_flat_series(spark):
    assert dash.anomalies(star_of(spark, [5])).count() == 0
    assert dash.anomalies(star_of(spark, [4, 4, 4])).count() == 0
    spiky = star_of(spark, [1] * 30 + [40])
    got = dash.anomalies(spiky).collect()
    assert len(got) == 1 and got[0]["count"] == 40 and got[0]["zscore"] > 3
