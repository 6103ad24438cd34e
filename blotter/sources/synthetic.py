"""Seeded synthetic raw incidents at any size, shaped like a real extract.

A `Profile` is learned from cleaned incident rows with ordinary aggregations:
offense combinations, and per type the places, districts and hours with
their frequencies; per district its wards, areas, beats and centre; per type
its arrest and domestic shares; and how the daily volume moves.

Generation is distributed and repeatable. Every random draw is a hash of
(seed, incident id, field), so the same seed gives the same rows at any
partition count. Daily volume follows the months, the weekdays and the spread
from day to day that the profile was learned from. Categories are drawn exactly by their integer
weights: the draw picks a point in [0, total) and an equi-join on a coarse
bucket, followed by a range test, finds the category that covers it, so no
category list is ever collected to the driver.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.config import CITY_BOX, Box
from blotter.operators.tallies import Tallies

BUCKETS = 1024
BLOCK = 10_000
_UNIT = float(1 << 53)


@dataclass(frozen=True)
class Profile:
    offenses: DataFrame   # primary_type, iucr, description, fbi_code, weight
    places: DataFrame     # primary_type, location_description, weight
    districts: DataFrame  # primary_type, district, weight
    hours: DataFrame      # primary_type, hour, weight
    areas: DataFrame      # district, ward, community_area, beat, weight
    shares: DataFrame     # primary_type, arrest_share, domestic_share
    centres: DataFrame    # district, lat, lon, lat_spread, lon_spread
    daily: DataFrame      # one row: mean incidents per day and their relative spread
    months: DataFrame     # month, lift against the mean
    weekdays: DataFrame   # weekday, lift against the mean


def learn_profile(silver: DataFrame) -> Profile:
    """Frequencies and shares of a cleaned incident table, all from one scan."""
    counted = Tallies(silver.withColumn("hour", F.hour("occurred_at")), (
        ("primary_type", "iucr", "description", "fbi_code"), ("primary_type", "location_description"), ("primary_type", "district"),
        ("primary_type", "hour"), ("district", "ward", "community_area", "beat"), ("primary_type",), ("district",), ("date",)),
        [F.count(F.lit(1)).alias("weight"), F.avg(F.col("arrest").cast("double")).alias("arrest_share"),
         F.avg(F.col("domestic").cast("double")).alias("domestic_share"), F.avg("latitude").alias("lat"), F.avg("longitude").alias("lon"),
         F.coalesce(F.stddev("latitude"), F.lit(0.0)).alias("lat_spread"), F.coalesce(F.stddev("longitude"), F.lit(0.0)).alias("lon_spread")])

    def weights(*cols):
        known = "district" if cols[0] == "district" else "primary_type"
        return counted.by(*cols).where(F.col(known).isNotNull()).select(*cols, "weight")
    per_day = counted.by("date").where("date is not null").select("date", F.col("weight").alias("n"))
    mean = per_day.agg(F.avg("n").alias("mean"))
    lifts = per_day.crossJoin(mean).select("date", (F.col("n") / F.col("mean")).alias("lift"))
    months = lifts.groupBy(F.month("date").alias("month")).agg(F.avg("lift").alias("month_lift"))
    weekdays = lifts.groupBy(F.dayofweek("date").alias("weekday")).agg(F.avg("lift").alias("weekday_lift"))
    rest = lifts.withColumns({"month": F.month("date"), "weekday": F.dayofweek("date")}).join(months, "month").join(
        weekdays, "weekday").agg(F.coalesce(F.stddev(F.col("lift") - F.col("month_lift") * F.col("weekday_lift")),
                                            F.lit(0.0)).alias("spread"))
    return Profile(
        offenses=weights("primary_type", "iucr", "description", "fbi_code"),
        places=weights("primary_type", "location_description"),
        districts=weights("primary_type", "district").where(F.col("district").isNotNull()),
        hours=weights("primary_type", "hour"),
        areas=weights("district", "ward", "community_area", "beat"),
        shares=counted.by("primary_type").select("primary_type", "arrest_share", "domestic_share"),
        centres=counted.by("district").where("district is not null").select("district", "lat", "lon", "lat_spread", "lon_spread"),
        daily=mean.crossJoin(rest), months=months, weekdays=weekdays,
    )


def draw(seed: int, field: str, *cols) -> Column:
    """A uniform number in [0, 1) from the hash of (seed, field, cols)."""
    h = F.xxhash64(F.lit(seed), F.lit(field), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_UNIT)


def normal(seed: int, field: str, *cols) -> Column:
    """A standard normal number (Box–Muller over two hashed uniforms)."""
    u1 = F.greatest(draw(seed, field + "#1", *cols), F.lit(1e-12))
    u2 = draw(seed, field + "#2", *cols)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def pick(rows: DataFrame, table: DataFrame, keys: list[str], values: list[str], u: Column,
         prefix: str) -> DataFrame:
    """Add `values` drawn from `table` by integer weight, given `keys` (may be empty).

    `table` is an aggregated frequency table (one row per category and key).

    Exact: the draw is a point in [0, total) of its key; categories hold
    consecutive integer ranges; an equi-join on (keys, bucket) then a range
    test finds the one category that covers the point.
    """
    order = Window.partitionBy(*keys).orderBy(*[F.col(v).asc_nulls_first() for v in values])
    whole = Window.partitionBy(*keys)
    ranged = table.select(*keys, *values, "weight").withColumn(
        "_hi", F.sum("weight").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).withColumn("_lo", F.col("_hi") - F.col("weight")).withColumn("_tot", F.sum("weight").over(whole))
    totals = ranged.groupBy(*keys).agg(F.max("_tot").alias(f"{prefix}_tot"))
    cells = ranged.select(
        *keys, *[F.col(v).alias(f"{prefix}_{v}") for v in values], "_lo", "_hi",
        F.explode(F.sequence((F.col("_lo") * BUCKETS / F.col("_tot")).cast("long"),
                             ((F.col("_hi") - 1) * BUCKETS / F.col("_tot")).cast("long"))).alias("_b"))
    with_tot = rows.join(totals, keys, "left") if keys else rows.crossJoin(totals)
    target = (u * F.col(f"{prefix}_tot")).cast("long")
    pointed = with_tot.withColumn("_t", target).withColumn(
        "_b", (F.col("_t") * BUCKETS / F.col(f"{prefix}_tot")).cast("long"))
    # A key without categories keeps its row, with NULL values.
    hit = pointed.join(cells, [*keys, "_b"], "left").where(
        F.col("_t").isNull() | ((F.col("_lo") <= F.col("_t")) & (F.col("_t") < F.col("_hi"))))
    out = hit.drop("_t", "_b", "_lo", "_hi", f"{prefix}_tot")
    for v in values:
        out = out.withColumnRenamed(f"{prefix}_{v}", v) if v not in keys else out.drop(f"{prefix}_{v}")
    return out


def daily_volume(spark: SparkSession, profile: Profile, start: dt.date, days: int, seed: int,
                 scale: float = 1.0) -> DataFrame:
    """Incidents per day as the profile's months, weekdays and spread have them; first id of each day."""
    day = spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("day"))
    day = day.withColumns({"month": F.month("day"), "weekday": F.dayofweek("day")})
    day = day.join(profile.months, "month", "left").join(profile.weekdays, "weekday", "left").crossJoin(profile.daily)
    lift = F.coalesce("month_lift", F.lit(1.0)) * F.coalesce("weekday_lift", F.lit(1.0))
    n = F.col("mean") * F.lit(scale) * (lift + F.col("spread") * normal(seed, "volume", F.col("day")))
    counts = day.select("day", F.greatest(F.round(n), F.lit(0)).cast("long").alias("n"))
    # Days are few (one row each), so a running total over them is cheap.
    first = F.sum("n").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    return counts.withColumn("first_id", F.coalesce(first, F.lit(0)) + 1)


def generate(spark: SparkSession, profile: Profile, start: dt.date, days: int, seed: int = 42,
             scale: float = 1.0, box: Box = CITY_BOX) -> DataFrame:
    """A raw extract (all text columns) of synthetic incidents over `days` days."""
    vol = daily_volume(spark, profile, start, days, seed, scale)
    # Blocks of ids, not whole days, are dealt to tasks, so that no array grows with the volume.
    blocks = vol.where("n > 0").select("day", (F.col("first_id") + F.col("n")).alias("end"), F.explode(
        F.sequence("first_id", F.col("first_id") + F.col("n") - 1, F.lit(BLOCK))).alias("from"))
    # The number of tasks is given, as Spark would leave these few small rows to a single task.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = blocks.repartition(tasks, "day", "from").select(
        "day", F.explode(F.sequence("from", F.least(F.col("from") + BLOCK, "end") - 1)).alias("id"))
    rid = F.col("id")
    rows = pick(rows, profile.offenses, [], ["primary_type", "iucr", "description", "fbi_code"],
                draw(seed, "offense", rid), "off")
    rows = pick(rows, profile.places, ["primary_type"], ["location_description"], draw(seed, "place", rid), "pl")
    rows = pick(rows, profile.districts, ["primary_type"], ["district"], draw(seed, "district", rid), "di")
    rows = pick(rows, profile.hours, ["primary_type"], ["hour"], draw(seed, "hour", rid), "hr")
    rows = pick(rows, profile.areas, ["district"], ["ward", "community_area", "beat"], draw(seed, "area", rid), "ar")
    rows = rows.join(profile.shares, "primary_type", "left").join(profile.centres, "district", "left")
    lat = F.least(F.greatest(F.col("lat") + F.col("lat_spread") * normal(seed, "lat", rid), F.lit(box.min_lat)), F.lit(box.max_lat))
    lon = F.least(F.greatest(F.col("lon") + F.col("lon_spread") * normal(seed, "lon", rid), F.lit(box.min_lon)), F.lit(box.max_lon))
    minute = (draw(seed, "minute", rid) * 60).cast("int")
    ts = F.make_timestamp_ntz(F.year("day"), F.month("day"), F.dayofmonth("day"), F.col("hour"), minute, F.lit(0))
    text_ts = F.date_format(ts, "MM/dd/yyyy hh:mm:ss a")
    lat_t, lon_t = F.format_number(lat, 9), F.format_number(lon, 9)
    return rows.select(
        F.col("id").cast("bigint").alias("id"),
        F.concat(*[F.char(F.lit(65) + F.floor(F.col("id") / size) % 26) for size in (26_000_000, 1_000_000)],
                 F.lpad((F.col("id") % 1_000_000).cast("string"), 6, "0")).alias("case_number"),
        text_ts.alias("date"),
        F.format_string("%03dXX N SAMPLE ST", (draw(seed, "block", rid) * 120).cast("int")).alias("block"),
        "iucr", "primary_type", "description", "location_description",
        F.when(draw(seed, "arrest", rid) < F.col("arrest_share"), "true").otherwise("false").alias("arrest"),
        F.when(draw(seed, "domestic", rid) < F.col("domestic_share"), "true").otherwise("false").alias("domestic"),
        "beat", F.col("district").cast("string").alias("district"), F.col("ward").cast("string").alias("ward"),
        F.col("community_area").cast("string").alias("community_area"), "fbi_code",
        F.lit(None).cast("string").alias("x_coordinate"), F.lit(None).cast("string").alias("y_coordinate"),
        F.year("day").cast("string").alias("year"), text_ts.alias("updated_on"),
        F.regexp_replace(lat_t, ",", "").alias("latitude"), F.regexp_replace(lon_t, ",", "").alias("longitude"),
        F.format_string("(%s, %s)", F.regexp_replace(lat_t, ",", ""), F.regexp_replace(lon_t, ",", "")).alias("location"),
    )


CHECKED = ("primary_type", "location_description", "district", "community_area", "hour", "arrest", "domestic")


def compare_profiles(learned: DataFrame, generated: DataFrame) -> DataFrame:
    """How often each value of CHECKED occurs on either side, and whether the difference is within chance.

    Both sides hold cleaned rows with `occurred_at`. The allowed error is five
    standard errors of a share among the generated rows, and five rows.
    """
    def shares(rows: DataFrame, share: str) -> DataFrame:
        values = F.array(*[F.struct(F.lit(name).alias("feature"), (F.hour("occurred_at") if name == "hour" else F.col(name))
                                    .cast("string").alias("value")) for name in CHECKED])
        counts = rows.select(F.inline(values)).where("value is not null").groupBy("feature", "value").agg(
            F.count(F.lit(1)).alias("k"))
        totals = counts.groupBy("feature").agg(F.sum("k").alias("n"))
        return counts.join(F.broadcast(totals), "feature").select("feature", "value", (F.col("k") / F.col("n")).alias(share))

    n = generated.agg(*[F.count("occurred_at" if name == "hour" else name).alias(name) for name in CHECKED]).select(
        F.inline(F.array(*[F.struct(F.lit(name).alias("feature"), F.col(name).alias("generated_rows")) for name in CHECKED])))
    both = shares(learned, "learned_share").join(shares(generated, "generated_share"), ["feature", "value"], "full")
    p, rows = F.coalesce("learned_share", F.lit(0.0)), F.col("generated_rows")
    both = both.join(F.broadcast(n), "feature").select(
        "feature", "value", p.alias("learned_share"), F.coalesce("generated_share", F.lit(0.0)).alias("generated_share"),
        "generated_rows", F.when(rows == 0, 1.0).otherwise(5 * F.sqrt(F.try_divide(p * (1 - p), rows)) + F.try_divide(
            F.lit(5.0), rows)).alias("tolerance"))
    return both.withColumn("within", F.abs(F.col("learned_share") - F.col("generated_share")) <= F.col("tolerance"))
