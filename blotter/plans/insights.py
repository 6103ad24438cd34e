"""Exploratory insight analyses over lenient incident rows.

Insight rows are every raw row with a readable date and a type: repeats
kept, no area or date-range filter, text untrimmed. Each analysis returns
the numbers behind one finding; `insight_cards` turns them into sentences.
All group-bys aggregate partially before the shuffle; windows run only on
the aggregated, small results. Each analysis starts from counts by a few
columns, so all of them can also share one scan (`shared_counts`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import flag_true, parse_timestamp, pct, ratio, text_to_int
from blotter.operators.ranking import mark_extremes, top_n, top_n_per_group
from blotter.operators.tallies import Tallies


def insight_rows(raw: DataFrame) -> DataFrame:
    """Lenient rows: parsed time, flags true only for 1/true, area codes read as numbers."""
    occurred = parse_timestamp("date")
    rows = raw.select(
        "id",
        occurred.alias("occurred_at"),
        F.col("primary_type"),
        F.col("location_description"),
        flag_true("arrest").alias("arrest"),
        flag_true("domestic").alias("domestic"),
        text_to_int("district").alias("district"),
        text_to_int("ward").alias("ward"),
        text_to_int("community_area").alias("community_area"),
    ).where(F.col("occurred_at").isNotNull() & F.col("primary_type").isNotNull() & F.col("id").isNotNull())
    return rows.withColumn("date", F.to_date("occurred_at"))


TIME_PARTS = {"year": F.year, "month": F.month, "hour": F.hour, "weekday": F.weekday}
# What the analyses group by.
GROUPINGS = (("primary_type",), ("year",), ("month",), ("weekday",), ("hour",), ("district",), ("location_description",),
             ("year", "district"), ("month", "location_description"), ("district", "primary_type"), ("primary_type", "year"),
             ("primary_type", "location_description"))


def _measures() -> list[Column]:
    return [F.count(F.lit(1)).alias("total"), F.count_if("arrest").alias("arrests"), F.count_if("domestic").alias("domestic"),
            F.count_if(F.col("domestic") & F.col("arrest")).alias("domestic_arrests")]


def shared_counts(rows: DataFrame) -> Tallies:
    """All counts that the analyses need, from one scan; each analysis takes them in place of the rows."""
    parts = {name: part("occurred_at") for name, part in TIME_PARTS.items()}
    return Tallies(rows.withColumns(parts), GROUPINGS, _measures())


def _by(rows: DataFrame | Tallies, *keys: str) -> DataFrame:
    """Incidents, arrests, domestic incidents and domestic arrests per group of `keys`."""
    if isinstance(rows, Tallies):
        return rows.by(*keys)
    return rows.groupBy(*[TIME_PARTS[k]("occurred_at").alias(k) if k in TIME_PARTS else F.col(k) for k in keys]).agg(*_measures())


def _rates(rows: DataFrame | Tallies, key: str) -> DataFrame:
    return _by(rows, key).select(key, "total", "arrests", pct("arrests", "total", half_even=True).alias("arrest_rate"))


def _counts(rows: DataFrame | Tallies, *keys: str) -> DataFrame:
    return _by(rows, *keys).select(*keys, F.col("total").alias("count"))


def rate_by_type_top(rows: DataFrame | Tallies, n: int = 10) -> DataFrame:
    """The `n` types with the highest arrest rate; ties by type."""
    rates = _rates(rows, "primary_type")
    ranked = top_n(rates, [F.desc("arrest_rate"), F.asc("primary_type")], n)
    return ranked.select(F.col("rank").cast("int"), "primary_type", "total", "arrests", "arrest_rate").orderBy("rank")


def rate_by_year(rows: DataFrame | Tallies) -> DataFrame:
    """Arrest rate per year; the lowest and highest marked (earliest year on ties)."""
    rates = _rates(rows, "year")
    marked = mark_extremes(rates, "arrest_rate", "year", "is_highest", "is_lowest")
    return marked.select("year", "total", "arrests", "arrest_rate", "is_lowest", "is_highest").orderBy("year")


def rate_district_extremes(rows: DataFrame | Tallies, n: int = 5) -> DataFrame:
    """The `n` districts with the highest and the `n` with the lowest arrest rate."""
    rates = _rates(rows, "district").where("district is not null")
    top = top_n(rates, [F.desc("arrest_rate"), F.asc("district")], n).withColumn("side", F.lit("top"))
    bottom = top_n(rates, [F.asc("arrest_rate"), F.asc("district")], n).withColumn("side", F.lit("bottom"))
    return top.unionByName(bottom).select(
        "side", F.col("rank").cast("int"), "district", "total", "arrests", "arrest_rate"
    ).orderBy(F.desc("side"), "rank")


def rate_by_place(rows: DataFrame | Tallies, min_total: int = 100, n: int = 8) -> DataFrame:
    """Top `n` places by arrest rate among places with at least `min_total` incidents."""
    rates = _rates(rows, "location_description").where("location_description is not null")
    ranked = top_n(rates.where(F.col("total") >= min_total),
                   [F.desc("arrest_rate"), F.asc("location_description")], n)
    return ranked.select(F.col("rank").cast("int"), "location_description", "total", "arrests",
                         "arrest_rate").orderBy("rank")


def domestic_profile(rows: DataFrame | Tallies) -> DataFrame:
    """Domestic share, cohort arrest rates and the leading domestic type (unrounded)."""
    by_type = _by(rows, "primary_type")
    domestic = F.when(F.col("domestic") > 0, F.struct(-F.col("domestic"), F.col("primary_type")))
    totals = by_type.agg(
        F.coalesce(F.sum("total"), F.lit(0)).alias("n"), F.coalesce(F.sum("domestic"), F.lit(0)).alias("nd"),
        F.coalesce(F.sum("domestic_arrests"), F.lit(0)).alias("ad"),
        F.coalesce(F.sum(F.col("arrests") - F.col("domestic_arrests")), F.lit(0)).alias("ao"),
        F.min(domestic)["primary_type"].alias("top"), F.max(F.when(F.col("domestic") > 0, F.col("domestic"))).alias("top_c"))
    return totals.select(
        ratio("nd", "n").alias("domestic_pct"),
        ratio("ad", "nd").alias("domestic_arrest_rate"),
        ratio("ao", F.col("n") - F.col("nd")).alias("other_arrest_rate"),
        F.col("top").alias("top_domestic_type"),
        ratio("top_c", "nd").alias("top_domestic_type_pct"))


def volume_by_year(rows: DataFrame | Tallies) -> DataFrame:
    """Count per year with the peak and low years marked (earliest on ties)."""
    counts = _counts(rows, "year")
    return mark_extremes(counts, "count", "year", "is_peak", "is_low").orderBy("year")


def type_shares(rows: DataFrame | Tallies, n: int = 10) -> DataFrame:
    """The `n` most frequent types with shares of all rows, joint share and type count."""
    counts = _counts(rows, "primary_type")
    whole = Window.partitionBy()
    enriched = counts.withColumn("share_pct", F.col("count").cast("double") * 100.0 / F.sum("count").over(whole)) \
        .withColumn("type_count", F.count(F.lit(1)).over(whole))
    ranked = top_n(enriched, [F.desc("count"), F.asc("primary_type")], n)
    return ranked.select(F.col("rank").cast("int"), "primary_type", "count", "share_pct",
                         F.sum("share_pct").over(whole).alias("joint_share_pct"),
                         F.col("type_count").cast("bigint")).orderBy("rank")


def hotspot_stability(rows: DataFrame | Tallies, n: int = 3) -> DataFrame:
    """Top `n` districts per year, and whether every year's ordered list equals the first's."""
    counts = _counts(rows, "year", "district").where("district is not null")
    top = top_n_per_group(counts, ["year"], [F.desc("count"), F.asc("district")], n)
    lists = top.groupBy("year").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "district"))), lambda s: s["district"])
        .alias("top_districts"))
    whole = Window.partitionBy()
    first = F.min_by("top_districts", "year").over(whole)
    stable = F.min((F.col("top_districts") == first).cast("int")).over(whole) == 1
    return lists.select("year", "top_districts", stable.alias("is_stable")).orderBy("year")


def place_seasonality(rows: DataFrame | Tallies, n: int = 5) -> DataFrame:
    """Month × place counts for the `n` busiest places; summer ÷ winter mean cell count."""
    by_place = _counts(rows, "location_description").where("location_description is not null")
    top = top_n(by_place, [F.desc("count"), F.asc("location_description")], n)
    cells = _counts(rows, "month", "location_description").join(
        F.broadcast(top.select("location_description")), "location_description", "left_semi")
    whole = Window.partitionBy()
    summer = F.avg(F.when(F.col("month").isin(6, 7, 8), F.col("count"))).over(whole)
    winter = F.avg(F.when(F.col("month").isin(12, 1, 2), F.col("count"))).over(whole)
    r = F.coalesce(F.try_divide(summer, winter), F.lit(0.0))
    return cells.select("month", "location_description", "count",
                        r.cast("double").alias("summer_winter_ratio")).orderBy("month", "location_description")


def weekday_pattern(rows: DataFrame | Tallies) -> DataFrame:
    """Counts per weekday (Monday 0); peak and low; weekend vs weekday arrest rates."""
    per = _by(rows, "weekday").select("weekday", F.col("total").alias("count"), F.col("arrests").alias("a"))
    whole = Window.partitionBy()
    we = F.col("weekday") >= 5
    we_rate = ratio(F.sum(F.when(we, F.col("a"))).over(whole), F.sum(F.when(we, F.col("count"))).over(whole))
    wd_rate = ratio(F.sum(F.when(~we, F.col("a"))).over(whole), F.sum(F.when(~we, F.col("count"))).over(whole))
    marked = mark_extremes(per, "count", "weekday", "is_peak", "is_low")
    return marked.select("weekday", "count", "is_peak", "is_low", we_rate.alias("weekend_arrest_rate"),
                         wd_rate.alias("weekday_arrest_rate")).orderBy("weekday")


def hour_pattern(rows: DataFrame | Tallies) -> DataFrame:
    """Counts per hour; peak and low; night (22–2) and midday (10–14) totals and shares."""
    per = _counts(rows, "hour")
    whole = Window.partitionBy()
    total = F.sum("count").over(whole)
    night = F.sum(F.when(F.col("hour").isin(22, 23, 0, 1, 2), F.col("count")).otherwise(0)).over(whole)
    midday = F.sum(F.when(F.col("hour").between(10, 14), F.col("count")).otherwise(0)).over(whole)
    marked = mark_extremes(per, "count", "hour", "is_peak", "is_low")
    return marked.select("hour", "count", "is_peak", "is_low", night.cast("bigint").alias("night_count"),
                         ratio(night, total).alias("night_pct"), midday.cast("bigint").alias("midday_count"),
                         ratio(midday, total).alias("midday_pct")).orderBy("hour")


def type_place_pattern(rows: DataFrame | Tallies, primary_type: str = "THEFT", n: int = 6) -> DataFrame:
    """Top `n` places of one type with shares of the type; the top three's joint share."""
    rows = rows if isinstance(rows, Tallies) else rows.where(F.col("primary_type") == F.lit(primary_type))
    of_type = _counts(rows, "primary_type", "location_description").where(F.col("primary_type") == F.lit(primary_type))
    total = of_type.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("type_total"))
    counts = of_type.where("location_description is not null").select("location_description", "count")
    ranked = top_n(counts, [F.desc("count"), F.asc("location_description")], n).crossJoin(total)
    share = ratio("count", "type_total")
    whole = Window.partitionBy()
    top3 = F.sum(F.when(F.col("rank") <= 3, share)).over(whole)
    return ranked.select(F.col("rank").cast("int"), "location_description", "count", share.alias("share_pct"),
                         top3.alias("top3_share_pct")).orderBy("rank")


def district_mix(rows: DataFrame | Tallies, n_districts: int = 5, n_types: int = 3) -> DataFrame:
    """For the busiest districts: their leading types and each one's share of the district."""
    by_district = _counts(rows, "district").where("district is not null")
    busiest = top_n(by_district, [F.desc("count"), F.asc("district")], n_districts).select(
        "district", F.col("count").alias("district_total"))
    pairs = _counts(rows, "district", "primary_type").join(F.broadcast(busiest.select("district")), "district", "left_semi")
    top = top_n_per_group(pairs, ["district"], [F.desc("count"), F.asc("primary_type")], n_types, "type_rank")
    return top.join(busiest, "district").select(
        "district", F.col("type_rank").cast("int"), "primary_type", "count",
        ratio("count", "district_total").alias("share_pct")).orderBy("district", "type_rank")


def cohort_rate_by_type(rows: DataFrame | Tallies, n: int = 5) -> DataFrame:
    """For the types with most domestic incidents: domestic vs other arrest rate."""
    per = _by(rows, "primary_type").select(
        "primary_type", F.col("domestic").alias("domestic_count"), F.col("domestic_arrests").alias("ad"),
        (F.col("total") - F.col("domestic")).alias("other_count"), (F.col("arrests") - F.col("domestic_arrests")).alias("ao"))
    ranked = top_n(per.where(F.col("domestic_count") > 0), [F.desc("domestic_count"), F.asc("primary_type")], n)
    return ranked.select(F.col("rank").cast("int"), "primary_type", "domestic_count",
                         ratio("ad", "domestic_count").alias("domestic_arrest_rate"),
                         ratio("ao", "other_count").alias("other_arrest_rate")).orderBy("rank")


def type_change(rows: DataFrame | Tallies, n: int = 5) -> DataFrame:
    """Percent change from first to last observed year for the `n` most frequent types."""
    top = top_n(_counts(rows, "primary_type"), [F.desc("count"), F.asc("primary_type")], n).select("primary_type")
    yearly = _counts(rows, "primary_type", "year").join(F.broadcast(top), "primary_type", "left_semi")
    span = yearly.groupBy("primary_type").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.min_by("count", "year").alias("first_count"), F.max_by("count", "year").alias("last_count"))
    change = ratio(F.col("last_count") - F.col("first_count"), "first_count")
    return span.where(F.col("first_year") < F.col("last_year")).select(
        "primary_type", "first_year", "last_year", "first_count", "last_count", change.alias("change_pct"),
        F.when(change > 0, "increased").otherwise("decreased").alias("direction")).orderBy("primary_type")


def monthly_seasonality(rows: DataFrame | Tallies) -> DataFrame:
    """Counts per month of year; peak and low; summer ÷ winter total ratio."""
    per = _counts(rows, "month")
    whole = Window.partitionBy()
    summer = F.sum(F.when(F.col("month").isin(6, 7, 8), F.col("count")).otherwise(0)).over(whole)
    winter = F.sum(F.when(F.col("month").isin(12, 1, 2), F.col("count")).otherwise(0)).over(whole)
    marked = mark_extremes(per, "count", "month", "is_peak", "is_low")
    return marked.select("month", "count", "is_peak", "is_low",
                         F.try_divide(summer.cast("double"), winter.cast("double")).alias("summer_winter_ratio")
                         ).orderBy("month")


def dataset_summary(rows: DataFrame) -> DataFrame:
    """Rows, first and last time, sorted distinct years, distinct types."""
    years = rows.select(F.year("occurred_at").alias("y")).distinct().agg(
        F.array_sort(F.collect_list("y")).alias("years"))
    totals = rows.agg(F.count(F.lit(1)).alias("rows"), F.min("occurred_at").alias("first_at"),
                      F.max("occurred_at").alias("last_at"))
    types = rows.select("primary_type").distinct().agg(F.count(F.lit(1)).alias("type_count"))
    return totals.crossJoin(years).crossJoin(types).select("rows", "first_at", "last_at", "years", "type_count")
