"""Dashboard queries over the gold star.

Every query takes the star and a `Slice` and returns a lazy DataFrame.
Rows come from the fact joined only to the dimensions the query needs:
the calendar (bounded: 24 rows per day of its span), the offense codes and,
for located queries, the places. A date bound also prunes fact partitions
by year, since Spark cannot derive the year from a date filter itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.config import (
    ALL, CHOROPLETH_LEVELS, CHOROPLETH_METRICS, GRANULARITIES, Slice, check_choice, check_range,
)
from blotter.functions import geojson_point, grid_bucket, grid_size, pct, ratio
from blotter.operators.ranking import minmax_scale
from blotter.plans.layers import Star

LOCATION_ATTRS = ("block", "location_description", "district", "ward", "community_area",
                  "latitude", "longitude")


def slice_rows(star: Star, sl: Slice = ALL, *, dates: bool = True, located: bool = False,
               offense: str | None = None, place_columns: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows of a slice with `date`, `hour`, `dow` (Sunday 0) and requested attributes.

    offense: None (no type needed), "left" (unlocated/unknown codes still count) or
    "inner". A type filter implies the offense join; a district or community filter,
    or `located`, keeps only rows whose place resolves.
    """
    if star.wide is not None:
        return _serving_slice(star.wide, sl, dates=dates, located=located, offense=offense)
    fact = star.fact
    cal = star.dim_time.select("time_id", "date", "hour", F.col("date_dow").alias("dow"))
    if dates and (sl.from_date or sl.to_date):
        if sl.from_date:
            cal = cal.where(F.col("date") >= F.lit(sl.from_date))
            fact = fact.where(F.col("year") >= sl.from_date.year)
        if sl.to_date:
            cal = cal.where(F.col("date") <= F.lit(sl.to_date))
            fact = fact.where(F.col("year") <= sl.to_date.year)
    rows = fact.join(cal, "time_id")
    if sl.types or offense:
        off = star.dim_offense.select("offense_id", "primary_type")
        rows = rows.join(off, "offense_id", "inner" if sl.types or offense == "inner" else "left")
        if sl.types:
            rows = rows.where(F.col("primary_type").isin(list(sl.types)))
    if located or sl.needs_location or place_columns:
        wanted = list(dict.fromkeys(list(place_columns) + ["district", "community_area"]))
        loc = star.dim_location.select("location_id", *wanted)
        rows = rows.join(loc, "location_id", "inner")
        if sl.districts:
            rows = rows.where(F.col("district").isin(list(sl.districts)))
        if sl.community_areas:
            rows = rows.where(F.col("community_area").isin(list(sl.community_areas)))
    return rows


def _serving_slice(wide: DataFrame, sl: Slice, *, dates: bool, located: bool, offense: str | None) -> DataFrame:
    """slice_rows over the denormalised serving table: filters only, no joins."""
    rows = wide.where(F.col("date").isNotNull())
    if dates and sl.from_date:
        rows = rows.where((F.col("year") >= sl.from_date.year) & (F.col("date") >= F.lit(sl.from_date)))
    if dates and sl.to_date:
        rows = rows.where((F.col("year") <= sl.to_date.year) & (F.col("date") <= F.lit(sl.to_date)))
    if sl.types:
        rows = rows.where(F.col("offense_known") & F.col("primary_type").isin(list(sl.types)))
    elif offense == "inner":
        rows = rows.where(F.col("offense_known"))
    if located or sl.needs_location:
        rows = rows.where(F.col("located"))
        if sl.districts:
            rows = rows.where(F.col("district").isin(list(sl.districts)))
        if sl.community_areas:
            rows = rows.where(F.col("community_area").isin(list(sl.community_areas)))
    return rows


def previous_window(sl: Slice, last_date: dt.date) -> tuple[dt.date, dt.date]:
    """Half-open comparison window [start, end) for a slice's date range.

    Both bounds: the same number of days before `from` (one day shorter than
    the inclusive range). From only: 30 days before. To only: a year earlier,
    30 days wide. Neither: the month a year before the calendar's last date.
    """
    f, t = sl.from_date, sl.to_date
    if f and t:
        return f - (t - f), f
    if f:
        return f - dt.timedelta(days=30), f
    if t:
        return t - dt.timedelta(days=395), t - dt.timedelta(days=365)
    return last_date - dt.timedelta(days=365), last_date - dt.timedelta(days=335)


def calendar_last_date(star: Star) -> dt.date:
    """Last date of the calendar (one value from a bounded table)."""
    return star.dim_time.agg(F.max("date")).first()[0]


def _in_dates(lo: dt.date | None, hi: dt.date | None, hi_exclusive: bool = False):
    cond = F.lit(True)
    if lo:
        cond = cond & (F.col("date") >= F.lit(lo))
    if hi:
        cond = cond & ((F.col("date") < F.lit(hi)) if hi_exclusive else (F.col("date") <= F.lit(hi)))
    return cond


def overview(star: Star, sl: Slice = ALL, last_date: dt.date | None = None) -> DataFrame:
    """Incidents, arrest rate, domestic share and change against the previous window.

    One scan: rows of both windows are read together and counted conditionally.
    """
    rows, counts = _overview_counts(star, sl, last_date)
    return rows.agg(*counts).select(*_overview_numbers())


def _overview_counts(star: Star, sl: Slice, last_date: dt.date | None = None, located: bool = False):
    """Rows of a slice and of its comparison window, and the conditional counts that overview needs."""
    last_date = last_date or (None if (sl.from_date or sl.to_date) else calendar_last_date(star))
    p_lo, p_hi = previous_window(sl, last_date)
    no_dates = Slice(types=sl.types, districts=sl.districts, community_areas=sl.community_areas)
    rows = slice_rows(star, no_dates, located=located)
    lo = min(d for d in (sl.from_date, p_lo) if d) if sl.from_date else None
    hi = sl.to_date
    if lo or hi:
        rows = rows.where(_in_dates(lo, hi) | _in_dates(p_lo, p_hi, True))
        if lo:
            rows = rows.where(F.col("year") >= min(lo.year, p_lo.year))
    cur = _in_dates(sl.from_date, sl.to_date)
    prev = _in_dates(p_lo, p_hi, True)
    return rows, [F.count_if(cur).alias("total"), F.count_if(cur & F.col("is_arrested")).alias("arrests"),
                  F.count_if(cur & F.col("is_domestic")).alias("domestic"), F.count_if(prev).alias("prev_total")]


def _overview_numbers() -> list:
    return [F.col("total").cast("bigint"), pct("arrests", "total", null_as_zero=True).alias("arrest_rate"),
            pct("domestic", "total", null_as_zero=True).alias("domestic_pct"), F.col("prev_total").cast("bigint"),
            pct(F.col("total") - F.col("prev_total"), "prev_total", null_as_zero=True).alias("delta_pct")]


def _area_settings(rows: DataFrame, counts: list | None = None) -> DataFrame:
    """Every district alone, community area alone, and pair of both; with `counts`, their sums over `rows`."""
    pairs = rows.groupBy("district", "community_area").agg(*counts or [F.lit(0).alias("any")])
    names = [c for c in pairs.columns if c not in ("district", "community_area")]
    unset = F.lit(None).cast("int")
    settings = F.array(F.struct("district", unset.alias("community_area")), F.struct(unset.alias("district"), "community_area"),
                       F.struct("district", "community_area"))
    # A pair with one part unknown is no setting of its own: it would look like one where that filter is unset.
    known = (F.col("position") < 2) | (F.col("pair.district").isNotNull() & F.col("pair.community_area").isNotNull())
    each = pairs.select(F.posexplode(settings).alias("position", "pair"), *names)
    return each.where(known & (F.col("pair.district").isNotNull() | F.col("pair.community_area").isNotNull())).groupBy("pair").agg(
        *[F.sum(c).alias(c) for c in names])


def overview_by_area(star: Star, sl: Slice = ALL) -> DataFrame:
    """overview for each district, each community area and each pair that has a place, over located incidents.

    A filter that is unset is null. Incidents are counted once per pair of areas; all
    settings are sums of these few counts, so one scan serves them all. Settings
    without incidents in the slice keep a row of zeros.
    """
    rows, counts = _overview_counts(star, Slice(sl.from_date, sl.to_date, sl.types), located=True)
    counted = _area_settings(rows, counts)
    settings = _area_settings(star.dim_location).select("pair")
    found = settings.join(counted, "pair", "left").fillna(0)
    return found.select("pair.district", "pair.community_area", *_overview_numbers()).orderBy("district", "community_area")


def trailing_slice(days: int, last_date: dt.date, types=()) -> Slice:
    """The dashboard's quick periods: the last `days` days up to the calendar's end; 0 is all."""
    if days == 0:
        return Slice(types=tuple(types))
    return Slice(from_date=last_date - dt.timedelta(days=days), to_date=last_date, types=tuple(types))


def overview_presets(star: Star, presets=(0, 7, 30, 90)) -> DataFrame:
    """overview for every trailing preset, for all types and each type, in one scan.

    Each preset becomes conditional counts of a single aggregation by type; the
    all-types scope is the sum of its few rows. Types with no rows still get a
    row of zeros.
    """
    last = calendar_last_date(star)
    windows = []
    for d in presets:
        sl = trailing_slice(d, last)
        windows.append((d, _in_dates(sl.from_date, sl.to_date), _in_dates(*previous_window(sl, last), True)))
    rows = slice_rows(star, ALL, offense="left")
    aggs = []
    for d, cur, prev in windows:
        aggs += [F.count_if(cur).alias(f"t{d}"), F.count_if(cur & F.col("is_arrested")).alias(f"a{d}"),
                 F.count_if(cur & F.col("is_domestic")).alias(f"d{d}"), F.count_if(prev).alias(f"p{d}")]
    by_type = rows.groupBy("primary_type").agg(*aggs)
    counts = [c for c in by_type.columns if c != "primary_type"]
    scoped = by_type.where(F.col("primary_type").isNotNull()).unionByName(
        by_type.agg(*[F.sum(c).alias(c) for c in counts]).withColumn("primary_type", F.lit(None).cast("string")))
    types = star.dim_offense.select("primary_type").where(F.col("primary_type").isNotNull()).distinct()
    everything = star.fact.sparkSession.range(1).select(F.lit(None).cast("string").alias("primary_type"))
    scopes = types.unionByName(everything)
    full = scopes.join(scoped, scopes["primary_type"].eqNullSafe(scoped["primary_type"]), "left").select(
        scopes["primary_type"], *[F.coalesce(scoped[c], F.lit(0)).alias(c) for c in scoped.columns
                                  if c != "primary_type"])
    per_preset = F.explode(F.array(*[
        F.struct(F.lit(d).alias("days"), F.col(f"t{d}").alias("total"), F.col(f"a{d}").alias("arrests"),
                 F.col(f"d{d}").alias("domestic"), F.col(f"p{d}").alias("prev_total"))
        for d, _, _ in windows]))
    long = full.select("primary_type", per_preset.alias("p")).select("primary_type", "p.*")
    return long.select(
        F.col("days").cast("int"), "primary_type", F.col("total").cast("bigint"),
        pct("arrests", "total", null_as_zero=True).alias("arrest_rate"),
        pct("domestic", "total", null_as_zero=True).alias("domestic_pct"),
        F.col("prev_total").cast("bigint"),
        pct(F.col("total") - F.col("prev_total"), "prev_total", null_as_zero=True).alias("delta_pct"),
    ).orderBy("days", F.col("primary_type").asc_nulls_first())


def _daily(rows: DataFrame, bucket=None) -> DataFrame:
    ts = bucket if bucket is not None else F.col("date")
    return rows.groupBy(ts.alias("ts")).agg(F.count(F.lit(1)).alias("count"),
                                            F.count_if("is_arrested").alias("arrests"))


def timeseries(star: Star, sl: Slice = ALL, granularity: str = "daily") -> DataFrame:
    """Incident and arrest counts per day, Monday-based week or month; empty buckets absent."""
    check_choice("granularity", granularity, GRANULARITIES)
    bucket = {"daily": F.col("date"), "weekly": F.trunc("date", "week"),
              "monthly": F.trunc("date", "month")}[granularity]
    return _daily(slice_rows(star, sl), bucket).orderBy("ts")


def type_trend(star: Star, primary_type: str, from_date=None, to_date=None, strict: bool = False) -> DataFrame:
    """Daily counts for one exact offense type; `strict` rejects unreadable dates."""
    sl = Slice.of(from_date, to_date, strict=strict)
    rows = slice_rows(star, sl, offense="inner").where(F.col("primary_type") == F.lit(primary_type))
    return _daily(rows).orderBy("ts")


def multi_type_trend(star: Star, types, from_date=None, to_date=None, strict: bool = False) -> DataFrame:
    """Daily counts per listed type; an empty list gives no rows; `strict` rejects unreadable dates."""
    sl = Slice.of(from_date, to_date, types, strict=strict)
    rows = slice_rows(star, Slice(sl.from_date, sl.to_date), offense="inner")
    rows = rows.where(F.col("primary_type").isin(list(sl.types)) if sl.types else F.lit(False))
    out = rows.groupBy("primary_type", F.col("date").alias("ts")).agg(
        F.count(F.lit(1)).alias("count"), F.count_if("is_arrested").alias("arrests"))
    return out.select("primary_type", "ts", "count", "arrests").orderBy("ts", "primary_type")


def trend_pivot(star: Star, types, from_date=None, to_date=None) -> DataFrame:
    """multi_type_trend side by side: one row per date, a map from type to count."""
    trend = multi_type_trend(star, types, from_date, to_date)
    return (trend.groupBy("ts")
            .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("primary_type", "count"))))
                 .alias("counts"))
            .orderBy("ts"))


def _daily_stats(daily: DataFrame) -> DataFrame:
    return daily.agg(F.avg("count").alias("m"), F.stddev_samp("count").alias("s"),
                     F.max("ts").alias("last"), F.count(F.lit(1)).alias("days"))


def forecast(star: Star, horizon: int = 14) -> DataFrame:
    """Daily history and a flat forecast: round(mean) with a ± one sample sd band.

    Days without incidents are not in the mean. Rounding halves to even.
    """
    check_range("horizon", horizon, 1, 60)
    daily = _daily(slice_rows(star, ALL))
    history = daily.select("ts", F.lit("history").alias("kind"), F.col("count").cast("bigint"),
                           *[F.lit(None).cast("bigint").alias(c) for c in ("yhat", "yhat_lower", "yhat_upper")])
    stats = _daily_stats(daily).where(F.col("days") > 0)
    s = F.coalesce(F.col("s"), F.lit(0.0))
    ahead = stats.select(
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("i"), "m", s.alias("s"), "last")
    future = ahead.select(
        F.date_add("last", F.col("i")).alias("ts"), F.lit("forecast").alias("kind"),
        F.lit(None).cast("bigint").alias("count"),
        F.bround("m", 0).cast("bigint").alias("yhat"),
        F.greatest(F.lit(0.0), F.bround(F.col("m") - F.col("s"), 0)).cast("bigint").alias("yhat_lower"),
        F.bround(F.col("m") + F.col("s"), 0).cast("bigint").alias("yhat_upper"),
    )
    return history.unionByName(future).orderBy("ts")


def anomalies(star: Star, sl: Slice = ALL, z: float = 3.0) -> DataFrame:
    """Days whose count is more than `z` sample sds from the range mean (strictly)."""
    daily = _daily(slice_rows(star, sl))
    stats = _daily_stats(daily).where(F.col("s").isNotNull() & (F.col("s") > 0)).select("m", "s")
    scored = daily.crossJoin(F.broadcast(stats)).select(
        "ts", "count", ((F.col("count") - F.col("m")) / F.col("s")).alias("z"))
    return (scored.where(F.abs("z") > F.lit(z))
            .select("ts", F.col("count").cast("bigint"), F.round("z", 2).alias("zscore")).orderBy("ts"))


def series_with_anomalies(star: Star, sl: Slice = ALL, z: float = 3.0) -> DataFrame:
    """The daily series, each day marked when it is an anomaly."""
    series = timeseries(star, sl, "daily")
    marks = anomalies(star, sl, z).select("ts", F.lit(True).alias("flag"))
    return (series.join(marks, "ts", "left")
            .select("ts", "count", "arrests", F.coalesce("flag", F.lit(False)).alias("is_anomaly"))
            .orderBy("ts"))


def daily_minmax_scale(star: Star, sl: Slice = ALL) -> DataFrame:
    """The daily series scaled to 0..1 for sparklines."""
    return minmax_scale(timeseries(star, sl, "daily").select("ts", "count"), "count").orderBy("ts")


def heatmap(star: Star, sl: Slice = ALL) -> DataFrame:
    """Weekday (Sunday 0) × hour counts; always 168 rows, zeros included."""
    counts = slice_rows(star, sl).groupBy("dow", "hour").agg(F.count(F.lit(1)).alias("n"))
    spark = star.fact.sparkSession
    grid = spark.range(0, 168).select((F.col("id") / 24).cast("int").alias("dow"),
                                      (F.col("id") % 24).cast("int").alias("hour"))
    return (grid.join(counts, ["dow", "hour"], "left")
            .select("dow", "hour", F.coalesce("n", F.lit(0)).cast("bigint").alias("count"))
            .orderBy("dow", "hour"))


def _mean6(c: str):
    return F.round(F.avg(F.col(c).try_cast("decimal(20,9)")), 6).cast("double")


def geo_clusters(star: Star, sl: Slice = ALL, zoom: int = 8) -> DataFrame:
    """Grid clusters of located incidents: count and mean position per cell, largest first."""
    g = grid_size(zoom)
    rows = slice_rows(star, sl, located=True, place_columns=("latitude", "longitude"))
    rows = rows.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    cells = rows.groupBy(grid_bucket("latitude", g).alias("lat_bucket"),
                         grid_bucket("longitude", g).alias("lng_bucket")).agg(
        F.count(F.lit(1)).alias("count"), _mean6("latitude").alias("lat"), _mean6("longitude").alias("lng"))
    return cells.select(
        F.concat_ws(",", F.col("lat_bucket").cast("string"), F.col("lng_bucket").cast("string")).alias("cell"),
        "lat_bucket", "lng_bucket", "count", "lat", "lng",
    ).orderBy(F.desc("count"), "lat_bucket", "lng_bucket")


def choropleth(star: Star, sl: Slice = ALL, level: str = "district", metric: str = "count") -> DataFrame:
    """Count or arrest rate per district or community area, with incident-weighted centre."""
    check_choice("level", level, CHOROPLETH_LEVELS)
    check_choice("metric", metric, CHOROPLETH_METRICS)
    rows = slice_rows(star, sl, located=True, place_columns=(level, "latitude", "longitude"))
    grouped = rows.where(F.col(level).isNotNull()).groupBy(level).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_arrested").alias("arrests"),
        F.coalesce(_mean6("latitude"), F.lit(0.0)).alias("lat"),
        F.coalesce(_mean6("longitude"), F.lit(0.0)).alias("lng"))
    value = F.col("n").cast("double") if metric == "count" else pct("arrests", "n")
    key = F.col(level).cast("string")
    return grouped.select(key.alias("key"), key.alias("label"), value.alias("value"), "lat", "lng") \
        .orderBy(F.desc("value"), "key")


def arrests_by_district(star: Star, sl: Slice = ALL) -> DataFrame:
    """Arrest rate and incident count per district of located rows; NULL district last."""
    rows = slice_rows(star, sl, located=True)
    return (rows.groupBy("district").agg(F.count(F.lit(1)).alias("total"),
                                         F.count_if("is_arrested").alias("arrests"))
            .select("district", pct("arrests", "total").alias("arrest_rate"), "total")
            .orderBy(F.col("district").asc_nulls_last()))


def arrests_by_type(star: Star, sl: Slice = ALL) -> DataFrame:
    """Arrest rate per offense type (the offense dimension's type)."""
    rows = slice_rows(star, sl, offense="inner")
    return (rows.groupBy("primary_type").agg(F.count(F.lit(1)).alias("total"),
                                             F.count_if("is_arrested").alias("arrests"))
            .select("primary_type", pct("arrests", "total").alias("arrest_rate"))
            .orderBy("primary_type"))


def top_types(star: Star, sl: Slice = ALL, limit: int = 10) -> DataFrame:
    """The `limit` most frequent types; ties by type."""
    check_range("limit", limit, 1, 50)
    rows = slice_rows(star, sl, offense="inner")
    return (rows.groupBy("primary_type").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), "primary_type").limit(limit))


_SORT_KEYS = {"name": "primary_type", "count": "count", "rate": "arrest_rate"}


def type_table(star: Star, sl: Slice = ALL, sort_by: str = "count", descending: bool = True,
               limit: int = 10) -> DataFrame:
    """Top types with their arrest rates (0 when missing), sortable by name, count or rate."""
    check_choice("sort_by", sort_by, tuple(_SORT_KEYS))
    top = top_types(star, sl, limit)
    rates = arrests_by_type(star, sl)
    table = top.join(rates, "primary_type", "left").select(
        "primary_type", "count", F.coalesce("arrest_rate", F.lit(0.0)).alias("arrest_rate"))
    key = F.col(_SORT_KEYS[sort_by])
    return table.orderBy(key.desc() if descending else key.asc(), "primary_type")


def domestic_split(star: Star, sl: Slice = ALL) -> DataFrame:
    """Domestic and other counts with their shares; all zeros for an empty slice."""
    agg = slice_rows(star, sl).agg(F.count_if("is_domestic").alias("t"),
                                   F.count_if(~F.col("is_domestic")).alias("f"))
    whole = F.col("t") + F.col("f")
    return agg.select(
        F.col("t").cast("bigint").alias("true_count"), F.col("f").cast("bigint").alias("false_count"),
        F.coalesce(ratio("t", whole), F.lit(0.0)).alias("true_pct"),
        F.coalesce(ratio("f", whole), F.lit(0.0)).alias("false_pct"))


def filter_options(star: Star) -> DataFrame:
    """Calendar bounds, types carried by facts, districts and community areas in use."""
    cal = star.dim_time.agg(F.min("date").alias("date_min"), F.max("date").alias("date_max"))
    used = star.dim_offense.join(star.fact.select("offense_id").distinct(), "offense_id", "left_semi")
    types = used.where(F.col("primary_type").isNotNull()).agg(
        F.array_sort(F.collect_set("primary_type")).alias("primary_types"))
    areas = star.dim_location.agg(F.array_sort(F.collect_set("district")).alias("districts"),
                                  F.array_sort(F.collect_set("community_area")).alias("community_areas"))
    return cal.crossJoin(types).crossJoin(areas).select(
        "date_min", "date_max", "primary_types", "districts", "community_areas")


def top_places(star: Star, sl: Slice = ALL, limit: int = 15) -> DataFrame:
    """The `limit` most frequent place descriptions of located rows; ties by text."""
    check_range("limit", limit, 1, 50)
    rows = slice_rows(star, sl, located=True, place_columns=("location_description",))
    return (rows.where(F.col("location_description").isNotNull())
            .groupBy("location_description").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), "location_description").limit(limit))


def place_table(star: Star, sl: Slice = ALL, term: str = "", sort_by: str = "count",
                descending: bool = True, limit: int = 15) -> DataFrame:
    """Search (case-insensitive substring) and sort within the top places list."""
    check_choice("sort_by", sort_by, ("name", "count"))
    top = top_places(star, sl, limit)
    if term:
        top = top.where(F.lower("location_description").contains(term.lower()))
    key = F.col("location_description" if sort_by == "name" else "count")
    return top.orderBy(key.desc() if descending else key.asc(), "location_description")


def rank_vs_leader(star: Star, sl: Slice = ALL, n: int = 10) -> DataFrame:
    """The first ten places with position and percentage of the leader's count."""
    top = top_places(star, sl, n)
    w = Window.orderBy(F.desc("count"), "location_description")
    return (top.select(F.row_number().over(w).cast("int").alias("position"), "location_description", "count",
                       (F.col("count").cast("double") * 100.0 / F.first("count").over(w.rowsBetween(
                           Window.unboundedPreceding, Window.unboundedFollowing))).alias("pct_of_leader"))
            .orderBy("position"))


def headline_ratios(star: Star, sl: Slice = ALL) -> DataFrame:
    """Leader ÷ runner-up type, one arrest in N incidents, busiest ÷ last listed place."""
    w = Window.orderBy(F.desc("count"), "key")
    types = top_types(star, sl).select(F.col("primary_type").alias("key"), "count") \
        .select(F.row_number().over(w).alias("r"), "count", F.count(F.lit(1)).over(Window.partitionBy()).alias("k"))
    t = types.agg(F.max(F.when(F.col("r") == 1, F.col("count"))).alias("t1"),
                  F.max(F.when(F.col("r") == 2, F.col("count"))).alias("t2"))
    places = top_places(star, sl).select(F.col("location_description").alias("key"), "count") \
        .select(F.row_number().over(w).alias("r"), "count", F.count(F.lit(1)).over(Window.partitionBy()).alias("k"))
    p = places.agg(F.max(F.when(F.col("r") == 1, F.col("count"))).alias("p1"),
                   F.max(F.when(F.col("r") == F.col("k"), F.col("count"))).alias("plast"),
                   F.max("k").alias("np"))
    o = overview(star, sl).select("arrest_rate")
    dec = "decimal(38,12)"
    return t.crossJoin(p).crossJoin(o).select(
        F.round(F.try_divide(F.col("t1").cast(dec), F.col("t2").cast(dec)), 1).cast("double").alias("type_ratio"),
        F.when(F.col("arrest_rate") != 0, F.round(F.lit(100).cast(dec) / F.col("arrest_rate").cast(dec), 0))
        .cast("bigint").alias("one_in_n"),
        F.when(F.col("np") >= 2, F.round(F.col("p1").cast(dec) / F.col("plast").cast(dec), 0))
        .cast("bigint").alias("place_ratio"),
    )


def geojson_features(star: Star, sl: Slice = ALL, zoom: int = 8, level: str = "district",
                     metric: str = "count") -> DataFrame:
    """Cluster and area rows as GeoJSON point features ([lng, lat])."""
    clusters = geo_clusters(star, sl, zoom).select(
        F.lit("clusters").alias("layer"), F.col("cell").alias("ref"),
        geojson_point("lng", "lat", F.struct("count")).alias("feature"))
    areas = choropleth(star, sl, level, metric).select(
        F.lit("choropleth").alias("layer"), F.col("key").alias("ref"),
        geojson_point("lng", "lat", F.struct("key", "label", "value")).alias("feature"))
    return clusters.unionByName(areas)


def latest_incidents(star: Star, sl: Slice = ALL, n: int = 10000) -> DataFrame:
    """The `n` newest located incidents of a slice; ties by the other columns, NULLs first."""
    rows = slice_rows(star, sl, located=True, offense="inner", place_columns=("location_description",))
    cols = ["primary_type", "arrest", "domestic", "location_description", "district", "community_area"]
    out = rows.select("date", *cols)
    return out.orderBy(F.col("date").desc(), *[F.col(c).asc_nulls_first() for c in cols]).limit(n)


# Quotes are doubled, spaces and tabs at the ends of values kept. NULL is written as nothing, empty text as "".
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def export_csv(df: DataFrame, out_dir: str, mode: str = "errorifexists") -> str:
    """Write rows as one headed CSV file (values with commas quoted); returns the folder.

    The rows are a bounded top-n, so one file from one task is intended. An
    existing folder is an error unless `mode` says otherwise.
    """
    df.coalesce(1).write.mode(mode).options(**CSV_OPTIONS).csv(out_dir)
    return out_dir


def read_export(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    """The rows of an exported file as they were written, NULL and empty text told apart."""
    return spark.read.schema(schema).options(**CSV_OPTIONS, multiLine=True, nullValue="\0").csv(out_dir)
