"""Insight cards: one card per exploratory analysis, with a one-sentence finding.

Each analysis result is small (one row per category), so each card is a
one-row aggregation of it; the cards are unioned, saved as JSON and can be
filtered by topic, tag and difficulty. An analysis that fails stops the report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.plans import insights as I

# One card per analysis: id, title, topic (what it groups by), tag (what it measures) and difficulty:
# 1 for counts of one column, 2 for rates or shares, 3 where two columns or periods are compared.
CARDS = (
    ("offense-counts", "Which offenses fill the blotter", "offense", "share", 2),
    ("offense-arrests", "Where an arrest follows most often", "offense", "rate", 2),
    ("offense-shift", "Offenses on the rise and in decline", "offense", "change", 3),
    ("offense-at-home", "Arrests at home and elsewhere, by offense", "offense", "rate", 3),
    ("home-incidents", "Incidents within households", "household", "rate", 2),
    ("yearly-counts", "Busy years and quiet years", "time", "count", 1),
    ("yearly-arrests", "Arrests over the years", "time", "rate", 2),
    ("month-of-year", "The year's rhythm", "time", "count", 1),
    ("day-of-week", "The week's rhythm", "time", "count", 1),
    ("hour-of-day", "The day's rhythm", "time", "count", 1),
    ("place-arrests", "Kinds of place with most arrests", "place", "rate", 2),
    ("place-by-month", "Busy places in summer and winter", "place", "change", 3),
    ("theft-places", "Where things get stolen", "place", "share", 2),
    ("area-arrests", "Districts with most and fewest arrests", "area", "rate", 2),
    ("area-leaders", "Do the busiest districts stay the same?", "area", "change", 3),
    ("area-mix", "What the busiest districts deal with", "area", "share", 3),
)

WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def _at(col: str, cond: Column) -> Column:
    return F.max(F.when(cond, F.col(col)))


def _findings(rows: I.Tallies) -> list[tuple[str, DataFrame]]:
    """(card id, one-row frame with `finding` and `data_points`) per analysis."""
    fmt = F.format_string
    n = F.count(F.lit(1)).alias("data_points")
    out = []
    r = I.rate_by_type_top(rows)
    out.append(("offense-arrests", r.agg(fmt(
        "%s has the highest arrest rate (%.1f%%) and %s the lowest of the top ten (%.1f%%).",
        _at("primary_type", F.col("rank") == 1), _at("arrest_rate", F.col("rank") == 1),
        F.max_by("primary_type", "rank"), F.max_by("arrest_rate", "rank")).alias("finding"), n)))
    r = I.rate_by_year(rows)
    out.append(("yearly-arrests", r.agg(fmt(
        "The arrest rate peaked in %d (%.1f%%) and was lowest in %d (%.1f%%).",
        _at("year", F.col("is_highest")), _at("arrest_rate", F.col("is_highest")),
        _at("year", F.col("is_lowest")), _at("arrest_rate", F.col("is_lowest"))).alias("finding"), n)))
    r = I.rate_district_extremes(rows)
    top, bottom = (F.col("side") == "top") & (F.col("rank") == 1), (F.col("side") == "bottom") & (F.col("rank") == 1)
    out.append(("area-arrests", r.agg(fmt(
        "District %d has the highest arrest rate (%.1f%%) and district %d the lowest (%.1f%%).",
        _at("district", top), _at("arrest_rate", top), _at("district", bottom), _at("arrest_rate", bottom)
    ).alias("finding"), n)))
    r = I.rate_by_place(rows)
    out.append(("place-arrests", r.agg(fmt(
        "Among places with at least 100 incidents, %s has the highest arrest rate (%.1f%%).",
        _at("location_description", F.col("rank") == 1), _at("arrest_rate", F.col("rank") == 1)
    ).alias("finding"), n)))
    r = I.domestic_profile(rows)
    out.append(("home-incidents", r.agg(fmt(
        "%.1f%% of incidents are domestic; their arrest rate is %.1f%% against %.1f%% otherwise, led by %s.",
        F.first("domestic_pct"), F.first("domestic_arrest_rate"), F.first("other_arrest_rate"),
        F.first("top_domestic_type")).alias("finding"), n)))
    r = I.volume_by_year(rows)
    out.append(("yearly-counts", r.agg(fmt(
        "Volume peaked in %d with %d incidents; the low was %d with %d.",
        _at("year", F.col("is_peak")), _at("count", F.col("is_peak")),
        _at("year", F.col("is_low")), _at("count", F.col("is_low"))).alias("finding"), n)))
    r = I.type_shares(rows)
    out.append(("offense-counts", r.agg(fmt(
        "The ten most common of %d types make up %.1f%% of incidents, led by %s (%.1f%%).",
        F.first("type_count"), F.first("joint_share_pct"), _at("primary_type", F.col("rank") == 1),
        _at("share_pct", F.col("rank") == 1)).alias("finding"), n)))
    r = I.hotspot_stability(rows)
    out.append(("area-leaders", r.agg(fmt(
        "The top three districts %s the same in every year.",
        F.when(F.first("is_stable"), F.lit("stay")).otherwise(F.lit("do not stay"))).alias("finding"), n)))
    r = I.place_seasonality(rows)
    out.append(("place-by-month", r.agg(fmt(
        "For the five busiest places, summer months average %.2f times the winter count.",
        F.first("summer_winter_ratio")).alias("finding"), n)))
    r = I.weekday_pattern(rows)
    names = F.array(*[F.lit(d) for d in WEEKDAYS])
    out.append(("day-of-week", r.agg(fmt(
        "%s is the busiest day and %s the quietest.",
        F.element_at(names, _at("weekday", F.col("is_peak")) + 1),
        F.element_at(names, _at("weekday", F.col("is_low")) + 1)).alias("finding"), n)))
    r = I.hour_pattern(rows)
    out.append(("hour-of-day", r.agg(fmt(
        "Incidents peak at %d:00 and are fewest at %d:00; %.1f%% happen between 22:00 and 03:00.",
        _at("hour", F.col("is_peak")), _at("hour", F.col("is_low")), F.first("night_pct")).alias("finding"), n)))
    r = I.type_place_pattern(rows)
    out.append(("theft-places", r.agg(fmt(
        "%s is the leading place for thefts (%.1f%%); the top three places hold %.1f%%.",
        _at("location_description", F.col("rank") == 1), _at("share_pct", F.col("rank") == 1),
        F.first("top3_share_pct")).alias("finding"), n)))
    r = I.district_mix(rows)
    lead = F.col("type_rank") == 1
    out.append(("area-mix", r.agg(fmt(
        "In the five busiest districts the leading type takes %.1f%% to %.1f%% of incidents.",
        F.min(F.when(lead, F.col("share_pct"))), F.max(F.when(lead, F.col("share_pct")))).alias("finding"), n)))
    r = I.cohort_rate_by_type(rows)
    out.append(("offense-at-home", r.agg(fmt(
        "For %s, the type with most domestic incidents, domestic arrests run at %.1f%% against %.1f%%.",
        _at("primary_type", F.col("rank") == 1), _at("domestic_arrest_rate", F.col("rank") == 1),
        _at("other_arrest_rate", F.col("rank") == 1)).alias("finding"), n)))
    r = I.type_change(rows)
    out.append(("offense-shift", r.agg(fmt(
        "Of the five most common types, %d increased and %d decreased from first to last year.",
        F.count_if(F.col("direction") == "increased"), F.count_if(F.col("direction") == "decreased")
    ).alias("finding"), n)))
    r = I.monthly_seasonality(rows)
    out.append(("month-of-year", r.agg(fmt(
        "Month %d is the busiest and month %d the quietest; summer has %.2f times the winter volume.",
        _at("month", F.col("is_peak")), _at("month", F.col("is_low")), F.first("summer_winter_ratio")
    ).alias("finding"), n)))
    return out


def insight_cards(rows: DataFrame) -> DataFrame:
    """One card per analysis: id, title, topic, tag, difficulty, finding, data_points. The rows are read once."""
    findings, parts = dict(_findings(I.shared_counts(rows))), []
    for card_id, title, topic, tag, difficulty in CARDS:
        finding = findings[card_id]
        parts.append(finding.select(
            F.lit(card_id).alias("id"), F.lit(title).alias("title"), F.lit(topic).alias("topic"),
            F.lit(tag).alias("tag"), F.lit(difficulty).alias("difficulty"), "finding",
            F.col("data_points").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def filter_cards(cards: DataFrame, topic: str = "all", tag: str = "all", min_difficulty: int = 1,
                 max_difficulty: int = 5) -> DataFrame:
    """Cards of a topic and tag ("all" keeps every one) within a difficulty range."""
    cond = F.col("difficulty").between(min_difficulty, max_difficulty)
    if topic != "all":
        cond = cond & (F.col("topic") == topic)
    if tag != "all":
        cond = cond & (F.col("tag") == tag)
    return cards.where(cond)


def save_cards(cards: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the cards as one JSON file (at most one row per analysis)."""
    cards.coalesce(1).write.mode(mode).json(path)
