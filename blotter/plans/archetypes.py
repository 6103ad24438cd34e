"""Groups of districts whose offense mix and arrest rate are alike."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import pct


def _mean(points: list[tuple[float, ...]]) -> tuple[float, ...]:
    return tuple(math.fsum(values) / len(points) for values in zip(*points))


def group_profiles(profiles: dict[int, tuple[float, ...]], k: int) -> dict[int, int]:
    """Divide profiles into `k` groups (fewer if there are fewer different ones), none empty, each nearest to its own mean.

    Starts from profiles far apart from each other, then moves them to the nearest
    mean until none moves. The result depends on nothing but the profiles.
    """
    points = sorted(set(profiles.values()))
    centres = points[:1]
    while len(centres) < min(k, len(points)):
        centres.append(max(points, key=lambda p: (min(math.dist(p, c) for c in centres), p)))
    groups: dict[tuple[float, ...], int] = {}
    while True:
        # A profile leaves its group only for a mean that is clearly nearer, so rounding can't keep it moving.
        moved = {}
        for p in points:
            near = min(range(len(centres)), key=lambda g: math.dist(p, centres[g]))
            own = groups.get(p, near)
            moved[p] = near if math.dist(p, centres[near]) < math.dist(p, centres[own]) * (1 - 1e-9) else own
        for g in set(range(len(centres))) - set(moved.values()):
            shared = [p for p in points if list(moved.values()).count(moved[p]) > 1]
            moved[max(shared, key=lambda p: (math.dist(p, centres[moved[p]]), p))] = g
        if moved == groups:
            return {name: groups[p] for name, p in profiles.items()}
        groups = moved
        centres = [_mean([p for p in profiles.values() if groups[p] == g]) for g in range(len(centres))]


def district_archetypes(incidents: DataFrame, k: int = 4) -> DataFrame:
    """One row per district: incidents, arrest rate, most frequent type, and its group.

    A district's profile holds the share of each offense type among its incidents and
    the share with an arrest. Spark counts them; only one row per district and type
    is gathered to compare the profiles. Incidents without a district are left out.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    counts = incidents.where("district is not null").groupBy("district", "primary_type").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_arrested").alias("arrests")).collect()
    districts = sorted({r["district"] for r in counts})
    types = sorted({r["primary_type"] or "" for r in counts})
    of = {d: {r["primary_type"]: r for r in counts if r["district"] == d} for d in districts}
    totals = {d: (sum(r["n"] for r in of[d].values()), sum(r["arrests"] for r in of[d].values())) for d in districts}
    share = lambda d, t: sum(r["n"] for name, r in of[d].items() if (name or "") == t) / totals[d][0]
    groups = group_profiles({d: (*[share(d, t) for t in types], totals[d][1] / totals[d][0]) for d in districts}, k)
    leading = {d: min(of[d].values(), key=lambda r: (-r["n"], r["primary_type"] is None, r["primary_type"] or ""))["primary_type"] for d in districts}
    rows = incidents.sparkSession.createDataFrame([(d, *totals[d], leading[d], groups[d]) for d in districts],
                                                  "district int, incidents bigint, arrests bigint, leading_type string, archetype int")
    return rows.select("district", "incidents", pct("arrests", "incidents").alias("arrest_rate"), "leading_type", "archetype")
