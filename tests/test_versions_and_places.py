"""Versions over time, rejected rows, near repeats, district groups and allow-lists, on rows made up for the tests."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from blotter.operators.history import as_of, incident_history
from blotter.operators.nearby import near_repeats
from blotter.plans.archetypes import district_archetypes, group_profiles
from blotter.plans.layers import LakePaths, build_silver, ingest
from blotter.plans.quality import Rule, evaluate_suite
from blotter.plans.quarantine import RowsUnaccounted, quarantine
from blotter.sources.bronze import bronze_types
from blotter.streaming import changes
from blotter.streaming.files import deliver_extracts, delivery_report
from rows import frame, raw
from test_changes import ch, change_frame


def km(a, b):
    p, q, r, s = map(math.radians, (*a, *b))
    h = math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(h))


@pytest.mark.parametrize("latitude", [41.88, -0.001, 69.5])
def test_near_repeats_equal_all_pairs(spark, latitude):
    rng, start = random.Random(3), dt.datetime(2024, 1, 1)
    rows = []
    for i in range(700):
        # Crowded spots, a few of them shared exactly, ids that return, equal times, and exactly 14 days between some.
        lat, lon = (latitude + rng.randrange(12) * 0.0007, -87.62 + rng.randrange(12) * 0.0009)
        if rng.random() < 0.5:
            lat, lon = lat + rng.random() * 0.003, lon + rng.random() * 0.003
        time = start + dt.timedelta(days=rng.randrange(90), hours=rng.choice([0, 0, 5]))
        rows.append((rng.randrange(500), rng.choice(["THEFT", "ARSON", "FRAUD", None]), time, lat, lon))
    frame_ = spark.createDataFrame(rows + [(1, "THEFT", None, 1.0, 1.0), (2, "OTHER", start, None, None)],
                                   "id bigint, primary_type string, occurred_at timestamp_ntz, latitude double, longitude double")
    want = {}
    for i, t, at, lat, lon in rows:
        found = t and any(j != i and u == t and dt.timedelta(0) < at - b <= dt.timedelta(days=14) and km((lat, lon), (x, y)) <= 0.2
                          for j, u, b, x, y in rows)
        n, r = want.get(t, (0, 0))
        want[t] = (n + 1, r + bool(found))
    want["THEFT"] = (want["THEFT"][0] + 1, want["THEFT"][1])
    want["OTHER"] = (1, 0)
    got = {r["primary_type"]: (r["incidents"], r["repeats"]) for r in near_repeats(frame_).collect()}
    assert got == want


def test_near_repeats_shuffle_incidents_once(spark, scratch):
    spark.createDataFrame([(1, "THEFT", dt.datetime(2024, 1, 1), 41.88, -87.62)],
                          "id bigint, primary_type string, occurred_at timestamp_ntz, latitude double, longitude double").write.parquet(f"{scratch}/rows")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan then shows which shuffles are used again
    try:
        plan = near_repeats(spark.read.parquet(f"{scratch}/rows"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert plan.count(" Exchange hashpartitioning") <= 12


def test_versions_and_any_earlier_state(spark):
    steps = [("01/02/2024 08:00:00 AM", "0"), ("01/03/2024 08:00:00 AM", "1"), ("01/04/2024 08:00:00 AM", "1"), ("01/05/2024 08:00:00 AM", "0"), (None, "0")]
    rows = [ch(1, 4, id=1, updated_on=u, arrest=a) for u, a in steps] * 2 + [ch(1, 4, id=2, latitude="1")]
    history = incident_history(bronze_types(change_frame(spark, rows), keep=("extracted_at",)))
    at = lambda day: dt.datetime(2024, 1, day, 8)
    got = [tuple(r) for r in history.orderBy("id", "version").select("id", "version", "valid_from", "valid_to", "is_current", "arrest").collect()]
    assert got == [(1, 1, None, at(3), False, False), (1, 2, at(3), at(5), False, True), (1, 3, at(5), None, True, False)]
    assert [as_of(history, t).first()["version"] for t in (dt.datetime(2020, 1, 1), at(3), at(4), at(9))] == [1, 2, 2, 3]


def test_rejected_rows_and_their_balance(spark, scratch):
    paths, day = LakePaths(scratch), dt.date(2026, 1, 1)
    rows = [raw(id=1)] * 3 + [raw(id=1, updated_on=None), raw(id=2, date="02/30/2024 01:00:00 PM"), raw(id=3, date="01/01/1900 01:00:00 PM", latitude=None),
                              raw(id=4, longitude=None), raw(id=5, latitude="10"), raw(id=6)]
    ingest(frame(spark, rows), paths, day, minimum=1)
    build_silver(spark, paths)
    reasons = [(1, "duplicate")] * 3 + [(2, "bad_date"), (3, "date_range"), (4, "no_position"), (5, "outside_area")]
    for _ in range(2):
        assert sorted((r["id"], r["reason"]) for r in quarantine(spark, paths).collect()) == reasons
    assert spark.read.parquet(paths.quarantine).count() == len(reasons)
    ingest(frame(spark, [raw(id=6), raw(id=7), raw(id=8)]), paths, day, minimum=1)
    with pytest.raises(RowsUnaccounted):  # silver is still that of the earlier extract
        quarantine(spark, paths)
    build_silver(spark, paths)
    assert quarantine(spark, paths).count() == 0 and spark.read.parquet(paths.quarantine).count() == 0


@pytest.mark.parametrize("k", [1, 2, 4, 9])
def test_profiles_are_nearest_to_their_own_mean(k):
    rng = random.Random(k)
    for _ in range(40):
        profiles = {d: tuple(rng.choice([0.0, 0.1, rng.random()]) for _ in range(3)) for d in range(rng.randrange(1, 25))}
        groups = group_profiles(profiles, k)
        assert len(set(groups.values())) == min(k, len(set(profiles.values())))
        means = {g: [sum(profiles[d][i] for d in groups if groups[d] == g) / list(groups.values()).count(g) for i in range(3)] for g in set(groups.values())}
        for d, g in groups.items():
            assert math.dist(profiles[d], means[g]) <= min(math.dist(profiles[d], m) for m in means.values()) * (1 + 1e-6) + 1e-12
            assert all(groups[e] == g for e in groups if profiles[e] == profiles[d])


def test_archetypes_of_districts(spark):
    rows = [(d, t, a) for d, t, a, n in [(1, "THEFT", True, 9), (1, "ARSON", False, 9), (2, "THEFT", True, 2), (2, "ARSON", False, 2), (3, "FRAUD", False, 4), (None, "X", True, 5)] for _ in range(n)]
    found = district_archetypes(spark.createDataFrame(rows, "district int, primary_type string, is_arrested boolean")).collect()
    assert [tuple(r)[:4] for r in found] == [(1, 18, 50.0, "ARSON"), (2, 4, 50.0, "ARSON"), (3, 4, 0.0, "FRAUD")]
    assert found[0]["archetype"] == found[1]["archetype"] != found[2]["archetype"]


def test_number_rules_on_text_columns(spark):
    target = spark.createDataFrame([("5", 5), ("abc", 7), ("50", None), (None, 50)], "t string, n int")
    rules = [Rule(1, "between", "t", {"min_value": 1, "max_value": 9}), Rule(2, "in_set", "t", {"value_set": [5, 50]}), Rule(3, "in_set", "t", {"value_set": ["abc"]}),
             Rule(4, "in_set", "n", {"value_set": ["5", "x"]}), Rule(5, "between", "n", {"max_value": 9})]
    assert {r["rule_id"]: r["unexpected"] for r in evaluate_suite(target, rules, "s").collect()} == {1: 2, 2: 1, 3: 2, 4: 2, 5: 1}


def test_delivering_again_lands_nothing_twice(spark, scratch):
    rows = change_frame(spark, [ch(d, h, id=d * h) for d in (3, 1, 2) for h in (1, 1, 23)])
    for _ in range(2):
        assert deliver_extracts(rows, f"{scratch}/landing") == ["2026-01-01", "2026-01-02", "2026-01-03"]
        query = changes.land_changes(changes.read_changes(spark, f"{scratch}/landing", files_per_batch=1), f"{scratch}/table", f"{scratch}/check")
        query.awaitTermination()
        report = delivery_report(spark, f"{scratch}/landing", f"{scratch}/table").collect()
        assert [(r["records"], r["ids"], r["landed"]) for r in report] == [(3, 2, 3)] * 3
    assert spark.read.schema(rows.schema).parquet(f"{scratch}/landing").exceptAll(rows).count() == 0


def test_files_are_read_in_the_order_of_their_days(spark, scratch):
    deliver_extracts(change_frame(spark, [ch(d, 1, id=d) for d in (9, 3, 5, 1)]), f"{scratch}/landing")
    seen = []
    query = changes.read_changes(spark, f"{scratch}/landing", files_per_batch=1).writeStream.foreachBatch(
        lambda batch, _: seen.append([r["id"] for r in batch.select(F.col("id")).collect()])).trigger(availableNow=True).option(
        "checkpointLocation", f"{scratch}/check").start()
    query.awaitTermination()
    assert seen == [[1], [3], [5], [9]]
