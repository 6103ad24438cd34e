import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter import catalog
from blotter.config import Slice
from blotter.plans import dashboard as dash


def test_previous_window_branches():
    last = dt.date(2025, 12, 31)
    both = Slice.of("2024-03-01", "2024-03-31")
    assert dash.previous_window(both, last) == (dt.date(2024, 1, 31), dt.date(2024, 3, 1))
    assert dash.previous_window(Slice.of("2024-03-01"), last) == (dt.date(2024, 1, 31), dt.date(2024, 3, 1))
    assert dash.previous_window(Slice.of(None, "2024-03-31"), last) == (dt.date(2023, 3, 2), dt.date(2023, 4, 1))
    assert dash.previous_window(Slice.of("bad", None), last) == (dt.date(2024, 12, 31), dt.date(2025, 1, 30))


@pytest.fixture(scope="module")
def star(spark, data_dir):
    return catalog.star(spark, f"{data_dir}/sf0.001")


def test_empty_slice_gives_zeros(star):
    nothing = Slice.of(types=["NO SUCH TYPE"])
    ov = dash.overview(star, nothing).first()
    assert (ov["total"], ov["arrest_rate"], ov["domestic_pct"], ov["prev_total"], ov["delta_pct"]) == (0, 0.0, 0.0, 0, 0.0)
    split = dash.domestic_split(star, nothing).first()
    assert (split["true_count"], split["false_count"], split["true_pct"]) == (0, 0, 0.0)
    grid = dash.heatmap(star, nothing).collect()
    assert len(grid) == 168 and all(r["count"] == 0 for r in grid)
    assert dash.multi_type_trend(star, []).count() == 0


def test_heatmap_sums_to_overview(star):
    for sl in (Slice(), Slice.of("2021-01-01", "2022-06-30", "THEFT,BATTERY")):
        total = dash.overview(star, sl).first()["total"]
        assert dash.heatmap(star, sl).agg(F.sum("count")).first()[0] == total


def test_overview_matches_direct_counts(star):
    sl = Slice.of("2021-01-01", "2021-12-31", ["THEFT"])
    rows = dash.slice_rows(star, Slice(types=sl.types))
    cur = rows.where(F.col("date").between(dt.date(2021, 1, 1), dt.date(2021, 12, 31))).count()
    prev = rows.where((F.col("date") >= dt.date(2020, 1, 2)) & (F.col("date") < dt.date(2021, 1, 1))).count()
    ov = dash.overview(star, sl).first()
    assert ov["total"] == cur and ov["prev_total"] == prev


def test_district_filter_keeps_only_located_rows(star):
    some = dash.overview(star, Slice.of(districts=[1, 2])).first()["total"]
    located = dash.slice_rows(star, located=True).where(F.col("district").isin(1, 2)).count()
    assert some == located


def test_arguments_are_checked(star):
    with pytest.raises(ValueError):
        dash.timeseries(star, granularity="hourly")
    with pytest.raises(ValueError):
        dash.forecast(star, horizon=61)
    with pytest.raises(ValueError):
        dash.top_types(star, limit=0)
    with pytest.raises(ValueError):
        dash.choropleth(star, level="city")


def test_presets_equal_single_overviews(star):
    presets = {(r["days"], r["primary_type"]): r for r in dash.overview_presets(star).collect()}
    last = dash.calendar_last_date(star)
    for days in (0, 30):
        for t in (None, "THEFT"):
            one = dash.overview(star, dash.trailing_slice(days, last, [t] if t else [])).first()
            assert presets[(days, t)].asDict() == {"days": days, "primary_type": t, **one.asDict()}




def test_export_round_trip_keeps_commas(spark, star, scratch):
    rows = dash.latest_incidents(star, n=50)
    out = dash.export_csv(rows, f"{scratch}/export")
    back = spark.read.option("header", True).csv(out)
    assert back.count() == rows.count()
    written = sorted(tuple(r) for r in back.collect())
    expected = sorted(tuple(str(v).lower() if isinstance(v, bool) else (None if v is None else str(v)) for v in r)
                      for r in rows.collect())
    assert written == expected


def test_serving_table_equals_star_joins(star):
    import dataclasses
    assert star.wide is not None
    plain = dataclasses.replace(star, wide=None)
    slices = [Slice(), Slice.of("2021-01-01", "2022-12-31", "THEFT,BATTERY"), Slice.of(districts=[1, 2, 3]),
              Slice.of("2023-06-01", None, community_areas=[8, 32])]
    jobs = [dash.overview, dash.heatmap, dash.top_places, dash.arrests_by_type, dash.arrests_by_district,
            dash.geo_clusters, dash.choropleth, dash.domestic_split, dash.top_types, dash.latest_incidents,
            lambda s, sl: dash.timeseries(s, sl, "weekly")]
    for sl in slices:
        for job in jobs:
            assert sorted(map(tuple, job(star, sl).collect())) == sorted(map(tuple, job(plain, sl).collect()))


def test_insight_cards_filter(spark, data_dir):
    from blotter.plans import cards, insights
    rows = insights.insight_rows(catalog.raw_extract(spark, f"{data_dir}/sf0.001"))
    deck = cards.insight_cards(rows)
    got = deck.collect()
    assert [r["id"] for r in got] == [c[0] for c in cards.CARDS]
    assert all(r["finding"] for r in got)
    temporal = cards.filter_cards(deck, topic="time", min_difficulty=2, max_difficulty=2).collect()
    assert {r["id"] for r in temporal} == {c[0] for c in cards.CARDS if c[2] == "time" and c[4] == 2}


def test_marts_from_serving_table_equal_joined_marts(star):
    import dataclasses
    from blotter.plans import marts
    plain = dataclasses.replace(star, wide=None)
    for job in (lambda s: marts.mart_kpi_weekday(marts.fact_enriched(s)),
                lambda s: marts.mart_arrest_summary(marts.enriched_with_areas(s)),
                lambda s: marts.mart_type_summary(marts.fact_enriched(s)),
                lambda s: marts.mart_geo_summary(marts.enriched_with_areas(s)),
                marts.fact_enriched):
        assert sorted(map(repr, job(star).collect())) == sorted(map(repr, job(plain).collect()))


def test_export_keeps_blanks_quotes_and_nulls(spark, scratch):
    from blotter.plans.dashboard import export_csv, read_export
    rows = [("a, b", 1), ("\tend\t", 2), (" x ", 3), ("", 4), (None, 5), ('say "hi"\\', 6), ("two\nlines", 7)]
    written = spark.createDataFrame(rows, "t string, n int")
    export_csv(written, f"{scratch}/export")
    assert sorted(map(tuple, read_export(spark, f"{scratch}/export", written.schema).collect()), key=lambda r: r[1]) == rows


def test_cards_say_the_same_from_rows_and_from_shared_counts(spark, data_dir):
    from blotter.plans import cards, insights
    rows = insights.insight_rows(spark.read.parquet(f"{data_dir}/sf0.001/incident_raw.parquet"))
    shared = dict(cards._findings(insights.shared_counts(rows)))
    for card, finding in cards._findings(rows):
        assert finding.first() == shared[card].first(), card
