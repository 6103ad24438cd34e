"""A refreshed lake holds the rows of a full rebuild; untouched years keep their files."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from blotter.config import DATE_SPAN
from blotter.operators.merge import merge_extracts, start_table
from blotter.plans import refresh as refreshing
from blotter.plans.layers import STAR_TABLES, LakePaths, build_gold, build_serving, build_silver, copy_lake, ingest, read_star
from blotter.plans.marts import MART_NAMES, write_marts
from blotter.plans.refresh import refresh
from blotter.sources.bronze import bronze_types
from rows import frame, raw
from test_changes import ch, change_frame

# Made-up incidents over four years: repeated ids, a shared case, a code under two types, places without a ward.
ROWS = [raw(id=i, case_number=f"HX1000{i % 30:02d}", date=f"0{1 + i % 9}/05/{2021 + i % 4} 0{1 + i % 9}:30:00 PM", iucr=("0820", "0486", "143B")[i % 3],
            primary_type=("THEFT", "BATTERY", "ARSON")[i % 3] if i != 5 else "ASSAULT", ward=None if i % 7 == 0 else str(i % 5), block=f"0{i % 4}XX N SAMPLE ST",
            arrest=str(i % 4 == 0).lower(), latitude=f"41.88{i % 3}") for i in range(1, 41)]
ROWS += [raw(id=3, case_number="HX100003", date="05/05/2021 01:30:00 PM", latitude="41.9"), raw(id=8, case_number="HX100099", date="05/05/2023 01:30:00 PM")]


def changed(day, i, **over):
    row = dict(ROWS[i - 1])
    return {**row, "updated_on": f"01/0{day}/2026 01:00:00 AM", **over, "extracted_at": dt.datetime(2026, 1, day, 4)}


FIRST = [changed(1, 1, arrest="true"), changed(1, 5, primary_type="BATTERY", date="05/05/2022 01:30:00 PM"), changed(1, 2, latitude="10"),
         ch(1, 5, id=90, case_number="HX100090", iucr="9999", primary_type="NEW TYPE", date="07/01/2022 03:00:00 AM")]
SECOND = [changed(2, 1, arrest="false"), changed(2, 9, case_number="HX100090"), changed(1, 1, arrest="true")]


@pytest.fixture()
def lake(spark, scratch):
    paths = LakePaths(f"{scratch}/lake")
    ingest(frame(spark, ROWS), paths, dt.date(2026, 1, 1), minimum=1)
    build_silver(spark, paths)
    build_gold(spark, paths)
    build_serving(spark, paths)
    write_marts(read_star(spark, paths), paths.marts)
    return paths


def typed(spark, rows):
    return bronze_types(change_frame(spark, rows), keep=("extracted_at",))


def tables(spark, paths):
    out = {name: spark.read.parquet(paths.gold(name)) for name in (*STAR_TABLES, "incident_wide")}
    out |= {name: spark.read.parquet(f"{paths.marts}/{name}") for name in MART_NAMES}
    return {name: sorted(map(str, (r.asDict() for r in t.drop("_gold_ingest_ts").select(sorted(c for c in t.columns if c != "_gold_ingest_ts")).collect())))
            for name, t in out.items()}


def rebuilt(spark, paths, scratch, rows):
    """The same tables built from the merged silver, from the beginning."""
    full = LakePaths(f"{scratch}/full-{len(rows)}")
    ingest(frame(spark, ROWS), full, dt.date(2026, 1, 1), minimum=1)
    build_silver(spark, full)
    start_table(spark.read.parquet(full.silver), f"{full.root}/merged")
    merge_extracts(spark, f"{full.root}/merged", typed(spark, rows), f"{full.root}/mark")
    build_gold(spark, full, silver=spark.read.parquet(f"{full.root}/merged").drop("extracted_at"))
    build_serving(spark, full)
    write_marts(read_star(spark, full), full.marts)
    return tables(spark, full)


def test_refresh_equals_a_full_build(spark, scratch, lake, monkeypatch):
    before = tables(spark, lake)
    files = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{lake.gold('fact_crime')}/year=2024/*.parquet")}
    with monkeypatch.context() as broken:
        broken.setattr(refreshing, "write_text", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):  # stopped while new content is laid out: nothing has changed
            refresh(spark, lake, typed(spark, FIRST))
    assert tables(spark, lake) == before
    with monkeypatch.context() as broken:
        broken.setattr(refreshing, "path_exists", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):  # stopped after the fact was replaced: the next call finishes it
            refresh(spark, lake, typed(spark, FIRST))
    report = {r["table_name"]: r for r in refresh(spark, lake, typed(spark, FIRST)).collect()}
    after = tables(spark, lake)
    assert after == rebuilt(spark, lake, scratch, FIRST)
    for name, row in report.items():
        assert row["row_count"] == len(after[name]) == len(before[name]) + row["inserted"] - row["deleted"], name
    assert report["fact_crime"]["updated"] == 2 and report["dim_offense"]["inserted"] == 1 and report["dim_time"]["updated"] == 0
    assert files == {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{lake.gold('fact_crime')}/year=2024/*.parquet")}
    again = refresh(spark, lake, typed(spark, FIRST)).where("inserted + updated + deleted > 0")
    assert again.count() == 0
    refresh(spark, lake, typed(spark, FIRST + SECOND))
    assert tables(spark, lake) == rebuilt(spark, lake, scratch, FIRST + SECOND)


def test_a_lake_is_copied_without_a_shuffle(spark, scratch, lake):
    copy = LakePaths(f"{scratch}/copy")
    copy_lake(spark, lake, copy)
    for old, new in ((lake.silver, copy.silver), *[(lake.gold(name), copy.gold(name)) for name in STAR_TABLES]):
        there, copied = spark.read.parquet(old), spark.read.parquet(new)
        assert there.exceptAll(copied).isEmpty() and copied.exceptAll(there).isEmpty()
        assert all(f.endswith(".zstd.parquet") for f in copied.inputFiles())
