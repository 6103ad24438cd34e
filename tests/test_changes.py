import datetime as dt
import itertools
import json

import pytest
from pyspark.sql import functions as F

from blotter.operators.merge import ID_RANGE, change_versions, merge_extracts, months_near, start_table, upsert_versions
from blotter.operators.silver import silver_rows
from blotter.session import read_text
from blotter.sources.bronze import bronze_snapshot, bronze_types
from blotter.sources.raw import RAW_COLUMNS
from blotter.streaming import changes
from rows import frame, raw

RUN = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def change_frame(spark, rows):
    cols = ["id", "extracted_at"] + [c for c in RAW_COLUMNS if c != "id"]
    schema = ", ".join(f"{c} {'bigint' if c == 'id' else 'timestamp' if c == 'extracted_at' else 'string'}"
                       for c in cols)
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)


def ch(day, hour, **over):
    row = raw(**over)
    row["extracted_at"] = dt.datetime(2026, 1, day, hour, 0)
    return row


def base_silver(spark, path):
    rows = [raw(id=i, case_number=f"HX10000{i}", date=f"03/0{i}/2024 01:30:00 PM") for i in range(1, 5)]
    silver = silver_rows(bronze_snapshot(frame(spark, rows), dt.date(2026, 1, 1), RUN).drop("ingest_date"))
    silver.write.partitionBy("year", "month").parquet(path)


# Made-up change extracts over three days: newer versions, a move to another
# month, an older version that must lose, a new incident, a repeat, and a
# change row outside the valid area that must change nothing.
CHANGES = [
    [ch(1, 4, id=1, case_number="HX100001", date="03/01/2024 01:30:00 PM", arrest="1",
        updated_on="01/01/2026 01:00:00 AM"),
     ch(1, 4, id=1, case_number="HX100001", date="03/01/2024 01:30:00 PM", arrest="1",
        updated_on="01/01/2026 01:00:00 AM"),
     ch(1, 5, id=2, case_number="HX100002", date="05/02/2024 01:30:00 PM", updated_on="01/01/2026 02:00:00 AM")],
    [ch(2, 4, id=1, case_number="HX100001", date="03/01/2024 01:30:00 PM", arrest="0",
        updated_on="12/01/2025 01:00:00 AM"),
     ch(2, 6, id=9, case_number="HX100009", date="12/20/2025 10:00:00 PM", updated_on="12/21/2025 01:00:00 AM")],
    [ch(3, 4, id=3, case_number="HX100003", longitude="-80.0", updated_on="01/03/2026 01:00:00 AM"),
     ch(3, 5, id=4, case_number="HX100004", date="03/04/2024 01:30:00 PM", iucr="0486", primary_type="BATTERY",
        updated_on="01/03/2026 02:00:00 AM")],
]


def expected_state(spark, path):
    return sorted((r["id"], r["date"], r["arrest"], r["primary_type"]) for r in spark.read.parquet(path).collect())


def test_batch_merge_keeps_newest_version_per_id(spark, scratch):
    path = f"{scratch}/silver"
    base_silver(spark, path)
    flat = [r for day in CHANGES for r in day]
    typed = bronze_types(change_frame(spark, flat), keep=("extracted_at",))
    assert merge_extracts(spark, path, typed, f"{scratch}/mark") == len(flat)
    got = expected_state(spark, path)
    assert got == [(1, dt.date(2024, 3, 1), True, "THEFT"), (2, dt.date(2024, 5, 2), False, "THEFT"),
                   (3, dt.date(2024, 3, 3), False, "THEFT"), (4, dt.date(2024, 3, 4), False, "BATTERY"),
                   (9, dt.date(2025, 12, 20), False, "THEFT")]
    assert merge_extracts(spark, path, typed, f"{scratch}/mark") == 0
    upsert_versions(spark, path, change_versions(typed))  # merging again changes nothing
    assert expected_state(spark, path) == got
    months = {(r["year"], r["month"]) for r in spark.read.parquet(path).collect()}
    assert (2024, 5) in months and (2025, 12) in months


def land(spark, folder, day, rows):
    change_frame(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/day={day}")


def test_stream_upsert_across_batches_and_restart(spark, scratch):
    batch_path, stream_path = f"{scratch}/batch", f"{scratch}/stream"
    base_silver(spark, batch_path)
    base_silver(spark, stream_path)
    landing = f"{scratch}/landing"
    for day, rows in enumerate(CHANGES[:2], 1):
        land(spark, landing, day, rows)
    check = f"{scratch}/checkpoint"
    q = changes.upsert_changes(changes.read_changes(spark, landing, files_per_batch=1), stream_path, check)
    q.awaitTermination()
    assert len(q.recentProgress) >= 2
    land(spark, landing, 3, CHANGES[2])
    q = changes.upsert_changes(changes.read_changes(spark, landing, files_per_batch=1), stream_path, check)
    q.awaitTermination()
    typed = bronze_types(change_frame(spark, [r for day in CHANGES for r in day]), keep=("extracted_at",))
    merge_extracts(spark, batch_path, typed, f"{scratch}/mark")
    assert expected_state(spark, stream_path) == expected_state(spark, batch_path)


def test_stream_landing_and_daily_counts(spark, scratch):
    landing = f"{scratch}/landing"
    for day, rows in enumerate(CHANGES, 1):
        land(spark, landing, day, rows)
    table = f"{scratch}/bronze_changes"
    q = changes.land_changes(changes.read_changes(spark, landing, files_per_batch=1), table, f"{scratch}/c1")
    q.awaitTermination()
    q = changes.land_changes(changes.read_changes(spark, landing, files_per_batch=1), table, f"{scratch}/c1")
    q.awaitTermination()
    assert spark.read.parquet(table).count() == sum(len(d) for d in CHANGES)
    base = f"{scratch}/counts"
    q = changes.maintain_daily_counts(changes.read_changes(spark, landing, files_per_batch=1),
                                      f"{base}/latest", f"{base}/counts", f"{base}/c2")
    q.awaitTermination()
    got = [tuple(r) for r in changes.read_counts(spark, f"{base}/counts").collect()]
    # id 1 newest on 2024-03-01 with an arrest; id 2 moved to 2024-05-02; id 3 filtered out.
    assert got == [(dt.date(2024, 3, 1), 1, 1), (dt.date(2024, 3, 4), 1, 0), (dt.date(2024, 5, 2), 1, 0),
                   (dt.date(2025, 12, 20), 1, 0)]


def test_watermark_and_emptied_month(spark, scratch):
    path = f"{scratch}/silver"
    base_silver(spark, path)
    moved = [ch(1, 5, id=i, case_number=f"HX10000{i}", date="05/02/2024 01:30:00 PM", updated_on="01/01/2026 02:00:00 AM")
             for i in range(1, 5)]
    typed = bronze_types(change_frame(spark, moved), keep=("extracted_at",))
    merge_extracts(spark, path, typed, f"{scratch}/mark")
    assert {(r["year"], r["month"]) for r in spark.read.parquet(path).collect()} == {(2024, 5)}
    # The mark is a number, so that it means the same in every time zone.
    last = typed.agg(F.unix_micros(F.max("extracted_at"))).first()[0]
    assert json.loads(read_text(spark, f"{scratch}/mark"))["last"] == last
    later = typed.withColumn("extracted_at", F.expr("extracted_at + interval 1 second"))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert merge_extracts(spark, path, typed, f"{scratch}/mark") == 0
        assert merge_extracts(spark, path, later, f"{scratch}/mark") == 4
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_table_starts_with_one_row_per_id(spark, scratch):
    base_silver(spark, f"{scratch}/silver")
    silver = spark.read.parquet(f"{scratch}/silver")
    start_table(silver.union(silver), f"{scratch}/merged")
    assert spark.read.parquet(f"{scratch}/merged").count() == silver.count()


def test_counts_after_a_crash_between_their_two_tables(spark, scratch, monkeypatch):
    landing, base = f"{scratch}/landing", f"{scratch}/counts"
    land(spark, landing, 1, [ch(1, 4, id=1, date="03/01/2024 01:30:00 PM")])

    def run():
        stream = changes.read_changes(spark, landing, files_per_batch=1)
        changes.maintain_daily_counts(stream, f"{base}/latest", f"{base}/counts", f"{base}/check").awaitTermination()

    run()
    land(spark, landing, 2, [ch(2, 4, id=1, date="05/01/2024 01:30:00 PM", updated_on="01/02/2026 01:00:00 AM")])
    with monkeypatch.context() as broken:
        def crash(*_):
            raise RuntimeError("stopped between the two writes")
        broken.setattr(changes, "replace_partitions", crash)
        with pytest.raises(Exception):
            run()
    run()
    assert [tuple(r) for r in changes.read_counts(spark, f"{base}/counts").collect()] == [(dt.date(2024, 5, 1), 1, 0)]


def test_any_order_and_split_of_extracts_gives_the_same_rows(spark, scratch):
    same = "01/05/2026 01:00:00 AM"
    rows = [ch(1, 4, id=1, updated_on=same, iucr="0486"), ch(2, 4, id=1, updated_on=same, iucr="0890"),
            ch(2, 4, id=1, updated_on=same, iucr="0810"), ch(3, 4, id=2, updated_on=same, iucr="0486"), ch(3, 4, id=2, updated_on=same, iucr="0330")]
    found = set()
    for number, order in enumerate(itertools.permutations(rows, 5)):
        if number % 17:
            continue
        path = f"{scratch}/silver-{number}"
        base_silver(spark, path)
        for part in (order[:1 + number % 4], order[1 + number % 4:]):
            upsert_versions(spark, path, change_versions(bronze_types(change_frame(spark, part), keep=("extracted_at",))))
        found.add(tuple(sorted((r["id"], r["iucr"]) for r in spark.read.parquet(path).where("id < 3").collect())))
    assert found == {((1, "0810"), (2, "0330"))}


def test_rows_that_arrive_late_for_a_merged_day(spark, scratch):
    path = f"{scratch}/silver"
    base_silver(spark, path)
    day = [ch(1, 6, id=1, arrest="1", updated_on="01/01/2026 02:00:00 AM")]
    late = [ch(1, 5, id=2, arrest="1", updated_on="01/01/2026 02:00:00 AM")]
    for rows, merged in ((day, 1), (day, 0), (day + late, 2), (day + late, 0)):
        typed = bronze_types(change_frame(spark, rows), keep=("extracted_at",))
        assert merge_extracts(spark, path, typed, f"{scratch}/mark") == merged
    assert {r["id"] for r in spark.read.parquet(path).where("arrest").collect()} == {1, 2}


def test_index_finds_the_months_of_ids(spark, scratch):
    path = f"{scratch}/silver"
    rows = [raw(id=month * ID_RANGE + i, case_number=f"HX{month}0000{i}", date=f"0{month}/01/2024 01:30:00 PM") for month in range(1, 7) for i in range(3)]
    silver_rows(bronze_snapshot(frame(spark, rows), dt.date(2026, 1, 1), RUN).drop("ingest_date")).write.partitionBy("year", "month").parquet(path)
    ids = lambda *numbers: spark.createDataFrame([(n,) for n in numbers], "id bigint")
    assert months_near(spark, path, ids(2 * ID_RANGE, 5 * ID_RANGE + 1, 99 * ID_RANGE)) == {(2024, 2), (2024, 5)}
    # An incident moves to another month; files written meanwhile are found without telling the index.
    moved = [ch(1, 5, id=2 * ID_RANGE, date="06/01/2024 01:30:00 PM", updated_on="01/01/2026 02:00:00 AM")]
    upsert_versions(spark, path, change_versions(bronze_types(change_frame(spark, moved), keep=("extracted_at",))))
    assert months_near(spark, path, ids(2 * ID_RANGE)) == {(2024, 2), (2024, 6)}
    assert months_near(spark, path, ids(3 * ID_RANGE)) == {(2024, 3)}
