"""Archives written, normalised and read again, with pages made up for the test."""

import gzip

from pyspark.sql import functions as F

from blotter.llm.warc import normalise, read_records, write_stream_archives


def test_every_page_comes_back(spark, scratch):
    pages = [(1, "http://a.example/x y", "<p>é</p>\r\n\r\n"), (2, None, "<p>é</p>\r\n\r\n"), (3, "u", None), (4, "u", ""),
             (5, "u", "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc"), (5, "u", "second text of one key"), (None, "u", "long " * 300_000)]
    write_stream_archives(spark.createDataFrame(pages, "page_id int, url string, html string"), f"{scratch}/streams")
    index = normalise(spark, f"{scratch}/streams", scratch)
    records = {row["record"]: row for row in read_records(index, scratch).collect()}
    assert len(records) == len(pages)
    got = sorted(bytes(records[row["refers_to"] or name]["payload"]).decode() for name, row in records.items())
    assert got == sorted(html or "" for _, _, html in pages)
    assert sum(row["kind"] == "revisit" for row in records.values()) == 2
    # The new archives are ordinary gzip files, too.
    one = index.groupBy("file").agg(F.count("*").alias("n")).first()
    with gzip.open(f"{scratch}/archives/{one['file']}") as file:
        assert file.read().count(b"WARC-Record-ID") == one["n"]


def test_no_pages(spark, scratch):
    empty = spark.createDataFrame([], "page_id int, url string, html string")
    write_stream_archives(empty, f"{scratch}/streams")
    assert read_records(normalise(spark, f"{scratch}/streams", scratch), scratch).count() == 0
