"""Web archives whose records can be read one by one.

Pages are written as WARC records into whole-file gzip streams, as many
archives are delivered. Such a file can only be read from its start. The
normaliser inflates each file once, as a stream, writes every record as a gzip
member of its own and notes where it lies; with that index a task reads any
record by itself. Equal payloads are stored once and revisited by later pages.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.joins import join_counted

LINE = "\r\n"
CHUNK = 1 << 20
TASK_BYTES = 32 << 20
INDEX = "record string, file string, offset bigint, length bigint"
RECORDS = "record string, kind string, refers_to string, url string, payload binary"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in the base32 letters that archives use."""
    hexed = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(hexed, start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_stream_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url",
                          html: str = "html") -> None:
    """Write one WARC record for each page into gzip streams under `folder`, which must not exist yet.

    Of pages with equal payloads the one with the smallest key holds it and the
    others refer to it. A null page has an empty payload. A record's name joins
    key and digest, so repeated keys stay apart.
    """
    rows = pages.select(F.col(key).cast("string").alias("key"), F.col(key).alias("order"),
                        F.coalesce(F.regexp_replace(url, r"[\x00-\x20\x7F]+", "%20"), F.lit("about:blank")).alias("url"),
                        F.coalesce(html, F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", base32_sha1(F.col("payload").cast("binary")))
    shared = rows.groupBy("digest").agg(F.min("order").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    rows = join_counted(rows, shared.select("digest", "first"), "digest", "left")
    revisit = F.coalesce(F.col("first") != F.col("order"), F.col("first").isNotNull())

    def name(of: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(of.cast("string"), F.lit("")), F.lit(":"), "digest", F.lit(">"))

    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(LINE + LINE))
    body = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    refers = F.when(revisit, F.concat(F.lit(
        f"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{LINE}WARC-Refers-To: "),
        name(F.col("first")), F.lit(LINE))).otherwise("")
    record = F.concat(
        F.lit(f"WARC/1.1{LINE}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{LINE}WARC-Record-ID: "), name(F.col("key")), F.lit(f"{LINE}WARC-Date: 1970-01-01T00:00:00Z{LINE}"),
        F.lit("WARC-Target-URI: "), "url", F.lit(f"{LINE}WARC-Payload-Digest: sha1:"), "digest", F.lit(LINE), refers,
        F.lit(f"Content-Type: application/http; msgtype=response{LINE}Content-Length: "),
        F.octet_length(body).cast("string"), F.lit(LINE + LINE), body)
    # Two line ends close a record, which makes them the separator of a text file of records.
    rows.select(record.alias("value")).write.option("lineSep", LINE * 2).option("compression", "gzip").text(folder)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def inflate_records(stream) -> Iterator[bytes]:
    """The records of a WARC gzip file, read in chunks; at most one record and a chunk are held."""
    inflater, held, size = zlib.decompressobj(31), bytearray(), None
    while chunk := stream.read(CHUNK):
        while chunk:
            held += inflater.decompress(chunk)
            chunk = inflater.unused_data
            if inflater.eof:
                inflater = zlib.decompressobj(31)
        at = 0
        while True:
            if size is None:
                head = held.find(b"\r\n\r\n", at)
                if head < 0:
                    break
                length = re.search(rb"(?i)\r\ncontent-length: *(\d+)", held[at:head + 2])
                size = head - at + 4 + int(length[1]) + 4
            if len(held) - at < size:
                break
            yield bytes(held[at:at + size])
            at, size = at + size, None
        del held[:at]
    if held:
        raise ValueError("the archive ends inside a record")


def normalise(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite the gzip archives under `source` so that each record is a member of its own; returns the index.

    The index (record name, file, offset, length) is a Parquet table beside the
    new archives. A task that runs again writes a file of another name; only
    files in the index count. An archive cut off inside a record is an error.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")

    def rewrite(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                place, name = _open(path)
                out_place, out_folder = _open(f"{target}/archives")
                out_place.create_dir(out_folder, recursive=True)
                file, at, rows = f"{uuid.uuid4().hex}.warc.gz", 0, []
                with place.open_input_stream(name, compression=None) as stream, \
                        out_place.open_output_stream(f"{out_folder}/{file}", compression=None) as out:
                    for record in inflate_records(stream):
                        packer = zlib.compressobj(4, zlib.DEFLATED, 31)
                        member = packer.compress(record) + packer.flush()
                        out.write(member)
                        found = re.search(rb"(?i)\r\nwarc-record-id: *([^\r]*)", record)
                        rows.append((found[1].decode() if found else None, file, at, len(member)))
                        at += len(member)
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                                     ["record", "file", "offset", "length"])

    files.mapInArrow(rewrite, INDEX).write.parquet(f"{target}/index")
    return spark.read.parquet(f"{target}/index")


def _parse(record: bytes) -> tuple:
    head, _, block = record[:-4].partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split(LINE)[1:])
    payload = block.partition(b"\r\n\r\n")[2] if fields["WARC-Type"] == "response" else None
    return (fields["WARC-Record-ID"], fields["WARC-Type"], fields.get("WARC-Refers-To"),
            fields.get("WARC-Target-URI"), payload)


def read_records(index: DataFrame, target: str) -> DataFrame:
    """The indexed records: name, kind, the record it refers to, address, and payload (null for a revisit).

    Records are dealt to tasks by their place, about TASK_BYTES to each, and read by offset.
    """
    total = index.agg(F.sum("length")).first()[0] or 0
    placed = index.repartitionByRange(total // TASK_BYTES + 1, "file", "offset").sortWithinPartitions("file", "offset")

    def read(batches):
        opened, source = None, None
        for batch in batches:
            rows, held = [], 0
            for file, at, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))):
                if file != opened:
                    place, folder = _open(f"{target}/archives")
                    source, opened = place.open_input_file(f"{folder}/{file}"), file
                source.seek(at)
                rows.append(_parse(zlib.decompress(source.read(length), 31)))
                held += len(rows[-1][-1] or b"")
                if held > 4 * CHUNK:
                    yield _records(rows)
                    rows, held = [], 0
            if rows:
                yield _records(rows)

    return placed.mapInArrow(read, RECORDS)


def _records(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string()] * 4 + [pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      ["record", "kind", "refers_to", "url", "payload"])
