"""Structured Streaming over daily change extracts.

Three continuous jobs read a landing folder of change extracts with a fixed
schema (no inference) and a checkpoint, so a restart resumes after the last
committed micro-batch:

* `land_changes` appends typed rows to a bronze change table through the
  file sink, whose commit log makes every batch land exactly once;
* `upsert_changes` merges each batch into silver (newest version per id);
* `maintain_daily_counts` keeps a newest-version-per-id table and the
  incident and arrest counts per date for the partitions each batch touches.

The merges run in `foreachBatch`; a batch id already recorded is skipped, and
a merge repeated after a crash changes nothing, so replays are safe.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from blotter.operators.merge import PARTITIONS, change_versions, in_months, replace_partitions, upsert_versions
from blotter.session import cut_lineage, path_exists, read_text, write_text
from blotter.sources.bronze import bronze_types
from blotter.sources.raw import RAW_COLUMNS

CHANGE_BRONZE_COLUMNS = ("id", "extracted_at", "case_number", "date", "iucr", "primary_type", "arrest",
                         "domestic", "district", "ward", "community_area", "latitude", "longitude", "updated_on")


def change_schema() -> StructType:
    """Fixed schema of a change extract: id, extract time, then the raw text columns."""
    fields = [StructField("id", LongType()), StructField("extracted_at", TimestampType())]
    fields += [StructField(c, StringType()) for c in RAW_COLUMNS if c != "id"]
    return StructType(fields)


def read_changes(spark: SparkSession, landing: str, file_glob: str | None = None,
                 files_per_batch: int | None = None) -> DataFrame:
    """A stream of change extracts arriving as Parquet files in `landing`."""
    reader = spark.readStream.schema(change_schema())
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def typed_changes(stream: DataFrame) -> DataFrame:
    """Bronze typing of change rows, keeping `extracted_at` and an extract-day partition."""
    return bronze_types(stream, keep=("extracted_at",)).withColumn(
        "extract_date", F.to_date(F.col("extracted_at")))


def land_changes(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True):
    """Append typed change rows to a bronze change table partitioned by extract day."""
    writer = (typed_changes(stream).writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .partitionBy("extract_date").outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table_path)


def _once_per_batch(spark: SparkSession, commit_file: str, batch_id: int) -> bool:
    done = read_text(spark, commit_file)
    return done is None or batch_id > int(done)


def upsert_changes(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True):
    """Merge every micro-batch of change rows into the silver table at `table_path`."""
    spark = stream.sparkSession
    commit_file = f"{checkpoint}/merged_batch"

    def merge(batch: DataFrame, batch_id: int) -> None:
        if not _once_per_batch(spark, commit_file, batch_id):
            return
        upsert_versions(spark, table_path, change_versions(bronze_types(batch, keep=("extracted_at",))))
        write_text(spark, commit_file, str(batch_id))

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def maintain_daily_counts(stream: DataFrame, latest_path: str, counts_path: str, checkpoint: str,
                          available_now: bool = True):
    """Keep the newest version per id and the per-date incident and arrest counts.

    Each batch rewrites only the year-month partitions it touches, in both the
    per-id table and the counts table; the counts of a touched partition are
    recounted from the per-id table, so a correction that moves an incident
    to another day or flips its arrest flag moves its count.

    A batch notes the partitions it touches before it changes anything. Repeated
    after a crash, it recounts those as well: by then the per-id table no longer
    tells where a moved incident was.
    """
    spark = stream.sparkSession
    commit_file = f"{checkpoint}/merged_batch"

    def merge(batch: DataFrame, batch_id: int) -> None:
        if not _once_per_batch(spark, commit_file, batch_id):
            return
        note = f"{checkpoint}/touched_{batch_id}"
        noted = {tuple(pair) for pair in json.loads(read_text(spark, note) or "[]")}
        versions = change_versions(bronze_types(batch, keep=("extracted_at",)))
        touched = noted | upsert_versions(spark, latest_path, versions,
                                          lambda months: write_text(spark, note, json.dumps(sorted(months | noted))))
        if touched:
            counts = cut_lineage(_per_date(spark.read.parquet(latest_path).where(in_months(touched))))
            replace_partitions(spark, counts_path, counts, touched)
        write_text(spark, commit_file, str(batch_id))

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _per_date(rows: DataFrame) -> DataFrame:
    return rows.groupBy("date", *PARTITIONS).agg(F.count(F.lit(1)).alias("incidents"),
                                                 F.count_if("arrest").alias("arrests"))


def read_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    if not path_exists(spark, counts_path):
        return spark.createDataFrame([], "date date, incidents bigint, arrests bigint")
    return spark.read.parquet(counts_path).select(
        "date", F.col("incidents").cast("bigint"), F.col("arrests").cast("bigint")).orderBy("date")
