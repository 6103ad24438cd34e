"""Bronze layer: typed snapshots of raw extracts, one partition per ingest day.

Numbers and flags are cast from text; every other column stays as
delivered (leading zeros and padding included). Each run replaces only its
own `ingest_date` partition, so older days stay and a rerun is idempotent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from blotter.config import BRONZE_COLUMNS, MIN_EXTRACT_RECORDS
from blotter.functions import flag_code, text_to_double, text_to_int
from blotter.session import observed_count
from blotter.sources.raw import conform_columns

BRONZE_INT_COLUMNS = ("district", "ward", "community_area")
BRONZE_FLAG_COLUMNS = ("arrest", "domestic")
BRONZE_DOUBLE_COLUMNS = ("latitude", "longitude")


class ExtractRejected(ValueError):
    """An extract too small to ingest."""


def bronze_types(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Conform a text extract and cast it to bronze types, one row per input row."""
    df = conform_columns(df, keep=keep)
    out = []
    for c in df.columns:
        if c == "id":
            out.append(F.col(c).try_cast("bigint").alias(c))
        elif c in BRONZE_INT_COLUMNS:
            out.append(text_to_int(c).alias(c))
        elif c in BRONZE_FLAG_COLUMNS:
            out.append(flag_code(c).alias(c))
        elif c in BRONZE_DOUBLE_COLUMNS:
            out.append(text_to_double(c).alias(c))
        elif c == "extracted_at":
            out.append(F.col(c).try_cast("timestamp").alias(c))
        else:
            out.append(F.col(c).cast("string").alias(c))
    return df.select(*out)


def bronze_snapshot(df: DataFrame, run_date: dt.date, run_ts: dt.datetime | None = None) -> DataFrame:
    """bronze_types plus the ingest stamp (UTC ISO text) and the `ingest_date` partition."""
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    stamp = run_ts.astimezone(dt.timezone.utc).isoformat()
    return bronze_types(df).select(
        *BRONZE_COLUMNS,
        F.lit(stamp).alias("_ingest_ts"),
        F.lit(run_date).cast("date").alias("ingest_date"),
    )


def write_bronze(df: DataFrame, bronze_root: str, run_date: dt.date, run_ts: dt.datetime | None = None,
                 minimum: int = MIN_EXTRACT_RECORDS) -> int:
    """Land one extract as the `run_date` partition and return the rows written.

    Refuses an extract below `minimum` records before touching the table; the
    test reads only until `minimum` records are found, not the whole extract.
    Only the run's partition is replaced (dynamic partition overwrite), and the
    row count comes from the write itself.
    """
    if minimum > 0 and df.limit(minimum).count() < minimum:
        raise ExtractRejected(f"extract holds fewer than {minimum} records")
    obs = Observation("bronze")
    snapshot = bronze_snapshot(df, run_date, run_ts).observe(obs, F.count(F.lit(1)).alias("n"))
    (snapshot.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
     .partitionBy("ingest_date").parquet(bronze_root))
    written = df.sparkSession.read.schema(snapshot.schema).parquet(bronze_root).where(
        F.col("ingest_date") == F.lit(run_date).cast("date"))
    return observed_count(obs, written)


def newest_day(spark: SparkSession, bronze_root: str) -> dt.date | None:
    """The newest ingest day of bronze."""
    return spark.read.parquet(bronze_root).agg(F.max("ingest_date")).first()[0]


def latest_snapshot(spark: SparkSession, bronze_root: str, ingest_date: dt.date | None = None) -> DataFrame:
    """The newest (or a named) ingest day of bronze, without the partition column.

    Snapshots replace each other; they do not accumulate. The filter is on the
    partition column, so only that day's files are read.
    """
    bronze = spark.read.parquet(bronze_root)
    if ingest_date is None:
        ingest_date = newest_day(spark, bronze_root)
    return bronze.where(F.col("ingest_date") == F.lit(ingest_date).cast("date")).drop("ingest_date")
