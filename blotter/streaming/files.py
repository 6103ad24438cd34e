"""Change extracts delivered as one file per day, for streams that take them in day by day."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import new_folder


def extract_day() -> Column:
    """The day (UTC) on which a row was pulled."""
    return F.date_from_unix_date(F.floor(F.unix_micros("extracted_at") / 86_400_000_000).cast("int"))


def deliver_extracts(changes: DataFrame, landing: str) -> list[str]:
    """Put every row unchanged into the file of its extract day in `landing`; returns the days in order.

    Delivering again replaces the files under the same names, so a stream that has
    read them does not read them twice. Files get rising modification times in the
    order of their days, which is the order in which a file stream takes them.
    """
    spark = changes.sparkSession
    staging = new_folder(spark, "extract-days")
    rows = changes.withColumn("day", F.coalesce(extract_day().cast("string"), F.lit("unknown")))
    rows.repartition("day").write.option("maxRecordsPerFile", 0).partitionBy("day").parquet(staging)
    jvm = spark.sparkContext._jvm
    conf, path = spark.sparkContext._jsc.hadoopConfiguration(), jvm.org.apache.hadoop.fs.Path
    files, there = path(staging).getFileSystem(conf), jvm.org.apache.hadoop.fs.FileContext.getFileContext(path(landing).toUri(), conf)
    files.mkdirs(path(landing))
    replace = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    replace[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    days, now = [], int(time.time() * 1000)
    for folder in sorted((s.getPath() for s in files.listStatus(path(staging)) if s.isDirectory()), key=lambda p: p.getName()):
        day = folder.getName().removeprefix("day=")
        part, = (s.getPath() for s in files.listStatus(folder) if s.getPath().getName().endswith(".parquet"))
        target = path(f"{landing}/extract-{day}.parquet")
        files.setTimes(part, now + len(days), -1)
        there.rename(part, target, replace)
        days.append(day)
    return days


def delivery_report(spark: SparkSession, landing: str, table: str) -> DataFrame:
    """Per extract day: rows and ids in the delivered file, first and last pull, and rows in the change table."""
    delivered = spark.read.parquet(landing).groupBy(extract_day().alias("extract_day")).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("id").alias("ids"),
        F.min("extracted_at").alias("first_extracted_at"), F.max("extracted_at").alias("last_extracted_at"))
    landed = spark.read.parquet(table).groupBy(extract_day().alias("extract_day")).agg(F.count(F.lit(1)).alias("landed"))
    return delivered.join(landed, "extract_day", "left").fillna(0, ["landed"]).orderBy("extract_day")
