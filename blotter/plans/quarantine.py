"""Bronze rows that don't reach silver, each with the reason."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.config import CITY_BOX, DATE_SPAN, DEDUP_KEY, Box
from blotter.operators.merge import replace_partitions
from blotter.operators.ranking import first_per_key
from blotter.operators.silver import clean_rows
from blotter.plans.layers import LakePaths
from blotter.session import cut_lineage
from blotter.sources.bronze import latest_snapshot, newest_day

COLUMNS = ("id", "case_number", "date", "primary_type", "latitude", "longitude", "updated_on", "reason")


class RowsUnaccounted(RuntimeError):
    """Bronze rows are neither in silver nor in quarantine, or in both."""


def rejected_rows(bronze: DataFrame, span=DATE_SPAN, box: Box = CITY_BOX, key: tuple[str, ...] = DEDUP_KEY) -> DataFrame:
    """Rows of a bronze snapshot, read from files, that silver leaves out.

    `reason` is the first that applies: bad_date, date_range, no_position,
    outside_area, or duplicate where another row of the same key survived. A row is
    known by its place in its file, so of identical rows all but one are duplicates.
    Texts are as delivered, case number and type trimmed.
    """
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    rows = clean_rows(bronze.withColumns({"delivered": F.struct("date", "updated_on"), "place": place}), keep=("delivered", "place"))
    lat, lon, day = F.col("latitude"), F.col("longitude"), F.col("date")
    reason = (F.when(day.isNull(), "bad_date").when(~day.between(F.lit(span[0]), F.lit(span[1])), "date_range")
              .when(lat.isNull() | lon.isNull(), "no_position")
              .when(~(lat.between(box.min_lat, box.max_lat) & lon.between(box.min_lon, box.max_lon)), "outside_area"))
    rows = rows.withColumn("reason", reason)
    valid = rows.where("reason is null").drop("reason")
    stays = first_per_key(valid, list(key), [("updated_on_ts", "desc")]).select("place.*")
    repeated = valid.select("*", "place.*").join(stays, ["file_path", "row_index"], "left_anti").withColumn("reason", F.lit("duplicate"))
    texts = {"date": F.col("delivered.date"), "updated_on": F.col("delivered.updated_on")}
    return rows.where("reason is not null").unionByName(repeated.select(*rows.columns)).select(
        *[texts.get(c, F.col(c)).alias(c) for c in COLUMNS])


def quarantine(spark: SparkSession, paths: LakePaths, ingest_date: dt.date | None = None) -> DataFrame:
    """Write the rejected rows of one bronze day (the newest by default), in place of that day's earlier ones.

    Raises RowsUnaccounted, before anything is written, unless these rows and
    silver's add up to the snapshot. Returns the day's rows.
    """
    day = ingest_date or newest_day(spark, paths.bronze)
    bronze = latest_snapshot(spark, paths.bronze, day)
    rows = cut_lineage(rejected_rows(bronze).withColumn("ingest_date", F.lit(day)))
    delivered, kept, left = bronze.count(), spark.read.parquet(paths.silver).count(), rows.count()
    if delivered != kept + left:
        raise RowsUnaccounted(f"{delivered} bronze rows, but {kept} in silver and {left} rejected")
    replace_partitions(spark, paths.quarantine, rows, {(day,)}, ("ingest_date",))
    return spark.read.schema(rows.schema).parquet(paths.quarantine).where(F.col("ingest_date") == F.lit(day)).select(*COLUMNS)
