"""Every version of an incident with the time it was valid.

All delivered rows count, from full and change extracts alike. Copies fall away by
aggregation first, so what is put in order per id is only its real updates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.config import CITY_BOX, DATE_SPAN
from blotter.operators.ranking import first_per_key
from blotter.operators.silver import clean_rows, in_scope

VERSION_COLUMNS = ("case_number", "occurred_at", "iucr", "primary_type", "arrest", "domestic", "district", "latitude", "longitude")


def incident_history(extracts: DataFrame, span=DATE_SPAN, box=CITY_BOX) -> DataFrame:
    """Versions of each id in the order of their updates, an unknown update first.

    `extracts` are bronze-typed rows with `extracted_at`, null in a full extract. Of
    rows with the same id and update time the latest extract counts, then the
    smallest remaining values, as in a merge. Updates that alter none of
    VERSION_COLUMNS make no new version; a value that returns later does.
    """
    rows = clean_rows(extracts).where(in_scope(span, box))
    updates = first_per_key(rows, ["id", "updated_on_ts"], [("extracted_at", "desc")])
    in_order = Window.partitionBy("id").orderBy(F.col("updated_on_ts").asc_nulls_first())
    values = F.struct(*VERSION_COLUMNS)
    starts = updates.withColumn("same", values.eqNullSafe(F.lag(values).over(in_order))).where("not same")
    return starts.select(
        "id", F.row_number().over(in_order).alias("version"), F.col("updated_on_ts").alias("valid_from"),
        F.lead("updated_on_ts").over(in_order).alias("valid_to"),
        F.lead(F.lit(True)).over(in_order).isNull().alias("is_current"), *VERSION_COLUMNS)


def write_history(history: DataFrame, path: str) -> None:
    """Replace the history table; current versions lie in a partition of their own."""
    history.hint("rebalance", "is_current").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        "is_current").parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The history table as written; a filter on `is_current` reads only that part."""
    return spark.read.parquet(path).select("id", "version", "valid_from", "valid_to", F.col("is_current").cast("boolean").alias("is_current"),
                                           *VERSION_COLUMNS)


def as_of(history: DataFrame, time: dt.datetime) -> DataFrame:
    """The versions valid at a time: at most one per id. One whose start is unknown is valid until the next."""
    at = F.lit(time).cast("timestamp_ntz")
    return history.where((F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
