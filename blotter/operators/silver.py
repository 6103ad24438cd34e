"""Silver layer: clean, filter, deduplicate and enrich bronze incident rows.

Order matters and follows the layer's definition: parse times, trim text,
filter by date and area, deduplicate on the natural key (newest update
wins), then derive flags, date parts and the update delay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.config import CITY_BOX, DATE_SPAN, DEDUP_KEY, Box
from blotter.functions import hours_between_midnight, parse_timestamp
from blotter.operators.ranking import first_per_key

# Text columns trimmed in silver; iucr is deliberately left as delivered.
TRIMMED_COLUMNS = ("primary_type", "description", "location_description", "block",
                   "fbi_code", "case_number", "beat")

SILVER_COLUMNS = (
    "id", "case_number", "date", "occurred_at", "block", "iucr", "primary_type", "description",
    "location_description", "arrest", "domestic", "beat", "district", "ward", "community_area",
    "fbi_code", "latitude", "longitude", "updated_on", "updated_on_ts", "is_arrested",
    "is_domestic", "is_domestic_arrest", "is_unassigned_district", "is_unassigned_community",
    "is_unassigned_ward", "date_year", "date_month", "date_dow", "hours_to_update", "year", "month",
)

# Columns of a cleaned row before enrichment (the dedup tie-break order).
_CLEAN_COLUMNS = ("id", "case_number", "date", "occurred_at", "block", "iucr", "primary_type",
                  "description", "location_description", "arrest", "domestic", "beat", "district",
                  "ward", "community_area", "fbi_code", "latitude", "longitude", "updated_on",
                  "updated_on_ts")


def clean_rows(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse times, trim text and read flags; carries `_ingest_ts`/`extracted_at` if present, and `keep`."""
    extra = [c for c in ("_ingest_ts", "extracted_at", *keep) if c in bronze.columns]
    occurred = parse_timestamp("date")
    cols = []
    for c in _CLEAN_COLUMNS:
        if c == "date":
            cols.append(F.to_date(occurred).alias("date"))
        elif c == "occurred_at":
            cols.append(occurred.alias("occurred_at"))
        elif c == "updated_on_ts":
            cols.append(parse_timestamp("updated_on").alias("updated_on_ts"))
        elif c in TRIMMED_COLUMNS:
            cols.append(F.trim(F.col(c)).alias(c))
        elif c in ("arrest", "domestic"):
            cols.append(F.coalesce(F.col(c) == 1, F.lit(False)).alias(c))
        else:
            cols.append(F.col(c))
    return bronze.select(*cols, *extra)


def in_scope(span=DATE_SPAN, box: Box = CITY_BOX):
    """Inclusive date and area filter; NULL dates or coordinates drop."""
    return (F.col("date").between(F.lit(span[0]), F.lit(span[1]))
            & F.col("latitude").between(box.min_lat, box.max_lat)
            & F.col("longitude").between(box.min_lon, box.max_lon))


def enrich(df: DataFrame) -> DataFrame:
    """Conformed flags, date parts (Sunday = 1), update delay and partition columns."""
    extra = [c for c in df.columns if c not in _CLEAN_COLUMNS]
    return df.select(
        *_CLEAN_COLUMNS,
        F.col("arrest").alias("is_arrested"),
        F.col("domestic").alias("is_domestic"),
        (F.col("arrest") & F.col("domestic")).alias("is_domestic_arrest"),
        F.col("district").isNull().alias("is_unassigned_district"),
        F.col("community_area").isNull().alias("is_unassigned_community"),
        F.col("ward").isNull().alias("is_unassigned_ward"),
        F.year("date").alias("date_year"),
        F.month("date").alias("date_month"),
        F.dayofweek("date").alias("date_dow"),
        hours_between_midnight("date", "updated_on_ts").alias("hours_to_update"),
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        *extra,
    )


def silver_rows(bronze: DataFrame, span=DATE_SPAN, box: Box = CITY_BOX,
                key: tuple[str, ...] = DEDUP_KEY, tasks: int = 0) -> DataFrame:
    """Silver incident rows from one bronze snapshot, in the order of their year and month.

    `tasks` is the least number of tasks to divide them among, if the session's own is too small.

    One row per natural key (NULLs equal): the newest `updated_on_ts`
    survives, unknown update last, then the smallest remaining values.
    """
    cleaned = clean_rows(bronze).where(in_scope(span, box))
    present = [k for k in key if k in cleaned.columns]
    if "date" not in present:
        return enrich(first_per_key(cleaned, present, order=[("updated_on_ts", "desc")]))
    # Rows with equal keys are of one day, so one shuffle by day serves both the choice among them and the
    # year and month folders they are written to. Busy days are divided by id.
    months = {"_year": F.year("date"), "_month": F.month("date")}
    days = ["date", *[k for k in present if k == "id"]]
    laid_out = cleaned.withColumns(months)
    enough = tasks <= int(bronze.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid_out = laid_out.repartitionByRange(*days) if enough else laid_out.repartitionByRange(tasks, *days)
    keys = [*months, *days, *[k for k in present if k not in days]]
    deduped = first_per_key(laid_out, keys, order=[("updated_on_ts", "desc")])
    # Named again instead of derived, so that Spark knows the rows to be in the order of their folders.
    return enrich(deduped).withColumns({"year": F.col("_year"), "month": F.col("_month")}).drop(*months)
