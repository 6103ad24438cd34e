"""Raw extracts: reading, conforming column names and counting records.

A raw extract holds every field as text. It may arrive as a headed CSV
(Title Case or snake_case headers) or as Parquet of strings; either way
nothing is inferred, so codes keep their leading zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.config import BRONZE_COLUMNS, MIN_EXTRACT_RECORDS, RAW_HEADER_NAMES

RAW_COLUMNS = BRONZE_COLUMNS[:15] + ("x_coordinate", "y_coordinate", "year", "updated_on",
                                     "latitude", "longitude", "location")


def read_csv_extract(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV as text columns; quoted fields may hold commas and line breaks."""
    return (spark.read.option("header", True).option("inferSchema", False)
            .option("multiLine", True).option("escape", '"').csv(path))


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """An extract by file type: `.csv` (or a folder of CSV) as text, else Parquet."""
    if path.rstrip("/").lower().endswith(".csv"):
        return read_csv_extract(spark, path)
    return spark.read.parquet(path)


def conform_columns(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename known Title Case headers, pass snake_case through, drop everything else.

    A missing bronze column raises, naming it. `keep` lists extra columns
    to carry (for example `extracted_at` of a change extract).
    """
    renamed = {}
    for name in df.columns:
        target = RAW_HEADER_NAMES.get(name, name)
        renamed.setdefault(target, name)
    missing = [c for c in BRONZE_COLUMNS if c not in renamed]
    if missing:
        raise ValueError(f"extract lacks columns: {missing}")
    wanted = list(BRONZE_COLUMNS[:1]) + [c for c in keep if c in renamed] + list(BRONZE_COLUMNS[1:])
    return df.select(*[F.col(f"`{renamed[c]}`").alias(c) for c in wanted])


def count_records(df: DataFrame) -> DataFrame:
    """One row: the number of data records (header excluded, repeats included)."""
    return df.agg(F.count(F.lit(1)).alias("records"))


def verify_extract(df: DataFrame, minimum: int = MIN_EXTRACT_RECORDS) -> DataFrame:
    """records and whether the extract is large enough to ingest."""
    return count_records(df).select("records", (F.col("records") >= minimum).alias("accepted"))
