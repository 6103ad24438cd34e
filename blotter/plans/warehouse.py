"""Publishing the star to the serving warehouse.

Keys are checked first; a failed check writes nothing. Dimensions are
written before the fact, each table replaced whole. The destination is a
JDBC database when a URL is given, otherwise a folder of Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import wkt_to_point
from blotter.operators.ranking import first_per_key
from blotter.plans.layers import Star, write_counted
from blotter.plans.quality import key_checks
from blotter.session import cut_lineage

PUBLISH_ORDER = ("dim_time", "dim_offense", "dim_location", "dim_case", "fact_crime")


class KeyCheckFailed(RuntimeError):
    """Star keys are not fit to publish."""


def one_row_per_key(fact: DataFrame, key: str = "crime_id") -> tuple[DataFrame, int]:
    """The fact with one row per key (the smallest remaining values), and how many rows were dropped for that.

    Only the keys are counted in full; whole rows are compared where a key repeats.
    """
    repeated = cut_lineage(fact.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    dropped = repeated.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0))).first()[0]
    if not dropped:
        return fact, 0
    keys = repeated.select(F.col(key).alias("_key"))
    same = F.col(key).eqNullSafe(F.col("_key"))
    return fact.join(keys, same, "left_anti").unionByName(first_per_key(fact.join(keys, same, "left_semi"), [key])), int(dropped)


def publishable(star: Star) -> dict[str, tuple[DataFrame, int]]:
    """Tables as published, and rows dropped from them: the fact has one row per crime_id; places also carry their
    point as longitude, latitude and spatial reference (4326), read back from the point text."""
    point = wkt_to_point("geom_wkt")
    loc = star.dim_location.withColumns({"longitude_4326": point["lon"], "latitude_4326": point["lat"],
                                         "srid": point["srid"]})
    return {"dim_time": (star.dim_time, 0), "dim_offense": (star.dim_offense, 0), "dim_location": (loc, 0),
            "dim_case": (star.dim_case, 0), "fact_crime": one_row_per_key(star.fact)}


def publish(spark: SparkSession, star: Star, target: str, jdbc_url: str | None = None,
            jdbc_properties: dict | None = None) -> DataFrame:
    """Check keys, then replace the warehouse tables, dimensions first.

    Returns one row per table with rows written and fact duplicates removed.
    """
    problems = key_checks(star).where(F.col("violations") > 0).collect()
    if problems:
        raise KeyCheckFailed("; ".join(f"{r['table_name']}: {r['check']} ({r['violations']})" for r in problems))
    out, tables = [], publishable(star)
    for name in PUBLISH_ORDER:
        table, dropped = tables[name]
        if jdbc_url:
            table.write.jdbc(jdbc_url, name, mode="overwrite", properties=jdbc_properties or {})
            written = table.count()
        else:
            written = write_counted(table, f"{target}/{name}")
        out.append((name, written, dropped))
    return spark.createDataFrame(out, "table_name string, rows_written bigint, duplicates_removed bigint")
