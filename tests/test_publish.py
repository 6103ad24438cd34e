import dataclasses

import pytest
from pyspark.sql import functions as F

from blotter import catalog
from blotter.plans.warehouse import KeyCheckFailed, publish


@pytest.fixture(scope="module")
def star(spark, data_dir):
    return catalog.star(spark, f"{data_dir}/sf0.001")


def test_publish_writes_dimensions_and_deduplicated_fact(spark, star, scratch):
    doubled = dataclasses.replace(star, fact=star.fact.unionByName(star.fact.limit(5)))
    out = {r["table_name"]: r for r in publish(spark, doubled, f"{scratch}/wh").collect()}
    assert out["fact_crime"]["duplicates_removed"] == 5
    assert out["fact_crime"]["rows_written"] == star.fact.count()
    assert out["dim_location"]["duplicates_removed"] == 0
    places = spark.read.parquet(f"{scratch}/wh/dim_location")
    row = places.where(F.col("geom_wkt").isNotNull()).first()
    assert (row["longitude_4326"], row["latitude_4326"], row["srid"]) == (row["longitude"], row["latitude"], 4326)


def test_failed_key_check_writes_nothing(spark, star, scratch):
    broken = dataclasses.replace(star, dim_case=star.dim_case.unionByName(star.dim_case.limit(1)))
    with pytest.raises(KeyCheckFailed):
        publish(spark, broken, f"{scratch}/wh2")
    from blotter.session import path_exists
    assert not path_exists(spark, f"{scratch}/wh2")
