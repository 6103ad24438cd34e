"""Each job with reference SQL returns the same rows as the SQL over the raw tables."""

import pytest

from blotter import catalog
from blotter.sql import job_sql, oracle_queries
from compare import diff, duck_rows

JOBS = sorted(oracle_queries())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, data_dir, name, scale):
    folder = f"{data_dir}/{scale}"
    cols, expected = duck_rows(job_sql(name), folder)
    df = getattr(catalog, name)(spark, folder)
    assert list(df.columns) == cols
    assert diff(df.collect(), expected) == []
