"""Every job with reference SQL gives the same rows as DuckDB over the same tables."""

import pytest

from compare import assert_same_rows, duckdb_rows, rows_of_spark
from furlong.plans import jobs
from furlong.plans.reference import REFERENCE_SQL, TABLES


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, request, folder_fixture, name):
    folder = request.getfixturevalue(folder_fixture)
    df = getattr(jobs, name)(spark, folder)
    cols, expected = duckdb_rows(REFERENCE_SQL[name], folder, TABLES)
    assert df.columns == cols
    assert_same_rows(rows_of_spark(df), expected, name)
