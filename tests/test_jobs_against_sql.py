"""Check that each job with a reference SQL query returns the same schema and rows as that query in DuckDB."""

from importlib import import_module

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from assayer.catalog import get_all_jobs
from tests.support import assert_same_rows, run_sql, table_to_tuples

JOBS = get_all_jobs()


def _get_reference_sql(job_name):
    package = JOBS[job_name].__module__.rpartition(".")[0]
    return getattr(import_module(f"{package}.sql"), job_name.upper(), None)


@pytest.mark.parametrize("name", [name for name in JOBS if _get_reference_sql(name)])
def test_job_matches_reference_sql(spark, source, many_slices, name):
    expected = run_sql(source, _get_reference_sql(name))
    result_df = JOBS[name](spark, source)
    assert len(expected) > 0
    assert (
        result_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(result_df, table_to_tuples(expected))
