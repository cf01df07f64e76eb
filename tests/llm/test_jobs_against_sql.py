"""Test that corpus jobs with a reference SQL query return the same schema and rows as that query in DuckDB."""

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from assayer.llm import sql
from assayer.llm.jobs import JOBS
from tests.support import assert_same_rows, run_sql, table_to_tuples

JOBS_WITH_SQL = {
    job.__name__: job for job in JOBS if hasattr(sql, job.__name__.upper())
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, medium, name):
    expected = run_sql(medium, getattr(sql, name.upper()))
    result_df = JOBS_WITH_SQL[name](spark, medium)
    assert (
        result_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(result_df, table_to_tuples(expected))
