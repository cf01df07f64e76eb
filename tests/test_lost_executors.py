"""Check that results remain correct after all data stored on executors is lost."""

import pytest
from pyspark.sql.functions import col
from assayer.operators.ordering import with_window_columns, running_sum
from tests.support import assert_same_rows, simulate_executor_loss


@pytest.fixture
def rows(spark, many_slices):
    return spark.range(500).selectExpr(
        "id", "id % 11 AS x", "int(pmod(hash(id), 11) < id % 11) AS label"
    )


def test_running_sum_survives_executor_loss(spark, rows):
    result_df = with_window_columns(
        rows.select("id"), [], [col("id")], total=running_sum(col("id"))
    )
    simulate_executor_loss(spark)
    assert_same_rows(result_df, [(n, n * (n + 1) // 2) for n in range(500)])
