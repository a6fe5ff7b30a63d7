"""Tests for the slice granularity of skewed groups."""

from millrace.operators.slices import TASK, slice_groups
from tests.support import to_rows, settings


def test_skewed_group_is_balanced_when_shuffle_partitions_exceed_cluster_parallelism(
    spark,
):
    df = spark.range(60_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS owner")
    with settings(spark, {"spark.sql.shuffle.partitions": "300"}):
        sliced = slice_groups(df, ["owner"], ["id"])
        rows_per_task = dict(to_rows(sliced.deal(sliced.rows).groupBy(TASK).count()))
    assert (
        sum(rows_per_task.values()) == 60_000
        and max(rows_per_task.values()) < 4 * 60_000 / 300
    )
