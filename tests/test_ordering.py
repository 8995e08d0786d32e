"""Skew-safe window replacements match plain window functions without sending a whole group to one task."""

import itertools
import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support.limits import session_conf, tiny_limits
from tests.support.tables import collect_sorted_tuples
from trajmill.operators.ordering import (
    OrderedGroups,
    find_consecutive_runs,
    exact_median,
)
from trajmill.skew import laned_join, skew_join, with_group_aggregate


@pytest.fixture(autouse=True)
def small_blocks(spark):
    with tiny_limits(spark):
        yield


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(0)
    sizes = {"hot": 260, "sparse": 21, "pair": 2, "single": 1}
    data = [
        (key, n, rng.randrange(9) / 2)
        for key, size in sizes.items()
        for n in rng.sample(range(-150, 150), size)
    ]
    return spark.createDataFrame(data, "key string, n bigint, value double")


@pytest.mark.parametrize("cut", [OrderedGroups.by_number, OrderedGroups.by_value])
def test_running_sums_and_lead_match_window_functions_across_blocks(rows, cut):
    value = F.col("value")
    window = Window.partitionBy("key")
    expected = rows.withColumns(
        {
            "head": F.sum(value).over(window.orderBy("n")),
            "tail": F.sum(value).over(window.orderBy(F.desc("n"))),
            "whole": F.sum(value).over(window),
            "following": F.lead(value).over(window.orderBy("n")),
        }
    )
    groups = cut(rows, ["key"], "n")
    columns = ["key", "n", "head", "tail", "whole"]
    sums_df = groups.with_sums({"head": value}, {"tail": value}, {"whole": value})
    assert collect_sorted_tuples(sums_df, *columns) == collect_sorted_tuples(
        expected, *columns
    )
    assert collect_sorted_tuples(
        groups.with_next("value", "following"), "n", "following"
    ) == collect_sorted_tuples(expected, "n", "following")


def test_consecutive_runs_are_merged_across_blocks(rows):
    expected = []
    for key, n in collect_sorted_tuples(rows, "key", "n"):
        extends_run = expected and expected[-1][0] == key and expected[-1][2] == n - 1
        run_start = expected.pop()[1] if extends_run else n
        expected.append((key, run_start, n, n - run_start + 1))
    runs = find_consecutive_runs(rows, ["key"], "n").selectExpr(
        "key", "first.n AS low", "last.n AS high", "length"
    )
    assert collect_sorted_tuples(runs, *runs.columns) == expected


def test_exact_median_handles_duplicate_values(rows):
    groups = itertools.groupby(
        collect_sorted_tuples(rows, "key", "value"), lambda row: row[0]
    )
    expected = [
        (key, statistics.median(value for _, value in group_rows))
        for key, group_rows in groups
    ]
    assert (
        collect_sorted_tuples(
            exact_median(rows, ["key"], "value", "median"), "key", "median"
        )
        == expected
    )


def salted_join(df):
    """Plan ``skew_join`` with AQE skew handling disabled, so that it falls back to salting the hot key."""
    with session_conf(
        df.sparkSession, {"spark.sql.adaptive.skewJoin.enabled": "false"}
    ):
        return skew_join(df, df.groupBy("key").count(), ["key"], ["id"])


@pytest.mark.parametrize(
    "operation",
    [
        salted_join,
        lambda df: laned_join(
            df, df.groupBy("key").count(), ["key"], F.floor(F.col("id") / 50)
        ),
        lambda df: with_group_aggregate(df, ["key"], ["id"], "top", F.max, F.col("id")),
        lambda df: OrderedGroups.by_number(df, ["key"], "id").numbered(),
    ],
    ids=["salted_join", "laned_join", "with_group_aggregate", "numbered"],
)
def test_hot_key_is_distributed_across_partitions(spark, operation):
    skewed_df = spark.range(6000, numPartitions=2).withColumn(
        "key", F.greatest(F.col("id") - 5990, F.lit(0))
    )
    with session_conf(spark, {"spark.sql.shuffle.partitions": "8"}):
        result = (
            operation(skewed_df).withColumn("task", F.spark_partition_id()).toPandas()
        )
    assert len(result) == 6000
    assert result["task"].value_counts().max() < 2000
