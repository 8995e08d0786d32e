"""Helpers for data skew, where one key, such as a very long run, holds a large fraction of the rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALT_COL = "_salt"
N_SALTS = 32
N_SPARSE_SALTS = 1024
TASKS_PER_CORE = 2
INPUT_BYTES_PER_TASK = 4 << 20

# Maximum row count for broadcasting a narrow table: about 100 MB as a hash table.
BROADCAST_ROWS = 1_000_000

# Number of rows a task can sort in a few hundred megabytes, without spilling.
TASK_ROWS = 1_000_000


def skew_join(
    large_df: DataFrame,
    small_df: DataFrame,
    on: list[str],
    salt_by: list[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``large_df`` to a table with few rows per key, distributing each hot key over many tasks.

    Adaptive query execution (AQE) splits only the hot keys, and replicates ``small_df`` only for those, but requires
    each side to have its own shuffle that no downstream operator relies on. A constant salt column ensures this.
    When AQE is disabled, as in streaming micro-batches, every key gets ``N_SALTS`` salts instead. They are
    hashes of the ``salt_by`` columns, so salting is deterministic across task retries.
    ``how`` must not preserve unmatched rows of ``small_df``.
    """
    aqe_conf_keys = [
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.skewJoin.enabled",
    ]
    if all(
        large_df.sparkSession.conf.get(key).lower() == "true" for key in aqe_conf_keys
    ):
        # A literal would be removed by constant folding.
        salt = F.pmod(F.xxhash64(on[0]), F.lit(1))
        return (
            large_df.withColumn(SALT_COL, salt)
            .join(small_df.withColumn(SALT_COL, salt), [*on, SALT_COL], how)
            .drop(SALT_COL)
        )
    salted_df = large_df.withColumn(
        SALT_COL, F.pmod(F.xxhash64(*salt_by), F.lit(N_SALTS)).cast("int")
    )
    replicated_df = small_df.withColumn(
        SALT_COL, F.explode(F.sequence(F.lit(0), F.lit(N_SALTS - 1)))
    )
    # Force a sort-merge join: the planner's size estimate ignores replication, so it could broadcast far too much.
    return salted_df.join(replicated_df.hint("merge"), [*on, SALT_COL], how).drop(
        SALT_COL
    )


def laned_join(
    large_df: DataFrame, small_df: DataFrame, on: list[str], lane: Column
) -> DataFrame:
    """Perform an inner :func:`skew_join` for wide rows, using ``lane`` as the salt.

    Each ``small_df`` row is replicated only to the salts its key uses. ``large_df`` is read twice and should be materialized.
    """
    salted_df = large_df.withColumn(SALT_COL, lane)
    replicated_df = salted_df.select(*on, SALT_COL).distinct().join(small_df, on)
    return salted_df.join(replicated_df.hint("merge"), [*on, SALT_COL]).drop(SALT_COL)


def with_group_aggregate(
    df: DataFrame,
    keys: list[str],
    salt_by: list[str],
    name: str,
    agg_func: Callable[..., Column],
    value: Column,
) -> DataFrame:
    """Add ``agg_func(value)`` per group, like a window aggregate, without shuffling the whole group to one task.

    ``agg_func`` must be able to merge its own partial results, as ``min``, ``max`` and ``sum`` can. Unlike
    :func:`skew_join`, this replicates no rows for small groups, so it suits high-cardinality keys.
    """
    salted_df = df.withColumn(
        SALT_COL, F.pmod(F.xxhash64(*salt_by), F.lit(N_SPARSE_SALTS))
    )
    partial_aggs = salted_df.groupBy(*keys, SALT_COL).agg(agg_func(value).alias(name))
    group_aggs = partial_aggs.withColumn(
        name, agg_func(name).over(Window.partitionBy(*keys))
    )
    return salted_df.join(group_aggs, [*keys, SALT_COL], "left").drop(SALT_COL)


def spread(df: DataFrame, *by: Column | str) -> DataFrame:
    """Hash-partition across all cores, adding partitions as the input grows, up to ``spark.sql.shuffle.partitions``.

    Use this for data that is small in bytes but expensive to process, which AQE would coalesce into one task.
    """
    spark = df.sparkSession
    n_partitions = max(
        TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
        _estimate_input_bytes(df) // INPUT_BYTES_PER_TASK,
    )
    return df.repartition(
        min(n_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))), *by
    )


def repartition_by_row_count(
    df: DataFrame, n_rows: int, *by: Column | str
) -> DataFrame:
    """Hash-partition ``df``, given its row count ``n_rows``, so that each task gets at most about ``TASK_ROWS`` rows.

    AQE sizes partitions by compressed bytes and never adds any, so it chooses the count only for small inputs.
    """
    spark = df.sparkSession
    n_tasks = -(-n_rows // TASK_ROWS)
    if n_tasks <= min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    ):
        return df.repartition(*by)
    return df.repartition(n_tasks, *by)


def fits_broadcast(n_rows: int) -> bool:
    """Return whether a narrow table with ``n_rows`` rows is small enough to broadcast."""
    return n_rows <= BROADCAST_ROWS


def _estimate_input_bytes(df: DataFrame) -> int:
    """Sum the sizes of the plan's input tables, because Spark's estimate for the whole plan multiplies at every join."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
