"""Ranks, running sums and consecutive runs within groups that are too large for one task.

A plain window processes a whole group, such as all frames of the longest trajectory, in one task. Here each
group is split into blocks of adjacent rows. Windows run within each block, and a second window over one
summary row per block propagates the results across blocks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trajmill.scratch import materialize
from trajmill.skew import spread

BLOCK_COL = "_block"
BLOCK_BITS = 10


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by the non-null ``keys``, ordered ascending by ``order`` with no ties, and split into blocks.

    The methods read ``rows`` twice, so an expensive input should be materialized first.
    """

    rows: DataFrame
    keys: list[str]
    order: list[Column | str]

    @classmethod
    def by_number(
        cls, df: DataFrame, keys: list[str], sequence_col: str
    ) -> "OrderedGroups":
        """Order by a frame or line number and derive the block ID directly from it."""
        return cls(
            df.withColumn(BLOCK_COL, F.shiftright(sequence_col, BLOCK_BITS)),
            keys,
            [sequence_col],
        )

    @classmethod
    def by_value(
        cls, df: DataFrame, keys: list[str], *order: Column | str
    ) -> "OrderedGroups":
        """Order by values of any distribution, using range partitions as blocks.

        The range boundaries are sampled, so the result is materialized to keep block IDs stable.
        """
        partitioned = df.repartitionByRange(*keys, *order).withColumn(
            BLOCK_COL, F.spark_partition_id()
        )
        return cls(materialize(partitioned), keys, list(order))

    def with_sums(
        self,
        forward: dict[str, Column],
        backward: dict[str, Column] | None = None,
        overall: dict[str, Column] | None = None,
    ) -> DataFrame:
        """Add ``forward`` and ``backward`` inclusive running sums and ``overall`` group totals of non-null values."""
        running_specs = [(name, value, F.asc) for name, value in forward.items()]
        running_specs += [
            (name, value, F.desc) for name, value in (backward or {}).items()
        ]
        group_window = Window.partitionBy(*self.keys)
        block_window = Window.partitionBy(*self.keys, BLOCK_COL)

        block_aggs = [
            F.sum(F.sum(value)).over(group_window).alias(name)
            for name, value in (overall or {}).items()
        ]
        running_sums = {}
        for name, value, direction in running_specs:
            preceding_blocks = group_window.orderBy(direction(BLOCK_COL)).rowsBetween(
                Window.unboundedPreceding, -1
            )
            running_window = block_window.orderBy(
                *map(direction, self.order)
            ).rowsBetween(Window.unboundedPreceding, 0)
            block_aggs.append(
                F.coalesce(F.sum(F.sum(value)).over(preceding_blocks), F.lit(0)).alias(
                    name
                )
            )
            running_sums[name] = F.col(name) + F.sum(value).over(running_window)

        return (
            self._with_block_summary(*block_aggs)
            .withColumns(running_sums)
            .drop(BLOCK_COL)
        )

    def numbered(self) -> DataFrame:
        """Add each row's 1-based ``position`` in its group and the ``group_size``."""
        return self.with_sums(
            forward={"position": F.lit(1)}, overall={"group_size": F.lit(1)}
        )

    def with_next(self, input_col: str, output_col: str) -> DataFrame:
        """Add the next row's value of the non-null ``input_col``; null in the last row of a group."""
        first_value = F.min_by(input_col, F.struct(*self.order))
        group_window = Window.partitionBy(*self.keys).orderBy(BLOCK_COL)
        block_window = Window.partitionBy(*self.keys, BLOCK_COL).orderBy(*self.order)
        joined = self._with_block_summary(
            F.lead(first_value).over(group_window).alias(output_col)
        )
        return joined.withColumn(
            output_col, F.coalesce(F.lead(input_col).over(block_window), output_col)
        ).drop(BLOCK_COL)

    def _with_block_summary(self, *aggregates: Column) -> DataFrame:
        """Join each row to its block's aggregates, reusing the shuffle that the per-block windows already need."""
        block_keys = [*self.keys, BLOCK_COL]
        partitioned = spread(self.rows, *block_keys)
        return partitioned.join(
            self.rows.groupBy(*block_keys).agg(*aggregates), block_keys, "left"
        )


def top_n(
    df: DataFrame,
    keys: list[str],
    order: list[Column | str],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group with their ``rank``. Spark applies the limit before the shuffle."""
    return df.withColumn(
        rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    ).filter(F.col(rank) <= n)


def exact_median(
    df: DataFrame, keys: list[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute each group's median by rank; Spark's built-in median would buffer a group's values in one task."""
    counts = df.groupBy(*keys, value_col).count()
    cumulative_counts = OrderedGroups.by_value(counts, keys, value_col).with_sums(
        forward={"up_to": F.col("count")}, overall={"size": F.col("count")}
    )
    contains_midpoint = F.col("size").between(
        2 * (F.col("up_to") - F.col("count")), 2 * F.col("up_to")
    )
    return (
        cumulative_counts.filter(contains_midpoint)
        .groupBy(*keys)
        .agg(F.avg(value_col).alias(output_col))
    )


def find_consecutive_runs(
    df: DataFrame, keys: list[str], sequence_col: str, *extra_cols: str
) -> DataFrame:
    """Find maximal runs of consecutive integers in ``sequence_col`` (gaps and islands).

    ``sequence_col`` must be unique within a group. Returns ``keys``, ``length`` and the structs ``first`` and
    ``last``, which hold ``sequence_col`` and ``extra_cols`` from the first and last row of each run.
    """
    block_window = Window.partitionBy(*keys, BLOCK_COL).orderBy(sequence_col)
    row_struct = F.struct(sequence_col, *extra_cols)
    partial_runs = (
        df.withColumn(BLOCK_COL, F.shiftright(sequence_col, BLOCK_BITS))
        .withColumn("island", F.col(sequence_col) - F.row_number().over(block_window))
        .groupBy(*keys, BLOCK_COL, "island")
        .agg(
            F.count("*").alias("length"),
            F.min(row_struct).alias("first"),
            F.max(row_struct).alias("last"),
        )
    )

    # Only runs touching a block boundary can continue in another block; every other run gets its own window partition.
    start = F.col("first")[sequence_col]
    end = F.col("last")[sequence_col]
    is_interior = F.shiftright(start - 1, BLOCK_BITS) == F.shiftright(
        end + 1, BLOCK_BITS
    )
    merge_window = (
        Window.partitionBy(*keys, "enclosed")
        .orderBy(start)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partial_runs.withColumn("enclosed", F.when(is_interior, start))
        .withColumn("island", end - F.sum("length").over(merge_window))
        .groupBy(*keys, "enclosed", "island")
        .agg(
            F.sum("length").alias("length"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
        .drop("enclosed", "island")
    )
