"""Pareto tiers: non-dominated sorting of each target's hits on multiple objectives.

In lexicographic order a hit can only be dominated by earlier ones, so each target's distinct points are split
into blocks in that order. Each iteration ranks the first pending block of every target, then compares it with
all later blocks in parallel. Within a task, points are compared by divide and conquer over the objectives
(Bentley, Commun. ACM 23, 1980) rather than pairwise, which takes O(n log^2 n) steps for three objectives.
"""

from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trajmill.functions.numeric import round_for_ranking
from trajmill.operators.ordering import OrderedGroups
from trajmill.scratch import materialize
from trajmill.skew import skew_join

BLOCK_HITS = 262_144
# Recursion base case: up to this many pairs are compared in one vectorized operation.
DIRECT_PAIRS = 8192


def assign_pareto_tiers(hits: DataFrame, costs: list[Column]) -> DataFrame:
    """Add the domination count (``n_beaten_by``) and Pareto ``tier``, per target, to the materialized ``hits``.

    A hit dominates another if none of its ``costs`` is higher and at least one is lower; null is higher than any number.
    Non-dominated hits are in tier 1. Any other hit's tier is one more than the maximum tier of the hits dominating it.
    """
    # Spark sorts NaN last and treats it as equal to itself, which is the behaviour needed for a missing cost.
    hits = hits.withColumn(
        "costs",
        F.array(
            *[F.coalesce(round_for_ranking(cost), F.lit(np.nan)) for cost in costs]
        ),
    )
    points = hits.groupBy("target", "costs").agg(F.count("*").alias("n_hits"))
    pending = OrderedGroups.by_value(points, ["target"], "costs").numbered()
    block = F.floor((F.col("position") - 1) / BLOCK_HITS)
    pending = pending.withColumns(
        {"block": block, "n_beaten_by": F.lit(0).cast("long"), "tier": F.lit(1)}
    )
    pending, ranked_blocks = materialize(pending), []
    for block_index in count():
        current = pending.filter(F.col("block") == block_index)
        pending = pending.filter(F.col("block") > block_index)
        ranked_blocks.append(
            materialize(
                current.groupBy("target").applyInArrow(
                    _rank_within_block, pending.schema
                )
            )
        )
        if pending.isEmpty():
            break
        later_blocks = F.when(
            _last_block_index() > block_index,
            F.sequence(F.col("block") + 1, _last_block_index()),
        )
        replicated = (
            ranked_blocks[-1]
            .withColumn("block", F.explode(later_blocks))
            .groupBy("target", "block")
        )
        pending = materialize(
            pending.groupBy("target", "block")
            .cogroup(replicated)
            .applyInArrow(_rank_against_block, pending.schema)
        )
    rankings = reduce(DataFrame.union, ranked_blocks).select(
        "target", "costs", "n_beaten_by", "tier"
    )
    return skew_join(hits, rankings, ["target", "costs"], ["hit"]).drop("costs")


def _last_block_index() -> Column:
    return F.floor((F.col("group_size") - 1) / BLOCK_HITS)


def _rank_within_block(block: pa.Table) -> pa.Table:
    ranker = _ParetoRanker(block.sort_by("position"))
    ranker.settle(np.arange(len(block)))
    return ranker.table()


def _rank_against_block(block: pa.Table, rivals: pa.Table) -> pa.Table:
    ranker = _ParetoRanker(
        pa.concat_tables([block, rivals], promote_options="permissive")
    )
    ranker.face(len(block) + np.arange(len(rivals)), np.arange(len(block)))
    return ranker.table()[: len(block)]


class _ParetoRanker:
    """Accumulates ``n_beaten_by`` and ``tier`` for distinct points, which are identified by row index."""

    def __init__(self, points: pa.Table) -> None:
        self._points = points
        self._costs = np.stack(points["costs"].to_numpy(), axis=1)
        self._n_hits = points["n_hits"].to_numpy()
        self._n_beaten_by, self._tiers = (
            points[name].to_numpy().copy() for name in ("n_beaten_by", "tier")
        )

    def table(self) -> pa.Table:
        columns = dict(zip(self._points.column_names, self._points.columns))
        return pa.table(
            columns | {"n_beaten_by": self._n_beaten_by, "tier": self._tiers}
        )

    def settle(self, points: np.ndarray) -> None:
        """Rank each point against all preceding ones. ``points`` must be in lexicographic order."""
        if middle := len(points) // 2:
            self.settle(points[:middle])
            self.face(points[:middle], points[middle:])
            self.settle(points[middle:])

    def face(self, rivals: np.ndarray, points: np.ndarray, cost_index: int = 1) -> None:
        """Rank ``points`` against already ranked ``rivals``, which must be no worse in all costs before ``cost_index``."""
        if len(rivals) * len(points) <= DIRECT_PAIRS:
            rival_costs = self._costs[cost_index:, None, rivals]
            point_costs = self._costs[cost_index:, points, None]
            dominated = ((rival_costs <= point_costs) | np.isnan(point_costs)).all(
                axis=0
            )
            self._record(
                points,
                dominated @ self._n_hits[rivals],
                (dominated * self._tiers[rivals]).max(axis=1, initial=0),
            )
        elif cost_index >= len(self._costs) - 1:
            rivals = rivals[np.argsort(self._costs[-1, rivals])]
            n_dominating = np.searchsorted(
                self._costs[-1, rivals], self._costs[-1, points], side="right"
            )
            n_hits, tiers = (
                np.append(0, values[rivals]) for values in (self._n_hits, self._tiers)
            )
            self._record(
                points,
                np.cumsum(n_hits)[n_dominating],
                np.maximum.accumulate(tiers)[n_dominating],
            )
        else:
            # The stable sort puts a rival before a point if and only if it is no worse in this cost.
            order = np.argsort(
                self._costs[cost_index, np.append(rivals, points)], kind="stable"
            )
            low, high = (
                (
                    rivals[half[half < len(rivals)]],
                    points[half[half >= len(rivals)] - len(rivals)],
                )
                for half in np.array_split(order, 2)
            )
            self.face(*low, cost_index)
            self.face(*high, cost_index)
            self.face(low[0], high[1], cost_index + 1)

    def _record(
        self, points: np.ndarray, domination_counts: np.ndarray, max_tiers: np.ndarray
    ) -> None:
        self._n_beaten_by[points] += domination_counts
        self._tiers[points] = np.maximum(self._tiers[points], max_tiers + 1)
