"""Mix sources to target weights by hierarchical budget allocation, using only built-in DataFrame functions.

A token budget is allocated top-down over a tree of domains, languages and sources. Each node splits its budget
among its children by weight, capped at their capacity. A shortfall is redistributed to siblings first, and only
the remainder to branches higher in the tree. Each leaf then samples its documents in a new seeded order per
epoch until its budget is met. A histogram locates the cutoff of the last epoch, which avoids sorting the leaf.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trajmill.scratch import materialize
from trajmill.skew import fits_broadcast, skew_join

UNKNOWN = "unknown"
WILDCARD = "*"
LEVELS = ["domain", "lang", "source"]

_LEAF_KEY = ["lang", "source"]


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration of the target data mixture.

    Weights are relative to a node's siblings. In each mapping, the ``WILDCARD`` entry applies to unlisted names.
    Without it, unlisted names have weight 1 and unlisted sources belong to the ``UNKNOWN`` domain. A weight of 0
    excludes a branch. The budget is ``total_tokens`` if set, otherwise ``corpus_share`` of the corpus's tokens.
    No leaf is read more than ``max_epochs`` times, even if that leaves the budget unmet.
    """

    source_domains: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    lang_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = [
            *self.domain_weights.values(),
            *self.lang_weights.values(),
            *self.source_weights.values(),
        ]
        if not all(
            0 <= x < math.inf
            for x in [
                *weights,
                self.total_tokens or 0,
                self.corpus_share,
                self.max_epochs,
            ]
        ):
            raise ValueError(
                "Weights, budgets and epochs must be finite and not negative."
            )

    def domain(self, source: Column) -> Column:
        """Look up the domain of a source."""
        return _map_lookup(self.source_domains, _named(source), UNKNOWN)

    def weight(self, level: str) -> Column:
        """Look up the weight of the node named in the ``level`` column."""
        weights = {
            "domain": self.domain_weights,
            "lang": self.lang_weights,
            "source": self.source_weights,
        }[level]
        return _map_lookup(
            {name: float(weight) for name, weight in weights.items()}, F.col(level), 1.0
        )


def word_count(text: Column | str) -> Column:
    """Count whitespace-delimited tokens, returning 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")).cast("long")


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig,
    tokens: Column | None = None,
    identity: tuple[str, ...] = ("doc_id", "text"),
    epoch_col: str | None = "epoch",
) -> DataFrame:
    """Sample ``docs`` to the target mixture, returning one copy of a row for each epoch that includes it.

    ``docs`` must have ``lang`` and ``source`` columns; nulls in either are treated as ``UNKNOWN``. The zero-based
    epoch is written to ``epoch_col``, replacing any existing column of that name. ``tokens`` is a row's token
    count and defaults to the :func:`word_count` of ``text``; null and negative counts are treated as 0.
    A leaf stops after the document that meets its budget, so documents are never truncated. The sampling order
    depends only on the seed, the epoch and the ``identity`` columns, where nulls are ordinary values. Rows with
    equal values in those columns share a sort key and are sampled together. Empty texts use no budget and are
    sampled in the same order as other rows.
    """
    key_cols = [
        *(_named(docs[name]).alias(name) for name in _LEAF_KEY),
        F.xxhash64(*identity).alias("identity"),
    ]
    n_tokens = F.greatest(
        word_count(docs["text"]) if tokens is None else tokens, F.lit(0)
    ).cast("long")
    token_counts = materialize(docs.select(*key_cols, n_tokens.alias("tokens")))
    leaves = materialize(
        token_counts.groupBy(*_LEAF_KEY).agg(
            F.sum("tokens").alias("supply"), F.count("*").alias("n_rows")
        )
    )
    can_broadcast = fits_broadcast(leaves.count())

    def join_on_leaf(df: DataFrame, leaf_df: DataFrame) -> DataFrame:
        if can_broadcast:
            return df.join(F.broadcast(leaf_df), _LEAF_KEY)
        return skew_join(df, leaf_df, _LEAF_KEY, ["identity"])

    sort_key = F.xxhash64(F.lit(config.seed), "full_epochs", "identity")
    plan = allocate_leaf_budgets(leaves, config).filter(F.col("budget") > 0)
    plan = plan.selectExpr(
        *_LEAF_KEY,
        "n_rows",
        "budget DIV supply AS full_epochs",
        "budget % supply AS missing"
    )
    plan = materialize(plan)
    plan = materialize(
        plan.join(
            _find_partial_epoch_cutoffs(token_counts, plan, sort_key, join_on_leaf),
            _LEAF_KEY,
            "left",
        )
    )

    n_epochs = F.col("full_epochs") + F.when(
        sort_key <= F.col("last_turn"), 1
    ).otherwise(0)
    epoch = F.explode(
        F.when(n_epochs > 0, F.sequence(F.lit(0), n_epochs.cast("int") - 1))
    )
    sampled = join_on_leaf(
        docs.select(*key_cols, F.struct("*").alias("row")), plan
    ).select("row", epoch.alias("epoch"))
    if epoch_col:
        sampled = sampled.select(
            F.col("row").withField(epoch_col, F.col("epoch")).alias("row")
        )
    return sampled.select("row.*")


def allocate_leaf_budgets(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add ``domain`` and a token ``budget`` to rows of ``lang``, ``source`` and ``supply`` (available tokens)."""
    total_budget = config.total_tokens
    if total_budget is None:
        total_budget = round(
            config.corpus_share * (leaves.agg(F.sum("supply")).first()[0] or 0)
        )
    leaves = leaves.withColumn("domain", config.domain(F.col("source")))
    is_included = F.least(*map(config.weight, LEVELS)) > 0
    capacity = F.sum(
        F.when(is_included, F.floor(F.col("supply") * config.max_epochs))
    ).alias("capacity")

    budgets = None
    for depth, level in enumerate(LEVELS):
        parent_cols = LEVELS[:depth]
        children = (
            leaves.groupBy(*parent_cols, level)
            .agg(capacity)
            .filter(F.col("capacity") > 0)
        )
        children = (
            children.join(budgets, parent_cols)
            if parent_cols
            else children.withColumn("budget", F.lit(total_budget))
        )
        budgets = _allocate_budget(
            children.withColumn("weight", config.weight(level)), parent_cols, level
        )
    return leaves.join(budgets, LEVELS, "left").fillna({"budget": 0})


def _allocate_budget(
    children: DataFrame, parent_cols: list[str], level: str
) -> DataFrame:
    """Split the parent's ``budget`` by ``weight``, capped at each child's ``capacity`` (water-filling).

    Children saturate in ascending order of capacity per weight. Assuming that all preceding children are saturated
    gives each child a candidate rate of tokens per unit weight for the rest; the actual rate is the maximum of
    these. Cumulative rounding yields whole tokens while preserving the total.
    """
    sibling_window = Window.partitionBy(*parent_cols).orderBy(
        F.col("capacity") / F.col("weight"), level
    )
    preceding_window = sibling_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    reverse_window = Window.partitionBy(*parent_cols).orderBy(
        F.desc(F.col("capacity") / F.col("weight")), F.desc(level)
    )
    remaining_budget = F.col("budget") - F.coalesce(
        F.sum("capacity").over(preceding_window), F.lit(0)
    )
    return (
        children.withColumn(
            "rate", remaining_budget / F.sum("weight").over(reverse_window)
        )
        .withColumn(
            "exact",
            F.least("capacity", F.col("weight") * F.max("rate").over(full_window)),
        )
        .withColumn(
            "given", F.coalesce(F.sum("exact").over(preceding_window), F.lit(0))
        )
        .selectExpr(
            *parent_cols,
            level,
            "least(capacity, floor(given + exact + 0.5D) - floor(given + 0.5D)) AS budget"
        )
    )


def _find_partial_epoch_cutoffs(
    token_counts: DataFrame,
    plan: DataFrame,
    sort_key: Column,
    join_on_leaf: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Find the cutoff sort key (``last_turn``) for each leaf with tokens still ``missing`` after its full epochs.

    A leaf's n sort keys are grouped into about sqrt(n) bins. One window finds the bin containing the cutoff and
    a second finds the key within that bin, so neither window partition exceeds about sqrt(n) rows.
    """
    candidates = join_on_leaf(
        token_counts, plan.filter(F.col("missing") > 0)
    ).withColumn("turn", sort_key)
    candidates = candidates.withColumn(
        "bin", F.expr("shiftright(turn, 63 - int(log2(n_rows) / 2))")
    )
    last_bins = _find_cumulative_cutoff(candidates, "bin").withColumnRenamed(
        "bin", "last_bin"
    )
    in_last_bin = join_on_leaf(
        candidates.drop("missing"), materialize(last_bins)
    ).filter(F.col("bin") == F.col("last_bin"))
    return _find_cumulative_cutoff(in_last_bin, "turn").select(
        *_LEAF_KEY, F.col("turn").alias("last_turn")
    )


def _find_cumulative_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Find the ``order_col`` value at which each leaf's running token total reaches ``missing``.

    In the result, ``missing`` is the number of tokens still needed just before that value.
    """
    totals = df.groupBy(*_LEAF_KEY, "missing", order_col).agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy(*_LEAF_KEY).orderBy(order_col)
    ) - F.col("tokens")
    totals = totals.withColumn("missing", F.col("missing") - preceding_tokens)
    return totals.filter(F.col("missing").between(1, F.col("tokens"))).drop("tokens")


def _named(name: Column) -> Column:
    return F.coalesce(name.cast("string"), F.lit(UNKNOWN))


def _map_lookup(mapping: Mapping, key: Column, default: str | float) -> Column:
    fallback = F.lit(mapping.get(WILDCARD, default))
    entries = [F.lit(part) for entry in mapping.items() for part in entry]
    return (
        F.coalesce(F.try_element_at(F.create_map(*entries), key), fallback)
        if entries
        else fallback
    )
