"""Binding energy from the solver's per-frame terms: complex minus receptor minus ligand.

*Deltas* have one row per complete frame and term. *Totals* have one row per complete frame, with the sum
over all terms as ``delta``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trajmill.functions.chemistry import is_heavy, is_ligand
from trajmill.functions.numeric import is_finite, standard_error, round_for_ranking
from trajmill.keys import FRAME, SYSTEM
from trajmill.operators.landscape import GAS_CONSTANT
from trajmill.operators.ordering import OrderedGroups
from trajmill.scratch import materialize
from trajmill.skew import skew_join

COMPONENTS = ["complex", "receptor", "ligand"]
TOTAL = "TOTAL"
DELTA_DECIMALS = 6

# The solver's van der Waals and electrostatic terms, which make up the interaction energy.
INTERACTION_TERMS = ["VDWAALS", "EEL"]
KJ_PER_KCAL = 4.184

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
QUANTILE_ACCURACY = 2000


def rejection_reason() -> Column:
    """Return the reason a solver row is invalid, or null for a valid row."""
    return (
        F.when(~F.col("component").isin(COMPONENTS), "unknown_component")
        .when(F.isnull("energy"), "missing_energy")
        .when(~is_finite("energy"), "energy_not_finite")
    )


def is_delta_term() -> Column:
    """Return whether a solver row contributes to the deltas. The solver's own totals are ignored and recomputed."""
    return rejection_reason().isNull() & (F.col("term") != TOTAL)


def compute_frame_deltas(energy_terms: DataFrame) -> DataFrame:
    """Compute the ``delta`` of each ``term`` in each complete frame, plus their sum as the term 'TOTAL'."""
    total = F.struct(F.lit(TOTAL).alias("term"), F.col("total").alias("delta"))
    deltas = _filter_complete_frames(energy_terms, SYSTEM).select(
        *FRAME, F.inline(F.array_append("terms", total))
    )
    return deltas.withColumn("delta", F.round("delta", DELTA_DECIMALS))


def frame_totals(
    energy_terms: DataFrame, keys: Sequence[str] = tuple(SYSTEM)
) -> DataFrame:
    """Compute the total ``delta`` of each frame that has every term present in its ``keys`` group."""
    return _filter_complete_frames(energy_terms, list(keys)).select(
        *keys, "frame", F.round("total", DELTA_DECIMALS).alias("delta")
    )


def compute_term_statistics(deltas: DataFrame) -> DataFrame:
    """Compute the mean, sample standard deviation and standard error per system and term."""
    return deltas.groupBy(*SYSTEM, "term").agg(
        F.count("*").alias("n_frames"),
        _mean_delta().alias("mean_delta"),
        F.stddev_samp("delta").alias("std_dev"),
        standard_error("delta").alias("std_error"),
    )


def compute_mean_energies(totals: DataFrame) -> DataFrame:
    """Compute ``n_frames``, ``mean_energy`` and ``std_error`` per system."""
    return totals.groupBy(*SYSTEM).agg(
        F.count("*").alias("n_frames"),
        _mean_delta().alias("mean_energy"),
        standard_error("delta").alias("std_error"),
    )


def rank_hits(mean_energies: DataFrame) -> DataFrame:
    """Add each hit's ``hit_rank`` within its target, best binder first, and its ``gap_to_best``."""
    sort_keys = [round_for_ranking("mean_energy"), F.col("hit")]
    hits = OrderedGroups.by_value(mean_energies, ["target"], *sort_keys)
    best_energies = hits.rows.groupBy("target").agg(
        F.min_by("mean_energy", F.struct(*sort_keys)).alias("best")
    )
    return skew_join(hits.numbered(), best_energies, ["target"], ["hit"]).select(
        *mean_energies.columns,
        F.col("position").alias("hit_rank"),
        (F.col("mean_energy") - F.col("best")).alias("gap_to_best"),
    )


def rank_by_efficiency(
    mean_energies: DataFrame, atoms: DataFrame, ligand_name: str
) -> DataFrame:
    """Rank hits within each target by ligand ``efficiency``, the negated binding energy per heavy ligand atom.

    All copies of the ligand are counted, as in the energy. Systems with no heavy ligand atoms are dropped.
    """
    heavy_atoms = atoms.filter(is_ligand(ligand_name) & is_heavy())
    atom_counts = heavy_atoms.groupBy(*SYSTEM).agg(F.count("*").alias("n_heavy_atoms"))
    hits = mean_energies.select(*SYSTEM, "mean_energy").join(atom_counts, SYSTEM)
    hits = hits.withColumn("efficiency", -F.col("mean_energy") / F.col("n_heavy_atoms"))
    ranked = OrderedGroups.by_value(
        hits, ["target"], round_for_ranking(-F.col("efficiency")), "hit"
    ).numbered()
    return ranked.select(*hits.columns, F.col("position").alias("efficiency_rank"))


def detect_equilibration(totals: DataFrame) -> DataFrame:
    """Find each system's equilibration point using the marginal standard error rule (White, Simulation 69, 1997).

    Among suffixes covering more than half the frames, selects the one whose mean has the lowest error; ties go to
    the longest. Returns its ``first_frame``, ``mean_energy`` and ``mean_shift`` from the mean over all frames.
    """
    delta, n_kept = F.col("delta"), F.col("n_kept")
    suffix_sums = OrderedGroups.by_number(
        materialize(totals), SYSTEM, "frame"
    ).with_sums(
        {},
        backward={"n_kept": F.lit(1), "tail_sum": delta, "tail_squares": delta * delta},
        overall={"n_frames": F.lit(1), "whole_sum": delta},
    )
    mean = F.col("tail_sum") / n_kept
    candidate = F.struct(
        round_for_ranking(
            (F.col("tail_squares") / n_kept - mean * mean) / n_kept
        ).alias("squared_error"),
        F.col("frame").alias("first_frame"),
        (F.col("n_frames") - n_kept).alias("n_discarded"),
        n_kept,
        mean.alias("mean_energy"),
        (mean - F.col("whole_sum") / F.col("n_frames")).alias("mean_shift"),
    )
    best = (
        suffix_sums.filter(2 * n_kept > F.col("n_frames"))
        .groupBy(*SYSTEM)
        .agg(F.min(candidate).alias("best"))
    )
    return best.select(*SYSTEM, "best.*").drop("squared_error")


def compare_targets(mean_energies: DataFrame) -> DataFrame:
    """Compute selectivity and dual-binder rank for each hit and each pair of targets it was run on.

    A hit has one row per target, so the self-join's fan-out is bounded by the campaign's target list.
    """

    def select_with_suffix(suffix: str) -> DataFrame:
        return mean_energies.select(*SYSTEM, "mean_energy").toDF(
            f"target_{suffix}", "hit", f"energy_{suffix}"
        )

    target_pair = ["target_a", "target_b"]
    pairs = (
        select_with_suffix("a")
        .join(select_with_suffix("b"), "hit")
        .filter(F.col("target_a") < F.col("target_b"))
        .select(*target_pair, "hit", "energy_a", "energy_b")
        .withColumn("selectivity", F.col("energy_a") - F.col("energy_b"))
        .withColumn("weaker_energy", F.greatest("energy_a", "energy_b"))
    )
    ranked = OrderedGroups.by_value(
        pairs, target_pair, round_for_ranking("weaker_energy"), "hit"
    ).numbered()
    return ranked.select(*pairs.columns, F.col("position").alias("dual_rank"))


def compute_convergence(totals: DataFrame) -> DataFrame:
    """Compute the forward cumulative mean with its standard error, and the backward cumulative mean."""
    totals = materialize(totals)
    # Shift by the first value, which is in every prefix, to avoid catastrophic cancellation in the variance.
    origins = totals.groupBy(*SYSTEM).agg(F.min_by("delta", "frame").alias("origin"))
    delta = F.col("delta")
    offset = F.col("delta") - F.col("origin")
    cumulative_sums = OrderedGroups.by_number(
        skew_join(totals, origins, SYSTEM, ["frame"]), SYSTEM, "frame"
    ).with_sums(
        forward={
            "n_frames": F.lit(1),
            "head": delta,
            "offsets": offset,
            "squares": offset * offset,
        },
        backward={"n_left": F.lit(1), "tail": delta},
    )
    n = F.col("n_frames")
    sum_sq_deviations = F.greatest(
        F.col("squares") - F.col("offsets") ** 2 / n, F.lit(0.0)
    )
    return cumulative_sums.select(
        *FRAME,
        "n_frames",
        (F.col("head") / n).alias("forward_mean"),
        F.sqrt(F.try_divide(sum_sq_deviations, n - 1) / n).alias("forward_error"),
        (F.col("tail") / F.col("n_left")).alias("backward_mean"),
    )


def compute_block_errors(totals: DataFrame) -> DataFrame:
    """Estimate the standard error by block averaging, with blocks of 1, 2, 4, ... frames.

    Adjacent frames are correlated, so the estimate grows with the block size until it reaches the true error.
    """
    numbered = (
        OrderedGroups.by_number(materialize(totals), SYSTEM, "frame")
        .numbered()
        .filter(F.col("group_size") > 1)
    )
    levels = F.sequence(F.lit(0), F.length(F.bin("group_size")) - 2)
    block_means = (
        numbered.withColumn("level", F.explode(levels))
        .withColumn("block_size", F.expr("shiftleft(1L, level)"))
        .groupBy(
            *SYSTEM,
            "block_size",
            F.expr("shiftright(position - 1, level)").alias("block"),
        )
        .agg(F.avg("delta").alias("block_mean"), F.count("*").alias("n_values"))
        .filter(F.col("n_values") == F.col("block_size"))
    )
    return block_means.groupBy(*SYSTEM, "block_size").agg(
        F.count("*").alias("n_blocks"),
        F.avg("block_mean").alias("mean_energy"),
        standard_error("block_mean").alias("std_error"),
    )


def compute_entropy_corrections(deltas: DataFrame, temperature: float) -> DataFrame:
    """Compute binding free energy per system: mean energy plus interaction entropy (Duan et al., JACS 138, 2016).

    The entropy cost is kT ln <exp((E - <E>) / kT)> over the per-frame interaction energies E. Exponents are shifted
    by the maximum E (log-sum-exp), so that a steric clash of thousands of kcal/mol cannot cause an overflow.
    """
    thermal_energy = GAS_CONSTANT * temperature / KJ_PER_KCAL
    term = F.col("term")
    energy = F.col("energy")
    max_energy = F.col("peak")
    interaction = F.when(term.isin(INTERACTION_TERMS), F.col("delta"))
    total = F.when(term == TOTAL, F.col("delta"))
    frames = (
        deltas.groupBy(*FRAME)
        .agg(F.count(interaction), F.sum(interaction), F.max(total))
        .toDF(*FRAME, "n", "energy", "delta")
    )
    frames = materialize(frames.filter(F.col("n") == len(INTERACTION_TERMS)))
    max_energies = frames.groupBy(*SYSTEM).agg(F.max(energy).alias("peak"))
    entropy_cost = F.avg(max_energy - energy) + thermal_energy * F.log(
        F.avg(F.exp((energy - max_energy) / thermal_energy))
    )
    return (
        skew_join(frames, max_energies, SYSTEM, ["frame"])
        .groupBy(*SYSTEM)
        .agg(
            F.count("*").alias("n_frames"),
            _mean_delta().alias("mean_energy"),
            F.stddev_pop(energy).alias("interaction_std"),
            F.greatest(entropy_cost, F.lit(0.0)).alias("entropy_cost"),
        )
        .withColumn("free_energy", F.col("mean_energy") + F.col("entropy_cost"))
    )


def approx_quantiles(deltas: DataFrame) -> DataFrame:
    """Estimate ``QUANTILES`` of the deltas per target and term, using mergeable sketches of bounded size."""
    quantiles = deltas.groupBy("target", "term").agg(
        F.count("*").alias("n_values"),
        F.percentile_approx("delta", list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    return quantiles.withColumns(
        {name: F.col("quantiles")[i] for i, name in enumerate(QUANTILES)}
    ).drop("quantiles")


def _mean_delta() -> Column:
    """Average ``delta`` using an order-independent decimal sum, falling back to ``avg`` if a value is out of range."""
    decimal_delta = F.col("delta").try_cast(f"decimal(18, {DELTA_DECIMALS})")
    return F.when(
        F.count(decimal_delta) == F.count("*"),
        F.sum(decimal_delta).cast("double") / F.count("*"),
    ).otherwise(F.avg("delta"))


def _filter_complete_frames(energy_terms: DataFrame, keys: list[str]) -> DataFrame:
    """Keep frames with a valid value for every component and term in their group, so missing values never count as 0."""

    def latest_energy(component: str) -> Column:
        return F.max_by(
            "energy", F.when(F.col("component") == component, F.col("computed_at"))
        )

    valid_terms = energy_terms.filter(is_delta_term())
    expected_counts = valid_terms.groupBy(*keys).agg(
        F.count_distinct("term").alias("n_terms")
    )
    frames = (
        valid_terms.groupBy(*keys, "frame", "term")
        .agg(
            (
                latest_energy("complex")
                - latest_energy("receptor")
                - latest_energy("ligand")
            ).alias("delta")
        )
        .groupBy(*keys, "frame")
        .agg(
            F.count("delta").alias("n_terms"),
            F.sum("delta").alias("total"),
            F.collect_list(F.struct("term", "delta")).alias("terms"),
        )
    )
    return skew_join(frames, expected_counts, [*keys, "n_terms"], ["frame"])
