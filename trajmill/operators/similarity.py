"""Hits of one target that bind alike, by the Jaccard similarity of their interaction profiles.

A hit's *profile* is the set of interactions that it shows persistently. Results are exact, yet hits are
never compared all against all:

1. Hits with equal profiles are handled once.
2. With features sorted rarest first, similar profiles must share some of their first few. A combination
   of these is a *signature*, and only profiles in the *bucket* of a common signature can be similar
   (prefix filtering; Wang, Li and Feng, SIGMOD 2012).
3. Buckets are dealt into small *hands*, which are compared within. That finishes small buckets and, at
   linear cost, gives a good first answer for crowded ones.
4. In crowded buckets, only the comparisons that could still change that answer are made.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trajmill.functions.numeric import ratio_exceeds, round_for_ranking
from trajmill.keys import SYSTEM
from trajmill.operators.graph import connected_components
from trajmill.operators.occupancy import FEATURE_COLUMNS
from trajmill.operators.ordering import top_n
from trajmill.scratch import materialize
from trajmill.skew import skew_join, spread, with_group_aggregate

N_NEIGHBOURS = 5
NEIGHBOUR_SIMILARITY = 0.7
FAMILY_SIMILARITY = 0.8

HAND_SIZE = 32
LANE_SIZE = 512

# Features per signature, by the greatest profile size for which their combinations stay few.
SIGNATURE_LENGTHS = {32: 3, 256: 2}

_PROFILE_KEYS = ["target", "profile"]
_BUCKET_KEYS = ["target", "signature"]
_EPSILON = 1e-9


def build_hit_profiles(occupancies: DataFrame, threshold: float) -> DataFrame:
    """Each hit's non-empty ``profile``, as a stored table: its feature numbers, rarest first, joined by commas."""
    feature = ["target", *FEATURE_COLUMNS]
    persistent = occupancies.filter(
        ratio_exceeds(F.col("n_present"), F.col("n_frames"), threshold)
    )
    features = materialize(persistent.select(*SYSTEM, *FEATURE_COLUMNS))
    by_rarity = Window.partitionBy("target").orderBy(F.count("*"), *FEATURE_COLUMNS)
    numbers = features.groupBy(*feature).agg(
        F.row_number().over(by_rarity).alias("number")
    )
    profile = F.array_join(
        F.sort_array(F.collect_set("number")).cast("array<string>"), ","
    )
    return materialize(
        skew_join(features, numbers, feature, ["hit"])
        .groupBy(*SYSTEM)
        .agg(profile.alias("profile"))
    )


def find_nearest_hits(
    profiles: DataFrame, k: int = N_NEIGHBOURS, threshold: float = NEIGHBOUR_SIMILARITY
) -> DataFrame:
    """For each hit, the up to ``k`` most similar other hits with a similarity of at least ``threshold``."""
    postings = _build_inverted_index(profiles, threshold)

    def best(pairs: DataFrame) -> DataFrame:
        return top_n(
            pairs.distinct(), _PROFILE_KEYS, [F.desc("similarity"), "other"], k
        )

    near = best(_filter_similar_pairs(_pair_within_sub_buckets(postings), threshold))
    crowded = postings.filter(F.col("bucket_size") > HAND_SIZE)
    if not crowded.isEmpty():
        near = materialize(near)
        to_beat = near.filter(F.col("rank") == k).select(
            *_PROFILE_KEYS, (F.col("similarity") + 2 * _EPSILON).alias("goal")
        )
        seekers = crowded.join(to_beat, _PROFILE_KEYS, "left").fillna(
            threshold, ["goal"]
        )
        near = best(
            near.drop("rank").unionByName(
                _filter_similar_pairs(_probe_large_buckets(seekers, crowded), threshold)
            )
        )

    # A hit's neighbours are among the first k + 1 hits of its own profile and of the k nearest other profiles.
    delegates = (
        top_n(profiles, _PROFILE_KEYS, ["hit"], k + 1)
        .select(*_PROFILE_KEYS, "hit")
        .toDF("target", "other", "neighbour")
    )
    itself = profiles.select(
        *_PROFILE_KEYS, F.col("profile").alias("other"), F.lit(1.0).alias("similarity")
    ).distinct()
    offers = skew_join(
        near.drop("rank").unionByName(itself),
        delegates,
        ["target", "other"],
        ["profile"],
    )
    order = [F.desc("similarity"), "neighbour"]
    shortlists = top_n(offers, _PROFILE_KEYS, order, k + 1).select(
        *_PROFILE_KEYS, "neighbour", "similarity"
    )
    others = skew_join(profiles, shortlists, _PROFILE_KEYS, ["hit"]).filter(
        F.col("hit") != F.col("neighbour")
    )
    nearest = top_n(others, SYSTEM, order, k, "neighbour_rank")
    return nearest.select(*SYSTEM, "neighbour_rank", "neighbour", "similarity")


def cluster_hit_families(
    profiles: DataFrame, mean_energies: DataFrame, threshold: float = FAMILY_SIMILARITY
) -> DataFrame:
    """Each hit's ``family``, the hits it is linked to through chains of similar profiles, and their ``best_hit``."""
    postings = _build_inverted_index(profiles, threshold)
    pairs = _pair_within_sub_buckets(postings).filter(
        F.col("a.profile") < F.col("b.profile")
    )
    components = connected_components(_build_similarity_edges(pairs, threshold))
    crowded = postings.filter(F.col("bucket_size") > HAND_SIZE)
    if not crowded.isEmpty():
        # A link within a component changes nothing, so a bucket's largest component need not search it.
        components = materialize(components)
        crowded = materialize(_with_component(crowded, components))
        sized = with_group_aggregate(
            crowded,
            [*_BUCKET_KEYS, "component"],
            ["profile"],
            "n_alike",
            F.sum,
            F.lit(1),
        )
        led = with_group_aggregate(
            sized,
            _BUCKET_KEYS,
            ["profile"],
            "largest",
            F.max,
            F.struct("n_alike", "component"),
        )
        seekers = led.filter(
            F.col("component") != F.col("largest.component")
        ).withColumn("goal", F.lit(threshold))
        bridges = _probe_large_buckets(seekers, crowded).filter(
            F.col("a.component") != F.col("b.component")
        )
        components = connected_components(
            _build_similarity_edges(bridges, threshold).union(components)
        )

    family = ["target", "component"]
    members = materialize(_with_component(profiles, components))
    merit = F.when(
        F.isnotnull("mean_energy"), F.struct(round_for_ranking("mean_energy"), "hit")
    )
    summaries = (
        members.join(mean_energies, SYSTEM, "left")
        .groupBy(*family)
        .agg(
            F.min("hit").alias("family"),
            F.count("*").alias("family_size"),
            F.min_by("hit", merit).alias("best_hit"),
        )
    )
    return skew_join(members, summaries, family, ["hit"]).select(
        *SYSTEM, "family", "family_size", "best_hit"
    )


def _build_inverted_index(profiles: DataFrame, threshold: float) -> DataFrame:
    """One stored row per distinct profile and ``signature``, with the ``bucket_size``.

    ``skipped`` counts the profile's features that come before the signature's last and are not in it. If the
    signature holds the first features that two profiles share, neither has the other's skipped ones.
    """
    sets = (
        profiles.select(*_PROFILE_KEYS)
        .distinct()
        .withColumn("features", F.split("profile", ",").cast("array<int>"))
        .withColumn("size", F.size("features"))
    )
    # Two profiles meet by signatures as long as the smaller one's size calls for. So a profile also gets the longer
    # signatures of its smallest possible partners, and a huge one changes nothing for all the others.
    bands = zip(
        [0, *SIGNATURE_LENGTHS],
        [*SIGNATURE_LENGTHS, math.inf],
        [*SIGNATURE_LENGTHS.values(), 1],
    )
    size = F.col("size")
    postings = [
        _generate_signatures(
            sets.filter((size > low) & (size * threshold <= high + _EPSILON)),
            threshold,
            length,
        )
        for low, high, length in bands
    ]
    postings = reduce(DataFrame.union, postings)
    return materialize(
        with_group_aggregate(
            postings, _BUCKET_KEYS, ["profile"], "bucket_size", F.sum, F.lit(1)
        )
    )


def _generate_signatures(sets: DataFrame, threshold: float, length: int) -> DataFrame:
    # Places past a profile's end read as null, a filler that all share, so tiny profiles have signatures too.
    most_skipped = F.floor(F.col("size") * (1 - threshold) + _EPSILON).cast("int")
    choices = sets.withColumn("skipped", F.explode(F.sequence(F.lit(0), most_skipped)))
    places = [F.col("skipped") + (length - 1)]
    for earliest in reversed(range(length - 1)):
        choices = choices.withColumn(
            f"place_{earliest}", F.explode(F.sequence(F.lit(earliest), places[-1] - 1))
        )
        places.append(F.col(f"place_{earliest}"))
    signature = F.xxhash64(
        F.lit(length), *[F.get("features", place) for place in places]
    )
    return choices.select(*sets.columns, "skipped", signature.alias("signature"))


def _pair_within_sub_buckets(postings: DataFrame) -> DataFrame:
    """Pairs within hands. Crowded buckets are dealt twice, so that their hands overlap."""
    n_hands = F.ceil(F.col("bucket_size") / HAND_SIZE)
    dealt = postings.withColumn(
        "deal", F.explode(F.sequence(F.lit(1), F.least(n_hands, F.lit(2))))
    ).withColumn("hand", F.pmod(F.xxhash64("profile", "signature", "deal"), n_hands))
    return _meet(dealt, dealt, [*_BUCKET_KEYS, "deal", "hand"])


def _probe_large_buckets(seekers: DataFrame, crowded: DataFrame) -> DataFrame:
    """Pairs of a seeker and the members of its bucket with whom it could reach its ``goal`` similarity.

    Members are split by how many features they skipped, which bounds the similarity, and into lanes.
    """
    n_lanes = F.ceil(F.col("bucket_size") / LANE_SIZE)
    most_shared = F.col("size") - F.col("skipped")
    tolerated = F.floor(most_shared / (F.col("goal") - _EPSILON) - F.col("size")).cast(
        "int"
    )
    visits = (
        seekers.filter(tolerated >= 0)
        .withColumn("shelf", F.explode(F.sequence(F.lit(0), tolerated)))
        .withColumn("lane", F.explode(F.sequence(F.lit(0), n_lanes - 1)))
    )
    members = crowded.withColumns(
        {"shelf": F.col("skipped"), "lane": F.pmod(F.xxhash64("profile"), n_lanes)}
    )
    return _meet(visits, members, [*_BUCKET_KEYS, "shelf", "lane"]).filter(
        _jaccard_upper_bound() >= F.col("a.goal")
    )


def _meet(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Join postings into structs ``a`` and ``b``, on a fixed number of partitions as pairs far outnumber them."""
    a, b = (
        side.select(*on, F.struct("*").alias(name)).transform(spread, *on)
        for side, name in [(left, "a"), (right, "b")]
    )
    return a.join(b.hint("merge"), on).filter(F.col("a.profile") != F.col("b.profile"))


def _jaccard(n_shared: Column) -> Column:
    return n_shared / (F.col("a.size") + F.col("b.size") - n_shared)


def _jaccard_upper_bound() -> Column:
    return _jaccard(
        F.least(
            F.col("a.size") - F.col("a.skipped"), F.col("b.size") - F.col("b.skipped")
        )
    )


def _filter_similar_pairs(pairs: DataFrame, threshold: float) -> DataFrame:
    """Keep the pairs that reach ``threshold``. A quotient of small integers rounds as the threshold does."""
    similarity = _jaccard(F.size(F.array_intersect("a.features", "b.features")))
    return (
        pairs.filter(_jaccard_upper_bound() >= threshold)
        .select(
            "target",
            "a.profile",
            F.col("b.profile").alias("other"),
            similarity.alias("similarity"),
        )
        .filter(F.col("similarity") >= threshold)
    )


def _build_similarity_edges(pairs: DataFrame, threshold: float) -> DataFrame:
    return (
        _filter_similar_pairs(pairs, threshold)
        .drop("similarity")
        .toDF("target", "a", "b")
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    labelled = skew_join(
        rows,
        components.withColumnRenamed("node", "profile"),
        _PROFILE_KEYS,
        rows.columns,
        "left",
    )
    return labelled.withColumn("component", F.coalesce("component", "profile"))
