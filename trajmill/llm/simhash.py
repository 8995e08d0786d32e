"""SimHash near-duplicate detection, using the pigeonhole search of Manku, Jain and Das Sarma (WWW 2007).

If two fingerprints differ in at most d bits and are split into d + k blocks, at least k blocks match exactly.
Each combination of k blocks is therefore a join key, and only fingerprints that share a key are compared.
Buckets too large for one task are split recursively on the bits not yet used in the key, with no loss of recall.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trajmill.llm.batches import (
    to_utf8_bytes,
    select_id_and_text,
    map_texts,
    pieces,
    slice_batch,
)
from trajmill.llm.components import EDGE_SCHEMA, UnionFind, with_component_id
from trajmill.llm.rows import join_to_groups, numbered
from trajmill.scratch import materialize
from trajmill.skew import fits_broadcast, skew_join

# At distance 3 this gives 20 keys of about 32 bits, so random collisions stay rare up to billions of texts.
KEY_BLOCKS = 3
BUCKET_ROWS = 2048


def simhash_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Group rows into connected components, linking fingerprints within a Hamming distance of ``max_distance``.

    Returns each row's id, 64-bit ``fingerprint``, ``component_id`` (the minimum non-null id in its component) and
    ``kept`` (whether its id equals ``component_id``). Null, empty and blank texts have fingerprint 0, which is
    matched like any other. Rows with null or duplicate ids are matched on text alone, and duplicate rows get
    identical results.
    """
    fingerprint_batch = partial(_compute_fingerprints, shingle_words, seed)
    rows = numbered(
        map_texts(
            select_id_and_text(docs, id_col, text_col), fingerprint_batch, "node long"
        )
    )
    nodes = materialize(rows.groupBy("node").agg(F.min("id").alias("id")))
    components = with_component_id(
        nodes, find_near_duplicate_edges(nodes.select("node"), max_distance)
    )
    return join_to_groups(rows, components.drop("id"), ["node"]).select(
        F.col("id").alias(id_col),
        F.col("node").alias("fingerprint"),
        "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    """Compute the signed 64-bit SimHash, setting each bit that is set in over half of the XXH64 word shingle hashes.

    Only A-Z are lowercased. A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    bit_counts, n_shingles, words = np.zeros(64, np.int64), 0, []
    for chunk in pieces(text):
        words = words[max(0, len(words) - shingle_words + 1) :] + chunk.lower().split()
        bit_counts += _count_set_bits(
            zip(*(words[start:] for start in range(shingle_words))), seed
        )
        n_shingles += max(0, len(words) - shingle_words + 1)
    if words and not n_shingles:
        bit_counts = _count_set_bits([words], seed)
        n_shingles = 1
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges over distinct ``node`` values with the same connectivity as all pairs within ``max_distance`` bits."""
    rows = fingerprints.select(
        "node", F.lit(0).alias("bucket"), F.col("node").alias("free")
    )
    rows, free_bits = _split_into_sub_buckets(rows, 64, max_distance, KEY_BLOCKS)
    small_bucket_dfs = []
    while free_bits > max_distance:
        oversized = materialize(
            rows.groupBy("bucket").count().filter(F.col("count") > BUCKET_ROWS)
        )
        if not (n_oversized := oversized.count()):
            break
        if fits_broadcast(n_oversized):
            rows = rows.join(F.broadcast(oversized), "bucket", "left")
        else:
            rows = materialize(skew_join(rows, oversized, ["bucket"], ["node"], "left"))
        small_bucket_dfs.append(rows.filter(F.col("count").isNull()).drop("count"))
        rows, free_bits = _split_into_sub_buckets(
            materialize(rows.filter(F.col("count").isNotNull())),
            free_bits,
            max_distance,
            1,
        )

    buckets = reduce(DataFrame.unionByName, small_bucket_dfs, rows).select(
        "bucket", "node"
    )
    # Fingerprints are already deduplicated, so partial aggregation before the shuffle would only add work.
    buckets = (
        buckets.repartition("bucket")
        .groupBy("bucket")
        .agg(F.collect_list("node").alias("members"))
    )
    return (
        buckets.filter(F.size("members") > 1)
        .select("members")
        .mapInArrow(partial(_verify_candidates, max_distance), EDGE_SCHEMA)
    )


def _compute_fingerprints(
    shingle_words: int, seed: int, texts: pa.Array
) -> list[list[int]]:
    return [[fingerprint(text, shingle_words, seed) for text in to_utf8_bytes(texts)]]


def _count_set_bits(shingles: Iterator[tuple[bytes, ...]], seed: int) -> np.ndarray:
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(seed)), np.uint64
    )
    return (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )


def _split_into_sub_buckets(
    rows: DataFrame, free_bits: int, max_distance: int, key_blocks: int
) -> tuple[DataFrame, int]:
    """Explode each row into one sub-bucket per combination of key blocks from its unused (``free``) bits.

    Returns the exploded rows and the maximum number of bits that remain unused.
    """
    n_blocks = max_distance + key_blocks
    blocks = list(pairwise(free_bits * i // n_blocks for i in range(n_blocks + 1)))
    block_exprs = {
        (low, high): f"(shiftrightunsigned(free, {low}) & {(1 << high - low) - 1}L)"
        for low, high in blocks
    }
    sub_buckets, max_remaining_bits = [], 0
    for combination_id, keys in enumerate(combinations(blocks, key_blocks)):
        packed_exprs, remaining_bits = ["0L"], 0
        for low, high in (block for block in blocks if block not in keys):
            packed_exprs.append(
                f"shiftleft({block_exprs[low, high]}, {remaining_bits})"
            )
            remaining_bits += high - low
        bucket_expr = f"xxhash64(bucket, {combination_id}, {', '.join(block_exprs[key] for key in keys)})"
        sub_buckets.append(
            F.struct(
                F.expr(bucket_expr).alias("bucket"),
                F.expr(" | ".join(packed_exprs)).alias("free"),
            )
        )
        max_remaining_bits = max(max_remaining_bits, remaining_bits)
    return rows.select("node", F.inline(F.array(*sub_buckets))), max_remaining_bits


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs within each bucket, vectorized across buckets, and yield a spanning forest of the matches."""
    for batch in batches:
        for chunk in slice_batch(
            batch, 32 * pc.list_value_length(batch["members"]).to_numpy()
        ):
            bucket_sizes = pc.list_value_length(chunk["members"]).to_numpy()
            fingerprints = chunk["members"].flatten().to_numpy()
            nodes, node_indices = np.unique(fingerprints, return_inverse=True)
            union_find = UnionFind(len(nodes))
            bucket_end = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
            positions = np.arange(len(fingerprints))
            for offset in range(1, bucket_sizes.max()):
                positions = positions[positions + offset < bucket_end[positions]]
                distances = np.bitwise_count(
                    (fingerprints[positions] ^ fingerprints[positions + offset]).view(
                        np.uint64
                    )
                )
                matches = positions[distances <= max_distance]
                union_find.unite(node_indices[matches], node_indices[matches + offset])
            yield union_find.edges(nodes)
