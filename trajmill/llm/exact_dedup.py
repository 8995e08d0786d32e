"""Exact deduplication by a Golomb-coded fingerprint exchange (Sanders, Schlag and Müller, IEEE BigData 2013).

Most texts are unique, and a few bytes per text are enough to prove it:

1. Each input partition sends its sorted, compressed fingerprints to the owners of their hash ranges.
2. Each owner replies to each message with a bitmap of the fingerprints that it saw more than once.
3. The partitions rescan their texts and shuffle only these duplicate candidates for a byte-wise comparison.

Spark cannot send data to a specific scan task, so the replies are written to shared storage, one file per partition.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trajmill import storage
from trajmill.llm import golomb
from trajmill.llm.batches import select_id_and_text
from trajmill.llm.rows import join_to_groups, numbered
from trajmill.scratch import new_intermediate_dir, materialize

# Target number of fingerprints per owner, since each owner holds all of its messages in memory.
OWNER_ROWS = 4_000_000


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of ASCII whitespace with one space. The pattern skips single spaces, the most common case."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " ")


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    fingerprint_bits: int = 44,
) -> DataFrame:
    """Group rows whose texts are identical after :func:`collapse_whitespace`.

    Returns one row per input row with its id, ``keep_id`` (the minimum id in its group), ``group_size``, ``kept``
    and the ``text_sha256`` of the normalized text. Exactly one row per group is kept, even if that row is repeated.
    A row with a null id is kept only if all ids in its group are null. Null and empty texts form one group.

    ``fingerprint_bits`` (1 to 62) never changes the result: with n distinct texts, a fraction n / 2**bits
    is shuffled unnecessarily because of fingerprint collisions.
    """
    texts = select_id_and_text(docs, id_col, text_col).withColumn(
        "text", collapse_whitespace("text")
    )
    fingerprint = F.shiftrightunsigned(F.xxhash64("text"), 64 - fingerprint_bits)
    texts = texts.withColumns(
        {"sender": F.spark_partition_id(), "fingerprint": fingerprint}
    )
    rows = numbered(
        mark_duplicate_candidates(
            texts.withColumn("text_sha256", F.sha2("text", 256)), fingerprint_bits
        )
    )

    candidates_df = rows.filter(F.col("text").isNotNull())
    verified_df = join_to_groups(
        candidates_df.drop("text"),
        _group_identical_texts(candidates_df),
        ["text_sha256"],
    )
    unique_df = rows.filter(F.col("text").isNull()).drop("text")
    unique_df = unique_df.withColumns(
        {"keep_id": F.col("id"), "keep_row": F.col("row"), "group_size": F.lit(1)}
    )
    is_kept = (F.col("row") == F.col("keep_row")).alias("kept")
    return verified_df.unionByName(unique_df).select(
        F.col("id").alias(id_col), "keep_id", "group_size", is_kept, "text_sha256"
    )


def mark_duplicate_candidates(texts: DataFrame, fingerprint_bits: int) -> DataFrame:
    """Exchange ``fingerprint`` values between ``sender`` partitions and set ``text`` to null for rows proven unique.

    A text is nulled only if the replies for its partition list its fingerprint as unique. If the second scan is
    partitioned differently from the first, more rows remain candidates, but none is wrongly marked unique.
    """
    n_owners = max(
        int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        -(-texts.count() // OWNER_ROWS),
    )
    owner_span = -(-(1 << fingerprint_bits) // n_owners)
    messages = texts.select("sender", "fingerprint")
    messages = materialize(
        messages.mapInArrow(
            partial(_encode_fingerprint_messages, owner_span),
            "sender int, owner int, code binary",
        )
    )
    replies = messages.groupBy("owner").applyInArrow(
        _build_bitmap_replies, "sender int, owner int, bitmap binary"
    )

    replies_dir = new_intermediate_dir(texts.sparkSession)
    messages.join(replies, ["sender", "owner"]).repartition("sender").write.partitionBy(
        "sender"
    ).parquet(replies_dir)
    schema = texts.drop("sender", "fingerprint").schema.toNullable()
    return texts.mapInArrow(
        partial(_nullify_unique_texts, replies_dir, owner_span), schema
    )


def _encode_fingerprint_messages(
    owner_span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode a partition's fingerprints as one message per owner, including each fingerprint at most twice."""
    batches = [batch for batch in batches if len(batch)]
    if not batches:
        return
    values, counts = np.unique(
        pa.Table.from_batches(batches)["fingerprint"].to_numpy(), return_counts=True
    )
    owner_ids, offsets = np.divmod(np.repeat(values, np.minimum(counts, 2)), owner_span)
    owners, starts = np.unique(owner_ids, return_index=True)
    codes = [golomb.encode(message) for message in np.split(offsets, starts[1:])]
    senders = pa.repeat(batches[0]["sender"][0], len(owners))
    yield pa.record_batch(
        {"sender": senders, "owner": owners.astype(np.int32), "code": codes}
    )


def _build_bitmap_replies(messages: pa.Table) -> pa.Table:
    decoded = [golomb.decode(code) for code in messages["code"].to_pylist()]
    _, inverse_indices, counts = np.unique(
        np.concatenate(decoded), return_inverse=True, return_counts=True
    )
    is_duplicate = counts[inverse_indices] > 1
    bounds = np.cumsum([0, *map(len, decoded)])
    bitmaps = [
        np.packbits(is_duplicate[start:stop]).tobytes()
        for start, stop in pairwise(bounds)
    ]
    return messages.select(["sender", "owner"]).append_column(
        "bitmap", pa.array(bitmaps)
    )


def _nullify_unique_texts(
    inboxes: str, owner_span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    unique_fingerprints = None
    for batch in filter(len, batches):
        if unique_fingerprints is None:
            unique_fingerprints = _read_unique_fingerprints(
                f"{inboxes}/sender={batch['sender'][0]}", owner_span
            )
        is_unique = np.isin(batch["fingerprint"].to_numpy(), unique_fingerprints)
        batch = batch.drop_columns(["sender", "fingerprint"])
        yield batch.set_column(
            batch.schema.get_field_index("text"),
            "text",
            pc.if_else(is_unique, None, batch["text"]),
        )


def _read_unique_fingerprints(partition_dir: str, owner_span: int) -> np.ndarray:
    unique_fingerprints = [np.empty(0, np.int64)]
    if storage.exists(partition_dir):
        filesystem, path = storage.resolve_filesystem(partition_dir)
        for reply in pq.read_table(
            path, filesystem=filesystem, partitioning=None, use_threads=False
        ).to_pylist():
            offsets = golomb.decode(reply["code"])
            is_duplicate = np.unpackbits(
                np.frombuffer(reply["bitmap"], np.uint8), count=len(offsets)
            )
            unique_fingerprints.append(
                offsets[is_duplicate == 0] + reply["owner"] * owner_span
            )
    return np.concatenate(unique_fingerprints)


def _group_identical_texts(candidates_df: DataFrame) -> DataFrame:
    """Return one row per distinct text. Duplicates are combined before the shuffle and later joined back by digest."""
    first_row = F.min(F.struct(F.col("id").isNull(), "id", "row"))
    groups = candidates_df.groupBy("text_sha256", "text").agg(
        first_row["id"].alias("keep_id"),
        first_row["row"].alias("keep_row"),
        F.count("*").alias("group_size"),
    )
    is_digest_unique = F.count("*").over(Window.partitionBy("text_sha256")) == 1
    checked_size = F.when(is_digest_unique, F.col("group_size")).otherwise(
        F.raise_error("Different texts share a SHA-256.")
    )
    return materialize(groups.drop("text").withColumn("group_size", checked_size))
