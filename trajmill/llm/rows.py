"""Helpers for joining results computed on narrow tables back to their source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trajmill.scratch import materialize
from trajmill.skew import laned_join

# ``monotonically_increasing_id`` stores the partition id above this many low-order bits.
_PARTITION_ID_SHIFT = 33


def numbered(df: DataFrame) -> DataFrame:
    """Add a unique ``row`` id and materialize the result so the ids stay stable if executors are lost."""
    return materialize(df.withColumn("row", F.monotonically_increasing_id()))


def join_to_groups(members: DataFrame, groups: DataFrame, on: list[str]) -> DataFrame:
    """Join rows from :func:`numbered` to ``groups``, which has one row per join key.

    The join is salted with each member's source partition id, so no part of a skewed group exceeds one partition.
    """
    return laned_join(members, groups, on, F.shiftright("row", _PARTITION_ID_SHIFT))


def with_unique_doc_id(docs: DataFrame) -> DataFrame:
    """Select ``text`` with a non-null composite ``doc_id`` that distinguishes different texts sharing an id.

    The keys sort in id order, with null ids last. Pass them to :func:`filter_by_doc_keys` to get the original rows.
    """
    return docs.select(_row_key(docs).alias("doc_id"), "text")


def filter_by_doc_keys(
    docs: DataFrame, keys: DataFrame, once: bool = False
) -> DataFrame:
    """Return the full rows of ``docs`` whose :func:`with_unique_doc_id` key appears in ``keys.doc_id``.

    If ``once`` is set, deduplicate rows by id and text; ``keys`` must then have an entry for each duplicate row.
    """
    keyed_docs = docs.select(_row_key(docs).alias("doc_id"), F.struct("*").alias("row"))
    key_counts = materialize(keys.groupBy("doc_id").count())
    if once and not key_counts.filter(F.col("count") > 1).isEmpty():
        keyed_docs = keyed_docs.groupBy("doc_id").agg(
            F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
        )
    # A shuffle hash join on the distinct keys avoids sorting all texts, as a sort-merge join would.
    return keyed_docs.join(
        key_counts.hint("shuffle_hash"), "doc_id", "left_semi"
    ).select("row.*")


def _row_key(docs: DataFrame) -> Column:
    doc_id = docs["doc_id"]
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        F.xxhash64(docs["text"]).alias("content"),
    )
