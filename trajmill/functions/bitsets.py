"""Bitsets of integer IDs, stored as 64-bit words.

``groupBy(word_index(id)).agg(bit_or(bit_mask(id)))`` packs up to 64 adjacent IDs into one row before the
shuffle and deduplicates them without a separate distinct. Use ``bitwiseAND`` for set intersection
and ``bit_count`` for cardinality.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def word_index(id_col: Column | str) -> Column:
    """Return the index of the 64-bit word that contains the ID."""
    return F.shiftright(id_col, 6)


def bit_mask(id_col: str) -> Column:
    """Return a 64-bit mask with only the ID's bit set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col(id_col).bitwiseAND(63).cast("int")
    )


def highest_set_bit(word_idx: Column, bits: Column) -> Column:
    """Return the largest ID in a non-empty word."""
    return word_idx * 64 + (F.length(F.bin(bits)) - 1)
