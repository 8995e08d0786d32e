"""Helpers for running Python kernels over text in bounded batches, independent of the table size."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20
PIECE_BYTES = 1 << 20
CHUNK_SIZE = 8192

_WHITE_SPACE = re.compile(rb"\s")


def sanitize_text(text: Column) -> Column:
    """Convert a column to valid UTF-8 text, replacing nulls with the empty string."""
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def select_id_and_text(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only the id and text columns, as ``id`` and a sanitized, non-null ``text``."""
    return df.select(df[id_col].alias("id"), sanitize_text(df[text_col]).alias("text"))


def map_texts(
    rows: DataFrame,
    kernel: Callable[[pa.Array], Iterable[Sequence]],
    output_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map (``id``, ``text``) rows to ``id`` plus the ``output_ddl`` columns, computed per batch by ``kernel``."""
    output_fields = StructType.fromDDL(output_ddl)
    schema = StructType([rows.schema["id"], *output_fields])
    arrow_types = [to_arrow_type(field.dataType) for field in output_fields]

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, slice_bytes):
            columns = [
                pa.array(column, dtype)
                for column, dtype in zip(
                    kernel(batch["text"]), arrow_types, strict=True
                )
            ]
            yield pa.record_batch([batch["id"], *columns], schema.names)

    return rows.mapInArrow(apply_kernel, schema)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices based on the byte size of their ``text`` column."""
    for batch in batches:
        yield from slice_batch(
            batch, pc.binary_length(batch["text"]).to_numpy(), slice_bytes
        )


def slice_batch(
    batch: pa.RecordBatch, row_bytes: np.ndarray, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into non-empty slices, each of at most ``slice_bytes`` plus one row."""
    starts = np.flatnonzero(np.diff(np.cumsum(row_bytes) // slice_bytes, prepend=-1))
    for start, stop in pairwise([*starts, len(batch)]):
        yield batch.slice(start, stop - start)
        # Python workers are reused across tasks, and Arrow's memory pool would otherwise retain the slice's memory.
        pa.default_memory_pool().release_unused()


def apply_in_chunks(
    kernel: Callable[[pa.Array], pa.Array], values: pa.Array
) -> pa.Array:
    """Compute ``kernel(values)`` in chunks to limit how many values are held as Python objects at once."""
    starts = range(0, max(len(values), 1), CHUNK_SIZE)
    return pa.concat_arrays(
        [kernel(values.slice(start, CHUNK_SIZE)) for start in starts]
    )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the texts as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_pylist()


def concat_nested_lists(outer: pa.ListArray, inner: pa.ListArray) -> pa.ListArray:
    """Concatenate the ``inner`` lists within each row of ``outer``; ``inner`` has one list per ``outer`` element."""
    return pa.ListArray.from_arrays(inner.offsets.take(outer.offsets), inner.values)


def pieces(text: bytes) -> Iterator[bytes]:
    """Split a text into chunks at whitespace, so that a large text is never held in memory as one list of words."""
    start = 0
    while boundary := _WHITE_SPACE.search(text, start + PIECE_BYTES):
        yield text[start : boundary.end()]
        start = boundary.end()
    yield text[start:]
