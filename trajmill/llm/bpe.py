"""BPE encoding and decoding of text DataFrames using a tokenization automaton.

The automaton is compiled once, and its size depends only on the vocabulary. No shuffle is required.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trajmill.llm.batches import (
    concat_nested_lists,
    select_id_and_text,
    apply_in_chunks,
    map_texts,
    slice_batch,
)
from trajmill.llm.bpe_tokenizer import BpeTokenizer

# Larger slices deduplicate more words before encoding, but need more memory per task.
ENCODE_SLICE_BYTES = 4 << 20


def encode(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id and the token ``ids`` of its text. Null or empty text produces an empty array.

    No special tokens are added, but those that appear literally in the text are recognised.
    """
    df = select_id_and_text(docs, id_col, text_col)
    df = map_texts(
        df,
        lambda texts: [_encode_texts(tokenizer, texts)],
        "ids array<int>",
        ENCODE_SLICE_BYTES,
    )
    return df.withColumnRenamed("id", id_col)


def decode(
    encoded: DataFrame,
    tokenizer: BpeTokenizer,
    id_col: str = "doc_id",
    ids_col: str = "ids",
) -> DataFrame:
    """Return each row's id and the text ``decoded`` from its tokens, including special tokens.

    Null and unknown token ids are skipped, a null array decodes to the empty string, and invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    ids = F.coalesce(encoded[ids_col].cast("array<int>"), F.array())
    df = encoded.select(encoded[id_col].alias("id"), ids.alias("ids"))
    decoder = _make_decoder(tokenizer)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slice_batch(
                batch,
                4 * pc.list_value_length(batch["ids"]).to_numpy().astype(np.int64),
            ):
                yield pa.record_batch(
                    [batch_slice["id"], decoder(batch_slice["ids"])], ["id", "decoded"]
                )

    schema = StructType([df.schema["id"]]).add("decoded", "string")
    return df.mapInArrow(decode_batches, schema).withColumnRenamed("id", id_col)


def round_trip(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one pass, returning the id, ``ids`` and the text a model would see."""
    decoder = _make_decoder(tokenizer)

    def encode_decode(texts: pa.Array) -> list[pa.Array]:
        ids = _encode_texts(tokenizer, texts)
        return [ids, decoder(ids)]

    df = map_texts(
        select_id_and_text(docs, id_col, text_col),
        encode_decode,
        "ids array<int>, decoded string",
        ENCODE_SLICE_BYTES,
    )
    return df.withColumnRenamed("id", id_col)


def _encode_texts(tokenizer: BpeTokenizer, texts: pa.Array) -> pa.ListArray:
    """Encode each distinct word once and reuse its token ids for every occurrence."""

    def encode_words(distinct_words: pa.Array) -> pa.ListArray:
        return pa.array(
            map(tokenizer.word_ids, distinct_words.to_numpy(zero_copy_only=False)),
            pa.list_(pa.int32()),
        )

    words = tokenizer.split(texts)
    return concat_nested_lists(
        words,
        apply_in_chunks(encode_words, words.values.dictionary).take(
            words.values.indices
        ),
    )


def _make_decoder(tokenizer: BpeTokenizer) -> Callable[[pa.ListArray], pa.Array]:
    return partial(
        _decode_ids, pa.array(tokenizer.arc_labels, pa.binary()), tokenizer.separator
    )


def _decode_ids(arc_labels: pa.Array, separator: bytes, ids: pa.ListArray) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    token_bytes = arc_labels.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(arc_labels)))
    )
    offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
    offsets = offsets - np.searchsorted(np.flatnonzero(token_bytes.is_null()), offsets)
    joined = pc.binary_join(
        pa.ListArray.from_arrays(offsets, token_bytes.drop_null()), separator
    )
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )
