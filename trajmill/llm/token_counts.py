"""Count tokens without materializing token IDs, by tokenizing each distinct pre-token in the corpus once.

A document's token count is the sum of frequency times piece count over its pre-tokens. The join to the piece
counts is split in two. The most common pre-tokens are the hot keys and cover most occurrences, so they go in a
bounded lookup table that is joined map-side. Only the remaining rare pre-tokens go through a shuffle join.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trajmill.llm.batches import select_id_and_text, map_texts, slice_text_batches
from trajmill.llm.pre_tokens import PreTokenizer, load_pre_tokenizer
from trajmill.llm.rows import numbered
from trajmill.scratch import materialize

# Limits for the common pre-token lookup table: maximum row count and maximum bytes per pre-token.
COMMON_ROWS = 250_000
MAX_COMMON_TOKEN_BYTES = 64
# A task flushes its partial counts once it has buffered this many rows.
COUNT_BUFFER_ROWS = 1_000_000


def count_tokens(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each row's ID, UTF-8 size ``n_bytes`` and ``n_tokens``. Both counts are 0 for null or empty text.

    ``tokenizer_path`` points to a SentencePiece model or a ``.json`` file from the tokenizers library. The count
    matches that library's result for the full text, excluding BOS, EOS and other added tokens.
    """
    tokenizer = load_pre_tokenizer(tokenizer_path)
    texts = select_id_and_text(docs, id_col, text_col)
    common_lookup = (
        _with_piece_counts(_find_common_pre_tokens(texts, tokenizer), tokenizer)
        .toArrow()
        .combine_chunks()
    )

    schema = "n_bytes long, common_tokens long, rare array<struct<pre_token: string, frequency: int>>"
    doc_counts = numbered(
        map_texts(texts, _CommonPreTokenJoin(tokenizer, common_lookup), schema)
    )
    rare_frequencies = doc_counts.select("row", F.inline("rare"))
    piece_counts = _with_piece_counts(
        rare_frequencies.select("pre_token").distinct(), tokenizer
    )
    rare_counts = rare_frequencies.join(
        piece_counts.hint("shuffle_hash"), "pre_token"
    ).groupBy("row")
    rare_counts = rare_counts.agg(
        F.sum(F.col("frequency").cast("long") * F.col("pieces")).alias("rare_tokens")
    )

    n_tokens = (F.col("common_tokens") + F.coalesce("rare_tokens", F.lit(0))).alias(
        "n_tokens"
    )
    return doc_counts.join(rare_counts, "row", "left").select(
        F.col("id").alias(id_col), "n_bytes", n_tokens
    )


def _with_piece_counts(pre_tokens: DataFrame, tokenizer: PreTokenizer) -> DataFrame:
    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "pieces",
                pa.array(tokenizer.count(batch["pre_token"].to_pylist()), pa.int32()),
            )

    return pre_tokens.mapInArrow(count_pieces, "pre_token string, pieces int")


def _find_common_pre_tokens(texts: DataFrame, tokenizer: PreTokenizer) -> DataFrame:
    """Return up to ``COMMON_ROWS`` of the most frequent short pre-tokens. The selection only affects performance."""
    partial_counts = texts.select("text").mapInArrow(
        partial(_count_pre_tokens, tokenizer), "pre_token string, n long"
    )
    # There are at most a few hundred log-frequency buckets, regardless of corpus size.
    bucketed = materialize(
        partial_counts.groupBy("pre_token").agg(
            F.floor(4 * F.log2(F.sum("n"))).alias("class")
        )
    )
    bucket_sizes = (
        bucketed.groupBy("class").count().toArrow().sort_by([("class", "descending")])
    )
    top_buckets = bucket_sizes["class"].to_numpy()[
        np.cumsum(bucket_sizes["count"].to_numpy()) <= COMMON_ROWS
    ]
    return bucketed.filter(F.col("class").isin(top_buckets.tolist())).select(
        "pre_token"
    )


def _count_pre_tokens(
    tokenizer: PreTokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in slice_text_batches(batches):
        buffer.append(
            pa.table(
                tokenizer.split(batch["text"]).flatten().value_counts().flatten(),
                ["pre_token", "n"],
            )
        )
        if sum(map(len, buffer)) >= COUNT_BUFFER_ROWS:
            yield from _filter_repeated_pre_tokens(buffer)
            buffer = []
    if buffer:
        yield from _filter_repeated_pre_tokens(buffer)


def _filter_repeated_pre_tokens(partial_counts: list[pa.Table]) -> list[pa.RecordBatch]:
    """Merge partial counts and keep the short pre-tokens seen more than once; the others cannot be common."""
    totals = (
        pa.concat_tables(partial_counts)
        .group_by("pre_token", use_threads=False)
        .aggregate([("n", "sum")])
    )
    is_short = (
        pc.binary_length(totals["pre_token"]).to_numpy() <= MAX_COMMON_TOKEN_BYTES
    )
    totals = totals.filter(is_short & (totals["n_sum"].to_numpy() > 1))
    return pa.table(
        {"pre_token": totals["pre_token"].cast(pa.string()), "n": totals["n_sum"]}
    ).to_batches()


class _CommonPreTokenJoin:
    """Map-side join that sums each text's common piece counts and lists its rare pre-tokens with their frequencies."""

    def __init__(self, tokenizer: PreTokenizer, common_lookup: pa.Table) -> None:
        self.tokenizer = tokenizer
        self.pieces = dict(
            zip(
                common_lookup["pre_token"].to_pylist(),
                common_lookup["pieces"].to_pylist(),
            )
        )

    def __call__(self, texts: pa.Array) -> list[pa.Array | np.ndarray]:
        pre_tokens = self.tokenizer.split(texts)
        encoded = pre_tokens.flatten().dictionary_encode()
        piece_counts = np.array(
            [
                self.pieces.get(pre_token, -1)
                for pre_token in encoded.dictionary.to_numpy(False)
            ],
            np.int64,
        )
        packed_keys = (
            pre_tokens.value_parent_indices().to_numpy() << 32
            | encoded.indices.to_numpy()
        )
        unique_keys, frequencies = np.unique(packed_keys, return_counts=True)
        text_indices = unique_keys >> 32
        dict_indices = unique_keys & 0xFFFFFFFF

        is_rare = piece_counts[dict_indices] < 0
        common_tokens = np.bincount(
            text_indices,
            frequencies * np.maximum(piece_counts, 0)[dict_indices],
            len(texts),
        )
        rare = [
            encoded.dictionary.take(dict_indices[is_rare]).cast(pa.string()),
            frequencies[is_rare].astype(np.int32),
        ]
        rare = pa.StructArray.from_arrays(rare, ["pre_token", "frequency"])
        rare = pa.ListArray.from_arrays(
            np.searchsorted(text_indices[is_rare], np.arange(len(texts) + 1)), rare
        )
        return [pc.binary_length(texts), common_tokens.astype(np.int64), rare]
