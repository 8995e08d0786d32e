"""Small test corpora and related helpers. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "id row node count score kept fingerprint sender epoch tokens identity budget features ids _salt a.b"

_WORDS = "the of and to in is that it for was river stone window garden letter market winter engine harbour".split()


def prose(seed: int, n_words: int = 80) -> str:
    rng = random.Random(seed)
    words = [
        rng.choice(_WORDS) + rng.choice(["", "", "", "s", "ed", "ing", "ly"])
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    ]
    return " ".join(sentences)


# Long enough to be split into chunks.
LONG_TEXT = prose(0, 200_000)

# Covers null, empty, blank and long texts, a duplicate row, one id with two different texts, and null ids.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, LONG_TEXT),
    (5, "Twice the same row."),
    (5, "Twice the same row."),
    (6, "One id, first text."),
    (6, "One id, and a second text: ÄÖ 丝 😀"),
    (None, "A row that has no id."),
    (None, "Twice the same row."),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (id, text[, lang, source]) rows, with extra columns to test name collisions."""
    padded_rows = [(*row, None, None, None)[:5] for row in rows]
    return with_conflicting_columns(
        spark.createDataFrame(padded_rows, SCHEMA).coalesce(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES.split()}
    )


def sorted_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as sorted tuples for order-independent comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def component_ids(ids: list, edges: Iterable[tuple[int, int]]) -> list:
    """Return the lowest non-null id in each element's connected component. Edges are pairs of indices into ``ids``."""
    components = [{idx} for idx in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for idx in merged:
                components[idx] = merged
    return [
        min((ids[idx] for idx in component if ids[idx] is not None), default=None)
        for component in components
    ]
