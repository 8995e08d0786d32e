"""Split tables of whole files (one ``content`` value per collected version) into numbered lines.

Each file is a single value, so it is read by a single task. Window functions over the lines of one
file therefore add no bottleneck, and they reuse the shuffle that selects the latest version.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trajmill.skew import spread

CHUNK_LINES = 2048


def get_latest_versions(files: DataFrame, keys: list[str]) -> DataFrame:
    """Return the ``modified_at`` and ``content`` of each file's latest version, even if that version is unreadable."""
    return files.groupBy(*keys).agg(
        F.max("modified_at").alias("modified_at"),
        F.max_by("content", "modified_at").alias("content"),
    )


def explode_lines(
    files: DataFrame, keep_cols: list[str], lines: Column, first_line: Column | int = 1
) -> DataFrame:
    """Explode an array of lines into rows with ``keep_cols``, ``line_no`` and ``line``."""
    exploded_df = files.select(
        *keep_cols,
        F.lit(first_line).alias("first_line"),
        F.posexplode(lines).alias("offset", "line")
    )
    return exploded_df.select(
        *keep_cols,
        (F.col("first_line") + F.col("offset")).cast("int").alias("line_no"),
        "line"
    )


def explode_lines_in_chunks(
    files: DataFrame, keep_cols: list[str], lines: Column
) -> DataFrame:
    """Explode lines like :func:`explode_lines`, but repartition long files in chunks to parse them in parallel."""
    chunk_starts = F.sequence(F.lit(1), F.array_size("lines"), F.lit(CHUNK_LINES))
    chunks = F.transform(
        chunk_starts,
        lambda start: F.struct(
            start.alias("start"), F.slice("lines", start, CHUNK_LINES).alias("chunk")
        ),
    )
    chunked_df = (
        files.select(*keep_cols, lines.alias("lines"))
        .select(*keep_cols, F.inline(chunks))
        .transform(spread, *keep_cols, "start")
    )
    return explode_lines(chunked_df, keep_cols, F.col("chunk"), F.col("start"))
