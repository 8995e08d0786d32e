"""Outputs written and committed by Spark's built-in writers. Each overwrites the previous run's dataset."""

from collections.abc import Callable
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trajmill.keys import FRAME, SYSTEM
from trajmill.skew import TASKS_PER_CORE, spread

# Standard CSV: quotes are escaped by doubling and whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Makes the CSV writer output preformatted lines unchanged.
_RAW_LINE_OPTIONS = CSV_DIALECT | {
    "header": "false",
    "sep": "\x1f",
    "quote": "",
    "escapeQuotes": "false",
}

FRAMES_PER_FILE = 1024

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_listing_lock = Lock()


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame that reads the written table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV part files with a header."""
    df.write.mode("overwrite").options(header="true", **CSV_DIALECT).csv(path)


def write_csv_per_group(
    df: DataFrame, path: str, keys: list[str], sort_col: str, formatted: bool = False
) -> None:
    """Write one CSV per group in ``key=value`` partition directories, sorted by ``sort_col`` (which is dropped).

    If ``formatted`` is true, the only remaining column holds preformatted lines, including headers, so that
    groups can have different columns.
    """
    sorted_df = spread(df, *keys).sortWithinPartitions(*keys, sort_col).drop(sort_col)
    options = _RAW_LINE_OPTIONS if formatted else CSV_DIALECT | {"header": "true"}
    sorted_df.write.mode("overwrite").partitionBy(*keys).options(**options).csv(path)


def write_trajectories(
    frames: DataFrame, atoms: str, path: str, keep_other_systems: bool = False
) -> Callable[[], DataFrame]:
    """Write one row per element of the ``atoms`` column as Parquet partitioned by system, and return a table reader.

    Each chunk of consecutive frames goes to one task, so long runs are written in parallel and short runs
    don't produce many small files. Frames are exploded only after the shuffle. Reading lists one directory
    per system, so it is deferred until a caller needs it.
    """
    frame_chunk = F.floor(F.col("frame") / FRAMES_PER_FILE)
    sorted_frames = frames.repartition(*SYSTEM, frame_chunk).sortWithinPartitions(
        *FRAME
    )
    positions = sorted_frames.select(
        *[F.inline(name) if name == atoms else name for name in frames.columns]
    )
    (
        positions.sortWithinPartitions(*FRAME, "atom_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if keep_other_systems else "static")
        .partitionBy(*SYSTEM)
        .parquet(path)
    )
    return partial(_read_partitioned, positions, path)


def _read_partitioned(written: DataFrame, path: str) -> DataFrame:
    """Read a partitioned table, limiting partition discovery to a few tasks per core.

    By default Spark starts one task per directory, which costs more than the listing itself.
    """
    spark = written.sparkSession
    with _listing_lock:
        original_parallelism = spark.conf.get(_LISTING_PARALLELISM_KEY)
        spark.conf.set(
            _LISTING_PARALLELISM_KEY,
            min(
                int(original_parallelism),
                TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
            ),
        )
        try:
            return (
                spark.read.schema(written.schema).parquet(path).select(*written.columns)
            )
        finally:
            spark.conf.set(_LISTING_PARALLELISM_KEY, original_parallelism)
