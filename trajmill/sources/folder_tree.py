"""Read the campaign directory as the ``file_listing``, ``setup_files``, ``xvg_files`` and ``decomp_files`` tables.

Spark's file sources omit directories and empty files, but an empty result directory is what indicates a
failed run. The tree is therefore traversed on the executors, one level per stage, which also keeps a
listing of millions of files distributed.
"""

import logging
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trajmill import layout, storage
from trajmill.keys import FILE
from trajmill.scratch import materialize
from trajmill.skew import spread
from trajmill.sources.schemas import SCHEMAS

log = logging.getLogger(__name__)

# Maximum depth to scan: <result directory>/<target>/<hit>/<file>.
MAX_DEPTH = 4

# Maps each table to the analyses whose result directories hold its files (empty for inputs) and its file name patterns.
TEXT_TABLES = {
    "setup_files": (
        [],
        [layout.INDEX_FILE, layout.TOPOLOGY_FILE, layout.STRUCTURE_FILES],
    ),
    "xvg_files": (["hbonds", "landscape", "rmsf"], ["*.xvg"]),
    "decomp_files": (["binding_energy"], [layout.DECOMPOSITION_FILE]),
}


class ScanScope(NamedTuple):
    """The targets and hit name prefix that a directory scan is restricted to."""

    targets: list[str]
    hit_prefix: str

    def admits(self) -> Column:
        """Return whether ``path`` is, contains or is inside an in-scope system's input or result directory."""
        parts = F.split("path", "/")

        def matches_at_level(level: int) -> Column:
            target = F.get(parts, level)
            hit = F.get(parts, level + 1)
            return (target.isNull() | target.isin(self.targets)) & (
                hit.isNull() | hit.startswith(self.hit_prefix)
            )

        return matches_at_level(0) | (
            parts[0].isin(*layout.RESULT_FOLDERS.values()) & matches_at_level(1)
        )


def scan(spark: SparkSession, root: str, scope: ScanScope | None = None) -> DataFrame:
    """Return a snapshot of the entries under ``root``, with relative paths. Directories outside ``scope`` are pruned."""
    if not storage.exists(root):
        raise FileNotFoundError(f"Campaign folder not found: {root}")
    entries = spark.createDataFrame([("", True, None, None)], SCHEMAS["file_listing"])
    for depth in range(MAX_DEPTH):
        add_children = partial(
            _add_children, root=storage.to_absolute_location(root), depth=depth
        )
        entries = spread(entries, "path").mapInArrow(add_children, entries.schema)
        entries = entries.filter(scope.admits()) if scope else entries
    # Object stores have no modification times for directories.
    timestamped_entries = entries.withColumn(
        "modified_at", F.coalesce("modified_at", F.timestamp_seconds(F.lit(0)))
    )
    return materialize(timestamped_entries.filter(F.col("path") != ""))


def select_system_entries(file_listing: DataFrame) -> DataFrame:
    """Filter the listing to each system's input and result directories and the files directly inside them.

    Adds ``target``, ``hit``, ``area`` (the result directory; null for inputs) and ``file_name`` (null
    for the directory itself). Supports streaming DataFrames.
    """
    parts = F.split("path", "/")
    target_index = F.size(parts) - F.when(F.col("is_dir"), 2).otherwise(3)
    key_cols = {
        name: F.get(parts, target_index + offset) for offset, name in enumerate(FILE)
    }
    return file_listing.filter(target_index.between(0, 1)).withColumns(
        key_cols | {"area": F.when(target_index == 1, parts[0])}
    )


def read_text_table(
    file_listing: DataFrame,
    root: str,
    table: str,
    file_filter: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Read the listed files of ``table`` that pass ``file_filter``, which selects by system and ``file_name``.

    Files that are unreadable or not valid UTF-8 get null content.
    """
    jobs, patterns = TEXT_TABLES[table]
    in_expected_dir = (
        F.col("area").isin([layout.RESULT_FOLDERS[job] for job in jobs])
        if jobs
        else F.isnull("area")
    )
    files = (
        select_system_entries(file_listing)
        .filter(in_expected_dir & layout.name_matches(F.col("file_name"), *patterns))
        .transform(file_filter)
        .select(*FILE, "modified_at", "path")
        .transform(spread, "path")
        .mapInArrow(
            partial(_load_contents, root=storage.to_absolute_location(root)),
            SCHEMAS["setup_files"],
        )
    )
    return files.drop("file_name") if table == "decomp_files" else files


def _add_children(
    batches: Iterator[pa.RecordBatch], root: str, depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield each input batch, followed by the children of its directories at the given ``depth``."""
    filesystem, base_path = storage.resolve_filesystem(root)
    for batch in batches:
        yield batch
        for directory in batch.filter(batch["is_dir"])["path"].to_pylist():
            prefix = f"{directory}/" if directory else ""
            if prefix.count("/") == depth:
                children = filesystem.get_file_info(
                    fs.FileSelector(f"{base_path}/{directory}", allow_not_found=True)
                )
                columns = [
                    [prefix + child.base_name for child in children],
                    [child.type == fs.FileType.Directory for child in children],
                    [child.size for child in children],
                    [child.mtime for child in children],
                ]
                yield pa.record_batch(columns, schema=batch.schema)


def _load_contents(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    """Replace ``path`` with the file's ``content``, holding one file in memory at a time."""
    for batch in batches:
        for row_index, path in enumerate(batch["path"].to_pylist()):
            try:
                content = storage.read_text(f"{root}/{path}")
            except (OSError, UnicodeDecodeError) as error:
                log.warning("Cannot read %s: %s", path, error)
                content = None
            yield batch.slice(row_index, 1).drop_columns("path").append_column(
                "content", pa.array([content], pa.string())
            )
