"""Scratch directories and intermediate tables in the cluster's shared checkpoint directory."""

import atexit
import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from trajmill import storage

_scoped_dirs: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session on one machine may leave it unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _get_local_temp_dir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique shared directory path for outputs with no caller-specified location."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def new_intermediate_dir(spark: SparkSession) -> str:
    """Return a unique shared directory path for intermediate data used only by this process.

    The directory is deleted when the enclosing :func:`working_scope` exits, or otherwise at process exit.
    """
    path = f"{_get_process_scratch_dir(get_shared_dir(spark))}/{uuid.uuid4().hex}"
    if (created_dirs := _scoped_dirs.get()) is not None:
        created_dirs.append(path)
    return path


@contextmanager
def working_scope() -> Iterator[list[DataFrame]]:
    """Delete this scope's intermediates on exit, except those read by DataFrames added to the yielded list."""
    created_dirs, results = [], []
    outer_dirs = _scoped_dirs.get()
    token = _scoped_dirs.set(created_dirs)
    try:
        yield results
    finally:
        _scoped_dirs.reset(token)
        referenced_names = {
            name
            for result in results
            for path in result.inputFiles()
            for name in path.split("/")
        }
        for directory in created_dirs:
            if directory.rpartition("/")[2] not in referenced_names:
                storage.remove_own_folder(directory)
            elif outer_dirs is not None:
                outer_dirs.append(directory)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a shared Parquet table and return a DataFrame that reads it.

    This truncates the lineage, survives executor loss and, unlike an RDD checkpoint, preserves column
    pruning and gives the planner an accurate size for choosing between a broadcast and a shuffle.
    The table has the same lifetime as a directory from :func:`new_intermediate_dir`.
    """
    spark = df.sparkSession
    path = new_intermediate_dir(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@functools.cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="trajmill-")


@functools.cache
def _get_process_scratch_dir(parent: str) -> str:
    """Return this process's unique scratch directory, which is deleted at process exit."""
    scratch_dir = f"{parent}/intermediates-{uuid.uuid4().hex}"
    atexit.register(storage.remove_own_folder, scratch_dir)
    return scratch_dir
