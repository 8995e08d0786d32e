"""Single-file access to local paths, HDFS and object stores, usable inside Spark tasks."""

import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a plain path or a Hadoop-style URI to a file system and a path on it."""
    if location.startswith("file:") or "://" not in location:
        return fs.LocalFileSystem(), os.path.abspath(
            re.sub(r"^file:(//)?", "", location)
        )
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", location))


def to_absolute_location(location: str) -> str:
    """Return an absolute path or URI that does not depend on the process's working directory."""
    return (
        location.rstrip("/")
        if re.match(r"\w+:/", location)
        else os.path.abspath(location)
    )


def exists(location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    filesystem, path = resolve_filesystem(location)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def is_file(location: str) -> bool:
    """Return whether ``location`` exists and is a file."""
    filesystem, path = resolve_filesystem(location)
    return filesystem.get_file_info(path).is_file


def list_child_names(location: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder does not exist."""
    filesystem, path = resolve_filesystem(location)
    return sorted(
        entry.base_name
        for entry in filesystem.get_file_info(
            fs.FileSelector(path, allow_not_found=True)
        )
    )


def remove_own_folder(location: str) -> None:
    """Recursively delete a folder if it exists. Use only for folders created by this process."""
    if exists(location):
        filesystem, path = resolve_filesystem(location)
        filesystem.delete_dir(path)


@contextmanager
def atomic_output(filesystem: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Open ``path`` for an atomic write, so readers see either the old file or the complete new one.

    Each attempt writes to its own hidden temporary file, so task retries and speculative execution are safe.
    """
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    stream = filesystem.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield stream
        filesystem.move(temp_path, path)
    except BaseException:
        filesystem.delete_file(temp_path)
        raise


def write_text(location: str, text: str) -> None:
    """Atomically write a small UTF-8 file."""
    with atomic_output(*resolve_filesystem(location)) as stream:
        stream.write(text.encode())


def read_text(location: str) -> str:
    """Read a small UTF-8 file."""
    filesystem, path = resolve_filesystem(location)
    with filesystem.open_input_stream(path, compression=None) as stream:
        return stream.read().decode()
