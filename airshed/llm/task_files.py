"""Binary file I/O for Spark tasks, on any shared filesystem that Arrow supports."""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from airshed.sources.files import Folder


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create an output directory and return its full path. Raise FileExistsError if not empty."""
    folder = Folder(spark, path)
    if folder.exists() and folder.size()[0]:
        raise FileExistsError(f"{folder.path} is not empty")
    folder.create()
    return folder.path


@contextmanager
def create(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that task retries are safe.

    A lost executor leaves only an underscore-prefixed temporary file, which is never read.
    """
    filesystem, path = _resolve_filesystem(folder)
    temp_path = f"{path}/_draft-{uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and a path within it."""
    uri = quote(path, safe="/:@")
    return FileSystem.from_uri("s3" + uri[3:] if uri.startswith("s3a:") else uri)
