"""Streaming binary file I/O for Spark tasks, on any filesystem supported by PyArrow."""

from collections.abc import Iterator
from contextlib import contextmanager
from io import BufferedReader
from os.path import abspath
from typing import BinaryIO
from urllib.parse import quote, urlparse
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from smeltery.files import Folder


def create_output_folder(spark: SparkSession, path: str) -> Folder:
    """Create an output folder, raising ``FileExistsError`` if it exists and is not empty."""
    folder = Folder(spark, path).absolute()
    if folder.names():
        raise FileExistsError(f"{folder.path} is not empty")
    folder.create()
    return folder


def open_file(path: str) -> BinaryIO:
    """Open a file for reading and seeking."""
    fs, fs_path = _resolve_filesystem(path)
    return BufferedReader(fs.open_input_file(fs_path), 2**20)


@contextmanager
def create_file(path: str) -> Iterator[BinaryIO]:
    """Write to a hidden temp file, then rename it, so a failed task exposes no partial output."""
    fs, fs_path = _resolve_filesystem(path)
    temp_path = f"{fs_path.rpartition('/')[0]}/_{uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    fs.move(temp_path, fs_path)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(path, safe=":/@") if urlparse(path).scheme else abspath(path)
    )
