"""Directory listings and small JSON metadata files on any Hadoop-compatible file system."""

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, xxhash64


class Folder:
    """A directory on HDFS, an object store or a local disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._handle = self._new_path(self.path)
        self._system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def absolute(self) -> "Folder":
        """Return this directory with a fully qualified, session-independent path."""
        return Folder(self.spark, self._system.makeQualified(self._handle).toString())

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._system.isDirectory(self._handle)

    def holds(self, name: str) -> bool:
        """Return whether this directory contains a file or subdirectory called ``name``."""
        return self._system.exists(self._new_path(self._handle, name))

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._system.mkdirs(self._handle)

    def temporary_child(self, prefix: str) -> "Folder":
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}{uuid4().hex}"
        temp_dir.create()
        self._system.deleteOnExit(temp_dir._handle)
        return temp_dir

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._handle)
        )

    def fingerprint(self) -> int:
        """Hash the path, size and modification time of all files, recursively."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load(self.path)
        file_hash = xxhash64("path", "length", "modificationTime")
        return files_df.agg(bit_xor(file_hash)).first()[0] or 0

    def delete(self) -> None:
        """Delete the directory recursively. Only use on directories created by the current job."""
        self._system.delete(self._handle, True)

    def read_json(self, name: str) -> Any:
        """Read a JSON file written by :meth:`write_json`."""
        stream = self._system.open(self._new_path(self._handle, name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, value: Any) -> None:
        """Atomically write a JSON file, raising ``FileExistsError`` if it already exists."""
        tmp_path = self._new_path(self._handle, f"_{uuid4().hex}")
        stream = self._system.create(tmp_path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        if self.holds(name) or not self._system.rename(
            tmp_path, self._new_path(self._handle, name)
        ):
            raise FileExistsError(f"Another job has already written {self.path}/{name}")
