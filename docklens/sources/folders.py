"""Directory listing and small-file I/O on any file system that Spark can read."""

from __future__ import annotations

import uuid
from contextlib import closing

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store. The path does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._new_path = self._hadoop_class("Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder with the given name."""
        return self._files.exists(self._new_path(self._path, name))

    def names(self) -> list[str]:
        """List the names of the folder's direct children."""
        if not self._files.exists(self._path):
            return []
        return [
            child.getPath().getName() for child in self._files.listStatus(self._path)
        ]

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        with closing(self._files.open(self._new_path(self._path, name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file atomically. A crash leaves either the old content or the new."""
        temp_path = self._new_path(self._path, f"_{uuid.uuid4().hex}.draft")
        target_path = self._new_path(self._path, name)
        with closing(self._files.create(temp_path)) as stream:
            stream.write(text.encode())
        rename_enum = self._hadoop_class("Options$Rename")
        rename_options = self._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        file_context = self._hadoop_class("FileContext").getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        file_context.rename(temp_path, target_path, rename_options)

    def _hadoop_class(self, name: str) -> JavaClass:
        return getattr(self._gateway.jvm, f"org.apache.hadoop.fs.{name}")
