"""File operations that DataFrame readers and writers do not provide, for any file system Spark supports."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._gateway = spark.sparkContext._gateway
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._path_class = self._hadoop.Path
        self._fs = self._resolve("").getFileSystem(self._conf)
        self._is_local = self._fs.getUri().getScheme() == "file"
        if self._is_local:
            # Use the raw file system: Hadoop stores local checksums in separate files, making renames non-atomic.
            self._fs = self._hadoop.FileSystem.getLocal(self._conf).getRaw()

    @property
    def uri(self) -> str:
        """The folder's normalized, fully qualified URI."""
        return self._fs.makeQualified(self._resolve("")).toString()

    def exists(self, path: str = "") -> bool:
        return self._fs.exists(self._resolve(path))

    def children(self, path: str = "") -> list[str]:
        """Return the sorted names of a subfolder's direct children, or an empty list if it does not exist."""
        if not self.exists(path):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._resolve(path))
        )

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. The target must not exist."""
        if self.exists(target):
            raise FileExistsError(f"{self.path}/{target}")
        self._fs.mkdirs(self._resolve(target).getParent())
        self._rename(source, target)

    def merge(self, source: str, target: str) -> None:
        """Recursively move the contents of ``source`` into ``target``, skipping existing files. Idempotent."""
        existing_names = self.children(target)
        if not existing_names and self.exists(source) and not self.exists(target):
            self.move(source, target)
        for child in self.children(source):
            if child not in existing_names:
                self._rename(f"{source}/{child}", f"{target}/{child}")
            elif self._fs.getFileStatus(
                self._resolve(f"{source}/{child}")
            ).isDirectory():
                self.merge(f"{source}/{child}", f"{target}/{child}")

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files in a subfolder."""
        return self._fs.getContentSummary(self._resolve(path)).getLength()

    def read_json(self, path: str) -> Any:
        """Parse a small JSON file, or return None if it does not exist."""
        if not self.exists(path):
            return None
        stream = self._fs.open(self._resolve(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, path: str, content: Any) -> None:
        self.write_bytes(path, json.dumps(content, indent=2).encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file atomically, so that readers never see a partial write."""
        parent, _, file_name = path.rpartition("/")
        temp_path = self._resolve(f"{parent}/.{file_name}.draft")
        stream = self._fs.create(temp_path, True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self._rename_over(temp_path, self._resolve(path))

    def _rename(self, source: str, target: str) -> None:
        if not self._fs.rename(self._resolve(source), self._resolve(target)):
            raise OSError(
                f"could not move {self.path}/{source} to {self.path}/{target}"
            )

    def _rename_over(self, source, target) -> None:
        """Replace a file atomically. A plain rename only does this on the local file system."""
        if self._is_local and self._fs.rename(source, target):
            return
        rename_enum = self._hadoop.Options.Rename
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        self._hadoop.FileContext.getFileContext(self._fs.getUri(), self._conf).rename(
            source, target, options
        )

    def _resolve(self, path: str):
        return self._path_class(f"{self.path}/{path}")
