"""Helpers for small files and directories on Hadoop file systems (local, HDFS, object stores)."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A Hadoop file system path. Reads and writes metadata and commit entries, never table data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, as reported by Spark's file sources."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.isFile(path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in file_system.listStatus(path)
        )

    def read_json(self) -> Any:
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, document: Any) -> None:
        self.create_text(
            json.dumps(document, indent=2, ensure_ascii=False, default=str) + "\n"
        )

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create the file atomically by renaming a temporary file. Never overwrites."""
        folder, _, name = self.path.rpartition("/")
        file_system, path = self._resolve()
        _, temp_path = Location(
            self.spark, f"{folder}/.{name}.{uuid.uuid4().hex}"
        )._resolve()
        stream = file_system.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            file_system.delete(temp_path, False)
            raise FileExistsError(self.path)

    def refuse_plain_readers(self, reader: str) -> None:
        """Write a non-Parquet marker file so that direct Parquet reads of this directory fail."""
        if not (marker := self / f"READ_WITH_{reader}.txt").exists():
            marker.create_text(
                f"This folder also holds superseded rows. Read it with {reader}.\n"
            )

    def new_folder(self, prefix: str) -> RunDirectory:
        return RunDirectory(self, prefix)


class RunDirectory(Location):
    """A uniquely named directory owned by this run. The library deletes no other directories."""

    def __init__(self, parent: Location, prefix: str):
        self.name = f"{prefix}{uuid.uuid4().hex[:16]}"
        super().__init__(parent.spark, f"{parent}/{self.name}")

    def discard(self) -> None:
        file_system, path = self._resolve()
        file_system.delete(path, True)

    def publish_as(self, target: Location) -> None:
        """Rename the directory to `target`. Never overwrites."""
        file_system, path = self._resolve()
        _, target_path = target._resolve()
        file_system.mkdirs(target_path.getParent())
        if file_system.exists(target_path) or not file_system.rename(path, target_path):
            raise FileExistsError(target.path)

    def discard_at_exit(self) -> None:
        file_system, path = self._resolve()
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
