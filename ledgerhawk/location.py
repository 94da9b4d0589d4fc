"""File and directory operations on any file system Spark is configured for."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

from ledgerhawk.errors import MissingInputError


class Location:
    """A path on a local disk, HDFS or an object store, accessed via the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str | Location):
        self.spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def uri(self) -> str:
        """The fully qualified, normalized URI."""
        return (
            self._files.makeQualified(self._path)
            .toUri()
            .toASCIIString()
            .replace(":///", ":/")
        )

    @property
    def parent(self) -> Location:
        return Location(
            self.spark, self._files.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def require(self, description: str) -> Location:
        """Return this location if it exists, or raise ``MissingInputError`` with the description."""
        if not self.exists():
            raise MissingInputError(f"{description} not found at {self}")
        return self

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._path).isFile()

    def modified_at(self) -> datetime:
        millis = self._files.getFileStatus(self._path).getModificationTime()
        return datetime.fromtimestamp(millis / 1_000, UTC)

    def parquet_files(self) -> Iterator[tuple[int, int]]:
        """Yield each file's byte size and row group count, lazily to avoid listing a huge table."""
        parquet = self.spark._jvm.org.apache.parquet.hadoop
        entries = self._files.listStatusIterator(self._path)
        while entries.hasNext():
            entry = entries.next()
            if entry.getPath().getName().startswith(("_", ".")):
                continue
            if entry.isDirectory():
                yield from Location(
                    self.spark, entry.getPath().toString()
                ).parquet_files()
            elif entry.getLen():
                file = parquet.util.HadoopInputFile.fromStatus(
                    entry, self._files.getConf()
                )
                with closing(parquet.ParquetFileReader.open(file)) as reader:
                    yield entry.getLen(), reader.getRowGroups().size()

    def child_names(self, pattern: str) -> list[str]:
        """Return sorted child names matching a glob, or an empty list if the folder is missing."""
        entries = self._files.globStatus((self / pattern)._path) or []
        return sorted(entry.getPath().getName() for entry in entries)

    def read_json(self) -> Any:
        with closing(self._files.open(self._path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def write_json(self, content: Any) -> None:
        """Publish a small JSON document to this path. Dates and times are serialized as strings."""
        text = json.dumps(content, indent=2, ensure_ascii=False, default=str) + "\n"
        with self.publishing() as staging, closing(
            self._files.create(staging._path, False)
        ) as stream:
            stream.write(text.encode())

    @contextmanager
    def publishing(self) -> Iterator[Location]:
        """Yield a hidden staging location and rename it to this path once the write succeeds.

        Readers never see partial output, and a failed write leaves the previous output in place.
        """
        staging = self.parent / f"_draft-{uuid.uuid4().hex}"
        try:
            yield staging
        except BaseException:
            self._files.delete(staging._path, True)
            raise
        if self.exists():
            self.archive()
        staging._move_to(self)

    def publish_part(self, partition: Location) -> None:
        """Add a ``_SUCCESS`` marker to a fully written partition and move it to this path."""
        self._files.create((partition / "_SUCCESS")._path).close()
        if self.exists():
            self.archive()
        partition._move_to(self)

    def archive(self) -> None:
        """Move a superseded output to the sibling ``_replaced`` folder, which readers ignore."""
        archive_dir = self.parent / "_replaced"
        self._files.mkdirs(archive_dir._path)
        self._move_to(archive_dir / f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{self.name}")

    def _move_to(self, target: Location) -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")


class TemporaryFolder(Location):
    """A randomly named temporary folder, deleted on application exit unless removed earlier."""

    def __init__(self, parent: Location):
        super().__init__(parent.spark, parent / f"ledgerhawk-{uuid.uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
