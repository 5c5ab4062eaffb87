"""Paths on the cluster's shared file system, with the atomic publish that all jobs use for their output."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A file or folder on any file system that Spark can access."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self._location = str(location)

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self._location.rstrip('/')}/{name}")

    @property
    def parent(self) -> SharedPath:
        return SharedPath(
            self.spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    def uri_path(self) -> str:
        """Return the absolute path without scheme and host, URL-encoded as in Spark's ``_metadata.file_path``."""
        return self._fs.makeQualified(self._path).toUri().getRawPath()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def unused(self) -> SharedPath:
        """Return this path, or raise ``FileExistsError`` if it already exists."""
        if self.exists():
            raise FileExistsError(f"{self} exists already")
        return self

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted child names that start with ``prefix``, or an empty list if the folder does not exist."""
        statuses = (
            self._fs.listStatus(self._path, self._hadoop("GlobFilter")(f"{prefix}*"))
            if self.exists()
            else []
        )
        return sorted(status.getPath().getName() for status in statuses)

    def last_name(self, prefix: str) -> str | None:
        """Return the last entry of :meth:`names`, if any, without fetching the others from the JVM."""
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self._location.rstrip("/"))
        sorted_statuses = self._fs.globStatus(
            self._hadoop("Path")(f"{escaped_path}/{prefix}*")
        )
        return sorted_statuses[-1].getPath().getName() if sorted_statuses else None

    def touch(self, epoch_ms: int) -> None:
        """Set this file's modification time."""
        self._fs.setTimes(self._path, epoch_ms, -1)

    def make_folder(self) -> SharedPath:
        self._fs.mkdirs(self._path)
        return self

    def read_text(self) -> str:
        """Read the contents of a small file, such as a config or an index."""
        if not self.exists():
            raise FileNotFoundError(f"{self} does not exist")
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small file; it must not exist yet."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def remembered_text(self, text_factory: Callable[[], str]) -> str:
        """Return this file's contents, first creating it from ``text_factory`` if it does not exist."""
        if not self.exists():
            with self.publishing() as staging_path:
                staging_path.write_text(text_factory())
        return self.read_text()

    def move_to(self, target: SharedPath) -> None:
        """Rename this file or folder; ``target`` must not exist."""
        if not self._fs.rename(self._path, target.unused()._path):
            raise OSError(f"could not move {self} to {target}")

    def supersede(self, target: SharedPath) -> None:
        """Atomically rename this file to ``target``, overwriting any existing file."""
        if not target.exists():
            self.move_to(target)
            return
        rename_enum = self._hadoop("Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = self._hadoop("FileContext").getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        file_context.rename(self._path, target._path, options)

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[SharedPath]:
        """Yield a unique temporary path in this folder and delete anything left there on exit."""
        temp_path = self / f"{prefix}-{uuid4().hex}"
        try:
            yield temp_path
        finally:
            temp_path.discard()

    @contextmanager
    def publishing(self) -> Iterator[SharedPath]:
        """Yield a hidden staging path and rename it to this path if the block succeeds.

        Readers never see partial output, so this path's existence marks the write as complete.
        """
        with self.unused().parent.temporary_child("_draft") as staging_path:
            yield staging_path
            staging_path.move_to(self)

    def discard(self) -> None:
        """Delete this path recursively. Use only on paths that the caller created in this run."""
        self._fs.delete(self._path, True)

    def discard_at_exit(self) -> None:
        """Like :meth:`discard`, but deferred until the application exits."""
        self._fs.deleteOnExit(self._path)

    def _hadoop(self, class_name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{class_name}")

    @cached_property
    def _path(self):
        return self._hadoop("Path")(self._location)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())
