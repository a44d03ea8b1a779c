"""File utilities for any file system that Spark supports."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def make_temp_name() -> str:
    """Return a unique hidden name for staging output before it is renamed into place."""
    return f"_draft-{uuid.uuid4().hex}"


class Folder:
    """A directory on a Hadoop-compatible file system. All ``name`` arguments are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path_type(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str):
        return self._path_type(self / name)

    def exists(self, name: str = "") -> bool:
        """Return whether the file or directory exists."""
        return self._fs.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """List a subdirectory's non-hidden entries in sorted order. Return an empty list if it does not exist."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )
        return sorted(entry for entry in entries if not entry.startswith((".", "_")))

    def size(self, name: str = "") -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def make(self, name: str = "") -> None:
        """Create a directory and any missing parents."""
        self._fs.mkdirs(self._at(name))

    def touch(self, name: str) -> None:
        """Atomically create an empty file. Fails if it already exists."""
        self._fs.create(self._at(name), False).close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. Fails if the destination already exists."""
        if self.exists(new_name) or not self._fs.rename(
            self._at(name), self._at(new_name)
        ):
            raise OSError(f"Cannot rename {self / name} to {self / new_name}")

    def remove(self, name: str) -> None:
        """Recursively delete a file or directory. Use only on paths that the caller created in the current run."""
        self._fs.delete(self._at(name), True)

    def write_once(self, name: str, text: str) -> None:
        """Atomically write a small text file, unless it already exists."""
        if not self.exists(name):
            temp_name = make_temp_name()
            stream = self._fs.create(self._at(temp_name), False)
            try:
                stream.write(bytearray(text.encode()))
            finally:
                stream.close()
            self.rename(temp_name, name)

    def pin(self, name: str, text: str) -> None:
        """Persist a setting on first use, and raise ``ValueError`` if a later call passes a different value."""
        if not self.exists(name):
            self.write_once(name, text)
        elif (stored_text := self.read_text(name)) != text:
            raise ValueError(f"{self.path} was created as {stored_text}, not {text}")

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(
                self._jvm.org.apache.hadoop.io.IOUtils.readFullyToByteArray(stream)
            ).decode()
        finally:
            stream.close()
