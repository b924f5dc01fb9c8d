"""File operations that Spark's reader and writer lack, on any Hadoop file system Spark is configured for."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Location:
    """A file or folder accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def qualified(self) -> str:
        """Return the absolute path with its scheme, without percent-encoding."""
        return self._system.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the absolute path with its scheme, percent-encoded."""
        return self._system.makeQualified(self._path).toUri().toString()

    def children(self, prefix: str = "") -> list[str]:
        """Return the names in this folder that start with `prefix`, or an empty list if there is no such folder."""
        if not self.is_folder():
            return []
        matches = self._system.globStatus(self._path.suffix(f"/{prefix}*"))
        return [status.getPath().getName() for status in matches]

    def change_suffixes(self, old_suffix: str, new_suffix: str) -> None:
        """Rename the files in this folder that end in `old_suffix` to end in `new_suffix`."""
        for status in self._system.globStatus(self._path.suffix(f"/*{old_suffix}")):
            name = status.getPath().getName()
            if not self._system.rename(
                status.getPath(),
                self._path.suffix(f"/{name.removesuffix(old_suffix)}{new_suffix}"),
            ):
                raise OSError(f"Could not rename {name} in {self.qualified()}.")

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file. It must not exist yet."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def remove(self) -> None:
        self._system.delete(self._path, True)
