"""File operations that DataFrame writers do not provide, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._new_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def location(self) -> str:
        """Return the directory's fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._new_path(self.path)).toUri().toASCIIString()

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._fs.exists(self._at(name))

    def make(self, name: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._fs.mkdirs(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )

    def data_files(self, prefix: str = "") -> dict[str, int]:
        """Return the size of each file visible to Parquet readers under ``prefix`` (empty or ending in ``/``)."""
        sizes = {}
        for status in (
            self._fs.listStatus(self._at(prefix)) if self.exists(prefix) else ()
        ):
            name = status.getPath().getName()
            if name.startswith(("_", ".")) and "=" not in name:
                continue
            sizes |= (
                self.data_files(f"{prefix}{name}/")
                if status.isDirectory()
                else {prefix + name: status.getLen()}
            )
        return sizes

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file. Fails if the file already exists."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small binary file. Fails if the file already exists."""
        stream = self._fs.create(self._at(name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def publish(self, source: str, name: str) -> None:
        """Atomically rename a fully written file or directory to ``name``. Fails if the target already exists."""
        if self.exists(name) or not self._fs.rename(self._at(source), self._at(name)):
            raise FileExistsError(f"cannot publish {self / source} as {self / name}")

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file, so readers never see a partial write."""
        temp_name = f"_{uuid.uuid4().hex}"
        self.write_text(temp_name, text)
        self.make(name.rpartition("/")[0])
        self.publish(temp_name, name)

    def discard_own(self, name: str) -> None:
        """Recursively delete a path. Use only for paths that the caller named and wrote earlier in this run."""
        self._fs.delete(self._at(name), True)

    def _at(self, name: str):
        return self._new_path(self / name)
