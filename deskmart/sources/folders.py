"""Directory access and JSON metadata storage on any Hadoop-compatible file system."""

import json

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Names are relative paths and may contain slashes."""

    def __init__(self, spark: SparkSession, location: str):
        self._location = location
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        fs = self._to_path(location).getFileSystem(spark._jsc.hadoopConfiguration())
        # On local disks Hadoop adds a checksum file, which would make reading a truncated file fail.
        has_checksums = spark._jvm.java.lang.Class.forName(
            "org.apache.hadoop.fs.ChecksumFileSystem"
        ).isInstance(fs)
        self._files = fs.getRawFileSystem() if has_checksums else fs

    def address(self, name: str) -> str:
        """Return the fully qualified URI of an entry, independent of the working directory."""
        return self._files.makeQualified(self._path(name)).toString()

    def holds(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._files.exists(self._path(name))

    def entries(self, name: str = "") -> list[str]:
        """List the sorted entry names in this directory or its subdirectory `name`."""
        statuses = self._files.listStatus(self._path(name)) if self.holds(name) else []
        return sorted(status.getPath().getName() for status in statuses)

    def read(self, name: str) -> bytes:
        """Read a small file, returning empty bytes if it does not exist."""
        if not self.holds(name):
            return b""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, name: str, content: bytes) -> None:
        """Create or overwrite a small file with `content`."""
        stream = self._files.create(self._path(name), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def _path(self, name: str) -> object:
        return self._to_path(f"{self._location}/{name}")


class MetadataStore:
    """A key-value store for small JSON values, such as the progress of a run.

    Writes to a key alternate between two files, each with a sequence number. If a write is
    interrupted, the other file still holds the previous value, so saves are atomic.
    """

    def __init__(self, folder: Folder):
        self._folder = folder

    def load(self, key: str) -> object:
        """Return the latest value saved under `key`, or None if there is none."""
        return self._latest(key)["value"]

    def save(self, key: str, value: object) -> None:
        """Atomically save `value` under `key`."""
        serial = self._latest(key)["serial"] + 1
        self._folder.write(
            f"{key}.{serial % 2}.json",
            json.dumps({"serial": serial, "value": value}).encode(),
        )

    def _latest(self, key: str) -> dict:
        return max(
            (self._version(f"{key}.{slot}.json") for slot in (0, 1)),
            key=lambda version: version["serial"],
        )

    def _version(self, file_name: str) -> dict:
        try:
            return json.loads(self._folder.read(file_name))
        except json.JSONDecodeError:
            return {"serial": -1, "value": None}
