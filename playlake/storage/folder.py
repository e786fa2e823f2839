"""File system helpers for any Hadoop-compatible storage that Spark is configured to use."""

import posixpath
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._handle = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._handle.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, posixpath.join(self.path, name))

    def uri(self) -> str:
        return self._fs.makeQualified(self._handle).toUri().toString()

    def depth(self) -> int:
        """Return the folder's depth below the file system root."""
        return self._fs.makeQualified(self._handle).depth()

    def exists(self) -> bool:
        return self._fs.exists(self._handle)

    def create(self) -> None:
        self._fs.mkdirs(self._handle)

    def mounted_path(self) -> str | None:
        """Return the resolved local path, or None if the folder is missing or not local."""
        if not self.exists():
            return None
        resolved_uri = self._fs.resolvePath(self._handle).toUri()
        return resolved_uri.getPath() if resolved_uri.getScheme() == "file" else None

    def is_file(self) -> bool:
        return self._fs.isFile(self._handle)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children."""
        entries = self._fs.listStatus(self._handle) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted base names of paths under the folder that match a glob pattern."""
        entries = self._fs.globStatus(self._entry(pattern)) or []
        return sorted(entry.getPath().getName() for entry in entries)

    def mark(self, name: str) -> bool:
        """Create an empty marker file. Return False if it already exists."""
        return self._fs.createNewFile(self._entry(name))

    def change_mark(self, name: str, new_name: str) -> None:
        """Rename a marker file in a single file system call."""
        if not self._fs.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"could not turn {name} into {new_name} in {self.path}")

    def _entry(self, name: str):
        return self._handle.suffix(f"/{name}")


def mount(spark: SparkSession, **folders: str) -> str:
    """Mount the folders under the given names in a new `viewfs` namespace and return its URI.

    The namespace exists only in the session config and can span multiple file systems.
    """
    namespace = f"playlake-{uuid.uuid4().hex}"
    for name, path in folders.items():
        spark.conf.set(
            f"fs.viewfs.mounttable.{namespace}.link./{name}", Folder(spark, path).uri()
        )
    return f"viewfs://{namespace}"
