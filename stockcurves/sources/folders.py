"""Folder operations on any Hadoop-compatible file system.

A run can delete only data that it wrote itself. Replaced output is moved to a sibling ``_replaced``
folder, which Spark's readers skip, and is retained until its owner removes it.
"""

import uuid

from pyspark.sql import SparkSession

OUTGOING = "_outgoing"


class Folder:
    """A path with the file system operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, using the file system that Spark resolves for this path."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this folder that match a glob pattern."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus((self / pattern)._location) or []
        paths = (match.getPath().toString() for match in matches)
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def create(self) -> None:
        """Create this folder and its parents if they do not exist."""
        self._files.mkdirs(self._location)

    def mark(self, name: str) -> None:
        """Create the empty marker file ``name`` and its parent folders. Fails if it exists."""
        self._files.create((self / name)._location, False).close()

    def staging(self) -> "Folder":
        """Return a unique staging folder on the same file system, hidden from readers."""
        return self / f"_staging/{uuid.uuid4().hex}"

    def publish(self, staging_folder: "Folder", name: str) -> "Folder":
        """Move the completed ``staging_folder`` to the subfolder ``name``, replacing any old one.

        The old version stays in ``OUTGOING`` until the move succeeds, so a crash loses neither.
        """
        target = self / name
        backup = self / f"{OUTGOING}/{name}"
        if target.exists():
            self._retire(backup, name)
            target._move_to(backup)
        staging_folder._move_to(target)
        self._retire(backup, name)
        return target

    def withdraw(self, name: str) -> None:
        """Hide the published folder ``name`` from readers, if it exists."""
        self._retire(self / f"{OUTGOING}/{name}", name)
        self._retire(self / name, name)

    def _retire(self, folder: "Folder", name: str) -> None:
        if folder.exists():
            folder._move_to(self / f"_replaced/{uuid.uuid4().hex}/{name}")

    def _move_to(self, target: "Folder") -> None:
        self._files.mkdirs(target._location.getParent())
        if not self._files.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")


class ManagedFolder(Folder):
    """A folder that this object creates at a new path and can therefore safely delete.

    It starts empty, or with the data that this run has just written to ``staging_folder``.
    """

    def __init__(
        self, spark: SparkSession, path: str, staging_folder: Folder | None = None
    ):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(f"{path} exists already")
        if staging_folder:
            staging_folder._move_to(self)
        else:
            self.create()

    def remove(self) -> None:
        self._files.delete(self._location, True)
