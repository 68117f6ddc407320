"""Directory listing and small text file I/O on any file system Spark can read."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

# Archive directory next to saved outputs; holds previous versions until a retention job expires them.
REPLACED_DIR = "_replaced"


class SharedPath:
    """A path on cluster storage, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, independent of the working directory."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._path).isFile()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the last name in this directory that matches a glob, without fetching all the others."""
        matches = self._files.globStatus(self._path.suffix(f"/{pattern}"))
        return matches[-1].getPath().getName() if matches else None

    def files_by_age(self, suffix: str) -> list[str]:
        """Return the names of this directory's non-hidden files ending in ``suffix``, oldest first."""
        statuses = (
            status for status in self._files.listStatus(self._path) if status.isFile()
        )
        files_by_mtime = sorted(
            (status.getModificationTime(), status.getPath().getName())
            for status in statuses
        )
        return [
            name
            for _, name in files_by_mtime
            if name.endswith(suffix) and not name.startswith(("_", "."))
        ]

    def move_to(self, path: str) -> None:
        """Rename this file or directory to an unused path on the same file system."""
        target = SharedPath(self._spark, path)
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(path)

    def remove(self) -> None:
        """Recursively delete this path. Intended for scratch directories created by the current run."""
        self._files.delete(self._path, True)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically. An existing file is never overwritten."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())


def replace_output(
    spark: SparkSession, folder: str, name: str, write: Callable[[str], None]
) -> str:
    """Call ``write`` on a staging path, then move it to ``<folder>/<name>``. A failed write keeps the old output."""
    path = f"{folder}/{name}"
    staging_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    write(staging_path)
    archive_output(spark, folder, name)
    SharedPath(spark, staging_path).move_to(path)
    return path


def archive_output(spark: SparkSession, folder: str, name: str) -> None:
    """Move ``<folder>/<name>``, if it exists, to the archive directory, hiding it from readers without deleting it."""
    if (existing := SharedPath(spark, f"{folder}/{name}")).exists():
        existing.move_to(f"{folder}/{REPLACED_DIR}/{name}-{uuid.uuid4().hex}")


def require_input(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if ``path`` does not exist."""
    if not SharedPath(spark, path).exists():
        raise FileNotFoundError(f"Nothing has landed at {path}")
