"""File and folder operations built on the Hadoop FileSystem API, supporting any URI that Spark can read."""

import re
from collections.abc import Iterator
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


def generate_unique_name() -> str:
    """Generate a random name that is unique across runs."""
    return uuid4().hex[:16]


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a committed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def count_files(spark: SparkSession, path: str) -> int:
    """Count the files at or below the path."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getFileCount()


class FileEntry(NamedTuple):
    """A file's absolute path, size in bytes and modification time in epoch milliseconds."""

    path: str
    n_bytes: int
    modified: int


def list_files_recursive(spark: SparkSession, path: str) -> Iterator[FileEntry]:
    """Yield every file at or below the path. Each costs several JVM calls, so use this only for small listings."""
    fs, hadoop_path = _resolve(spark, path)
    for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ():
        if status.isDirectory():
            yield from list_files_recursive(spark, status.getPath().toString())
        else:
            yield FileEntry(
                status.getPath().toString(),
                status.getLen(),
                status.getModificationTime(),
            )


def list_hidden_files(spark: SparkSession, folder: str) -> set[FileEntry]:
    """Return the files Spark's readers skip because the file or folder name starts with a dot or an underscore."""
    hidden_files = set()
    glob_prefix = re.sub(r"[][*?{}\\]", r"\\\g<0>", folder)

    def glob(pattern: str):
        fs, hadoop_path = _resolve(spark, pattern)
        return fs.globStatus(hadoop_path) or ()

    while len(glob(f"{glob_prefix}/*")):
        for status in glob(f"{glob_prefix}/[._]*"):
            hidden_files.update(
                list_files_recursive(spark, status.getPath().toString())
            )
        glob_prefix += "/*"
    return hidden_files


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder. The target must not already exist."""
    fs, destination = _resolve(spark, target)
    if fs.exists(destination) or not fs.rename(_resolve(spark, source)[1], destination):
        raise OSError(f"cannot move {source} to {target}")


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = _resolve(spark, path)
    _, temp_path = _resolve(
        spark, f"{hadoop_path.getParent().toString()}/_draft-{generate_unique_name()}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"cannot write {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class NewFolder:
    """A uniquely named folder that is owned by this run and therefore safe to delete.

    Nothing else in the library deletes files, so caller-supplied paths are never at risk.
    """

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.name = f"{label}-{generate_unique_name()}"
        self.path = f"{parent}/{self.name}"

    def create(self) -> "NewFolder":
        """Create the empty folder. Spark's writers do this automatically."""
        fs, hadoop_path = _resolve(self._spark, self.path)
        fs.mkdirs(hadoop_path)
        return self

    def change_suffix(self, old: str, new: str) -> None:
        """Change the suffix of the output files in this folder, since Spark's writers choose their own."""
        for name in list_child_names(self._spark, self.path):
            if name.endswith(old):
                move(
                    self._spark,
                    f"{self.path}/{name}",
                    f"{self.path}/{name.removesuffix(old)}{new}",
                )

    def remove(self) -> None:
        """Delete the folder recursively."""
        fs, hadoop_path = _resolve(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        fs, hadoop_path = _resolve(self._spark, self.create().path)
        fs.deleteOnExit(hadoop_path)
