"""Utilities for listings and small metadata files on any file system that Spark supports.

Table data I/O is left to Spark's readers and writers.
"""

import json
import re
import uuid
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class FileEntry:
    """Metadata for a file or folder in a listing."""

    name: str
    path: str
    size: int
    modified: int
    is_folder: bool

    @property
    def is_hidden(self) -> bool:
        """Whether Spark's readers skip this entry, even when given its path explicitly."""
        return self.name.startswith(("_", "."))


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create folder {path}")


def list_folder(spark: SparkSession, path: str) -> list[FileEntry]:
    """List a folder non-recursively, sorted by name. For a file, list just that file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    entries = []
    for status in fs.listStatus(hadoop_path):
        entry_path = status.getPath()
        size = status.getLen()
        modified = status.getModificationTime()
        entries.append(
            FileEntry(
                entry_path.getName(),
                str(entry_path),
                size,
                modified,
                status.isDirectory(),
            )
        )
    return sorted(entries, key=lambda entry: entry.name)


def get_folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files in a folder and its subfolders."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder. The target must not exist and must be on the same file system."""
    fs, source_path = resolve_hadoop_path(spark, source)
    if not fs.rename(source_path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"cannot move {source} to {target}")


def read_lines(spark: SparkSession, files: Sequence[FileEntry]) -> DataFrame:
    """Read the files into a `value` column, splitting lines on LF only.

    Hidden files are read in place through a ViewFs mount point that gives them a non-hidden name.
    """
    reader, paths = spark.read, []
    for file in files:
        if file.is_hidden:
            mount_table = uuid.uuid4().hex
            target_uri = str(resolve_hadoop_path(spark, file.path)[1].toUri())
            reader = reader.option(
                f"fs.viewfs.mounttable.{mount_table}.link./file", target_uri
            )
        paths.append(
            f"viewfs://{mount_table}/file" if file.is_hidden else escape_glob(file.path)
        )
    return reader.text(paths, lineSep="\n")


def escape_glob(path: str) -> str:
    """Escape a path so that Spark's readers do not interpret it as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_bytes(spark: SparkSession, path: str, size: int | None = None) -> bytes:
    """Read a small file in full, or the first `size` bytes of any file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes() if size is None else stream.readNBytes(size))


class Journal:
    """A single-writer, append-only log of sequentially numbered JSON records in a folder.

    Records are committed by atomic rename, so an interrupted writer never leaves a partial record.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def latest(self) -> dict[str, Any] | None:
        """Return the latest record, or None if the journal is empty."""
        count = self._count()
        return json.loads(read_bytes(self._spark, self._path(count))) if count else None

    def append(self, record: dict[str, Any]) -> None:
        """Append a record with the next sequence number."""
        fs, temp_path = resolve_hadoop_path(
            self._spark, f"{self._folder}/draft-{uuid.uuid4().hex}"
        )
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(json.dumps(record).encode())
        _, final_path = resolve_hadoop_path(self._spark, self._path(self._count() + 1))
        if not fs.rename(temp_path, final_path):
            raise OSError(
                f"cannot add a record to {self._folder}; is another writer active?"
            )

    def _path(self, sequence_number: int) -> str:
        return f"{self._folder}/{sequence_number:09d}.json"

    def _count(self) -> int:
        """Count records by exponential search. Numbers are contiguous, so no listing is needed."""
        count, step = 0, 1
        while step:
            if exists(self._spark, self._path(count + step)):
                count, step = count + step, step * 2
            else:
                step //= 2
        return count
