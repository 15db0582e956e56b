"""File utilities for any Hadoop-compatible file system that Spark can access."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark's readers treat paths as patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8")


@contextmanager
def _create_atomically(spark: SparkSession, path: str) -> Iterator[Any]:
    """Yield an output stream that creates `path` atomically. The file must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    # Spark's readers skip names that start with an underscore.
    _, temp_path = _resolve_hadoop_path(
        spark, join(hadoop_path.getParent().toString(), f"_{uuid.uuid4().hex}.draft")
    )
    with closing(fs.create(temp_path, False)) as stream:
        yield stream
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    with _create_atomically(spark, path) as stream:
        stream.write(text.encode("utf-8"))


def merge_part_files(
    spark: SparkSession, path: str, before: str, parts: str, after: str
) -> None:
    """Stream the part files in the folder `parts` into one file, between `before` and `after`."""
    with _create_atomically(spark, path) as stream:
        stream.write(before.encode("utf-8"))
        for name in children(spark, parts):
            if name.startswith("part-"):
                fs, part_path = _resolve_hadoop_path(spark, join(parts, name))
                with closing(fs.open(part_path)) as source:
                    source.transferTo(stream)
        stream.write(after.encode("utf-8"))


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_text(spark, path))


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    write_text(
        spark, path, json.dumps(value, indent=2, ensure_ascii=False, default=str) + "\n"
    )


def move(spark: SparkSession, source: str, target: str) -> bool:
    """Move `source` to `target` and return whether the move succeeded.

    Both paths must be on the same file system, and `target` must not already exist.
    """
    source_fs, source_path = _resolve_hadoop_path(spark, source)
    target_fs, target_path = _resolve_hadoop_path(spark, target)
    if not source_fs.getUri().equals(target_fs.getUri()) or source_fs.exists(
        target_path
    ):
        return False
    return source_fs.mkdirs(target_path.getParent()) and source_fs.rename(
        source_path, target_path
    )


class TemporaryFolder:
    """A new, uniquely named folder under `parent`, deleted by `remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = join(parent, uuid.uuid4().hex)
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._location)
        self._system.delete(self._location, True)
