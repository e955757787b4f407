"""Helpers for folders and small JSON files on the cluster's configured Hadoop file system."""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Iterable, Iterator

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

log = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a relative path so that a catalog resolves it to the same location."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        hadoop_path if hadoop_path.isAbsolute() else fs.makeQualified(hadoop_path)
    ).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children."""
    try:
        fs, hadoop_path = _get_fs_and_path(spark, folder)
        if not fs.getFileStatus(hadoop_path).isDirectory():
            raise NotADirectoryError(f"Cannot list {folder}: it is not a folder")
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )
    except Py4JJavaError as error:
        raise OSError(
            f"Cannot list {folder}: {error.java_exception.getMessage()}"
        ) from error


def entries(spark: SparkSession, folder: str) -> Iterator[tuple[str, int]]:
    """Yield the name and size in bytes of each file directly inside a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        if (status := statuses.next()).isFile():
            yield status.getPath().getName(), status.getLen()


def count_entries(spark: SparkSession, folder: str) -> int:
    """Return the number of direct children of a folder, or 0 if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return len(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else 0


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def has_glob_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any direct child of a folder matches a glob pattern."""
    fs, glob_path = _get_fs_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    return bool(fs.globStatus(glob_path))


def find_folders_with_marker(
    spark: SparkSession, parent: str, marker: str, depth: int = 1, prefix: str = ""
) -> list[str]:
    """Return relative paths of folders ``depth`` levels below ``parent`` containing ``marker``."""
    fs, glob_path = _get_fs_and_path(
        spark, f"{escape_glob(parent)}/{prefix}{'*/' * depth}{marker}"
    )
    marker_paths = (
        status.getPath().toString() for status in fs.globStatus(glob_path) or ()
    )
    return sorted("/".join(path.split("/")[-depth - 1 : -1]) for path in marker_paths)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"Cannot move {source} to {target}")


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Intended only for folders created by the current run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Mark a temporary folder created by the current run for deletion on application exit."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def _write_text(spark: SparkSession, path: str, texts: Iterable[str]) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        for text in texts:
            stream.write(text.encode())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Write a small JSON document, overwriting any existing file."""
    _write_text(spark, path, [json.dumps(document, indent=2)])


def write_json_lines(spark: SparkSession, path: str, records: Iterable[dict]) -> None:
    """Write records as JSON Lines, holding only one record in memory at a time."""
    _write_text(spark, path, (f"{json.dumps(record)}\n" for record in records))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a :func:`write_json` document, or return None if missing or truncated by a crash."""
    try:
        return json.loads(read_text(spark, path)) if exists(spark, path) else None
    except json.JSONDecodeError:
        log.warning("Ignoring %s, which is incomplete", path)
        return None


def create_table_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer for a new table that adds a ``_SUCCESS`` marker on commit."""
    writer = rows.write.mode("errorifexists")
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
