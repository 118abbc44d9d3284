"""Folder and metadata utilities for any Hadoop-compatible file system. Not used for table data."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Check for the `_SUCCESS` marker, since an interrupted write may also leave files."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def list_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return sorted entry names starting with `prefix`, or an empty list for a missing folder."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if name.startswith(prefix))


def list_numeric_suffixes(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Return the sorted integer suffixes of the folder entries that start with `prefix`."""
    return sorted(
        int(name.removeprefix(prefix)) for name in list_names(spark, folder, prefix)
    )


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of a folder's entire contents."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def get_file_signature(spark: SparkSession, path: str) -> list[int] | None:
    """Return a file's size and modification time, or None for a folder."""
    file_system, hadoop_path = _resolve_path(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    return [status.getLen(), status.getModificationTime()] if status.isFile() else None


def create_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def write_json_record(spark: SparkSession, path: str, record: dict) -> None:
    """Create or overwrite a small JSON file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(
            json.dumps(record, indent=2, ensure_ascii=False, default=str).encode()
        )
    finally:
        stream.close()


def read_json_record(spark: SparkSession, path: str) -> dict:
    """Read `write_json_record` output. Return an empty dict if the file is missing or truncated."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return {}
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except ValueError:
        return {}
    finally:
        stream.close()


def get_or_create_json_record(spark: SparkSession, path: str, record: dict) -> dict:
    """Return the record stored at the path, or write and return `record` if there is none."""
    if existing := read_json_record(spark, path):
        return existing
    write_json_record(spark, path, record)
    return record


def create_application_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in `parent` that is deleted when the application exits."""
    folder = f"{parent.rstrip('/')}/molinete-{uuid4().hex}"
    file_system, hadoop_path = _resolve_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder in `parent` that is deleted when the block exits."""
    folder = create_application_folder(spark, parent)
    try:
        yield folder
    finally:
        file_system, hadoop_path = _resolve_path(spark, folder)
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)
