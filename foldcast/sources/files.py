"""I/O helpers for small files and output tables on any Hadoop-compatible file system."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_dir_if_mounted(spark: SparkSession, directory: str) -> str | None:
    """Create the directory and return its local path. On a non-local file system, create nothing and return None."""
    fs, hadoop_path = _get_fs_and_path(spark, qualify_path(spark, directory))
    uri = hadoop_path.toUri()
    return (
        uri.getPath() if uri.getScheme() == "file" and fs.mkdirs(hadoop_path) else None
    )


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def remove_temp_dir(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory. Use only on one the caller created in this run under a generated name."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    fs.delete(hadoop_path, True)


def write_json(
    spark: SparkSession, path: str, document: Any, indent: int | None = 2
) -> None:
    """Write a report or a model's parameters as a single JSON file."""
    write_bytes(spark, path, json.dumps(document, indent=indent).encode())


def require_artifact(spark: SparkSession, path: str) -> str:
    """Return the path of an artifact from an earlier run, or raise FileNotFoundError if it is missing."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Nothing was saved at {path}.")
    return path


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_fs_and_path(spark, require_artifact(spark, path))
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))


def write_once(
    spark: SparkSession, directory: str, write_fn: Callable[[], object]
) -> None:
    """Call `write_fn` to populate or process a directory, unless a ``_COMPLETE`` marker shows it already succeeded."""
    if not exists(spark, f"{directory}/_COMPLETE"):
        write_fn()
        write_bytes(spark, f"{directory}/_COMPLETE", b"")


def claim_output_path(spark: SparkSession, path: str) -> str:
    """Return the path if it is safe to overwrite: it is missing, empty or was written by this library.

    A hidden marker file next to the path records ownership. It is written first, so a failed write can be retried.
    """
    _, hadoop_path = _get_fs_and_path(spark, qualify_path(spark, path))
    marker_path = f"{hadoop_path.getParent().toString()}/.{hadoop_path.getName().replace('=', '-')}.foldcast"
    if not exists(spark, marker_path):
        if list_dir(spark, path):
            raise FileExistsError(
                f"{path} holds data that foldcast did not write; choose another output folder."
            )
        write_bytes(spark, marker_path, b"")
    return path


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table in overwrite mode and return a DataFrame that reads it back."""
    rows.write.mode("overwrite").parquet(claim_output_path(rows.sparkSession, path))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def collect_as_dicts(report_df: DataFrame) -> list[dict]:
    """Collect a fixed-size report, such as one row per fold, as dicts for JSON serialization."""
    return [row.asDict() for row in report_df.collect()]
