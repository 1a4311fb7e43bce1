"""Reads a job's input from either a Parquet table or CSV training files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from foldcast import schema
from foldcast.sources.csv_files import (
    TEXT_OPTIONS,
    parse_headers,
    read_csv_lines,
    split_valid_and_rejected,
)
from foldcast.sources.tables import conform_to_schema, read_table, require_input


def contains_csv(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a CSV file or a directory containing any. Raises if the path does not exist."""
    require_input(spark, path)
    return not path.endswith(".parquet") and bool(
        spark.read.options(**TEXT_OPTIONS).text(path).inputFiles()
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw CSV lines, either from the files themselves or from a Parquet table of lines."""
    return (
        read_csv_lines(spark, path)
        if contains_csv(spark, path)
        else read_table(spark, path, schema.CSV_LINES_SCHEMA)
    )


def read_history(
    spark: SparkSession, path: str, features: Sequence[str] = schema.FEATURES
) -> DataFrame:
    """Read labelled rows, including duplicates, from an observations table, an ingested table or CSV files.

    Raises if a required column is missing. CSV lines that fail validation are dropped.
    """
    return _read_rows(spark, path, schema.ROW_KEYS, [*features, *schema.TARGETS])


def read_inference_rows(
    spark: SparkSession, path: str, features: Sequence[str] = schema.FEATURES
) -> DataFrame:
    """Read rows like `read_history`, but without targets. ``event_id`` falls back to ``obs_id``, then ``line_id``."""
    return _read_rows(spark, path, schema.EVENT_KEYS, features)


def _read_rows(
    spark: SparkSession,
    path: str,
    key_schema: dict[str, str],
    numeric_cols: Sequence[str],
) -> DataFrame:
    if contains_csv(spark, path):
        lines_df = read_csv_lines(spark, path)
        invalid_header = (
            parse_headers(lines_df, numeric_cols).filter("bad_columns != ''").first()
        )
        if invalid_header:
            raise ValueError(
                f"{invalid_header.file_name} lacks the required columns: {invalid_header.bad_columns}."
            )
        df, _ = split_valid_and_rejected(lines_df, numeric_cols)
    else:
        df = spark.read.parquet(path)
    id_col, *_ = key_schema
    source_col = next(
        (name for name in (id_col, "obs_id") if name in df.columns), "line_id"
    )
    return conform_to_schema(
        df.withColumnRenamed(source_col, id_col),
        key_schema | schema.double_fields(numeric_cols),
        path,
    )
