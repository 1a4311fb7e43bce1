"""Queries for ingesting and validating CSV training files."""

from pyspark.sql import DataFrame, SparkSession

from foldcast.jobs.ingest import run_ingest
from foldcast.session import make_temp_path
from foldcast.sources import csv_files, tables


def ingest_training_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the input files, quarantine invalid lines, then write and return the typed training rows."""
    return run_ingest(
        spark,
        tables.get_table_path(data_dir, "csv_lines"),
        make_temp_path(spark, "ingest"),
    )


def file_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header validity and line counts by validation status for each input file."""
    return csv_files.build_validation_report(tables.csv_lines(spark, data_dir))
