"""Ingest raw CSV files into the typed training table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from foldcast.operators.ordering import with_row_position
from foldcast.schema import NUMERIC_COLUMNS
from foldcast.session import run_in_parallel
from foldcast.sources.csv_files import split_valid_and_rejected
from foldcast.sources.files import write_table
from foldcast.sources.inputs import read_lines


def run_ingest(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Validate a directory of CSV files, or a table of raw CSV lines, and write the valid rows.

    Valid rows are numbered within each file, written to ``training`` and returned. Rejected lines are written to
    ``quarantine`` with their file, line and reason; an invalid header quarantines the entire file. Reruns overwrite
    both tables.
    """
    valid_df, rejected_df = split_valid_and_rejected(read_lines(spark, source))

    def write_training() -> DataFrame:
        numbered_df = with_row_position(valid_df, "row_no", ["line_id"], ["file_name"])
        training_df = numbered_df.select(
            "line_id", "file_name", "series_id", "row_no", "tick", *NUMERIC_COLUMNS
        )
        return write_table(training_df, f"{output}/training")

    tasks = {
        "training": write_training,
        "quarantine": partial(write_table, rejected_df, f"{output}/quarantine"),
    }
    return run_in_parallel(spark, tasks)["training"]
