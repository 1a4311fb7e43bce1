"""Ingests CSV training files as they arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from foldcast.schema import NUMERIC_COLUMNS, TICKS_PER_DAY, double_fields
from foldcast.session import run_in_parallel
from foldcast.sources.csv_files import (
    TEXT_OPTIONS,
    add_file_metadata,
    assign_line_ids,
    split_valid_and_rejected,
)
from foldcast.sources.stores import by_runs
from foldcast.streaming.base import PARTITION_DAYS, StreamJob, file_stream

_ROWS_SCHEMA = {
    "series_id": "bigint",
    "tick": "bigint",
    "line_id": "bigint",
    "delivered_at": "timestamp",
    **double_fields(NUMERIC_COLUMNS),
    "tie_break": "string",
}
_RECENCY_ORDER = ("delivered_at", "tie_break", "line_id")
_REJECTED_SCHEMA = {
    "file_name": "string",
    "line_id": "bigint",
    "reason": "string",
    "raw_line": "string",
}


def read_csv_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of CSV files arriving under a directory, using file modification time as the delivery time."""
    return add_file_metadata(
        file_stream(spark, "value string", files_per_batch)
        .options(**TEXT_OPTIONS)
        .text(input_dir)
    )


class DeliveryUpsert(StreamJob):
    """Upserts rows by series and tick, keeping the last line of the latest delivery.

    The source is either `read_csv_stream` or a table of lines in which no file spans two micro-batches.
    Parsing a line requires its file's header, so each batch is merged directly into the ``rows`` table, which is the
    job's only state. Each partition of that table covers `partition_days` days of ticks. Rejected lines are written
    to ``quarantine``.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, partition_days: int = PARTITION_DAYS
    ):
        super().__init__(spark, output_dir)
        self.rows = self._partitioned(
            "rows",
            _ROWS_SCHEMA,
            by_runs("days", "tick", partition_days * TICKS_PER_DAY),
        )
        self._rejected = self._appended("quarantine", _REJECTED_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        has_line_ids = "line_id" in batch_df.columns
        valid_df, rejected_df = split_valid_and_rejected(
            batch_df if has_line_ids else assign_line_ids(batch_df)
        )
        # Line IDs assigned here are only comparable within a batch, so break ties by file name first.
        updates_df = valid_df.selectExpr(
            "*", "'' AS tie_break" if has_line_ids else "file_name AS tie_break"
        )
        writes = {
            "rows": partial(
                self.rows.upsert, updates_df, ["series_id", "tick"], _RECENCY_ORDER
            ),
            "quarantine": partial(self._rejected.write, rejected_df, batch_id),
        }
        run_in_parallel(self.spark, writes)

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their ``reason``, deduplicated in case a file was read twice."""
        return self._rejected.read().distinct()

    def result(self) -> DataFrame:
        return self.rows.read().drop("tie_break")
