"""Monitors the live feed with daily metrics for missing values, level shifts and outliers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from foldcast.operators.frames import (
    group_and_aggregate,
    unpivot_columns,
    with_expr_columns,
    lookup_by_column_no,
    project,
)
from foldcast.operators.outliers import Quartiles, build_outlier_conditions
from foldcast.schema import LIVE_TICKS_SCHEMA, TICK_ORIGIN, TICKS_PER_DAY
from foldcast.sources.stores import by_runs
from foldcast.streaming.base import FEED_BATCH_BYTES, StreamJob

MAX_DELAY_SECONDS = 24 * 3600
DEDUP_WATERMARK_DELAY = "7 days"

_DAYS_PER_PARTITION = 100
_KEY_SCHEMA = {"day_no": "bigint", "feature_name": "string"}
_METRICS_SCHEMA = {
    "row_count": "bigint",
    "missing_count": "bigint",
    "mean_value": "double",
    "outlier_count": "bigint",
}


class FeedMonitor(StreamJob):
    """Maintains metrics per event day and feature in ``days``. Outliers are detected using historical `quartiles`.

    Rows received more than `max_delay_seconds` after their tick are written to ``too_late``. Events are deduplicated:
    the state store retains the IDs received within `watermark_delay` of the latest arrival. The feed is ordered by
    arrival time, so a row older than the watermark must be a duplicate and is dropped.
    """

    key = ("event_id",)
    bytes_per_batch = FEED_BATCH_BYTES

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        quartiles: Mapping[str, Quartiles],
        max_delay_seconds: int = MAX_DELAY_SECONDS,
        watermark_delay: str = DEDUP_WATERMARK_DELAY,
    ):
        super().__init__(spark, output_dir)
        self._quartiles = quartiles
        self._max_delay = max_delay_seconds
        self._id_memory = watermark_delay
        self.too_late = self._appended("too_late", LIVE_TICKS_SCHEMA)
        self.days = self._partitioned(
            "days",
            _KEY_SCHEMA | _METRICS_SCHEMA,
            by_runs("days", "day_no", _DAYS_PER_PARTITION),
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Return the union of updated daily metrics and late-arriving rows. Late rows have a null ``day_no``."""
        received_micros = "unix_micros(received_at)"
        received_seconds_ceil = (
            f"({received_micros} + pmod(-{received_micros}, 1000000)) div 1000000"
        )
        is_late = f"{received_seconds_ceil} - {TICK_ORIGIN + self._max_delay} > tick"
        on_time_df = stream_df.filter(f"NOT {is_late}").withWatermark(
            "received_at", self._id_memory
        )
        day_expr = {
            "day_no": f"(tick - pmod(tick, {TICKS_PER_DAY})) div {TICKS_PER_DAY}"
        }
        long_df = unpivot_columns(
            with_expr_columns(
                on_time_df.dropDuplicates(["event_id", "received_at"]), day_expr
            ),
            self._quartiles,
            ["day_no"],
        )
        metrics = {
            "row_count": "count(*)",
            "missing_count": "count_if(value IS NULL)",
            "mean_value": "avg(value)",
            "outlier_count": f"count_if({' OR '.join(build_outlier_conditions(self._quartiles))})",
        }
        agg_df = group_and_aggregate(long_df, ["day_no", "column_no"], metrics)
        daily_df = project(
            agg_df,
            ["day_no", *metrics],
            {"feature_name": lookup_by_column_no(self._quartiles, "string")},
        )
        return daily_df.unionByName(stream_df.filter(is_late), allowMissingColumns=True)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.too_late.write(batch_df.filter("day_no IS NULL"), batch_id)
        self.days.upsert(batch_df.filter("day_no IS NOT NULL"), list(_KEY_SCHEMA))

    def result(self) -> DataFrame:
        return self.days.read()
