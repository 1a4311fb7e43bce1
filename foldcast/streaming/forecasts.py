"""Incrementally updates blends and scores as forecasts and their revisions arrive, in any order.

A streaming aggregation tracks the latest forecast per observation and model; partial aggregation collapses duplicates
and revisions before the shuffle. Its updates are upserted into the ``forecasts`` table, from which the results of the
affected partitions are recomputed. This removes a superseded forecast's contribution exactly, whereas running sums
would lose precision after an extreme prediction.
"""

from pyspark.sql import DataFrame, SparkSession

from foldcast.operators import blending, forecast_log, scoring
from foldcast.schema import FORECASTS_SCHEMA, TARGETS, double_fields
from foldcast.sources.files import write_once
from foldcast.sources.stores import by_runs
from foldcast.streaming.base import PARTITION_DAYS, PARTITION_IDS, StreamJob

_FORECAST_KEY = ["obs_id", "model_name"]
_FORECAST_STATE_SCHEMA = {
    name: dtype for name, dtype in FORECASTS_SCHEMA.items() if name != "stage"
}
_ACTUALS_SCHEMA = {"obs_id": "bigint", **double_fields(TARGETS), "day_no": "int"}
_BLENDS_SCHEMA = {
    "obs_id": "bigint",
    "model_count": "int",
    "last_forecast_id": "bigint",
    **double_fields(["blend_y1", "blend_y2"]),
}
_SCORE_KEY_SCHEMA = {"model_name": "string", "day_no": "int"}
_SCORES_SCHEMA = {
    **_SCORE_KEY_SCHEMA,
    "scored_rows": "bigint",
    **double_fields(["rmse_y1", "rmse_y2", "mean_r2"]),
}


class ForecastBlend(StreamJob):
    """Maintains ``blends``: each observation's trimmed mean of the models' latest out-of-fold forecasts.

    The tables are partitioned by ranges of `partition_ids` consecutive observation IDs.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        fraction: float = blending.MIDDLE_FRACTION,
        partition_ids: int = PARTITION_IDS,
    ):
        super().__init__(spark, output_dir)
        self._fraction = fraction
        id_partitioning = by_runs("ids", "obs_id", partition_ids)
        self.forecasts = self._partitioned(
            "forecasts", _FORECAST_STATE_SCHEMA, id_partitioning
        )
        self.blends = self._partitioned("blends", _BLENDS_SCHEMA, id_partitioning)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return forecast_log.out_of_fold(stream_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_df = self.forecasts.upsert(batch_df, _FORECAST_KEY)
        predictions_df = blending.gather(
            latest_df, also={"last_forecast_id": "max(forecast_id)"}
        )
        self.blends.replace(blending.middle_average(predictions_df, self._fraction))

    def result(self) -> DataFrame:
        return self.blends.read()


class DailyScores(StreamJob):
    """Maintains ``scores``: each model's daily out-of-fold metrics against a static observations table.

    The first run stores the actuals in partitions of `partition_ids` IDs, so that each batch reads only the
    partitions it needs. Forecasts and scores are stored in partitions of `partition_days` days.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        observations: DataFrame,
        partition_days: int = PARTITION_DAYS,
        partition_ids: int = PARTITION_IDS,
    ):
        super().__init__(spark, output_dir)
        self._observations = observations
        day_partitioning = by_runs("days", "day_no", partition_days)
        self._truth = self._partitioned(
            f"truth-{partition_ids}",
            _ACTUALS_SCHEMA,
            by_runs("ids", "obs_id", partition_ids),
        )
        self.forecasts = self._partitioned(
            "forecasts", _FORECAST_STATE_SCHEMA | _ACTUALS_SCHEMA, day_partitioning
        )
        self.scores = self._partitioned("scores", _SCORES_SCHEMA, day_partitioning)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        actuals_df = forecast_log.get_labelled_observations(
            self._observations.select(*_ACTUALS_SCHEMA)
        )
        write_once(
            self.spark, self._truth.path, lambda: self._truth.replace(actuals_df)
        )
        return forecast_log.out_of_fold(stream_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        joined_df = self._truth.partitions_of(batch_df).join(batch_df, "obs_id")
        self.scores.replace(
            scoring.score(
                self.forecasts.upsert(joined_df, _FORECAST_KEY), list(_SCORE_KEY_SCHEMA)
            )
        )

    def result(self) -> DataFrame:
        return self.scores.read()
