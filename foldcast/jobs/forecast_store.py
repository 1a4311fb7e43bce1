"""Persistent table of out-of-fold forecasts, in which later folds and revisions overwrite earlier rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcast.operators import forecast_log
from foldcast.schema import PREDICTION_COLUMNS, double_fields
from foldcast.session import create_local_df
from foldcast.sources.stores import PartitionedTable, Partitioning

_KEY_COLUMN_TYPES = {"model_name": "string", "obs_id": "bigint"}
_COLUMN_TYPES = (
    _KEY_COLUMN_TYPES
    | {"fold_no": "int", "forecast_id": "bigint"}
    | double_fields(PREDICTION_COLUMNS)
)
# Filesystem-safe partition value. Rows keep the exact model name, so models can safely share a partition.
_PARTITION_EXPR = "coalesce(nullif(left(regexp_replace(lower(model_name), '[^a-z0-9_]', '-'), 64), ''), '-')"


class OutOfFoldStore:
    """Parquet table of the latest out-of-fold forecast per model and observation, partitioned by ``model``."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(
            spark, path, _COLUMN_TYPES, Partitioning("model", "string", _PARTITION_EXPR)
        )

    def merge(self, forecasts_df: DataFrame) -> None:
        """Upsert the valid out-of-fold forecasts one fold at a time. Idempotent and independent of fold order.

        Only the partitions of the models present in a fold are rewritten.
        """
        valid_df = forecast_log.filter_valid_forecasts(forecasts_df)
        for (fold_no,) in sorted(valid_df.select("fold_no").distinct().collect()):
            self._table.upsert(
                valid_df.filter(f"fold_no = {fold_no}"),
                list(_KEY_COLUMN_TYPES),
                forecast_log.RECENCY_COLUMNS,
            )

    def read(self, model_name: str | None = None) -> DataFrame:
        """Return the latest forecasts for all models, or for `model_name` by scanning only its partition."""
        if model_name is None:
            return self._table.read()
        model_name_df = create_local_df(
            self._table.spark, [(model_name,)], "model_name string"
        )
        return self._table.partitions_of(model_name_df).filter(
            F.col("model_name") == model_name
        )


def run_store_update(forecasts_df: DataFrame, output: str) -> DataFrame:
    """Merge logged forecasts into the out-of-fold store at `output` and return the updated table."""
    store = OutOfFoldStore(forecasts_df.sparkSession, output)
    store.merge(forecasts_df)
    return store.read()
