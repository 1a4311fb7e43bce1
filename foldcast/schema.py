"""Column names and the schemas of the input tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

FEATURES = tuple("abcdefghijklmn")
TARGETS = ("y1", "y2")
NUMERIC_COLUMNS = FEATURES + TARGETS
PREDICTION_COLUMNS = ("pred_y1", "pred_y2")
IS_LABELLED = "(y1 IS NOT NULL AND y2 IS NOT NULL)"

# Temporal features repeat every SEASONAL_PERIOD rows within a series and mainly predict y2.
# Non-temporal features have no autocorrelation and mainly predict y1.
TEMPORAL_FEATURES = ("a", "b", "d", "f", "i", "k", "l")
NON_TEMPORAL_FEATURES = ("c", "e", "g", "h", "j", "m", "n")
SEASONAL_PERIOD = 96

SERIES_KEYS = ("series_id",)
TIME_ORDER = ("tick", "obs_id")

# Ticks are seconds since 2024-01-01 00:00 UTC, given here as a Unix timestamp.
TICK_ORIGIN = 1_704_067_200
TICKS_PER_DAY = 86_400


def double_fields(columns: Iterable[str]) -> dict[str, str]:
    """Return a schema fragment that maps each column to DOUBLE."""
    return dict.fromkeys(columns, "double")


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a schema mapping to a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise ValueError(
            f"{dataset_name} lacks the required columns: {', '.join(missing_columns)}."
        )


ROW_KEYS = {"obs_id": "bigint", "series_id": "bigint", "tick": "bigint"}
EVENT_KEYS = {"event_id": "bigint", "series_id": "bigint", "tick": "bigint"}

OBSERVATIONS_SCHEMA = {
    **ROW_KEYS,
    **double_fields(NUMERIC_COLUMNS),
    "day_no": "int",
    "trade_weight": "double",
}
INFERENCE_SCHEMA = {**EVENT_KEYS, **double_fields(FEATURES)}
LIVE_TICKS_SCHEMA = {**INFERENCE_SCHEMA, "received_at": "timestamp"}
FORECASTS_SCHEMA = {
    "forecast_id": "bigint",
    "obs_id": "bigint",
    "model_name": "string",
    "fold_no": "int",
    "stage": "string",
    **double_fields(PREDICTION_COLUMNS),
}
CSV_LINES_SCHEMA = {
    "line_id": "bigint",
    "file_name": "string",
    "series_id": "bigint",
    "delivered_at": "timestamp",
    "raw_line": "string",
}
TREE_SPLITS_SCHEMA = {
    "split_id": "bigint",
    "model_name": "string",
    "fold_no": "int",
    "target_name": "string",
    "feature_name": "string",
    "gain": "double",
}
MODEL_CATALOG_SCHEMA = {
    "model_name": "string",
    "model_family": "string",
    "blend_weight": "double",
}
