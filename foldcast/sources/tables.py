"""Reads the Parquet input tables. NaN and infinite values are converted to null, so null is the only missing value."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from foldcast import schema
from foldcast.functions.expressions import finite_or_null
from foldcast.sources.files import exists


def conform_to_schema(
    df: DataFrame, column_types: Mapping[str, str], source_name: str = "The table"
) -> DataFrame:
    """Select only the given columns and cast them to their types. Raises if a column is missing."""
    schema.require_columns(df, column_types, source_name)
    casts = {name: f"CAST({name} AS {dtype})" for name, dtype in column_types.items()}
    return df.selectExpr(
        *(
            f"{finite_or_null(expr) if column_types[name] == 'double' else expr} AS {name}"
            for name, expr in casts.items()
        )
    )


def require_input(spark: SparkSession, path: str) -> None:
    if not exists(spark, path):
        raise FileNotFoundError(f"There is no input at {path}.")


def read_table(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    require_input(spark, path)
    return conform_to_schema(spark.read.parquet(path), column_types, path)


def get_table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def deduplicate_rows(df: DataFrame, id_col: str = "obs_id") -> DataFrame:
    """Drop duplicates, which match in every column. Series and tick are in the key to allow predicate pushdown."""
    return df.dropDuplicates([id_col, "series_id", "tick"])


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled history as stored, including duplicates."""
    return read_table(
        spark, get_table_path(data_dir, "observations"), schema.OBSERVATIONS_SCHEMA
    )


def read_distinct_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_rows(observations(spark, data_dir))


def forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the forecast log, including duplicates and revisions."""
    return read_table(
        spark, get_table_path(data_dir, "forecasts"), schema.FORECASTS_SCHEMA
    )


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark, get_table_path(data_dir, "csv_lines"), schema.CSV_LINES_SCHEMA
    )


def tree_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark, get_table_path(data_dir, "tree_splits"), schema.TREE_SPLITS_SCHEMA
    )


def model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark, get_table_path(data_dir, "model_catalog"), schema.MODEL_CATALOG_SCHEMA
    )
