"""Clean historical data by imputing missing values, capping outliers and applying robust scaling."""

from pyspark.sql import DataFrame, SparkSession

from foldcast.operators.cleaning import FLAG_COLUMNS, RobustCleaner
from foldcast.operators.frames import with_expr_columns
from foldcast.operators.splits import FINAL_FIT, split_rows
from foldcast.schema import ROW_KEYS, TARGETS
from foldcast.session import scratch
from foldcast.settings import (
    DEFAULT_FEATURE_SPEC,
    DEFAULT_FOLD_CONFIG,
    FeatureSpec,
    FoldConfig,
)
from foldcast.sources.files import write_table
from foldcast.sources.inputs import read_history
from foldcast.sources.tables import deduplicate_rows


def run_cleaning(
    spark: SparkSession,
    source: str,
    output: str,
    spec: FeatureSpec = DEFAULT_FEATURE_SPEC,
    folds: FoldConfig = DEFAULT_FOLD_CONFIG,
) -> DataFrame:
    """Deduplicate the rows and clean their features with a `RobustCleaner` fitted on the rows before the holdout.

    Returns each row with its ``split_role``, unmodified targets and ``filled_cells`` count. Writes these rows, with
    flags for imputed and capped values, to ``cleaned``; the counts of those values per role and feature to ``changes``;
    and the fitted quartiles to ``quartiles.json``, which `RobustCleaner.load` reads to clean new rows the same way.
    """
    # Materialize once: the quartiles and split boundaries each need several narrow scans that would repeat the dedup.
    with scratch(spark) as materialize_temp:
        deduped_df = materialize_temp(
            deduplicate_rows(read_history(spark, source, spec.columns))
        )
        split = split_rows(
            deduped_df, {FINAL_FIT: (folds.holdout_start, folds.holdout_start, 1.0)}
        )
        train_condition = split.condition(split.folds[0], "train")
        RobustCleaner.fit(deduped_df.filter(train_condition), spec).save(
            spark, f"{output}/quartiles.json"
        )
        cleaner = RobustCleaner.load(spark, f"{output}/quartiles.json")
        cleaned_df = with_expr_columns(
            cleaner.clean(deduped_df),
            {"split_role": f"IF({train_condition}, 'train', 'holdout')"},
        )
        columns = [*ROW_KEYS, "split_role", *spec.columns, *TARGETS, "filled_cells"]
        write_table(cleaned_df.select(*columns, *FLAG_COLUMNS), f"{output}/cleaned")
    output_df = spark.read.parquet(f"{output}/cleaned")
    write_table(cleaner.count_changes(output_df, ["split_role"]), f"{output}/changes")
    return output_df.select(columns)
