"""Smoke test of splitting, feature engineering and training, to catch bad input before a full run."""

import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from foldcast.models.boosting import BoostedTrees
from foldcast.models.validation import Validation, validate_on_holdout
from foldcast.operators.feature_matrix import TRAINING_FILTER, FeatureEngineer, Matrix
from foldcast.operators.gates import Gate, gate_table
from foldcast.operators.ordering import RankIndex
from foldcast.operators.scaling import (
    assemble_zero_filled_array,
    fit_scaling,
    standardize,
)
from foldcast.operators.scoring import sample_residuals
from foldcast.operators.splits import AdaptiveFolds, Split, check_folds, first_rows
from foldcast.schema import FEATURES, IS_LABELLED, TIME_ORDER
from foldcast.session import materialize
from foldcast.settings import FeatureSpec
from foldcast.sources.files import collect_as_dicts, write_json, write_table
from foldcast.sources.inputs import read_history
from foldcast.sources.tables import deduplicate_rows

TRIAL_ROWS = 10_000
SMOKE_FEATURE_ROWS = 1_000
SMOKE_FOLDS = AdaptiveFolds(count=2, max_gap=500, max_val_rows=2_000)
SMOKE_FEATURES = FeatureSpec(window=50, products=10)
SMOKE_TREES = BoostedTrees(trees=50, max_depth=4, learning_rate=0.1, row_share=0.8)

# Check name -> (comparison operator, threshold) that its metric must satisfy.
CHECKS = {
    "split_gap": (">=", 0.04),
    "feature_count": ("=", 84),
    "feature_nulls": ("=", 0),
    "mean_r2": (">", 0.5),
    "train_val_gap": ("<", 0.1),
}


def run_smoke_check(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Run each step on the earliest 10,000 rows with a lightweight config and return the results of five checks.

    Writes the checks, folds, scores and step timings to ``report.json``, and ``residual_sample`` for plotting.
    """
    seconds, metrics, report = {}, {}, {}
    with _time_step(seconds, "load"):
        rows = materialize(
            first_rows(deduplicate_rows(read_history(spark, source)), TRIAL_ROWS)
        )
        rank_index = RankIndex(rows, TIME_ORDER)
    with _time_step(seconds, "split"):
        split = Split.by_places(
            rank_index, SMOKE_FOLDS.for_size(spark, rank_index.size)
        )
        report["folds"] = collect_as_dicts(
            check_folds(rows, split, rank_index.size, SMOKE_FOLDS.max_gap)
        )
        metrics["split_gap"] = min(
            (fold["gap_rows"] / rank_index.size for fold in report["folds"]),
            default=None,
        )
    if rank_index.size:
        with _time_step(seconds, "features"):
            earliest_df = rows.filter(
                rank_index.before([SMOKE_FEATURE_ROWS])[SMOKE_FEATURE_ROWS]
            )
            _, matrix = FeatureEngineer(SMOKE_FEATURES).fit_transform(earliest_df)
            feature_stats = matrix.describe().first()
            metrics |= {
                "feature_count": feature_stats.feature_count,
                "feature_nulls": feature_stats.missing_cells,
            }
    if split.folds:
        with _time_step(seconds, "training"):
            validation = _train_and_validate(rows, split.only([split.folds[0].fold_no]))
            write_table(
                sample_residuals(validation.predictions.filter(IS_LABELLED)),
                f"{output}/residual_sample",
            )
            report["scores"] = validation.report()
            if all(fold.train.scored_rows for fold in validation.scores.values()):
                metrics |= {
                    "mean_r2": validation.mean(),
                    "train_val_gap": validation.mean_gap(),
                }

    gates = [
        Gate.check(name, metrics.get(name), *rule) for name, rule in CHECKS.items()
    ]
    report |= {
        "rows": rank_index.size,
        "checks": [gate._asdict() for gate in gates],
        "seconds": seconds,
    }
    write_json(spark, f"{output}/report.json", report)
    return gate_table(spark, gates, "check_name")


def _train_and_validate(rows: DataFrame, split: Split) -> Validation:
    assigned_df = split.assign(rows)
    scaled_df = standardize(
        assigned_df,
        FEATURES,
        fit_scaling(
            assigned_df.filter(TRAINING_FILTER), assemble_zero_filled_array(FEATURES)
        ),
    )
    return validate_on_holdout(
        SMOKE_TREES, Matrix.of_columns(scaled_df, FEATURES, split.fold_numbers)
    )


@contextmanager
def _time_step(seconds: dict[str, float], step: str) -> Iterator[None]:
    start = time.perf_counter()
    yield
    seconds[step] = round(time.perf_counter() - start, 3)
