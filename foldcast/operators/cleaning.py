"""Impute missing feature values, cap outliers and apply robust scaling, using training-set statistics only."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from foldcast.functions.expressions import array_of, number
from foldcast.operators.frames import (
    group_and_aggregate,
    with_expr_columns,
    lookup_by_column_no,
    project,
)
from foldcast.operators.ordering import forward_fill
from foldcast.operators.outliers import Quartiles, exact_quartiles
from foldcast.schema import SERIES_KEYS, TIME_ORDER, require_columns
from foldcast.settings import DEFAULT_FEATURE_SPEC, FeatureSpec
from foldcast.sources.files import read_json, write_json

FLAG_COLUMNS = ("was_filled", "was_capped")


@dataclass(frozen=True)
class RobustCleaner:
    """Imputes, caps and scales features using their training quartiles.

    Features in `carried` are forward-filled first, and all remaining nulls are imputed with the median. Values are then
    capped at the interquartile range (IQR) fences, centered on the median and divided by the IQR. A feature with zero
    IQR is only centered, since capping would make it constant. A feature with no training values is set to 0.
    """

    quartiles: Mapping[str, Quartiles]
    carried: Sequence[str]

    @classmethod
    def fit(cls, train_df: DataFrame, spec: FeatureSpec = DEFAULT_FEATURE_SPEC) -> Self:
        """Compute exact quartiles before any imputation. Only temporal features are marked for forward fill."""
        return cls(exact_quartiles(train_df, spec.columns), list(spec.temporal))

    def clean(self, df: DataFrame, order_cols: Sequence[str] = TIME_ORDER) -> DataFrame:
        """Clean the features of deduplicated rows, adding ``filled_cells`` and the per-feature `FLAG_COLUMNS` arrays.

        Forward fill only uses earlier rows of the same series, so there is no look-ahead leakage.
        """
        require_columns(
            df, [*SERIES_KEYS, *order_cols, *self.quartiles], "The table to clean"
        )
        input_cols = {
            x: f"_{x}_latest" if x in self.carried else x for x in self.quartiles
        }
        filled_df = (
            forward_fill(
                df, {input_cols[x]: x for x in self.carried}, order_cols, SERIES_KEYS
            )
            if self.carried
            else df
        )
        column_exprs = {
            x: _robust_scale_expr(input_cols[x], stats)
            for x, stats in self.quartiles.items()
        } | {
            "filled_cells": " + ".join(f"int({x} IS NULL)" for x in self.quartiles),
            "was_filled": array_of(f"{x} IS NULL" for x in self.quartiles),
            "was_capped": array_of(
                _is_outlier_expr(input_cols[x], stats)
                for x, stats in self.quartiles.items()
            ),
        }
        return with_expr_columns(filled_df, column_exprs).drop(
            *(input_cols[x] for x in self.carried)
        )

    def count_changes(
        self, cleaned_df: DataFrame, group_cols: Sequence[str]
    ) -> DataFrame:
        """Count total, imputed and capped values per group and feature."""
        flags_df = cleaned_df.selectExpr(
            *group_cols,
            f"posexplode(arrays_zip({', '.join(FLAG_COLUMNS)})) AS (column_no, cell)",
        )
        count_aggs = {
            "row_count": "count(*)",
            "filled_count": "count_if(cell.was_filled)",
            "capped_count": "count_if(cell.was_capped)",
        }
        output_exprs = {
            "feature_name": lookup_by_column_no(self.quartiles, "string"),
            **{name: name for name in count_aggs},
        }
        return project(
            group_and_aggregate(flags_df, [*group_cols, "column_no"], count_aggs),
            group_cols,
            output_exprs,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        quartiles = {x: stats._asdict() for x, stats in self.quartiles.items()}
        write_json(spark, path, {"quartiles": quartiles, "carried": self.carried})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        saved = read_json(spark, path)
        return cls(
            {x: Quartiles(**stats) for x, stats in saved["quartiles"].items()},
            saved["carried"],
        )


def _robust_scale_expr(column: str, quartiles: Quartiles) -> str:
    if quartiles.q1 is None:
        return "0D"
    median = number(quartiles.median_value)
    filled = f"coalesce({column}, {median})"
    if quartiles.q1 == quartiles.q3:
        return f"{filled} - {median}"
    capped = f"least(greatest({filled}, {number(quartiles.lower_fence)}), {number(quartiles.upper_fence)})"
    return f"({capped} - {median}) / {number(quartiles.q3 - quartiles.q1)}"


def _is_outlier_expr(column: str, quartiles: Quartiles) -> str:
    if quartiles.q1 == quartiles.q3:
        return "false"
    return f"({column} NOT BETWEEN {number(quartiles.lower_fence)} AND {number(quartiles.upper_fence)}) IS TRUE"
