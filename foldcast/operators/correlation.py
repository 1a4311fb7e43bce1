"""Pearson correlations between features, targets and lagged values, using pairwise-complete observations."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import combinations, product

from pyspark.sql import DataFrame

from foldcast.functions.expressions import typed_literal, number
from foldcast.functions.statistics import correlation
from foldcast.operators.frames import (
    group_and_aggregate,
    with_expr_columns,
    top_n_per_group,
)
from foldcast.operators.moments import compute_lag_sums, merge_sums, compute_pair_sums
from foldcast.operators.trailing import with_trailing_statistics
from foldcast.schema import SEASONAL_PERIOD, SERIES_KEYS, TARGETS, TIME_ORDER
from foldcast.session import create_local_df, materialize

LOW_TARGET_CORRELATION = 0.3
HIGH_TARGET_CORRELATION = 0.9
REDUNDANT_CORRELATION = 0.8
MIN_CORRELATION = 0.1


def target_correlation(df: DataFrame) -> DataFrame:
    """Compute the correlation between the targets. A low band favors separate models, a high one a joint model."""
    corr_df = group_and_aggregate(
        df,
        [],
        {
            "pair_count": "count_if(y1 IS NOT NULL AND y2 IS NOT NULL)",
            "correlation": correlation("y1", "y2"),
        },
    )
    band_expr = (
        f"CASE WHEN abs(correlation) < {number(LOW_TARGET_CORRELATION)} THEN 'low' "
        f"WHEN abs(correlation) > {number(HIGH_TARGET_CORRELATION)} THEN 'high' "
        "WHEN correlation IS NOT NULL THEN 'moderate' END"
    )
    return with_expr_columns(corr_df, {"band": band_expr})


def _merge_correlations(
    partial_sums_df: DataFrame, expected_keys: Iterable[tuple[int, int, int]]
) -> DataFrame:
    """Merge partial sums by (group_no, first, second), including expected keys that have no complete pairs."""
    keys_df = create_local_df(
        partial_sums_df.sparkSession,
        expected_keys,
        "group_no bigint, first bigint, second bigint",
    )
    combined_df = partial_sums_df.unionByName(
        keys_df, allowMissingColumns=True
    ).repartition("group_no", "first")
    return merge_sums(combined_df, keys_df.columns)


def _abs_correlation_expr(column: str) -> str:
    """Return SQL for the absolute correlation, rounded so that floating-point noise cannot break ties."""
    return f"round(abs({column}), 13)"


def _feature_name_expr(features: Sequence[str], index: str) -> str:
    return f"{typed_literal(list(features), 'array<string>')}[int({index})]"


@dataclass(frozen=True)
class FeatureCorrelations:
    """Sufficient statistics, computed in one scan, for correlating features with each other and with `partners`."""

    features: Sequence[str]
    partners: Sequence[str]
    folds: Sequence[int] | None
    sums: DataFrame

    @classmethod
    def of(
        cls,
        df: DataFrame,
        features: Sequence[str],
        partners: Sequence[str] = TARGETS,
        folds: Sequence[int] | None = None,
    ) -> "FeatureCorrelations":
        """Compute the pairwise sums. If `folds` is given, `per_feature` reports results per ``fold_no``."""
        return cls(
            features,
            partners,
            folds,
            compute_pair_sums(df, [*features, *partners], "fold_no" if folds else "0"),
        )

    def materialized(self) -> "FeatureCorrelations":
        return replace(self, sums=materialize(self.sums))

    def per_feature(self, **extra_partners: Sequence[str]) -> DataFrame:
        """Return one row per feature with ``corr_y1``, ``corr_y2`` and one correlation column per keyword argument.

        Each keyword argument lists the column to correlate with each feature, in feature order.
        """
        num_features, agg_exprs = len(self.features), {}
        for name, partners in (
            extra_partners | {f"corr_{y}": [y] * num_features for y in TARGETS}
        ).items():
            partner_indices = typed_literal(
                [num_features + self.partners.index(partner) for partner in partners],
                "array<int>",
            )
            agg_exprs[name] = (
                f"max(correlation) FILTER (WHERE second = {partner_indices}[int(first)])"
            )
        sums_df = self.sums.filter(
            f"first < {num_features} AND second >= {num_features}"
        )
        merged_df = _merge_correlations(
            sums_df, product(self.folds or [0], range(num_features), [num_features])
        )
        key_exprs = {"fold_no": "int(group_no)"} if self.folds else {}
        key_exprs["feature_name"] = _feature_name_expr(self.features, "first")
        return group_and_aggregate(
            merged_df, ["group_no", "first"], key_exprs | agg_exprs
        ).drop("group_no", "first")

    def with_targets(self) -> DataFrame:
        """Rank features by their mean absolute correlation with the two targets."""
        scored_df = with_expr_columns(
            self.per_feature(), {"mean_abs_corr": "(abs(corr_y1) + abs(corr_y2)) / 2"}
        )
        return top_n_per_group(
            scored_df,
            f"{_abs_correlation_expr('mean_abs_corr')} DESC NULLS LAST, feature_name",
            len(self.features),
        )

    def between_features(self, threshold: float = REDUNDANT_CORRELATION) -> DataFrame:
        """Return one row per feature pair; ``is_high`` flags pairs whose absolute correlation exceeds `threshold`."""
        num_features = len(self.features)
        sums_df = self.sums.filter(f"first < second AND second < {num_features}")
        return _merge_correlations(
            sums_df, [(0, *pair) for pair in combinations(range(num_features), 2)]
        ).selectExpr(
            f"{_feature_name_expr(self.features, 'first')} AS feature_1",
            f"{_feature_name_expr(self.features, 'second')} AS feature_2",
            "pair_count",
            "correlation",
            f"(abs(correlation) > {number(threshold)}) IS TRUE AS is_high",
        )


def screen_features(
    train_df: DataFrame,
    features: Sequence[str],
    fold_numbers: Sequence[int],
    min_corr: float = MIN_CORRELATION,
) -> DataFrame:
    """Flag, per fold, the features whose absolute correlation with either target is at least `min_corr`."""
    corr_df = FeatureCorrelations.of(
        train_df, features, folds=fold_numbers
    ).per_feature()
    return with_expr_columns(
        corr_df,
        {
            "kept": f"(greatest(abs(corr_y1), abs(corr_y2)) >= {number(min_corr)}) IS TRUE"
        },
    )


def infer_feature_groups(
    df: DataFrame,
    features: Sequence[str],
    period: int = SEASONAL_PERIOD,
    min_corr: float = MIN_CORRELATION,
) -> DataFrame:
    """Classify each feature as temporal or non-temporal, and find its most strongly correlated target.

    A feature is temporal if its within-series autocorrelation at a lag of `period` rows is at least `min_corr`.
    """
    input_df = df.select(*SERIES_KEYS, *TIME_ORDER, *features, *TARGETS)
    lagged_df = with_trailing_statistics(
        input_df, features, ["past"], TIME_ORDER, SERIES_KEYS, lag=period
    )
    lag_cols = [f"_{x}_past" for x in features]
    corr_df = FeatureCorrelations.of(
        lagged_df, features, [*lag_cols, *TARGETS]
    ).per_feature(cycle_corr=lag_cols)
    y1_is_stronger = (
        f"{_abs_correlation_expr('corr_y1')} >= {_abs_correlation_expr('corr_y2')}"
    )
    return with_expr_columns(
        corr_df,
        {
            "feature_group": f"IF(cycle_corr >= {number(min_corr)}, 'temporal', 'non_temporal')",
            "main_target": f"CASE {y1_is_stronger} WHEN true THEN 'y1' WHEN false THEN 'y2' END",
        },
    )


def compute_autocorrelation(
    df: DataFrame,
    features: Sequence[str],
    max_lag: int = 2 * SEASONAL_PERIOD,
    partition_cols: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Compute each feature's autocorrelation at lags of 1 to `max_lag` rows, pooled over all series."""
    sums_df = with_expr_columns(
        compute_lag_sums(df, features, max_lag, TIME_ORDER, partition_cols),
        {"group_no": "second"},
    )
    expected_keys = [
        (lag, index, lag)
        for index in range(len(features))
        for lag in range(1, max_lag + 1)
    ]
    key_exprs = [
        f"{_feature_name_expr(features, 'first')} AS feature_name",
        "int(second) AS lag_rows",
    ]
    return _merge_correlations(sums_df, expected_keys).selectExpr(
        *key_exprs, "pair_count", "correlation"
    )
