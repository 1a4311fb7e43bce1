"""Configuration for feature engineering, cross-validation folds, blend weights and quality gates."""

from collections.abc import Sequence
from dataclasses import dataclass

from foldcast.schema import NON_TEMPORAL_FEATURES, SEASONAL_PERIOD, TEMPORAL_FEATURES


@dataclass(frozen=True)
class FeatureSpec:
    """Settings for deriving model features from raw columns.

    Attributes:
        temporal: columns that get rolling and seasonal features; their products are scored against y2.
        non_temporal: columns that get squares and absolute values; their products are scored against y1.
        window: rolling window size in rows, including the current row.
        period: seasonal period in rows.
        products: number of pairwise products (interaction features) to select.
        estimator: mutual information estimator for the products: 'width' (equal-width bins), 'quantile' (roughly
            equal-frequency bins, suited to heavy tails) or 'neighbors' (no binning, but much more expensive).
        min_correlation: if set, the minimum correlation with a target for a column to be used in products.
    """

    temporal: tuple[str, ...] = TEMPORAL_FEATURES
    non_temporal: tuple[str, ...] = NON_TEMPORAL_FEATURES
    window: int = SEASONAL_PERIOD
    period: int = SEASONAL_PERIOD
    products: int = 35
    estimator: str = "width"
    min_correlation: float | None = None

    def __post_init__(self):
        if self.window < 1 or self.period < 2 or self.products < 0:
            raise ValueError(
                "A feature spec needs window >= 1, period >= 2 and products >= 0."
            )
        if self.estimator not in ("width", "quantile", "neighbors"):
            raise ValueError(
                "The estimator must be 'width', 'quantile' or 'neighbors'."
            )
        if len(set(self.columns)) < len(self.columns):
            raise ValueError(
                "A column may be listed only once, as temporal or as non-temporal."
            )

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(sorted([*self.temporal, *self.non_temporal]))

    @property
    def history(self) -> int:
        """The lookback, in rows, that is sufficient to compute every feature."""
        return max(self.window, self.period)


@dataclass(frozen=True)
class FoldConfig:
    """Settings for splitting the history into folds and a holdout. Sizes are fractions of all rows in time order.

    The run always fails before training if a fold's row positions are out of order, overlap, leave too small a gap
    or extend into the holdout.

    Attributes:
        count: number of walk-forward folds.
        gap: fraction of rows skipped between a fold's training and validation sets.
        validation: fraction of rows in each fold's validation set.
        end: upper bound of the rows available to folds.
        holdout: trailing fraction of rows on which the final model is scored.
        layout: with 'chained', each fold trains on all rows up to the end of the previous fold, and the last ends at
            `end`. With 'scaled', the training set grows in equal steps towards 60% of the rows before `end`,
            `validation` is also a fraction of those rows, and validation sets may overlap.
        bounds: explicit folds that override the layout, each as three row positions: training end, validation start
            and validation end.
        min_train_rows: folds with fewer training rows are skipped; the remaining folds are not renumbered.
        strict: whether to fail, rather than warn, if a fold is empty, has the same tick in training and validation
            or has a narrow gap (see `check_folds`).
        min_gap_rows: minimum gap in rows for every fold, regardless of table size.
    """

    count: int = 3
    gap: float = 0.05
    validation: float = 0.125
    end: float = 0.775
    holdout: float = 0.15
    layout: str = "chained"
    bounds: tuple[Sequence[int], ...] = ()
    min_train_rows: int = 0
    strict: bool = False
    min_gap_rows: int = 0

    def __post_init__(self):
        if self.count < 1 or self.gap < 0 or self.validation <= 0 or self.holdout <= 0:
            raise ValueError(
                "A fold plan needs a fold, validation rows, a holdout and no negative gap."
            )
        if self.layout not in ("chained", "scaled"):
            raise ValueError("The layout must be 'chained' or 'scaled'.")
        if any(
            len(fold) != 3 or not all(isinstance(position, int) for position in fold)
            for fold in self.bounds
        ):
            raise ValueError("A fold's bounds are three whole row positions.")
        is_chained = self.layout == "chained" and not self.bounds
        if is_chained and (
            self.walk_forward[1][0] <= 0 or self.end > self.holdout_start
        ):
            raise ValueError(
                "The folds must leave rows for the first training and end before the holdout."
            )

    @property
    def walk_forward(self) -> dict[int, tuple[float, ...]]:
        """The chained fold boundaries by fold number: training end, validation start and validation end."""
        step = self.gap + self.validation
        ends = {
            fold_no: self.end - (self.count - fold_no) * step
            for fold_no in range(1, self.count + 1)
        }
        return {
            fold_no: tuple(
                round(end - offset, 12) for offset in (step, self.validation, 0)
            )
            for fold_no, end in ends.items()
        }

    @property
    def holdout_start(self) -> float:
        return round(1 - self.holdout, 12)


@dataclass(frozen=True)
class WeightSearchConfig:
    """Settings for the blend weight search. Each weight lies between `low` and `high`, for any number of models.

    `method` is 'grid' to search positive multiples of 0.1, or 'exact' to optimize over continuous weights. An
    infeasible search, such as a grid search with eleven models, is rejected.
    """

    method: str = "grid"
    low: float = 0.1
    high: float = 1.0

    def __post_init__(self):
        if self.method not in ("grid", "exact") or not 0 <= self.low <= self.high <= 1:
            raise ValueError(
                "The method must be 'grid' or 'exact', and the limits must lie from 0 to 1."
            )


@dataclass(frozen=True)
class QualityThresholds:
    """Quality gate thresholds for a training run. If `enforce` is False, a weak baseline is only reported."""

    min_cv_score: float = 0.68
    max_model_correlation: float = 0.9
    min_blend_gain: float = 0.02
    max_holdout_gap: float = 0.03
    max_train_val_gap: float = 0.05
    enforce: bool = True


DEFAULT_FEATURE_SPEC = FeatureSpec()
DEFAULT_FOLD_CONFIG = FoldConfig()
DEFAULT_THRESHOLDS = QualityThresholds()
DEFAULT_WEIGHT_SEARCH = WeightSearchConfig()
