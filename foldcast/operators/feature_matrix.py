"""Build the standardised feature matrix: raw columns, selected products, window features and transforms.

Product selection and scaling are fitted per fold, on that fold's training rows only.
Features are packed into a single array column: a hundred separate columns would disable Spark's code generation
and slow down query planning in every downstream step.

Only the raw columns and their window statistics are materialized. Everything else is cheaper to recompute per scan.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcast.functions import features
from foldcast.functions.expressions import (
    array_of,
    is_finite,
    number,
    switch_case,
    finite_or_zero,
)
from foldcast.operators.frames import (
    group_and_aggregate,
    with_expr_columns,
    join_lookup,
    project,
)
from foldcast.operators.interactions import select_pairs
from foldcast.operators.rolling import (
    continue_series,
    get_series_tails,
    with_temporal_features,
)
from foldcast.operators.scaling import Scaling, assemble_zero_filled_array, fit_scaling
from foldcast.operators.splits import FINAL_FIT, Split
from foldcast.operators.stages import SavableStage
from foldcast.schema import SERIES_KEYS, TARGETS, TIME_ORDER, require_columns
from foldcast.session import materialize
from foldcast.settings import DEFAULT_FEATURE_SPEC, FeatureSpec
from foldcast.sources.files import read_json, require_artifact, write_json, write_table

TRAINING_FILTER = "split_role = 'train'"


@dataclass(frozen=True)
class Matrix:
    """A feature matrix used as learner input.

    `rows` contains ``fold_no``, ``split_role``, ``tick``, ``obs_id``, the targets and the ``features`` array.
    """

    rows: DataFrame
    names: Sequence[str]
    folds: Sequence[int]

    @classmethod
    def of_columns(
        cls, split_df: DataFrame, columns: Sequence[str], folds: Sequence[int]
    ) -> "Matrix":
        """Build a matrix from rows with assigned folds and roles, using the zero-filled `columns` as features."""
        features_col = assemble_zero_filled_array(columns).alias("features")
        rows = split_df.select(
            "fold_no", "split_role", *TIME_ORDER, *TARGETS, features_col
        )
        return cls(materialize(rows), columns, folds)

    def training_part(self) -> "Matrix":
        return replace(self, rows=self.rows.filter(TRAINING_FILTER))

    def only(self, folds: Collection[int]) -> "Matrix":
        selected_folds = [fold_no for fold_no in self.folds if fold_no in folds]
        return replace(
            self,
            rows=self.rows.filter(F.col("fold_no").isin(selected_folds)),
            folds=selected_folds,
        )

    def with_folds_of(self, other: "Matrix") -> "Matrix":
        """Union two matrices with disjoint folds, so that learners can fit all folds in the same passes."""
        if list(self.names) != list(other.names) or set(self.folds) & set(other.folds):
            raise ValueError(
                "Matrices can only be combined if they have the same features and different folds."
            )
        return Matrix(
            self.rows.unionByName(other.rows), self.names, [*self.folds, *other.folds]
        )

    def as_columns(self, keep: Sequence[str]) -> DataFrame:
        """Select the `keep` columns, followed by one column per feature."""
        return project(
            self.rows,
            keep,
            {name: f"get(features, {index})" for index, name in enumerate(self.names)},
        )

    def describe(self) -> DataFrame:
        """Return row, feature and null or non-finite value counts and the maximum absolute value per fold and role."""
        max_abs = "greatest(array_max(features), -array_min(features))"
        all_finite = (
            f"{is_finite(max_abs)} AND NOT array_contains(features, double('nan'))"
        )
        missing_count = (
            f"size(filter(features, cell -> ({is_finite('cell')}) IS NOT TRUE))"
        )
        agg_exprs = {
            "row_count": "count(*)",
            "feature_count": "max(size(features))",
            "missing_cells": f"sum(IF({all_finite}, 0, {missing_count}))",
            "max_abs_value": f"max({max_abs})",
        }
        return group_and_aggregate(self.rows, ["fold_no", "split_role"], agg_exprs)

    def check_leakage(self, tolerance: float = 1e-6) -> DataFrame:
        """Check each fold of a standardised matrix for leakage of validation data into training.

        A fold passes if its training and validation rows are disjoint, the last training tick precedes the first
        validation tick, and every feature has a training mean within `tolerance` of 0. A non-zero mean indicates
        that the scaling was not fitted on the training rows alone.
        """
        obs_roles = group_and_aggregate(
            self.rows,
            ["fold_no", "obs_id", "tick"],
            {
                "trains": f"bool_or({TRAINING_FILTER})",
                "validates": f"bool_or(NOT {TRAINING_FILTER})",
            },
        )
        overlap_exprs = {
            "shared_rows": "count_if(trains AND validates)",
            "last_train_tick": "max(tick) FILTER (WHERE trains)",
            "first_val_tick": "min(tick) FILTER (WHERE validates)",
        }
        means_col = vector_to_array(
            Summarizer.mean(array_to_vector(F.col("features")))
        ).alias("means")
        train_means = (
            self.rows.filter(TRAINING_FILTER).groupBy("fold_no").agg(means_col)
        )
        max_abs_mean = "greatest(array_max(means), -array_min(means))"
        passed = f"(shared_rows = 0 AND last_train_tick < first_val_tick AND {max_abs_mean} < {number(tolerance)}) IS TRUE"
        return project(
            group_and_aggregate(obs_roles, ["fold_no"], overlap_exprs).join(
                train_means, "fold_no", "left"
            ),
            ["fold_no", *overlap_exprs],
            {"largest_train_mean": max_abs_mean, "passed": passed},
        )


def _derived_feature_exprs(spec: FeatureSpec) -> dict[str, str]:
    """Return SQL expressions for the features that need no fitting. Window feature columns must already exist."""
    return {
        **{name: name for name in features.temporal(spec.temporal, spec.period)},
        **features.cyclical_features("series_pos", spec.period),
        **features.magnitude_features(spec.non_temporal),
    }


def _spec_from_json(payload: Mapping) -> FeatureSpec:
    return FeatureSpec(
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in payload.items()
        }
    )


@dataclass(frozen=True)
class FeatureFit:
    """The selected interaction pairs and scaling parameters per fold. Folds without a scaling are left unscaled."""

    spec: FeatureSpec
    pairs: Mapping[int, Sequence[tuple[str, str]]]
    scalings: Mapping[int, Scaling]

    @property
    def _product_names(self) -> list[str]:
        return features.product_feature_names(max(map(len, self.pairs.values())))

    @property
    def names(self) -> list[str]:
        return [
            *self.spec.columns,
            *self._product_names,
            *_derived_feature_exprs(self.spec),
        ]

    def sources(self, fold_no: int) -> dict[str, tuple[str, ...]]:
        """Map each feature of a fold to the raw columns it is derived from."""
        lineage = dict.fromkeys(self.names, ()) | dict(
            zip(self._product_names, self.pairs[fold_no])
        )
        for column in self.spec.columns:
            derived = (
                features.temporal([column], self.spec.period)
                if column in self.spec.temporal
                else features.magnitude_features([column])
            )
            lineage |= dict.fromkeys([column, *derived], (column,))
        return lineage

    def save(self, spark: SparkSession, path: str) -> None:
        folds = [
            {"fold_no": fold, "pairs": pairs, "scaling": self.scalings.get(fold)}
            for fold, pairs in self.pairs.items()
        ]
        write_json(
            spark,
            path,
            {"spec": asdict(self.spec), "names": self.names, "folds": folds},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureFit":
        payload = read_json(spark, path)
        return cls(
            _spec_from_json(payload["spec"]),
            {
                fold["fold_no"]: [tuple(pair) for pair in fold["pairs"]]
                for fold in payload["folds"]
            },
            {
                fold["fold_no"]: Scaling(*fold["scaling"])
                for fold in payload["folds"]
                if fold["scaling"]
            },
        )


def _unscaled_feature_exprs(fit: FeatureFit) -> list[str]:
    """Return zero-filled feature expressions, using the products selected for each row's fold."""

    def product_expr(rank: int) -> str:
        by_fold = {
            fold: " * ".join(pairs[rank]) if rank < len(pairs) else "0D"
            for fold, pairs in fit.pairs.items()
        }
        return switch_case("fold_no", by_fold)

    def zero_fill(expr: str) -> str:
        # Modulo infinity maps infinities to NaN and leaves other values unchanged. Referencing a window feature only
        # once lets Spark inline it here instead of computing it in a separate wide projection.
        return (
            f"coalesce(nanvl({expr} % double('inf'), 0D), 0D)"
            if expr in window_features
            else finite_or_zero(expr)
        )

    window_features = features.temporal(fit.spec.temporal, fit.spec.period)
    products = map(product_expr, range(max(map(len, fit.pairs.values()))))
    return [
        zero_fill(expr)
        for expr in (
            *fit.spec.columns,
            *products,
            *_derived_feature_exprs(fit.spec).values(),
        )
    ]


def _scaled_feature_exprs(fit: FeatureFit, exprs: Sequence[str]) -> list[str]:
    """Standardise the feature expressions with the scaling parameters of each row's fold."""
    identity_scaling = Scaling([0.0] * len(exprs), [1.0] * len(exprs))
    means, scales = (
        [
            switch_case("fold_no", dict(zip(fit.pairs, map(number, by_fold))))
            for by_fold in zip(*params)
        ]
        for params in zip(
            *(fit.scalings.get(fold, identity_scaling) for fold in fit.pairs)
        )
    )
    return [
        f"({expr} - {mean}) / {scale}"
        for expr, mean, scale in zip(exprs, means, scales)
    ]


def _assemble_features(fit: FeatureFit, windowed: DataFrame) -> DataFrame:
    """Replace the raw and window feature columns with a single ``features`` array."""
    exprs = _unscaled_feature_exprs(fit)
    first, *rest = _scaled_feature_exprs(fit, exprs) if fit.scalings else exprs
    # Spark interprets lambdas, so each feature gets its own expression. One identity lambda excludes this projection
    # from whole-stage code generation, which would put all features into one method too large for the JVM to compile.
    array_expr = f"concat(transform(array({first}), cell -> cell), {array_of(rest)})"
    return with_expr_columns(windowed, {"features": array_expr}).drop(
        *fit.spec.columns, *_derived_feature_exprs(fit.spec)
    )


def _fit_features(
    training: DataFrame, folds: Sequence[int], spec: FeatureSpec
) -> FeatureFit:
    unscaled_fit = FeatureFit(spec, select_pairs(training, folds, spec), {})
    return replace(
        unscaled_fit,
        scalings=fit_scaling(
            _assemble_features(unscaled_fit, training), F.col("features")
        ),
    )


def _select_model_inputs(rows: DataFrame, spec: FeatureSpec) -> DataFrame:
    input_columns = [*SERIES_KEYS, *TIME_ORDER, *spec.columns, *TARGETS]
    require_columns(rows, input_columns, "The training table")
    return rows.select(input_columns)


def build_feature_matrix(
    rows: DataFrame, split: Split, spec: FeatureSpec = DEFAULT_FEATURE_SPEC
) -> tuple[Matrix, FeatureFit]:
    """Build features for all folds at once. Validation windows look back into the same fold's training rows.

    Observations are deduplicated. `split` must be computed from distinct rows, but passing `rows` as stored, without
    deduplicating them first, saves a shuffle.
    """
    split_df = split.assign(_select_model_inputs(rows, spec))
    dedup_key = (*TIME_ORDER, "split_role")
    windowed = with_temporal_features(
        split_df, spec, ("fold_no", *SERIES_KEYS), dedup_key, store=materialize
    )
    fit = _fit_features(windowed.filter(TRAINING_FILTER), split.fold_numbers, spec)
    return Matrix(_assemble_features(fit, windowed), fit.names, split.fold_numbers), fit


class FeatureModel(SavableStage, Model):
    """Fitted transformer that adds a ``features`` array, using each series' historical tail as window lookback.

    If `vector_column` is set, `transform` also adds the features under that name as a ``pyspark.ml`` vector.
    """

    def __init__(
        self, fit: FeatureFit, tails: DataFrame, vector_column: str | None = None
    ):
        super().__init__()
        self.fitted = fit
        self.tails = tails
        self.vector_column = vector_column

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Add features to distinct rows, keyed by ``event_id`` if present and by ``obs_id`` otherwise.

        A series that contains the last observation of its stored tail is treated as the training history and is
        computed from its start, without the tail. This gives downstream pipeline stages their training features.
        """
        id_column = "event_id" if "event_id" in dataset.columns else "obs_id"
        require_columns(
            dataset,
            [id_column, *SERIES_KEYS, "tick", *self.fitted.spec.columns],
            "The table of new rows",
        )
        tails = materialize(self.tails)
        if id_column == "obs_id":
            latest_obs = project(
                tails.filter("age = 1"), [*SERIES_KEYS, "tick"], {"obs_id": "row_id"}
            )
            replayed_series = join_lookup(
                dataset.select(latest_obs.columns),
                latest_obs,
                latest_obs.columns,
                "left_semi",
            )
            tails = materialize(
                tails.join(
                    replayed_series.select(*SERIES_KEYS), list(SERIES_KEYS), "left_anti"
                )
            )
        rows = self.finish(continue_series(tails, dataset, id_column, self.fitted.spec))
        return (
            rows.withColumn(self.vector_column, array_to_vector(rows["features"]))
            if self.vector_column
            else rows
        )

    def transform_files(self, lines: DataFrame) -> DataFrame:
        """Compute features for accepted CSV lines. Each file extends the series tails independently, in line order."""
        keys = ("file_name", *SERIES_KEYS)
        tails = materialize(
            materialize(lines.select(*keys).distinct()).join(
                self.tails, list(SERIES_KEYS)
            )
        )
        in_line_order = project(
            lines,
            ["line_id", *keys, *self.fitted.spec.columns],
            {"_time": "tick", "tick": "0L"},
        )
        windowed = continue_series(
            tails, in_line_order, "line_id", self.fitted.spec, keys
        )
        return self.finish(windowed.drop("tick").withColumnRenamed("_time", "tick"))

    def finish(self, windowed: DataFrame) -> DataFrame:
        """Assemble the ``features`` array for rows whose window features are already computed."""
        return _assemble_features(
            self.fitted, with_expr_columns(windowed, {"fold_no": str(FINAL_FIT)})
        )

    def save_parts(self, spark: SparkSession, folder: str) -> dict:
        write_table(self.tails, f"{folder}/tails")
        self.fitted.save(spark, f"{folder}/features.json")
        return {"vector_column": self.vector_column}

    @classmethod
    def from_parts(
        cls, spark: SparkSession, folder: str, vector_column: str | None = None
    ) -> Self:
        fit = FeatureFit.load(spark, f"{folder}/features.json")
        return cls(
            fit,
            spark.read.parquet(require_artifact(spark, f"{folder}/tails")),
            vector_column,
        )


class FeatureEngineer(SavableStage, Estimator):
    """Estimator that fits a `FeatureModel` on a full, deduplicated history. Both can be saved as pipeline stages."""

    def __init__(
        self, spec: FeatureSpec = DEFAULT_FEATURE_SPEC, vector_column: str | None = None
    ):
        super().__init__()
        self.spec = spec
        self.vector_column = vector_column

    def save_parts(self, spark: SparkSession, folder: str) -> dict:
        return {"spec": asdict(self.spec), "vector_column": self.vector_column}

    @classmethod
    def from_parts(
        cls, spark: SparkSession, folder: str, spec: Mapping, vector_column: str | None
    ) -> Self:
        return cls(_spec_from_json(spec), vector_column)

    def fit_transform(self, history: DataFrame) -> tuple[FeatureModel, Matrix]:
        """Fit on `history` and return the model together with its training feature matrix."""
        rows = with_expr_columns(
            _select_model_inputs(history, self.spec),
            {"fold_no": str(FINAL_FIT), "split_role": "'train'"},
        )
        windowed = with_temporal_features(rows, self.spec, store=materialize)
        fit = _fit_features(windowed, [FINAL_FIT], self.spec)
        model = FeatureModel(
            fit, get_series_tails(windowed, self.spec), self.vector_column
        )
        return model, Matrix(_assemble_features(fit, windowed), fit.names, [FINAL_FIT])

    def _fit(self, dataset: DataFrame) -> FeatureModel:
        return self.fit_transform(dataset)[0]
