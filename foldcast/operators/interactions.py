"""Select interaction features (pairwise products) by their mutual information with the targets."""

from collections.abc import Mapping, Sequence
from itertools import combinations, product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from foldcast.functions.features import product_feature_names
from foldcast.operators.binned_information import (
    EQUAL_FREQUENCY,
    EQUAL_WIDTH,
    InteractionCandidate,
)
from foldcast.operators.correlation import screen_features
from foldcast.operators.frames import with_expr_columns
from foldcast.operators.neighbors import neighbor_information
from foldcast.schema import require_columns
from foldcast.session import create_local_df
from foldcast.settings import DEFAULT_FEATURE_SPEC, FeatureSpec

_ESTIMATORS = {
    "width": EQUAL_WIDTH.information,
    "quantile": EQUAL_FREQUENCY.information,
    "neighbors": neighbor_information,
}

# Weight of each target's mutual information in a pair's score, by pair group.
TARGET_WEIGHTS = {
    "non_temporal": {"y1": 1.0},
    "temporal": {"y2": 1.1},
    "cross": {"y1": 0.5, "y2": 0.5},
}


class ScoredPair(NamedTuple):
    feature_1: str
    feature_2: str
    pair_group: str
    score: float


# Fold number -> pairs in descending score order.
Ranking = Mapping[int, Sequence[ScoredPair]]


def _list_candidate_pairs(spec: FeatureSpec) -> list[tuple[str, str, str]]:
    return [
        *(
            (*pair, "non_temporal")
            for pair in combinations(sorted(spec.non_temporal), 2)
        ),
        *((*pair, "temporal") for pair in combinations(sorted(spec.temporal), 2)),
        *((*pair, "cross") for pair in product(spec.non_temporal, spec.temporal)),
    ]


def rank_pairs_by_fold(
    training: DataFrame, spec: FeatureSpec = DEFAULT_FEATURE_SPEC
) -> Ranking:
    """Score and rank all pairwise products per ``fold_no``. Missing products and targets are treated as 0."""
    candidates = [
        (a, b, target)
        for a, b, group in _list_candidate_pairs(spec)
        for target in TARGET_WEIGHTS[group]
    ]
    mutual_info = (
        _ESTIMATORS[spec.estimator](training, candidates) if candidates else {}
    )
    return {
        fold_no: _rank_by_score(estimates, spec)
        for fold_no, estimates in sorted(mutual_info.items())
    }


def rank_pairs(
    df: DataFrame, spec: FeatureSpec = DEFAULT_FEATURE_SPEC
) -> Sequence[ScoredPair]:
    """Rank all pairwise products with `rank_pairs_by_fold`, treating the whole DataFrame as one fold."""
    return rank_pairs_by_fold(with_expr_columns(df, {"fold_no": "0"}), spec).get(
        0
    ) or _rank_by_score({}, spec)


def _rank_by_score(
    mutual_info: Mapping[InteractionCandidate, float], spec: FeatureSpec
) -> list[ScoredPair]:
    def score_pair(a: str, b: str, group: str) -> float:
        return sum(
            weight * mutual_info.get((a, b, target), 0.0)
            for target, weight in TARGET_WEIGHTS[group].items()
        )

    scored_pairs = [
        ScoredPair(*candidate, score_pair(*candidate))
        for candidate in _list_candidate_pairs(spec)
    ]
    return sorted(
        scored_pairs,
        key=lambda pair: (round(pair.score, 12), pair.feature_1, pair.feature_2),
        reverse=True,
    )


def select_pairs(
    training: DataFrame, folds: Sequence[int], spec: FeatureSpec = DEFAULT_FEATURE_SPEC
) -> dict[int, list[tuple[str, str]]]:
    """Select the top `spec.products` pairs per fold, excluding features that fail the optional correlation screen."""
    ranking = dict.fromkeys(folds, _rank_by_score({}, spec)) | rank_pairs_by_fold(
        training, spec
    )
    excluded = set()
    if spec.min_correlation is not None:
        screening_df = screen_features(
            training, spec.columns, list(ranking), spec.min_correlation
        )
        excluded = {
            (row.fold_no, row.feature_name)
            for row in screening_df.filter("NOT kept").collect()
        }
    return {
        fold_no: [
            (a, b)
            for a, b, *_ in pairs
            if excluded.isdisjoint([(fold_no, a), (fold_no, b)])
        ][: spec.products]
        for fold_no, pairs in ranking.items()
    }


def build_ranking_table(spark: SparkSession, ranking: Ranking, top_n: int) -> DataFrame:
    """Return one row per fold and pair with its ``rank_no``, marking each fold's first `top_n` as ``selected``."""
    return create_local_df(
        spark,
        [
            (fold, *pair, rank, rank <= top_n)
            for fold, pairs in ranking.items()
            for rank, pair in enumerate(pairs, 1)
        ],
        "fold_no int, feature_1 string, feature_2 string, pair_group string, score double, rank_no int, "
        "selected boolean",
    )


def with_products(df: DataFrame, pairs: Sequence[Sequence[str]] | None) -> DataFrame:
    """Add one product column per pair (``product_01``, ...), recording the source pair in the column metadata."""
    if not pairs:
        raise ValueError(
            "No pairs have been selected yet; rank them first and pass the best ones."
        )
    require_columns(
        df, sorted({name for pair in pairs for name in pair}), "The feature table"
    )
    product_columns = (
        (df[first] * df[second]).alias(name, metadata={"pair": [first, second]})
        for name, (first, second) in zip(product_feature_names(len(pairs)), pairs)
    )
    return df.select("*", *product_columns)
