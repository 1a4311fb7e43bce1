"""Tests for boosted trees: parity with a sequential reference, pass counts and fault tolerance."""

from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark import TaskContext

from foldcast.models import boosting, learner, passes
from foldcast.models.binning import BinningKey, compute_quantile_edges, to_bins
from foldcast.models.boosting import BoostedTrees
from foldcast.models.learner import FitAssignment, fit_all
from foldcast.models.passes import Block
from foldcast.models.trees import Sample
from foldcast.operators.frames import with_expr_columns
from foldcast.schema import TARGETS
from foldcast.session import ship_package
from tests.matrices import (
    COLUMNS,
    collect_arrays,
    collect_predictions,
    get_split_rows,
    build_two_fold_matrix,
)

BASE_CONFIG = BoostedTrees(
    trees=15, max_depth=3, learning_rate=0.3, min_leaf_rows=60, bins=64
)
SUBSAMPLED_CONFIG = BoostedTrees(
    5,
    4,
    0.3,
    row_share=0.7,
    feature_share=0.6,
    min_leaf_rows=15,
    bins=16,
    l1=0.5,
    l2=3.0,
)


@pytest.fixture(scope="module")
def matrix(spark, learnable_dir):
    """Build a matrix of low-cardinality features to force duplicate quantiles and tied splits."""
    base_matrix = build_two_fold_matrix(spark, learnable_dir)
    discretize_expr = (
        "transform(features, x -> greatest(-20, least(20, rint(8 * x))) + 0D)"
    )
    return replace(
        base_matrix,
        rows=with_expr_columns(base_matrix.rows, {"features": discretize_expr}),
    )


@pytest.fixture
def shared_passes(monkeypatch) -> list:
    """Record the shard RDD of every pass that runs as a separate Spark job."""
    calls = []
    monkeypatch.setattr(boosting, "CHECKPOINT_PASSES", 9)
    monkeypatch.setattr(
        learner,
        "add_up",
        lambda shards, stats_fn: calls.append(shards)
        or passes.add_up(shards, stats_fn),
    )
    return calls


def with_sharding(settings: BoostedTrees) -> BoostedTrees:
    return replace(settings, shard_rows=1_100)


def candidate_splits(values: np.ndarray, bins: int) -> list[tuple[int, np.ndarray]]:
    """Return (feature, right-child mask) pairs: `>` for each quantile, plus `>=` for duplicate quantiles."""
    splits = []
    for feature, feature_values in enumerate(values):
        quantiles = np.sort(feature_values)[
            len(feature_values) * np.arange(1, bins) // bins
        ]
        for threshold, count in zip(*np.unique(quantiles, return_counts=True)):
            splits += [(feature, feature_values >= threshold)] * int(count > 1) + [
                (feature, feature_values > threshold)
            ]
    return splits


def fit_reference_tree(
    settings: BoostedTrees,
    splits: list,
    residuals: np.ndarray,
    row_mask: np.ndarray,
    depth: int,
    gains,
):
    """Fit a tree to the masked rows by trying every split and return its predictions. Accumulates per-feature `gains` in place."""

    def leaf_value(mask: np.ndarray) -> float:
        total = residuals[mask].sum()
        return (
            np.sign(total)
            * max(abs(total) - settings.l1, 0)
            / (mask.sum() + settings.l2)
        )

    def loss(mask: np.ndarray) -> float:
        value = leaf_value(mask)
        return (
            ((residuals[mask] - value) ** 2).sum()
            + 2 * settings.l1 * abs(value)
            + settings.l2 * value**2
        )

    min_rows = settings.min_leaf_rows
    max_rows = row_mask.sum() - settings.min_leaf_rows
    splits = [
        (feature, right)
        for feature, right in splits
        if min_rows <= right[row_mask].sum() <= max_rows
    ]
    split_gains = [
        round(loss(row_mask) - loss(row_mask & right) - loss(row_mask & ~right), 9)
        for _, right in splits
        if depth
    ]
    if max(split_gains, default=0) <= 0:
        return np.full(len(row_mask), leaf_value(row_mask))
    feature, right = splits[np.argmax(split_gains)]
    gains[feature] += max(split_gains)
    child_predictions = (
        fit_reference_tree(
            settings, splits, residuals, row_mask & side, depth - 1, gains
        )
        for side in (right, ~right)
    )
    return np.where(right, *child_predictions)


def assert_matches_reference(settings: BoostedTrees, matrix) -> None:
    models, (values, targets) = settings.fit(matrix.only([2])), collect_arrays(
        matrix, 2, "train"
    )
    row_hashes = (
        get_split_rows(matrix, 2, "train")
        .orderBy("obs_id")
        .selectExpr("xxhash64(obs_id)")
        .toArrow()[0]
        .to_numpy()
    )
    splits = candidate_splits(values, settings.bins)
    for name, predictions, target in zip(
        TARGETS, collect_predictions(settings, models, matrix, 2, "train"), targets
    ):
        expected = np.full(len(target), target.mean())
        gains = np.zeros(len(values))
        rate = settings.learning_rate
        for tree_no, step in zip(
            range(settings.trees), models[2].boosters[name].trace, strict=True
        ):
            sample = Sample.draw(
                [settings.seed, tree_no],
                len(values),
                settings.feature_share,
                settings.row_share,
            )
            row_mask = np.isin(
                np.arange(len(target)), sample.rows(row_hashes.view(np.uint64))
            )
            sampled_splits = [split for split in splits if split[0] in sample.features]
            expected += rate * fit_reference_tree(
                settings,
                sampled_splits,
                target - expected,
                row_mask,
                settings.max_depth,
                gains,
            )
            assert step.train_rmse == pytest.approx(
                np.sqrt(np.mean((target - expected) ** 2))
            )
        np.testing.assert_allclose(predictions, expected, atol=1e-9)
        importance = list(models[2].importance(name).values())
        np.testing.assert_allclose(importance, rate * (2 - rate) * gains, rtol=1e-6)
        if settings == BASE_CONFIG:
            assert sum(importance) == pytest.approx(
                len(target) * (target.var() - np.mean((target - predictions) ** 2))
            )


@pytest.mark.parametrize(
    "settings", [BASE_CONFIG, SUBSAMPLED_CONFIG], ids=["plain", "sampled and penalised"]
)
def test_predictions_rmse_and_gains_match_sequential_reference(matrix, settings):
    assert_matches_reference(settings, matrix)


def test_sharded_fit_matches_sequential_reference(matrix, shared_passes):
    assert_matches_reference(with_sharding(SUBSAMPLED_CONFIG), matrix)
    assert (
        len(shared_passes) == SUBSAMPLED_CONFIG.trees * SUBSAMPLED_CONFIG.max_depth + 2
    )


def test_samples_match_configured_fractions_and_vary_by_tree():
    row_hashes = np.random.default_rng(0).integers(2**64, size=50_000, dtype=np.uint64)
    first, second = (Sample.draw([42, tree_no], 109, 0.7, 0.7) for tree_no in range(2))
    assert len(set(first.features)) == 76 and set(first.features) != set(
        second.features
    )
    assert len(first.rows(row_hashes)) == pytest.approx(35_000, rel=0.02)
    assert len(
        np.intersect1d(first.rows(row_hashes), second.rows(row_hashes))
    ) == pytest.approx(24_500, rel=0.02)
    assert len(Sample.draw([42, 0], 109, 1.0, 1.0).rows(row_hashes)) == len(row_hashes)


def test_fit_all_shares_passes_and_matches_separate_fits(matrix, shared_passes):
    assignments = {
        "deep": FitAssignment(replace(SUBSAMPLED_CONFIG, trees=3), [1, 2]),
        "shallow": FitAssignment(replace(BASE_CONFIG, trees=5, max_depth=2), [2]),
    }
    joint_models = fit_all(
        matrix,
        {
            name: FitAssignment(with_sharding(config), folds)
            for name, (config, folds) in assignments.items()
        },
    )
    assert len(shared_passes) == 3 * SUBSAMPLED_CONFIG.max_depth + 2
    values, _ = collect_arrays(matrix, 2, "val")
    for name, (settings, folds) in assignments.items():
        separate_models = settings.fit(matrix.only(folds))
        assert list(joint_models[name]) == folds
        for fold_no in folds:
            np.testing.assert_allclose(
                joint_models[name][fold_no].predict(values),
                separate_models[fold_no].predict(values),
            )


def test_fit_recovers_from_cache_loss_and_task_failures_and_removes_checkpoints(
    matrix, monkeypatch
):
    settings, (values, _), checkpoints = (
        replace(SUBSAMPLED_CONFIG, trees=3, max_depth=2),
        collect_arrays(matrix, 2, "val"),
        set(),
    )

    def fail_first_attempt(shards):
        if (
            TaskContext.get().partitionId() == 1
            and TaskContext.get().attemptNumber() == 0
        ):
            raise RuntimeError("This failure is made up for the test.")
        return shards

    def aggregate_without_cache(shards, stats_fn):
        sums = passes.add_up(
            shards.unpersist(blocking=True).mapPartitions(fail_first_attempt), stats_fn
        )
        checkpoints.add(shards.getCheckpointFile())
        return sums

    monkeypatch.setattr(boosting, "CHECKPOINT_PASSES", 3)
    monkeypatch.setattr(learner, "add_up", aggregate_without_cache)
    actual = with_sharding(settings).fit(matrix.only([2]))[2].predict(values)
    monkeypatch.undo()
    np.testing.assert_allclose(
        actual, settings.fit(matrix.only([2]))[2].predict(values)
    )
    assert [Path(urlparse(uri).path).exists() for uri in checkpoints - {None}] == [
        False
    ] * 3


def test_bin_edges_are_exact_quantiles_and_isolate_frequent_values(spark):
    rng = np.random.default_rng(1)
    size = 1_000
    float32_max = np.finfo(np.float32).max
    rare_zeros = rng.random(size) > 0.01
    extremes = rng.choice([-float32_max, -0.0, 0.0, float32_max], size)
    values = np.float32(
        [rng.standard_cauchy(size), rng.normal(1_000, 1, size), rare_zeros, extremes]
    )
    blocks = [
        Block(1, True, None, chunk, None) for chunk in np.array_split(values, 3, axis=1)
    ]
    ship_package(spark)
    shards = spark.sparkContext.parallelize(
        [*blocks, Block(1, False, None, -values, None)], 2
    )
    edges = compute_quantile_edges(shards, {BinningKey(1, 16): size}, len(values))[
        1, 16
    ]
    np.testing.assert_array_equal(
        edges[:2], np.sort(values[:2])[:, size * np.arange(1, 16) // 16]
    )
    assert [len(set(feature_bins)) for feature_bins in to_bins(values, edges)] == [
        16,
        16,
        2,
        3,
    ]


def test_constant_target_produces_no_splits(matrix):
    model = SUBSAMPLED_CONFIG.fit(
        replace(matrix, rows=with_expr_columns(matrix.rows, {"y1": "0.1D"})).only([1])
    )[1]
    assert model.importance("y1") == dict.fromkeys(COLUMNS, 0)
    np.testing.assert_allclose(
        model.predict(collect_arrays(matrix, 1, "val")[0])[0], 0.1
    )


@pytest.mark.parametrize(
    "change",
    [{"bins": 257}, {"max_depth": 13}, {"l2": -1}, {"row_share": 0}, {"trees": 0}],
)
def test_rejects_out_of_range_settings(change):
    with pytest.raises(ValueError):
        BoostedTrees(**change)
