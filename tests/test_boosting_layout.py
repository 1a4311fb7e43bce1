"""Tests for how boosting partitions rows across tasks, and for the fast paths used on large shards."""

import numpy as np
import pyarrow as pa
import pytest

from foldcast.models import boosting, learner, passes, trees
from foldcast.models.binning import BinningKey
from foldcast.models.boosting import BoostedTrees
from foldcast.models.trees import NO_SPLIT, PassRequest, Sample, Shard, Tree
from foldcast.operators.batches import chunk_by_key
from tests.matrices import collect_arrays, build_two_fold_matrix

SHARDED_CONFIG = BoostedTrees(trees=2, max_depth=2, shard_rows=40)


@pytest.fixture(scope="module")
def matrix(spark, learnable_dir):
    return build_two_fold_matrix(spark, learnable_dir)


def spy_on_passes(monkeypatch, inspect_fn) -> list:
    recorded = []

    def add_up_spy(shards, stats_fn):
        sums = passes.add_up(shards, stats_fn)
        recorded.append(inspect_fn(shards))
        return sums

    monkeypatch.setattr(learner, "add_up", add_up_spy)
    return recorded


def make_random_tree(rng: np.random.Generator, depth: int, num_features: int) -> Tree:
    thresholds = np.uint8(rng.choice([*range(31), NO_SPLIT], 2**depth - 1))
    return Tree(
        np.int32(rng.integers(num_features, size=len(thresholds))),
        thresholds,
        rng.normal(size=2**depth),
    )


def traverse_tree(tree: Tree, values: np.ndarray) -> np.ndarray:
    node = np.zeros(values.shape[1], int)
    while node[0] < len(tree.cuts):
        node = (
            2 * node
            + 1
            + (values[tree.features[node], np.arange(len(node))] > tree.cuts[node])
        )
    return tree.leaves[node - len(tree.cuts)]


def test_rows_are_not_shuffled_before_binning(matrix, monkeypatch):
    lineages = spy_on_passes(monkeypatch, lambda shards: shards.toDebugString())
    SHARDED_CONFIG.fit(matrix)
    assert b"Shuffled" not in lineages[0]


def test_partitions_are_balanced_and_capped_at_default_parallelism(
    spark, matrix, monkeypatch
):
    def count_training_rows_per_partition(shards) -> list:
        return shards.mapPartitions(
            lambda partition: [
                sum(len(shard.draws) for shard in partition if shard.trains)
            ]
        ).collect()

    monkeypatch.setattr(learner, "shuffle_width", lambda _: 200)
    row_counts = spy_on_passes(monkeypatch, count_training_rows_per_partition)
    SHARDED_CONFIG.fit(matrix)
    assert len(row_counts[-1]) <= spark.sparkContext.defaultParallelism
    assert sum(row_counts[-1]) == sum(row_counts[0]) and max(row_counts[-1]) - min(
        row_counts[-1]
    ) <= len(row_counts[-1])


def test_merged_shard_size_is_bounded(matrix, monkeypatch):
    sizes = spy_on_passes(
        monkeypatch, lambda shards: shards.map(lambda shard: len(shard.draws)).collect()
    )
    SHARDED_CONFIG.fit(matrix)
    assert (
        max(sizes[0])
        <= SHARDED_CONFIG.shard_rows
        < max(sizes[-1])
        <= boosting.MAX_MERGED_SHARDS * SHARDED_CONFIG.shard_rows
    )
    assert sum(sizes[-1]) == sum(sizes[0])


def test_updates_between_checkpoints_survive_cache_loss(matrix, monkeypatch):
    settings, (values, _) = BoostedTrees(
        trees=4, max_depth=2, shard_rows=500
    ), collect_arrays(matrix, 2, "val")
    expected = BoostedTrees(trees=4, max_depth=2).fit(matrix)[2].predict(values)
    monkeypatch.setattr(boosting, "UPDATE_PASSES", 2)
    monkeypatch.setattr(boosting, "CHECKPOINT_PASSES", 6)
    shard_rdds = spy_on_passes(
        monkeypatch, lambda shards: shards.unpersist(blocking=True)
    )
    np.testing.assert_allclose(settings.fit(matrix)[2].predict(values), expected)
    assert [rdd.isCheckpointed() for rdd in dict.fromkeys(shard_rdds[1:])] == [
        True,
        False,
        False,
        True,
        False,
    ]


@pytest.mark.parametrize("depth", [0, 1, 3, 6, 8, 9])
def test_tree_predictions_match_reference_traversal(depth):
    rng = np.random.default_rng(depth)
    tree = make_random_tree(rng, depth, 5)
    values = rng.integers(32, size=(5, 40_000), dtype=np.uint8)
    np.testing.assert_array_equal(tree.predict(values), traverse_tree(tree, values))
    for row_indices in (np.arange(0, 40_000, step) for step in (2, 1_000)):
        np.testing.assert_array_equal(
            tree.predict(values, row_indices), traverse_tree(tree, values)[row_indices]
        )


@pytest.mark.parametrize("depths", [[], [1], [6, 1, 8, 3, 6], [2, 9], [0, 2]])
def test_booster_sums_tree_predictions_and_skips_traversal_for_shallow_trees(
    depths, monkeypatch
):
    rng = np.random.default_rng(len(depths))
    float32_max = np.finfo(np.float32).max
    edges = np.sort(rng.normal(size=(5, 31)).astype(np.float32))
    values = rng.choice(
        np.float32([*edges.ravel(), -float32_max, float32_max, np.nan]), (5, 1_000)
    )
    ensemble = [make_random_tree(rng, depth, 5).on_values(edges) for depth in depths]
    monkeypatch.setattr(trees, "_OUTCOME_BYTES", 40_000)
    if set(depths) <= set(range(1, 9)):
        monkeypatch.delattr(Tree, "leaf_numbers")
    expected = sum(
        (traverse_tree(tree, values) for tree in ensemble), np.full(1_000, 0.5)
    )
    np.testing.assert_array_equal(
        boosting.Booster(0.5, ensemble, [], []).predict(values), expected
    )


@pytest.mark.parametrize("size", [300, 30_000])
def test_histograms_match_bincount_for_small_and_large_shards(size):
    rng = np.random.default_rng(size)
    binning_key = BinningKey(1, 32)
    binned = rng.integers(32, size=(7, size), dtype=np.uint8)
    residuals = rng.normal(size=size)
    routing_tree = Tree(
        np.int32([0, 1, 2]), np.uint8([15, 15, 15]), np.array([1, -1, -1, 0])
    )
    pending_tree = make_random_tree(rng, 3, 7)
    sample = Sample.draw([0], 7, 0.7, 0.7)
    shard = Shard(
        True,
        rng.integers(2**64, size=size, dtype=np.uint64),
        {binning_key: binned},
        {0: residuals},
    )
    ((_, histograms),) = trees.answer(
        {0: PassRequest(binning_key, [pending_tree], False, sample, routing_tree)},
        [shard],
    )
    updated_residuals = residuals - traverse_tree(pending_tree, binned)
    for slot in range(2):
        row_indices = np.intersect1d(
            sample.rows(shard.draws),
            np.flatnonzero(traverse_tree(routing_tree, binned) == slot),
        )
        for i, feature_bins in enumerate(binned[sample.features][:, row_indices]):
            np.testing.assert_array_equal(
                histograms[0, slot, i], np.bincount(feature_bins, minlength=32)
            )
            np.testing.assert_allclose(
                histograms[1, slot, i],
                np.bincount(feature_bins, updated_residuals[row_indices], 32),
                atol=1e-9,
            )


@pytest.mark.parametrize("bins", [32, 256])
@pytest.mark.parametrize("row_share", [0.95, 1.0])
def test_boosters_with_same_features_reuse_feature_pairs(bins, row_share, monkeypatch):
    rng = np.random.default_rng(bins)
    binning_key = BinningKey(1, bins)
    size = 80_000
    original_pair_up = trees._pair_up
    calls = []
    monkeypatch.setattr(
        trees, "_pair_up", lambda *args: calls.append(1) or original_pair_up(*args)
    )
    binned = rng.integers(bins, size=(7, size), dtype=np.uint8)
    residuals = rng.normal(size=(3, size))
    root = Tree(np.int32([]), np.uint8([]), np.array([0]))
    samples = [Sample.draw([seed], 7, 0.7, row_share) for seed in (0, 0, 1)]
    shard = Shard(
        True,
        rng.integers(2**64, size=size, dtype=np.uint64),
        {binning_key: binned},
        dict(enumerate(residuals)),
    )
    results = dict(
        trees.answer(
            {
                i: PassRequest(binning_key, [], False, sample, root)
                for i, sample in enumerate(samples)
            },
            [shard],
        )
    )
    assert len(calls) == 2
    for booster_no, sample in enumerate(samples):
        row_indices, (counts, sums) = (
            sample.rows(shard.draws),
            results[booster_no, "histograms"],
        )
        for i, feature_bins in enumerate(binned[sample.features][:, row_indices]):
            np.testing.assert_array_equal(
                counts[0, i], np.bincount(feature_bins, minlength=bins)
            )
            np.testing.assert_allclose(
                sums[0, i],
                np.bincount(feature_bins, residuals[booster_no, row_indices], bins),
                atol=1e-9,
            )


def test_chunk_by_key_preserves_rows_and_order_for_interleaved_keys():
    batches = pa.table({"key": np.arange(25) % 2, "value": np.arange(25)}).to_batches(
        11
    )
    chunks = [
        (key, chunk["value"].to_pylist())
        for key, chunk in chunk_by_key(batches, "key", 4)
    ]
    assert [values for key, values in chunks if key == 0] == [
        [0, 2, 4, 6],
        [8, 10, 12, 14],
        [16, 18, 20, 22],
        [24],
    ]
    assert [values for key, values in chunks if key == 1] == [
        [1, 3, 5, 7],
        [9, 11, 13, 15],
        [17, 19, 21, 23],
    ]
