"""Gradient-boosted trees with squared error loss, trained on histograms that Spark aggregates over all rows.

A booster starts from the target mean and fits each tree to the current residuals, scaled by the learning rate. Each
tree level takes one pass over the data, and all folds, targets and configurations fitted together share those passes.
Boosters advance and finish independently, so a run takes as many passes as its longest-running booster.

Because there are many short passes, the binned rows are first ordered by fold and repartitioned evenly into one
partition per core. Each task then returns histograms for only one or two folds, and a pass is a single stage. If the
shared directory is mounted, the bins are written there once and memory-mapped, so passes, caches and checkpoints
transfer only the residuals. The residuals are also memory-mapped when a task has many of them.

If the training and validation splits of every fold each fit in one shard, no cross-task aggregation is needed. The
same passes then run in a single Spark job instead of one job per pass, and produce the same trees.

Spark ML's ``GBTRegressor`` would scan the data separately for each booster. It also applies no shrinkage to its first
tree and has no patience setting for early stopping.
"""

from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, starmap
from math import ceil, inf, sqrt
from operator import attrgetter
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.sql import SparkSession

from foldcast.models.binning import MAX_BINS, BinningKey, compute_quantile_edges
from foldcast.models.learner import (
    ArrayLearner,
    FitAssignment,
    ShardCache,
    build_partition_blocks,
)
from foldcast.models.passes import Block, LocalShards, target_moments
from foldcast.models.trees import (
    PassRequest,
    Sample,
    TreeBuilder,
    Shard,
    TreeParams,
    BoosterInit,
    Tree,
    add_predictions,
    answer,
    catch_up,
    coalesce_shards,
    settle,
    to_shard,
)
from foldcast.operators.feature_matrix import Matrix
from foldcast.schema import TARGETS
from foldcast.sources.files import read_json, write_json

# Caps histogram size per level: 57 MB for a booster with 109 features of 32 bins, versus 0.9 MB at depth 6.
MAX_DEPTH = 12
# Tasks apply the latest trees on the fly. Cached residuals are updated and checkpointed at these pass intervals.
UPDATE_PASSES = 12
CHECKPOINT_PASSES = 60
# Above this many rows per core, a pass uses multiple tasks per core.
ROWS_PER_TASK = 1_500_000
# A task merges up to this many shards, so even deep levels have enough rows to histogram two features in one scan.
MAX_MERGED_SHARDS = 6
# Above this many residuals per task, writing memory-mapped files on each update is cheaper than serializing each pass.
MAX_SERIALIZED_RESIDUALS = 1_000_000


class IterationMetrics(NamedTuple):
    """Row counts and RMSE after a boosting iteration. `val_rmse` is None if there are no validation rows."""

    train_rows: int
    train_rmse: float
    val_rows: int
    val_rmse: float | None


class Booster(NamedTuple):
    """The model for one target. `trace` holds the metrics of every iteration, including those after the best one.

    `gains` holds each feature's total reduction in squared error, measured on the rows sampled for each tree.
    """

    mean: float
    trees: Sequence[Tree]
    gains: Sequence[float]
    trace: Sequence[IterationMetrics]

    @property
    def size(self) -> int:
        return len(self.trees)

    def predict(self, values: np.ndarray) -> np.ndarray:
        return add_predictions(
            self.trees, values, np.full(values.shape[1], self.mean, float)
        )


@dataclass(frozen=True)
class BoostedModel:
    features: Sequence[str]
    boosters: Mapping[str, Booster]

    def predict(self, values: np.ndarray) -> np.ndarray:
        values = np.ascontiguousarray(values)
        return np.array([booster.predict(values) for booster in self.boosters.values()])

    def importance(self, target: str) -> dict[str, float]:
        """Return gain-based feature importance: the reduction in training squared error from each feature's splits."""
        return dict(zip(self.features, self.boosters[target].gains))


@dataclass(frozen=True)
class BoostedTrees(ArrayLearner):
    """Trains one booster per target. Features are split into `bins` quantile bins, and every edge is a candidate split.

    Each tree samples a `row_share` fraction of the rows and a `feature_share` fraction of the features. `l1` and `l2`
    regularize the leaf values. Given `patience` and validation rows, training stops early after that many consecutive
    trees without a lower validation error, and the model is truncated to its best iteration. A fold with no training
    rows predicts 0.

    Rows are packed into shards of at most `shard_rows`, and each task merges a few of them. This affects only how the
    work is partitioned, never the fitted model.
    """

    trees: int = 300
    max_depth: int = 6
    learning_rate: float = 0.03
    row_share: float = 1.0
    feature_share: float = 1.0
    min_leaf_rows: int = 20
    bins: int = 32
    patience: int | None = None
    l1: float = 0.0
    l2: float = 0.0
    shard_rows: int = 32_768
    seed: int = 42

    def __post_init__(self):
        if not all(
            0 < fraction <= 1
            for fraction in (self.learning_rate, self.row_share, self.feature_share)
        ):
            raise ValueError("The rate and the shares must lie in (0, 1].")
        if min(self.trees, self.min_leaf_rows, self.shard_rows) < 1:
            raise ValueError("It takes a tree, and a row per leaf and shard.")
        if min(self.l1, self.l2, self.patience or 0, self.seed) < 0:
            raise ValueError(
                "The penalties, the patience and the seed must not be negative."
            )
        if not (1 <= self.max_depth <= MAX_DEPTH and 2 <= self.bins <= MAX_BINS):
            raise ValueError(
                f"A tree has 1 to {MAX_DEPTH} levels, and a feature 2 to {MAX_BINS} bins."
            )

    def fit(self, matrix: Matrix) -> dict[int, BoostedModel]:
        return self.fit_together(matrix, {self: FitAssignment(self, matrix.folds)})[
            self
        ]

    @classmethod
    def fit_together(
        cls, matrix: Matrix, assignments: Mapping[Hashable, FitAssignment]
    ) -> dict[Hashable, dict]:
        """Train the boosters of all assignments in shared passes, with the same results as fitting each separately."""
        boosters = _fit_boosters(
            matrix.only({fold for _, folds in assignments.values() for fold in folds}),
            assignments,
        )
        untrained = Booster(0.0, [], [0.0] * len(matrix.names), [])

        def build_model(name: Hashable, fold_no: int) -> BoostedModel:
            return BoostedModel(
                list(matrix.names),
                {y: boosters.get((name, fold_no, y), untrained) for y in TARGETS},
            )

        return {
            name: {fold: build_model(name, fold) for fold in folds}
            for name, (_, folds) in assignments.items()
        }

    def save(self, spark: SparkSession, model: BoostedModel, folder: str) -> None:
        for target, booster in model.boosters.items():
            trees = [
                {name: array.tolist() for name, array in tree._asdict().items()}
                for tree in booster.trees
            ]
            record = {
                "features": model.features,
                **booster._replace(trees=trees)._asdict(),
            }
            write_json(spark, f"{folder}/{target}.json", record, None)

    def load(self, spark: SparkSession, folder: str) -> BoostedModel:
        records = {
            target: read_json(spark, f"{folder}/{target}.json") for target in TARGETS
        }
        return BoostedModel(
            records[TARGETS[0]]["features"],
            {y: _booster_from_record(record) for y, record in records.items()},
        )


DEEP_TREES = BoostedTrees(
    300, 6, 0.03, row_share=0.7, feature_share=0.7, min_leaf_rows=50, patience=10
)
SHALLOW_TREES = BoostedTrees(
    250, 5, 0.05, row_share=0.8, feature_share=0.8, min_leaf_rows=5
)


def _booster_from_record(record: Mapping) -> Booster:
    trees = [
        Tree(np.int32(t["features"]), np.float32(t["cuts"]), np.float64(t["leaves"]))
        for t in record["trees"]
    ]
    return Booster(
        record["mean"],
        trees,
        record["gains"],
        [IterationMetrics(*metrics) for metrics in record["trace"]],
    )


class _BoosterState:
    """Training state of one booster. The pass that builds a tree's root histogram also evaluates the previous tree."""

    def __init__(self, params: BoostedTrees, start: BoosterInit, width: int):
        self.settings = params
        self.start = start
        self._width = width
        self._trees: list[Tree] = []
        self._gains: list[np.ndarray] = []
        self._trace: list[IterationMetrics] = []
        self._cached = 0
        self._best_size = 0
        self._best_error = inf
        self._sapling = self._plant()

    def _plant(self) -> TreeBuilder | None:
        params = self.settings
        if len(self._trees) == params.trees:
            return None
        sample = Sample.draw(
            [params.seed, len(self._trees)],
            self._width,
            params.feature_share,
            params.row_share,
        )
        tree_params = TreeParams(
            params.max_depth, params.min_leaf_rows, params.l1, params.l2
        )
        return TreeBuilder(tree_params, sample, self._width)

    def request(self) -> PassRequest:
        request = PassRequest(
            self.start.grid,
            self._trees[self._cached :],
            len(self._trace) < len(self._trees),
        )
        if not self._sapling:
            return request
        return request._replace(
            sample=self._sapling.sample, router=self._sapling.router()
        )

    def hand_over(self) -> PassRequest:
        """Return a request with the trees not yet applied to the cached residuals, and mark them as applied."""
        pending_trees, self._cached = self._trees[self._cached :], len(self._trees)
        return PassRequest(self.start.grid, pending_trees)

    def advance(
        self,
        train: np.ndarray | None,
        val: np.ndarray | None,
        histograms: np.ndarray | None,
    ) -> bool:
        """Update the state with the aggregates computed for `request`, and return whether another pass is needed."""
        if train is not None:
            self._note_errors(
                IterationMetrics(
                    *_compute_count_and_rmse(train), *_compute_count_and_rmse(val)
                )
            )
        if not self._sapling or len(self._trace) - self._best_size >= (
            self.settings.patience or inf
        ):
            return False
        self._sapling.add_level(histograms)
        if self._sapling.grown:
            tree = self._sapling.tree
            learning_rate = self.settings.learning_rate
            self._trees.append(tree._replace(leaves=learning_rate * tree.leaves))
            self._gains.append(
                learning_rate * (2 - learning_rate) * self._sapling.gains
            )
            self._sapling = self._plant()
        return True

    def _note_errors(self, errors: IterationMetrics) -> None:
        self._trace.append(errors)
        if (
            not self.settings.patience
            or errors.val_rmse is None
            or errors.val_rmse < self._best_error
        ):
            self._best_size, self._best_error = len(self._trace), errors.val_rmse

    def booster(self, edges: Mapping[BinningKey, np.ndarray]) -> Booster:
        trees = [
            tree.on_values(edges[self.start.grid])
            for tree in self._trees[: self._best_size]
        ]
        gains = sum(self._gains[: self._best_size], np.zeros(self._width))
        return Booster(self.start.mean, trees, gains.tolist(), self._trace)


def _compute_count_and_rmse(
    count_and_sse: np.ndarray | None,
) -> tuple[int, float | None]:
    if count_and_sse is None:
        return 0, None
    row_count, sse = count_and_sse
    return int(row_count), sqrt(sse / row_count)


def _fit_boosters(
    matrix: Matrix, assignments: Mapping[Hashable, FitAssignment]
) -> dict[tuple, Booster]:
    """Fit one booster per (assignment, fold, target), skipping folds with no training rows."""
    num_features = len(matrix.names)
    states = {}
    train_counts = {}
    shard_rows = min(params.shard_rows for params, _ in assignments.values())
    blocks = build_partition_blocks(matrix, shard_rows).map(_to_feature_major)
    with ShardCache(matrix.rows.sparkSession, blocks) as cache:
        moments = cache.add_up(target_moments)
        for name, (params, folds) in assignments.items():
            for fold_no in moments.keys() & folds:
                binning_key, (counts, sums, _) = (
                    BinningKey(fold_no, params.bins),
                    moments[fold_no],
                )
                train_counts[binning_key] = int(counts[0])
                for target_no, mean in enumerate((sums / counts).tolist()):
                    states[name, fold_no, TARGETS[target_no]] = _BoosterState(
                        params, BoosterInit(binning_key, target_no, mean), num_features
                    )
        if not states:
            return {}
        layout = _ShardLayout(cache.shards, shard_rows)
        edges, states_by_id = compute_quantile_edges(
            cache.shards, train_counts, num_features
        ), dict(enumerate(states.values()))
        make_shard = partial(
            to_shard,
            {booster_id: state.start for booster_id, state in states_by_id.items()},
            edges,
        )
        if layout.largest_side > shard_rows:
            cache.deal(partial(layout.address, make_shard), layout.tasks)
            num_residuals = sum(layout.fold_rows[fold_no] for _, fold_no, _ in states)
            residual_store = (
                cache.keeper(lasting=False)
                if num_residuals > MAX_SERIALIZED_RESIDUALS * layout.tasks
                else None
            )
            cache.rewrite(
                partial(
                    settle,
                    cache.keeper(lasting=True),
                    residual_store,
                    MAX_MERGED_SHARDS * shard_rows,
                )
            )
            _train_boosters(
                cache, states_by_id, UPDATE_PASSES, mapped=residual_store is not None
            )
        else:
            states_by_id = _train_boosters_in_tasks(
                cache.shards.map(make_shard), states_by_id, shard_rows
            )
    return {
        key: states_by_id[booster_id].booster(edges)
        for booster_id, key in enumerate(states)
    }


def _to_feature_major(block: Block) -> Block:
    return block._replace(features=np.ascontiguousarray(block.features))


class _ShardLayout:
    """Orders rows by fold and splits them into equal ranges, one per task, separately for training and validation."""

    def __init__(self, blocks: RDD, shard_rows: int):
        row_counts = sorted(blocks.mapPartitionsWithIndex(self._count).collect())
        self._firsts = {}
        self._totals = Counter()
        self.fold_rows = Counter()
        split_sizes = Counter()
        for (is_train, fold_no, source), num_rows in row_counts:
            self._firsts[is_train, fold_no, source] = self._totals[is_train]
            self._totals[is_train] += num_rows
            self.fold_rows[fold_no] += num_rows
            split_sizes[is_train, fold_no] += num_rows
        num_cores = blocks.context.defaultParallelism
        num_rows = split_sizes.total()
        self.largest_side = max(split_sizes.values())
        self.tasks = min(
            ceil(num_rows / shard_rows),
            num_cores * ceil(num_rows / num_cores / ROWS_PER_TASK),
        )

    @staticmethod
    def _count(source: int, blocks: Iterable[Block]) -> Iterable:
        row_counts = Counter()
        for block in blocks:
            row_counts[block.trains, block.fold_no, source] += len(block.draws)
        return row_counts.items()

    def address(
        self, make_shard: Callable[[Block], Shard], source: int, blocks: Iterable[Block]
    ) -> Iterator:
        """Split the blocks of partition `source` into shards keyed by (new partition, training flag, row offset)."""
        rows_seen = Counter()
        for block in blocks:
            key = (block.trains, block.fold_no, source)
            size = len(block.draws)
            offset = self._firsts.get(key, 0) + rows_seen[key]
            rows_per_task = ceil(self._totals[block.trains] / self.tasks)
            rows_seen[key] += size
            for task in range(
                offset // rows_per_task, (offset + size - 1) // rows_per_task + 1
            ):
                row_slice = slice(
                    max(0, task * rows_per_task - offset),
                    (task + 1) * rows_per_task - offset,
                )
                sub_block = Block(
                    *block[:2],
                    block.draws[row_slice],
                    block.features[:, row_slice],
                    block.targets[:, row_slice],
                )
                yield (
                    task % self.tasks,
                    block.trains,
                    offset + row_slice.start,
                ), make_shard(sub_block)


def _train_boosters(
    shards: ShardCache | LocalShards,
    active_states: Mapping[int, _BoosterState],
    passes_per_update: int,
    mapped: bool = False,
) -> None:
    """Run passes until all boosters finish.

    With `mapped` residuals, a checkpoint contains only file paths, so every update is checkpointed.
    """
    for pass_no in count(1):
        sums = shards.add_up(
            partial(
                answer,
                {
                    booster_id: state.request()
                    for booster_id, state in active_states.items()
                },
            )
        )
        active_states = {
            booster_id: state
            for booster_id, state in active_states.items()
            if state.advance(
                *(
                    sums.get((booster_id, stat))
                    for stat in ("train", "val", "histograms")
                )
            )
        }
        if not active_states:
            return
        should_checkpoint = pass_no % CHECKPOINT_PASSES == 0
        if should_checkpoint or pass_no % passes_per_update == 0:
            updates = {
                booster_id: state.hand_over()
                for booster_id, state in active_states.items()
            }
            residual_store = shards.keeper(lasting=False) if mapped else None
            shards.rewrite(
                partial(catch_up, updates, residual_store), should_checkpoint or mapped
            )


def _train_boosters_in_tasks(
    shards: RDD, states: Mapping[int, _BoosterState], shard_rows: int
) -> dict[int, _BoosterState]:
    """Run each booster's passes locally in a single task, for folds whose splits each fit in one shard."""

    def train_booster(
        booster_id: int, booster_shards: Iterable[Shard]
    ) -> tuple[int, _BoosterState]:
        merged_shards = coalesce_shards(
            shard_rows, sorted(booster_shards, key=attrgetter("trains"))
        )
        _train_boosters(
            LocalShards(merged_shards),
            {booster_id: states[booster_id]},
            passes_per_update=1,
        )
        return booster_id, states[booster_id]

    shards_by_booster = shards.flatMap(
        lambda shard: ((booster_id, shard) for booster_id in shard.residuals)
    ).groupByKey(len(states))
    return shards_by_booster.mapPartitions(
        partial(starmap, train_booster)
    ).collectAsMap()
