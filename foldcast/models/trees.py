"""Histogram-based regression trees grown level-wise, and the task-side aggregation used to train them.

Each task builds histograms of row counts and residual sums per node, feature and bin.
Spark merges the histograms, and each level's splits are chosen from the merged totals alone.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np

from foldcast.models.binning import MAX_BINS, BinningKey, to_bins
from foldcast.models.mapped import ArrayStore
from foldcast.models.passes import Block

NO_SPLIT = MAX_BINS - 1
# Scores within this relative tolerance are tied, so floating-point summation order cannot change a split.
_ROUNDING_TOLERANCE = 1e-10
# Traversal cost model, in bytes of contiguous comparison: the cost of moving one row down one level, and the fixed
# overhead of each vectorized comparison.
_BYTES_PER_STEP, _BYTES_PER_LINE = 64, 16_384
# Memory limit for split outcomes (one byte per split and row) during ensemble prediction.
_OUTCOME_BYTES = 1 << 24


class Tree(NamedTuple):
    """A perfect binary tree stored in level order. A row goes right if its value exceeds the threshold in `cuts`.

    Unsplit nodes have a sentinel threshold that no value exceeds.
    """

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def predict(self, values: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
        """Return leaf values for `rows` (default: all). `values` must be contiguous with shape (features, rows)."""
        return self.leaves.take(self.leaf_numbers(values, rows))

    def leaf_numbers(
        self, values: np.ndarray, rows: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each row's leaf index.

        For small trees and many rows, evaluating every split on all rows is faster than per-row traversal.
        """
        depth = len(self.cuts).bit_length()
        num_rows = values.shape[1]
        steps = depth * (num_rows if rows is None else len(rows))
        if (
            depth <= 8
            and len(self.cuts) * (num_rows * values.itemsize + _BYTES_PER_LINE)
            < steps * _BYTES_PER_STEP
        ):
            leaf_indices = self._sweep(values, 0, depth)
            return leaf_indices if rows is None else leaf_indices.take(rows)
        rows = np.arange(num_rows) if rows is None else rows
        offsets = self.features.astype(np.intp) * num_rows
        node = np.zeros(len(rows), np.intp)
        for level_start in (2**level - 1 for level in range(depth)):
            node += node + (
                values.take(offsets[level_start:].take(node) + rows)
                > self.cuts[level_start:].take(node)
            )
        return node

    def _sweep(self, values: np.ndarray, node: int, levels: int) -> np.ndarray:
        """Return each row's leaf index (uint8) within the subtree rooted at `node`, assuming it reaches that node."""
        goes_right = (values[self.features[node]] > self.cuts[node]).view(np.uint8)
        if levels == 1:
            return goes_right
        left, right = (
            self._sweep(values, 2 * node + child, levels - 1) for child in (1, 2)
        )
        right += 1 << (levels - 1)
        right -= left
        right *= goes_right
        right += left
        return right

    def on_values(self, edges: np.ndarray) -> "Tree":
        """Return an equivalent tree whose thresholds are raw feature values instead of bin indices."""
        is_split = self.cuts != NO_SPLIT
        thresholds = np.full(len(self.cuts), np.finfo(np.float32).max)
        thresholds[is_split] = edges[self.features[is_split], self.cuts[is_split]]
        return self._replace(cuts=thresholds)


def add_predictions(
    trees: Sequence[Tree], values: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Add each tree's predictions to `totals` in order, evaluating splits shared between trees only once."""
    if not trees or not all(0 < len(tree.cuts) < 256 for tree in trees):
        return sum((tree.predict(values) for tree in trees), totals)
    splits, split_ids = np.unique(
        np.concatenate([tree.features + 1j * tree.cuts for tree in trees]),
        return_inverse=True,
    )
    split_ids_by_tree = np.split(
        split_ids, np.cumsum([len(tree.cuts) for tree in trees[:-1]], dtype=int)
    )
    features, feature_offsets = np.unique(splits.real.astype(int), return_index=True)
    thresholds = splits.imag.astype(trees[0].cuts.dtype)
    chunk_size = max(1, _OUTCOME_BYTES // len(splits))
    for start in range(0, len(totals), chunk_size):
        chunk = values[:, start : start + chunk_size]
        chunk_totals = totals[start : start + chunk_size]
        outcomes = np.empty((len(splits), len(chunk_totals)), bool)
        for feature, first, end in zip(
            features, feature_offsets, [*feature_offsets[1:], None]
        ):
            np.greater(
                chunk[feature], thresholds[first:end, None], out=outcomes[first:end]
            )
        for tree, tree_split_ids in zip(trees, split_ids_by_tree):
            chunk_totals += tree.leaves.take(
                _find_leaf_indices(outcomes.take(tree_split_ids, axis=0).view(np.uint8))
            )
    return totals


def _find_leaf_indices(goes_right: np.ndarray) -> np.ndarray:
    """Compute leaf indices from a (nodes, rows) matrix of split outcomes. A level-wise version of `Tree._sweep`."""
    leaf_indices = goes_right[len(goes_right) // 2 :]
    leaves_per_child = 2
    while len(leaf_indices) > 1:
        left = leaf_indices[::2]
        leaf_indices = leaf_indices[1::2] - left
        leaf_indices += leaves_per_child
        leaf_indices *= goes_right[len(left) - 1 : 2 * len(left) - 1]
        leaf_indices += left
        leaves_per_child *= 2
    return leaf_indices[0]


class Sample(NamedTuple):
    """The feature and row subsample for one tree. Rows are sampled by ID hash, independently of partitioning."""

    features: np.ndarray
    multiplier: np.uint64
    highest: np.uint64

    @classmethod
    def draw(
        cls, seed: Sequence[int], width: int, feature_share: float, row_share: float
    ) -> "Sample":
        rng = np.random.default_rng(seed)
        features = np.sort(
            rng.permutation(width)[: max(1, round(feature_share * width))]
        )
        return cls(
            features,
            rng.integers(2**64, dtype=np.uint64) | 1,
            np.uint64(int(row_share * 2**64) - 1),
        )

    def includes(self, row_hashes: np.ndarray) -> np.ndarray:
        return (
            np.ones(len(row_hashes), bool)
            if self.highest == 2**64 - 1
            else row_hashes * self.multiplier <= self.highest
        )

    def rows(self, row_hashes: np.ndarray) -> np.ndarray:
        return np.flatnonzero(self.includes(row_hashes))


class TreeParams(NamedTuple):
    """Growth limits and regularization. `l1` soft-thresholds a leaf's residual sum; `l2` is added to its row count."""

    max_depth: int
    min_leaf_rows: int
    l1: float
    l2: float

    def _shrunk(self, sums: np.ndarray) -> np.ndarray:
        return sums - sums.clip(-self.l1, self.l1) if self.l1 else sums

    def value(self, rows: np.ndarray, sums: np.ndarray) -> np.ndarray:
        return self._shrunk(sums) / (np.maximum(rows, 1) + self.l2)

    def score(self, rows: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Return the reduction in regularized squared error that a leaf achieves on its rows."""
        return self._shrunk(sums) * self.value(rows, sums)


class TreeBuilder:
    """Grows a tree level by level using histogram subtraction.

    Only the smaller sibling's histogram is built; the other is derived by subtracting it from the parent's.
    `gains` holds the total split gain (reduction in squared error) for each of the `width` features.
    """

    def __init__(self, params: TreeParams, sample: Sample, width: int):
        self.rules = params
        self.sample = sample
        self.gains = np.zeros(width)
        self.depth = 0
        self.tree = Tree(np.empty(0, np.int32), np.empty(0, np.uint8), np.zeros(1))
        self._counted = np.zeros(1, np.intp)
        self._parents = None

    @property
    def grown(self) -> bool:
        return self.depth == self.rules.max_depth or not len(self._counted)

    def router(self) -> Tree:
        """Return the current tree with each leaf set to its histogram index, or -1 if it needs no histogram."""
        slots = np.full(len(self.tree.leaves), -1)
        slots[self._counted] = range(len(self._counted))
        return self.tree._replace(leaves=slots)

    def add_level(self, histograms: np.ndarray) -> None:
        """Split each node at its best threshold, taking the first on ties.

        The axes of `histograms` are statistic (row count or residual sum), node, feature and bin.
        """
        nodes = self._counted
        cumulative = histograms.cumsum(axis=-1)
        if self.depth:
            nodes = np.concatenate([nodes, nodes ^ 1])
            cumulative = np.hstack([cumulative, self._parents - cumulative])
        else:
            self.tree.leaves[:] = self.rules.value(*cumulative[:, :, 0, -1])
        split_idx, feature, threshold, gain = self._best_splits(cumulative)
        left = cumulative[:, split_idx, feature, threshold]
        right = cumulative[:, split_idx, feature, -1] - left
        nodes = nodes[split_idx]
        feature = self.sample.features[feature]
        np.add.at(self.gains, feature, gain)
        self._extend(
            nodes, feature, threshold, self.rules.value(*left), self.rules.value(*right)
        )
        splittable = np.maximum(left[0], right[0]) >= 2 * self.rules.min_leaf_rows
        self._counted, self._parents = (2 * nodes + (right[0] < left[0]))[
            splittable
        ], cumulative[:, split_idx[splittable]]

    def _best_splits(self, cumulative: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the indices of nodes with positive split gain, and each one's best feature, threshold and gain."""
        totals = cumulative[:, :, :1, -1:]
        right = totals - cumulative
        is_valid = np.minimum(cumulative[0], right[0]) >= self.rules.min_leaf_rows
        scores = (
            (self.rules.score(*cumulative) + self.rules.score(*right)) * is_valid
        ).reshape(len(is_valid), -1)
        score_cutoff = scores.max(axis=1) * (1 - _ROUNDING_TOLERANCE)
        parent_scores = self.rules.score(*totals).ravel()
        split_idx = np.flatnonzero(score_cutoff > parent_scores)
        best = (scores >= score_cutoff[:, None]).argmax(axis=1)[split_idx]
        return (
            split_idx,
            *np.divmod(best, cumulative.shape[-1]),
            scores[split_idx, best] - parent_scores[split_idx],
        )

    def _extend(
        self,
        nodes: np.ndarray,
        feature: np.ndarray,
        threshold: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ):
        level_start = len(self.tree.cuts)
        num_leaves = len(self.tree.leaves)
        features = np.append(self.tree.features, np.zeros(num_leaves, np.int32))
        thresholds = np.append(self.tree.cuts, np.full(num_leaves, NO_SPLIT, np.uint8))
        leaves = self.tree.leaves.repeat(2)
        features[level_start + nodes], thresholds[level_start + nodes] = (
            feature,
            threshold,
        )
        leaves[2 * nodes], leaves[2 * nodes + 1] = left, right
        self.tree, self.depth = Tree(features, thresholds, leaves), self.depth + 1


class Shard(NamedTuple):
    """A `Block` binned to one byte per feature, with residuals for each booster in its fold, keyed by booster number."""

    trains: bool
    draws: np.ndarray
    binned: Mapping[BinningKey, np.ndarray]
    residuals: Mapping[int, np.ndarray]


class BoosterInit(NamedTuple):
    """A booster's binning key, target and initial constant prediction."""

    grid: BinningKey
    target_no: int
    mean: float


class PassRequest(NamedTuple):
    """The statistics one booster needs from a pass: errors and, until it is fully trained, next-tree histograms.

    `recent` holds the completed trees that have not yet been applied to the shards' residuals.
    """

    grid: BinningKey
    recent: Sequence[Tree]
    wants_errors: bool = False
    sample: Sample | None = None
    router: Tree | None = None

    def residuals(
        self, shard: Shard, booster_no: int, rows: np.ndarray | None = None
    ) -> np.ndarray:
        current = _take_rows(np.asarray(shard.residuals[booster_no]), rows)
        for tree in self.recent:
            current = current - tree.predict(np.asarray(shard.binned[self.grid]), rows)
        return current


def to_shard(
    starts: Mapping[int, BoosterInit],
    edges: Mapping[BinningKey, np.ndarray],
    block: Block,
) -> Shard:
    fold_inits = {
        booster_no: init
        for booster_no, init in starts.items()
        if init.grid.fold_no == block.fold_no
    }
    binned = {
        key: to_bins(block.features, edges[key])
        for key in {init.grid for init in fold_inits.values()}
    }
    residuals = {
        booster_no: block.targets[init.target_no] - init.mean
        for booster_no, init in fold_inits.items()
    }
    return Shard(block.trains, block.draws, binned, residuals)


def coalesce_shards(shard_rows: int, shards: Iterable[Shard]) -> Iterator[Shard]:
    """Merge consecutive shards of the same fold and train/validation split, up to `shard_rows` combined rows."""
    for _, group in groupby(shards, lambda shard: (shard.trains, set(shard.residuals))):
        buffer, row_count = [], 0
        for shard in group:
            if buffer and row_count + len(shard.draws) > shard_rows:
                yield _concat_shards(buffer)
                buffer, row_count = [], 0
            buffer.append(shard)
            row_count += len(shard.draws)
        yield _concat_shards(buffer)


def settle(
    keep: ArrayStore | None,
    keep_residuals: ArrayStore | None,
    shard_rows: int,
    shards: Iterable[Shard],
) -> Iterator[Shard]:
    """Coalesce shards, storing immutable arrays in `keep` and residuals in `keep_residuals`, where provided."""
    for is_train, row_hashes, binned, residuals in coalesce_shards(shard_rows, shards):
        yield Shard(
            is_train,
            keep(row_hashes) if keep else row_hashes,
            _kept(keep, binned),
            _kept(keep_residuals, residuals),
        )


def _kept(keep: ArrayStore | None, arrays: Mapping) -> Mapping:
    return {key: keep(array) for key, array in arrays.items()} if keep else arrays


def _concat_shards(shards: Sequence[Shard]) -> Shard:
    is_train, row_hashes, binned, residuals = zip(*shards)
    order = np.concatenate(row_hashes).argsort(kind="stable")

    def concat_sorted(arrays: Sequence[np.ndarray]) -> np.ndarray:
        return np.concatenate(arrays, axis=-1).take(order, axis=-1)

    mappings = (
        {key: concat_sorted([mapping[key] for mapping in field]) for key in field[0]}
        for field in (binned, residuals)
    )
    return Shard(is_train[0], concat_sorted(row_hashes), *mappings)


def catch_up(
    requests: Mapping[int, PassRequest],
    keep: ArrayStore | None,
    shards: Iterable[Shard],
) -> Iterator[Shard]:
    """Apply pending trees to the residuals, and drop residuals and shards used only by finished boosters."""
    for shard in shards:
        if active_boosters := requests.keys() & shard.residuals.keys():
            residuals = {
                booster_no: requests[booster_no].residuals(shard, booster_no)
                for booster_no in active_boosters
            }
            yield shard._replace(residuals=_kept(keep, residuals))


class _PassCache:
    """Lazily caches the arrays shared by a shard's boosters within one pass."""

    def __init__(self, shard: Shard):
        self.binned = {
            binning_key: np.asarray(bins) for binning_key, bins in shard.binned.items()
        }
        self._draws = np.asarray(shard.draws)
        self._included = {}
        self._pairs = {}

    def included(self, sample: Sample) -> np.ndarray:
        key = sample.multiplier, sample.highest
        if key not in self._included:
            self._included[key] = sample.includes(self._draws)
        return self._included[key]

    def pairs(self, binning_key: BinningKey, features: np.ndarray) -> np.ndarray:
        key = binning_key, features.tobytes()
        if key not in self._pairs:
            self._pairs[key] = _pair_up(
                self.binned[binning_key], features, binning_key.bins
            )
        return self._pairs[key]


def _pair_up(binned: np.ndarray, features: np.ndarray, bins: int) -> np.ndarray:
    """Take features two at a time and return each row's flat index into each pair's joint histogram."""
    joint_bins = np.empty((len(features) // 2, binned.shape[1]), np.uint16)
    for pair_bins, first, second in zip(joint_bins, features[::2], features[1::2]):
        np.multiply(binned[first], np.uint16(bins), out=pair_bins)
        pair_bins += binned[second]
    return joint_bins


def answer(requests: Mapping[int, PassRequest], shards: Iterable[Shard]) -> Iterator:
    """Yield per-booster partial aggregates: row count and squared error for 'train' and 'val', and 'histograms'."""
    for shard in shards:
        cache = _PassCache(shard)
        for booster_no in requests.keys() & shard.residuals.keys():
            request, errors = requests[booster_no], None
            if request.wants_errors:
                errors = request.residuals(shard, booster_no)
                yield (booster_no, "train" if shard.trains else "val"), np.array(
                    [len(errors), np.square(errors).sum()]
                )
            if shard.trains and request.router:
                rows, slots = _route_rows(
                    request.router,
                    cache.binned[request.grid],
                    cache.included(request.sample),
                )
                residuals = (
                    request.residuals(shard, booster_no, rows)
                    if errors is None
                    else _take_rows(errors, rows)
                )
                yield (booster_no, "histograms"), _build_histograms(
                    request, cache, rows, slots, residuals
                )


def _take_rows(array: np.ndarray, rows: np.ndarray | None) -> np.ndarray:
    # Indices are always in range, and mode="wrap" is faster than bounds checking.
    return array if rows is None else array.take(rows, mode="wrap")


def _route_rows(
    router: Tree, binned: np.ndarray, sample_mask: np.ndarray
) -> tuple[np.ndarray | None, np.ndarray | None]:
    """Return the sampled rows to aggregate (None for all rows) and their histogram indices (None at the root)."""
    if not len(router.cuts):
        return None if sample_mask.all() else np.flatnonzero(sample_mask), None
    slots = _take_rows(router.leaves.astype(np.int16), router.leaf_numbers(binned))
    rows = np.flatnonzero((slots >= 0) & sample_mask)
    return rows, _take_rows(slots, rows).astype(np.intp)


def _build_histograms(
    request: PassRequest,
    cache: _PassCache,
    rows: np.ndarray | None,
    slots: np.ndarray | None,
    residuals: np.ndarray,
) -> np.ndarray:
    features = request.sample.features
    bins = request.grid.bins
    num_nodes = request.router.leaves.max() + 1
    # Pack the row count into the real part and the residual into the imaginary part to accumulate both in one pass.
    weights = np.ones(len(residuals), complex)
    weights.imag = residuals
    histograms = np.zeros((len(features), num_nodes, bins), complex)
    num_paired = 0
    # When rows outnumber the cells of a joint histogram, fill it in one pass and use its marginals for both features.
    if num_nodes * bins * bins <= min(len(weights), 1 << 16):
        num_paired = len(features) // 2 * 2
        joint_hist = np.empty((num_nodes, bins, bins), complex)
        offsets = (slots * bins**2).astype(np.uint16) if num_nodes > 1 else None
        for i, pair_bins in zip(
            range(0, num_paired, 2), cache.pairs(request.grid, features)
        ):
            indices = _take_rows(pair_bins, rows)
            joint_hist.fill(0)
            np.add.at(
                joint_hist.ravel(),
                (indices if offsets is None else indices + offsets).astype(np.intp),
                weights,
            )
            joint_hist.sum(axis=2, out=histograms[i])
            joint_hist.sum(axis=1, out=histograms[i + 1])
    offsets = np.intp(0) if slots is None else slots * bins
    for histogram, feature in zip(histograms[num_paired:], features[num_paired:]):
        np.add.at(
            histogram.ravel(),
            offsets + _take_rows(cache.binned[request.grid][feature], rows),
            weights,
        )
    by_node = histograms.swapaxes(0, 1)
    return np.array([by_node.real, by_node.imag])
