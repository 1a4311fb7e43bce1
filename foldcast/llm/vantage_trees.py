"""Maximum inner product search (MIPS) using one vantage-point tree (Yianilos, 1993) per shard of vectors.

Inner products do not satisfy the triangle inequality, so each shard's vectors are scaled into the unit ball and mapped
onto the unit sphere with an extra coordinate (Bachrach et al., 2014). On the sphere, a smaller distance to the
normalized query means a larger inner product.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.llm.arrays import concat_ranges
from foldcast.llm.frames import with_join_hint
from foldcast.llm.texts import prepare_session
from foldcast.operators.frames import top_n_per_group
from foldcast.session import materialize, make_temp_path, ship_package

TREE_SCHEMA = (
    "ids array<long>, vectors array<double>, vantage array<long>, radius array<double>"
)
RESULT_SCHEMA = "query_id long, query_hash long, vec_id long, score double"
# Approximate size of each wave: the batch of queries collected and broadcast at one time.
WAVE_BYTES = 64 << 20
# Floating-point tolerances for distances on the unit sphere and for inner products of unit vectors.
DISTANCE_SLACK, PRODUCT_SLACK = 1e-6, 1e-12


def build_index(
    vectors: DataFrame, shard_rows: int = 8192, leaf_rows: int = 256
) -> DataFrame:
    """Build an index over ``vec_id`` and ``embedding``, as a table that can be saved and searched repeatedly.

    Vectors of the same dimension are hash-partitioned into shards of about `shard_rows` rows. Each shard becomes one
    row, with its ``ids`` and flattened ``vectors`` stored in slot order. A tree node is a range of slots whose lower
    half lies within ``radius`` of the ``vantage`` slot; both values are stored at the range's midpoint.

    Rows with a null id are skipped, as are vectors that are null, empty, all zero or contain a null or non-finite
    value. Rows are deduplicated on id and vector. Other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    sharded = _assign_partitions(
        _prepare_vectors(vectors), shard_rows
    ).withColumnRenamed("part", "shard")
    return materialize(
        sharded.groupBy("size", "shard").applyInArrow(
            lambda rows: _build_tree(rows, leaf_rows), TREE_SCHEMA
        )
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    factor: float = 1.0,
    block_rows: int = 4096,
) -> DataFrame:
    """Return the top `k` neighbours of each query (``vec_id``, ``embedding``) among vectors of the same dimension.

    The output has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the inner product summed from left to
    right in double precision. A query never matches its own id, and ties go to the smaller id. Queries are filtered and
    deduplicated as in `build_index`; different vectors with the same id are ranked separately. The result is empty if
    there are no queries or no candidates.

    A subtree is pruned if `factor` times its distance lower bound exceeds the current k-th best distance. A factor of 1
    gives exact search; larger values are faster but may miss neighbours.

    The index is never shuffled or copied. Queries are broadcast in waves of bounded size and traverse each tree in
    blocks of `block_rows`. Only each task's top `k` results per query are shuffled.
    """
    if k < 1 or factor < 1:
        raise ValueError("k and factor must be at least 1.")
    spark = index.sparkSession
    valid_queries = materialize(_prepare_vectors(queries))
    prepare_session(spark)
    num_waves = (
        1
        + (valid_queries.selectExpr("sum(8 * (size + 4))").first()[0] or 0)
        // WAVE_BYTES
    )
    output_path = make_temp_path(spark, "neighbors")
    for wave_no in range(num_waves):
        wave = spark.sparkContext.broadcast(
            valid_queries.filter(f"pmod(draw, {num_waves}) = {wave_no}").toArrow()
        )
        candidates = index.mapInArrow(
            partial(_search_trees, wave, k, factor, block_rows), RESULT_SCHEMA
        )
        top_k = top_n_per_group(
            candidates, "score DESC, vec_id", k, by=["query_id", "query_hash"]
        )
        top_k.selectExpr("query_id", "rank_no AS rank", "vec_id", "score").write.mode(
            "append"
        ).parquet(output_path)
        wave.destroy()
    return spark.read.parquet(output_path)


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    typed_df = rows.selectExpr(
        "CAST(vec_id AS long) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    is_valid = F.forall("vector", lambda value: F.abs(value) < math.inf) & F.exists(
        "vector", lambda value: value != 0
    )
    valid_df = typed_df.filter(F.col("vec_id").isNotNull() & is_valid).withColumn(
        "draw", F.xxhash64("vec_id", "vector")
    )
    return valid_df.withColumn("size", F.size("vector")).dropDuplicates(
        ["size", "vec_id", "draw"]
    )


def _assign_partitions(df: DataFrame, rows_per_partition: int) -> DataFrame:
    """Add a ``part`` column hash-partitioning the vectors of each ``size`` into about `rows_per_partition` per part."""
    part_counts = df.groupBy("size").agg(
        F.ceil(F.count("*") / rows_per_partition).alias("parts")
    )
    return (
        df.join(with_join_hint(part_counts), "size")
        .withColumn("part", F.pmod("draw", "parts"))
        .drop("parts")
    )


def _to_matrix(rows: pa.Table) -> np.ndarray:
    return rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _project_to_unit_sphere(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the vectors mapped onto the unit sphere with an extra coordinate, and the max norm used to scale them."""
    norms = np.hypot.reduce(np.abs(vectors), axis=1)
    max_norm = norms.max()
    return (
        np.column_stack([vectors / max_norm, np.sqrt(1 - (norms / max_norm) ** 2)]),
        max_norm,
    )


def _chord_distances(cosines: np.ndarray) -> np.ndarray:
    """Convert cosine similarities to Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _build_tree(rows: pa.Table, leaf_rows: int) -> pa.Table:
    rows = rows.sort_by("draw")
    points, _ = _project_to_unit_sphere(_to_matrix(rows))
    order = np.arange(len(rows))
    vantage = np.zeros(len(rows), int)
    radius = np.full(len(rows), np.nan)
    stack = [(0, len(rows))]
    while stack:
        low, high = stack.pop()
        if high - low <= max(leaf_rows, 1):
            continue
        mid = (low + high) // 2
        node_points = points[order[low:high]]
        # The point farthest from the centroid gives the widest spread of distances, and so the best pruning.
        farthest = np.argmin(node_points @ node_points.mean(axis=0))
        distances = _chord_distances(node_points @ node_points[farthest])
        by_distance = np.argsort(distances, kind="stable")
        vantage[mid], radius[mid] = (
            order[low + farthest],
            distances[by_distance[mid - low]],
        )
        order[low:high] = order[low:high][by_distance]
        stack += [(low, mid), (mid, high)]
    arrays = {
        "ids": rows["vec_id"].to_numpy()[order],
        "vectors": _to_matrix(rows)[order].ravel(),
        "vantage": np.argsort(order)[vantage],
        "radius": radius,
    }
    return pa.table(
        {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
    )


def _search_trees(
    wave: Broadcast,
    k: int,
    factor: float,
    block_rows: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            tree = {
                name: batch[name][row].values.to_numpy() for name in batch.column_names
            }
            queries = wave.value.filter(
                wave.value["size"].to_numpy()
                == len(tree["vectors"]) // len(tree["ids"])
            )
            for start in range(0, len(queries), block_rows):
                block = queries.slice(start, block_rows)
                query_idx, ids, scores = _BatchTreeSearch(tree, block, k, factor).run()
                query_ids, hashes = (
                    block[name].to_numpy()[query_idx] for name in ("vec_id", "draw")
                )
                yield pa.record_batch(
                    {
                        "query_id": query_ids,
                        "query_hash": hashes,
                        "vec_id": ids,
                        "score": scores,
                    }
                )


class _BatchTreeSearch:
    """Traverses one tree with a block of queries at once, tracking the top k candidates for each query."""

    def __init__(
        self, tree: Mapping[str, np.ndarray], block: pa.Table, k: int, factor: float
    ):
        vectors = tree["vectors"].reshape(len(tree["ids"]), -1)
        queries = _to_matrix(block)
        self._k, self._factor = k, factor
        self._ids = tree["ids"]
        self._query_ids = block["vec_id"].to_numpy()
        self._vantage = tree["vantage"]
        self._radius = tree["radius"]
        self._coordinates = list(zip(queries.T.copy(), vectors.T.copy()))
        self._points, max_norm = _project_to_unit_sphere(vectors)
        query_norms = np.hypot.reduce(np.abs(queries), axis=1)
        self._directions = np.column_stack(
            [queries / query_norms[:, None], np.zeros(len(block))]
        )
        self._scale = query_norms * max_norm
        self._best_scores = np.full((len(block), k), -np.inf)
        self._best_ids = np.zeros((len(block), k), np.int64)

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each match's query index, id and score. A query's own leaf is scanned first to get a pruning bound."""
        all_queries = np.arange(len(self._query_ids))
        iter_leaves = partial(
            self._leaves,
            0,
            len(self._ids),
            all_queries,
            np.full(len(all_queries), -np.inf),
        )
        for own_leaf in (True, False):
            for slots, active in iter_leaves(own_leaf):
                self._scan(slots, active)
        has_match = self._best_scores > -np.inf
        return (
            np.nonzero(has_match)[0],
            self._best_ids[has_match],
            self._best_scores[has_match],
        )

    def _leaves(
        self, low: int, high: int, active: np.ndarray, gap: np.ndarray, own_leaf: bool
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each leaf under a node, with the indices of the `active` queries that must scan it.

        `gap` is the triangle-inequality lower bound on the distance from each query to any point in the node. It is
        negative only along the path to the query's own leaf.
        """
        if own_leaf:
            should_visit = gap < 0
        else:
            should_visit = (
                self._factor * gap
                <= _chord_distances(self._worst_cosines(active)) + DISTANCE_SLACK
            )
        active = active[should_visit]
        gap = gap[should_visit]
        mid = (low + high) // 2
        if not len(active):
            return
        if high - low == 1 or np.isnan(self._radius[mid]):
            yield slice(low, high), active if own_leaf else active[gap >= 0]
            return
        margin = (
            _chord_distances(
                self._directions[active] @ self._points[self._vantage[mid]]
            )
            - self._radius[mid]
        )
        yield from self._leaves(low, mid, active, np.maximum(gap, margin), own_leaf)
        yield from self._leaves(mid, high, active, np.maximum(gap, -margin), own_leaf)

    def _worst_cosines(self, active: np.ndarray) -> np.ndarray:
        return self._best_scores[active, -1] / self._scale[active]

    def _scan(self, slots: slice, active: np.ndarray) -> None:
        """Select a leaf's candidates with one matrix product, then rescore them exactly so that equal vectors tie."""
        cosines = self._directions[active] @ self._points[slots].T
        cosines[self._query_ids[active, None] == self._ids[slots]] = -np.inf
        threshold = np.maximum(self._worst_cosines(active), -1)
        if cosines.shape[1] > self._k and (unfilled := threshold == -1).any():
            threshold[unfilled] = np.partition(cosines[unfilled], -self._k)[
                :, -self._k
            ].clip(-1)
        query_idx, slot_idx = np.nonzero(cosines >= threshold[:, None] - PRODUCT_SLACK)
        query_idx = active[query_idx]
        slot_idx = slot_idx + slots.start
        scores = np.zeros(len(query_idx))
        for query_coords, vector_coords in self._coordinates:
            scores += query_coords[query_idx] * vector_coords[slot_idx]
        self._keep_best(query_idx, self._ids[slot_idx], scores)

    def _keep_best(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        affected = np.unique(query_idx)
        query_idx = np.concatenate([query_idx, np.repeat(affected, self._k)])
        ids = np.concatenate([ids, self._best_ids[affected].ravel()])
        scores = np.concatenate([scores, self._best_scores[affected].ravel()])
        order = np.lexsort((ids, -scores, query_idx))
        top_k = order[
            concat_ranges(
                np.searchsorted(query_idx[order], affected),
                np.full(len(affected), self._k),
            )
        ]
        self._best_ids[affected] = ids[top_k].reshape(-1, self._k)
        self._best_scores[affected] = scores[top_k].reshape(-1, self._k)
