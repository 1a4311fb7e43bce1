"""The learner interface, and sharded training data for array-based learners.

Iterative learners make many passes over the same rows, so the rows are packed into arrays and cached on the executors
as an RDD, which avoids query planning on each pass. Each pass aggregates statistics whose size depends only on the
model. When shard membership matters, rows are shuffled into random shards. Shard assignment, like all other
randomness, is derived deterministically from row IDs and settings, so cluster size and task retries affect the
aggregates only through floating-point rounding.
"""

import pickle
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import accumulate
from math import ceil
from operator import itemgetter
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcast.functions.expressions import switch_case
from foldcast.models.mapped import ArrayStore, to_mapped
from foldcast.models.passes import Block, PartitionAggregator, add_up
from foldcast.operators.batches import (
    as_matrix,
    list_array_to_matrix,
    chunk_by_key,
    matrix_to_list_array,
)
from foldcast.operators.feature_matrix import TRAINING_FILTER, Matrix
from foldcast.operators.frames import with_expr_columns, project
from foldcast.schema import IS_LABELLED, PREDICTION_COLUMNS, TARGETS
from foldcast.session import (
    run_in_parallel,
    make_temp_path,
    get_shared_dir,
    ship_package,
    shuffle_width,
)
from foldcast.sources.files import make_dir_if_mounted, remove_temp_dir

# Larger inputs are shuffled in multiple waves. Each wave rescans the matrix, so the number of waves is capped.
ROWS_PER_WAVE = 500_000
MAX_WAVES = 4


class FitAssignment(NamedTuple):
    """A learner and the folds to fit it on."""

    learner: "Learner"
    folds: Sequence[int]


class Learner(ABC):
    """Base class for learners, which hold hyperparameters and fit, apply and persist one two-target model per fold."""

    @abstractmethod
    def fit(self, matrix: Matrix) -> dict[int, Any]:
        """Fit a model on each fold's labelled training rows. Validation rows may only be used for early stopping."""

    @classmethod
    def fit_together(
        cls, matrix: Matrix, assignments: Mapping[Hashable, FitAssignment]
    ) -> dict[Hashable, dict]:
        """Return the `fit` result for each of several learners of this class. Subclasses may share work among them."""
        jobs = {
            name: partial(learner.fit, matrix.only(folds))
            for name, (learner, folds) in assignments.items()
        }
        return run_in_parallel(matrix.rows.sparkSession, jobs)

    @abstractmethod
    def predict(
        self, models: Mapping[int, Any], rows: DataFrame, keep: Sequence[str]
    ) -> DataFrame:
        """Return the `keep` columns plus ``pred_y1`` and ``pred_y2``, using the model for each row's ``fold_no``."""

    @abstractmethod
    def save(self, spark: SparkSession, model: Any, folder: str) -> None:
        """Save one fold's model to `folder`."""

    @abstractmethod
    def load(self, spark: SparkSession, folder: str) -> Any:
        """Load a model written by `save`."""


def fit_all(
    matrix: Matrix, assignments: Mapping[Hashable, FitAssignment]
) -> dict[Hashable, dict]:
    """Fit all assignments in parallel, batching learners of the same class, and return their models by fold."""
    assignments_by_class = defaultdict(dict)
    for name, assignment in assignments.items():
        assignments_by_class[type(assignment.learner)][name] = assignment
    jobs = {
        learner_cls: partial(learner_cls.fit_together, matrix, group)
        for learner_cls, group in assignments_by_class.items()
    }
    models_by_class = run_in_parallel(matrix.rows.sparkSession, jobs)
    return {
        name: models_by_class[type(learner)][name]
        for name, (learner, _) in assignments.items()
    }


class ArrayLearner(Learner):
    """A learner whose models' ``predict`` maps an (n_features, n_rows) array to an (n_targets, n_rows) array."""

    def predict(
        self, models: Mapping[int, Any], rows: DataFrame, keep: Sequence[str]
    ) -> DataFrame:
        spark = rows.sparkSession
        ship_package(spark)
        broadcast_models = spark.sparkContext.broadcast(dict(models))

        @F.arrow_udf("array<double>")
        def predict_udf(fold: pa.Array, features: pa.Array) -> pa.Array:
            folds = fold.to_numpy()
            values = _to_float32(features)
            predictions = np.empty((len(TARGETS), len(folds)))
            for fold_no in np.unique(folds).tolist():
                predictions[:, folds == fold_no] = broadcast_models.value[
                    fold_no
                ].predict(values[:, folds == fold_no])
            return matrix_to_list_array(predictions)

        predictions_df = rows.select(
            *keep, predict_udf("fold_no", "features").alias("_both")
        )
        return project(
            predictions_df,
            keep,
            {name: f"_both[{index}]" for index, name in enumerate(PREDICTION_COLUMNS)},
        )


def _to_float32(features: pa.ListArray) -> np.ndarray:
    float32_max = np.finfo(np.float32).max
    return np.clip(list_array_to_matrix(features), -float32_max, float32_max).astype(
        np.float32
    )


def _select_labelled_rows(matrix: Matrix) -> DataFrame:
    ship_package(matrix.rows.sparkSession)
    sharding_exprs = {
        "_side": f"2 * fold_no + int({TRAINING_FILTER})",
        "_draw": "xxhash64(obs_id)",
    }
    return project(
        matrix.rows.filter(IS_LABELLED),
        TARGETS,
        {"features": "CAST(features AS array<float>)", **sharding_exprs},
    )


def _serialize_block(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("_draw")
    fold_no, is_train = divmod(shard["_side"][0].as_py(), 2)
    row_hashes = shard["_draw"].to_numpy().view(np.uint64)
    values = _to_float32(shard["features"].combine_chunks())
    return pa.table(
        {
            "block": [
                pickle.dumps(
                    Block(
                        fold_no,
                        bool(is_train),
                        row_hashes,
                        values,
                        as_matrix(shard, TARGETS),
                    )
                )
            ]
        }
    )


def _deserialize_blocks(serialized_df: DataFrame) -> RDD:
    return serialized_df.rdd.map(lambda row: pickle.loads(row.block))


def build_partition_blocks(matrix: Matrix, shard_rows: int) -> RDD:
    """Pack the labelled rows into `Block`s of up to `shard_rows` without a shuffle, for learners that only aggregate."""

    def serialize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, shard in chunk_by_key(batches, "_side", shard_rows):
            yield from _serialize_block(shard).to_batches()

    return _deserialize_blocks(
        _select_labelled_rows(matrix).mapInArrow(serialize_partition, "block binary")
    )


@contextmanager
def training_blocks(matrix: Matrix, shard_rows: int) -> Iterator[RDD]:
    """Yield the labelled rows as `Block`s of about `shard_rows`, hash-partitioned by row ID within each fold and split.

    The blocks stay cached until the context exits. Each wave's shuffle files are deleted as soon as its shards are
    cached, so only one wave of rows is stored twice at any time.
    """
    spark = matrix.rows.sparkSession
    labelled_df = _select_labelled_rows(matrix)
    # Training shards are most of the work, so they are numbered first and determine the number of tasks.
    split_sizes = sorted(
        labelled_df.groupBy("_side").count().collect(),
        key=lambda row: (-(row[0] % 2), row[0]),
    )
    shard_counts = {split: ceil(size / shard_rows) for split, size in split_sizes}
    num_train_shards = sum(count for split, count in shard_counts.items() if split % 2)
    if not num_train_shards:
        yield spark.sparkContext.emptyRDD()
        return
    offsets = accumulate(shard_counts.values(), initial=0)
    shard_id_exprs = {
        split: f"int({offset} + pmod(_draw, {count}))"
        for (split, count), offset in zip(shard_counts.items(), offsets)
    }
    sharded_df = with_expr_columns(
        labelled_df, {"_number": switch_case("_side", shard_id_exprs)}
    )
    num_waves = min(
        MAX_WAVES,
        num_train_shards,
        ceil(sum(size for _, size in split_sizes) / ROWS_PER_WAVE),
    )
    cached_rdds = []
    shuffle_partitions = shuffle_width(spark)
    num_partitions = min(
        num_train_shards // num_waves,
        shuffle_partitions,
        max(shuffle_partitions // num_waves, spark.sparkContext.defaultParallelism),
    )
    try:
        for wave in range(num_waves):
            wave_df = with_expr_columns(
                sharded_df.filter(f"_number % {num_waves} = {wave}"),
                {"_shard": f"int(_number DIV {num_waves})"},
            )
            grouped = (
                wave_df.drop("_number")
                .repartitionById(num_partitions, "_shard")
                .groupBy("_shard")
            )
            cached_rdds.append(
                _deserialize_blocks(
                    grouped.applyInArrow(_serialize_block, "block binary")
                ).persist(StorageLevel.MEMORY_AND_DISK)
            )
            cached_rdds[-1].count()
            cached_rdds[-1].cleanShuffleDependencies(blocking=True)
        yield spark.sparkContext.union(cached_rdds) if num_waves > 1 else cached_rdds[0]
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()


class ShardCache:
    """Caches shards on the executors while a learner iterates over them and periodically rewrites them.

    Some versions are checkpointed, so recovering from a lost executor takes one read plus the few rewrites since,
    however long the fit has run. Each version is unpersisted once the next is cached, and each checkpoint is deleted
    once the next is written. The last version and checkpoint are released when the context exits.
    """

    def __init__(self, spark: SparkSession, shards: RDD):
        get_shared_dir(spark)
        self._spark = spark
        self._versions = [shards.persist(StorageLevel.MEMORY_AND_DISK)]
        self._checkpoints: list[str] = []
        self._shuffles: list[RDD] = []
        self._lasting_folders: list[str] = []
        self._version_folders: list[str] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._release(keep=0)
        for folder in self._lasting_folders:
            remove_temp_dir(self._spark, folder)

    @property
    def shards(self) -> RDD:
        return self._versions[-1]

    def keeper(self, lasting: bool) -> ArrayStore | None:
        """Return a function that tasks use to memory-map an array, or None if the shared directory is not mounted.

        With `lasting`, the files are kept until the context exits. Otherwise they belong to the next `rewrite`, which
        must be checkpointed, and are deleted once a later version with its own files has been checkpointed.
        """
        folder = make_temp_path(self._spark, "shards")
        if not (local_dir := make_dir_if_mounted(self._spark, folder)):
            return None
        (self._lasting_folders if lasting else self._version_folders).append(folder)
        return partial(to_mapped, local_dir)

    def deal(
        self, address: Callable[[int, Iterator], Iterator], num_partitions: int
    ) -> None:
        """Repartition the shards and sort them by key within each partition, ahead of a `rewrite`.

        `address` maps a partition index and its shards to (key, shard) pairs. Each key is a tuple that starts with
        the index of the new partition. The shards of each new partition must fit in one task's memory.
        """
        repartitioned = self.shards.mapPartitionsWithIndex(address).partitionBy(
            num_partitions, itemgetter(0)
        )
        self._shuffles.append(repartitioned)
        self._versions.append(
            repartitioned.mapPartitions(partial(sorted, key=itemgetter(0))).values()
        )

    def rewrite(
        self, transform: Callable[[Iterator], Iterator], checkpoint: bool = True
    ) -> None:
        """Replace each partition's shards with the output of `transform`, evaluated lazily on the next pass."""
        # With the default storage level, every pass would have to decompress the shards first.
        self._versions.append(
            self.shards.mapPartitions(transform).persist(
                StorageLevel.MEMORY_AND_DISK_DESER
            )
        )
        if checkpoint:
            self.shards.checkpoint()

    def add_up(self, aggregator: PartitionAggregator) -> dict:
        sums = add_up(self.shards, aggregator)
        self._release(keep=1)
        return sums

    def _release(self, keep: int) -> None:
        if len(self._versions) <= keep:
            return
        can_delete = not keep or self.shards.isCheckpointed()
        while len(self._versions) > keep:
            version = self._versions.pop(0).unpersist()
            if checkpoint_path := version.getCheckpointFile():
                self._checkpoints.append(checkpoint_path)
        while can_delete and self._checkpoints:
            remove_temp_dir(self._spark, self._checkpoints.pop())
        while can_delete and len(self._version_folders) > keep:
            remove_temp_dir(self._spark, self._version_folders.pop(0))
        while can_delete and self._shuffles:
            self._shuffles.pop().cleanShuffleDependencies(blocking=True)
