"""Aggregation passes over cached shards, in which tasks sum arrays whose size depends only on the model.

Tasks import this module thousands of times per fit, so its only dependency besides PySpark is NumPy.
"""

import gc
import socket
from collections.abc import Callable, Hashable, Iterable, Iterator
from contextlib import suppress
from functools import cache, partial
from math import ceil, log
from typing import NamedTuple
from weakref import WeakSet

import numpy as np
from pyspark import RDD

PartitionAggregator = Callable[[Iterator], Iterable[tuple[Hashable, np.ndarray]]]


class Block(NamedTuple):
    """A shard of labelled rows from one fold and split. `features` and `targets` have shape (n_columns, n_rows)."""

    fold_no: int
    trains: bool
    draws: np.ndarray
    features: np.ndarray
    targets: np.ndarray


def _merge_partial_sums(
    sums: dict, partial_sums: Iterable[tuple[Hashable, np.ndarray]]
) -> dict:
    for key, value in partial_sums:
        sums[key] = sums[key] + value if key in sums else value
    return sums


@cache
def _freeze_modules() -> None:
    """Exclude all currently loaded objects from garbage collection, once per worker.

    Spark runs the garbage collector in the worker after every task. Traversing the NumPy, Arrow and pandas objects
    takes longer than a pass over a shard and would delay the next pass.
    """
    gc.collect()
    gc.freeze()


@cache
def _connections() -> WeakSet[socket.socket]:
    """Find the worker's sockets, which Spark does not expose to tasks. They cannot be found after `gc.freeze`."""
    return WeakSet(obj for obj in gc.get_objects() if type(obj) is socket.socket)


def _enable_tcp_quickack() -> None:
    """Disable TCP delayed ACKs on the worker's sockets.

    Spark does not send the end of a task's input until the start is acknowledged, which Linux delays by 40 ms.
    The option lasts only until the worker responds, so every task must set it again.
    """
    for connection in _connections() if hasattr(socket, "TCP_QUICKACK") else ():
        # Closed sockets and Unix sockets reject these options and do not need them.
        with suppress(OSError):
            connection.setsockopt(socket.IPPROTO_TCP, socket.TCP_QUICKACK, 1)
            connection.setsockopt(socket.IPPROTO_TCP, socket.TCP_NODELAY, 1)


def _aggregate_partition(measure: PartitionAggregator, blocks: Iterator) -> list[dict]:
    _enable_tcp_quickack()
    _freeze_modules()
    return [_merge_partial_sums({}, measure(blocks))]


def add_up(blocks: RDD, measure: PartitionAggregator) -> dict:
    """Run one pass: apply `measure` to each partition and sum the resulting arrays by key.

    Tree aggregation merges results on the executors, so the driver collects at most a few dozen partial sums.
    """
    partial_sums = blocks.mapPartitions(partial(_aggregate_partition, measure))
    depth = max(1, ceil(log(max(1, blocks.getNumPartitions()), 32)))
    return partial_sums.treeAggregate(
        {},
        lambda _, sums: sums,
        lambda left, right: _merge_partial_sums(left, right.items()),
        depth,
    )


class LocalShards:
    """In-memory shards held by a single task, for passes that need no cross-task aggregation."""

    def __init__(self, shards: Iterable):
        self._shards = list(shards)

    def rewrite(
        self, transform: Callable[[Iterator], Iterator], checkpoint: bool = True
    ) -> None:
        """Apply `transform` to the shards. `checkpoint` is ignored because a failed task restarts from scratch."""
        self._shards = list(transform(iter(self._shards)))

    def add_up(self, measure: PartitionAggregator) -> dict:
        return _merge_partial_sums({}, measure(iter(self._shards)))


def target_moments(blocks: Iterable[Block]) -> Iterator:
    """Yield the count, sum and sum of squares of each target for every training block, keyed by fold."""
    for block in blocks:
        if block.trains:
            yield block.fold_no, np.array(
                [(block.targets**power).sum(axis=1) for power in range(3)]
            )
