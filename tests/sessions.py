"""Spark session configuration and helpers for tests."""

from collections import Counter
from collections.abc import Callable, Hashable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, suppress
from pathlib import Path

import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from foldcast.operators import ordering

TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_CASES = 6


@contextmanager
def thinly_sliced(spark: SparkSession) -> Iterator[None]:
    """Split even small tables into many blocks and Arrow batches to exercise all block and batch boundary cases."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordering, "MIN_SLICE_ROWS", 4)
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
        try:
            yield
        finally:
            spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def get_shuffle_sizes(spark: SparkSession) -> Counter:
    """Return the on-disk size in bytes of each shuffle in the local session, keyed by shuffle ID."""
    sizes = Counter()
    for local_dir in (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    ):
        for path in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path.name.split("_")[1]] += path.stat().st_size
    return sizes


def run_selected_cases(
    request: pytest.FixtureRequest, param_name: str, run_case: Callable
) -> dict[Hashable, Future]:
    """Call `run_case` concurrently for each distinct value of `param_name` in the module's selected tests.

    On small tables, query planning dominates the runtime and leaves the cores idle. Each test retrieves its own
    result or exception from the completed future.
    """
    module_items = (
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    )
    cases = dict.fromkeys(
        item.callspec.params[param_name]
        for item in module_items
        if param_name in item.callspec.params
    )
    inherit_session = inheritable_thread_target(request.getfixturevalue("spark"))
    with ThreadPoolExecutor(MAX_CONCURRENT_CASES) as pool:
        return {case: pool.submit(inherit_session(run_case), case) for case in cases}
