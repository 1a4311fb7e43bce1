"""Spark session utilities: shared storage, checkpointing and distributing the package to executors."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldcast.sources.files import qualify_path, remove_temp_dir, write_bytes

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Cache generated code, and keep its methods within the JVM's size limit for JIT compilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Keep streaming state off-heap, and checkpoint only each micro-batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_setup_lock = threading.RLock()
_shipped_app_ids: set[str] = set()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `DEFAULT_SPARK_CONF`. The library also works with any other Spark session."""
    builder = SparkSession.builder.appName("foldcast").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured in ``spark.checkpoint.dir``.

    Only a local session may leave it unset, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    with _setup_lock:
        shared_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not shared_dir:
            if sc.master.split("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            shared_dir = tempfile.mkdtemp(prefix="foldcast-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to a reliable checkpoint, which survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def shuffled_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a DataFrame that reuses the same shuffle files across queries instead of persisting a copy.

    The files are deleted when the ``with`` block exits. Reading the DataFrame after that recomputes the shuffle.
    """
    spark = rows.sparkSession
    shuffled_rdd = rows._jdf.rdd()
    try:
        yield DataFrame(
            spark._jsparkSession.createDataFrame(shuffled_rdd, rows._jdf.schema()),
            spark,
        )
    finally:
        shuffled_rdd.cleanShuffleDependencies(True)


def cleanup_unused_shuffles(spark: SparkSession) -> None:
    """Trigger a driver GC so that Spark deletes unused shuffle files, which can otherwise take 30 minutes."""
    spark._jvm.System.gc()


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `materialize` whose temporary tables are deleted when the ``with`` block exits.

    Queries that start from these tables run in a copy of the session that deletes their shuffle files as soon as
    they finish, instead of waiting for garbage collection.
    """
    scratch_dir, scratch_session = make_temp_path(spark, "scratch"), spark
    if spark.conf.get(_SHUFFLE_CLEANUP_KEY, "false") != "true":
        scratch_session = spark.newSession()
        for key, value in (spark.conf.getAll | {_SHUFFLE_CLEANUP_KEY: "true"}).items():
            if scratch_session.conf.isModifiable(key):
                scratch_session.conf.set(key, value)

    def write_temp_table(rows: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return scratch_session.read.schema(rows.schema).parquet(path)

    try:
        yield write_temp_table
    finally:
        remove_temp_dir(spark, scratch_dir)


def shuffle_width(spark: SparkSession) -> int:
    """Return the expected number of tasks in a post-shuffle stage."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows. Using Arrow avoids the Python tasks that a list would launch."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_in_parallel(spark: SparkSession, steps: Mapping[Hashable, Callable]) -> dict:
    """Run independent steps concurrently so that their Spark jobs share the cluster, and return results by key."""
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
        return {name: future.result() for name, future in futures.items()}


def ship_package(spark: SparkSession) -> None:
    """Make the package importable in Python tasks, even on executors where it is not installed."""
    package_dir = Path(__file__).parent
    app_id = spark.sparkContext.applicationId
    with _setup_lock:
        if app_id in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source_file in sorted(package_dir.rglob("*.py")):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        path = f"{make_temp_path(spark, package_dir.name)}.zip"
        write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(qualify_path(spark, path))
        _shipped_app_ids.add(app_id)
