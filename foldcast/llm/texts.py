"""Applies vectorized kernels to a DataFrame's text column, and splits texts into words for those kernels."""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldcast.llm.arrays import (
    bounded_slices,
    mix,
    sizes_to_offsets,
    concat_ranges,
    sliding_reduce,
)
from foldcast.llm.frames import temp_column_name
from foldcast.session import ship_package

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_session(spark: SparkSession) -> None:
    """Ship the package to the executors and set a byte limit on Arrow batches, unless one is already configured.

    The default batch is 10,000 rows, which for documents takes tens of megabytes of off-heap memory in both the JVM
    and the Python worker.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(CHUNK_BYTES))


def apply_text_kernel(
    df: DataFrame,
    kernel: Callable[..., Sequence],
    schema: str,
    text: Column | str = "text",
    *extra_cols: Column
) -> DataFrame:
    """Apply `kernel` to each row's text, adding or replacing the columns in `schema`.

    The kernel receives complete texts in chunks of about `CHUNK_BYTES`, as an Arrow array of UTF-8 bytes with nulls
    replaced by empty values, followed by one array for each of `extra_cols`. It returns one sequence per output column.
    """
    prepare_session(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    @F.arrow_udf(output_schema)
    def kernel_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = pc.binary_length(batch.field(0)).fill_null(0).to_numpy()
            for chunk in bounded_slices(sizes, CHUNK_BYTES):
                texts, *extra_arrays = batch[chunk].flatten()
                results = kernel(texts.fill_null(b"").cast(pa.binary()), *extra_arrays)
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(results, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
            # Python workers are reused across tasks and would otherwise retain the peak memory of earlier kernels.
            for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
                pool.release_unused()

    result = kernel_udf(
        F.struct(
            (F.col(text) if isinstance(text, str) else text).cast("binary"), *extra_cols
        )
    )
    temp_col = temp_column_name()
    # The explode blocks predicate pushdown, so a later filter on a result column does not run the kernel twice.
    result_df = df.withColumn(temp_col, F.explode_outer(F.array(result)))
    return result_df.withColumns(
        {name: F.col(temp_col)[name] for name in output_schema.names}
    ).drop(temp_col)


def decoded(texts: pa.BinaryArray) -> Iterator[str]:
    """Decode the texts to Python strings, replacing invalid UTF-8 with U+FFFD."""
    return (text.decode(errors="replace") for text in texts.to_pylist())


class WordBatch:
    """A batch of texts split on ASCII whitespace, with all words stored in one flat array."""

    def __init__(self, texts: pa.BinaryArray):
        word_lists = pc.ascii_split_whitespace(texts.view(pa.string()))
        non_empty = pc.binary_length(word_lists.values).to_numpy() > 0
        self.values = word_lists.values.filter(non_empty).view(pa.binary())
        self.offsets = sizes_to_offsets(non_empty)[word_lists.offsets.to_numpy()]
        self.counts = np.diff(self.offsets)

    @cached_property
    def text_no(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        encoded = self.values.dictionary_encode()
        vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
            encoded.indices.to_numpy()
        ]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start positions of all `width`-word windows that fit within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash the `width`-word window starting at each position. Only the hashes at `window_starts` are valid."""
        return sliding_reduce(self.hashes, width, mix)
