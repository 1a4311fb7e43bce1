"""Join and row-numbering helpers that tolerate skewed keys."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldcast.session import materialize

BROADCAST_BYTES = 32 << 20
ESTIMATED_ROW_BYTES = 128
SIEVE_WORDS = 1 << 20


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def document_key() -> Column:
    """Return a non-null key of id and text hash, which identifies a document even if ids are null or duplicated."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def with_join_hint(lookup: DataFrame, extra_bytes: Column | int = 0) -> DataFrame:
    """Materialize one side of a join and hint it by size: broadcast up to `BROADCAST_BYTES`, sort-merge above that.

    `extra_bytes` is the size of a row's arrays. In a sort-merge join, adaptive query execution splits the hot keys.
    """
    lookup = materialize(lookup)
    return lookup.hint("broadcast" if _fits_broadcast(lookup, extra_bytes) else "merge")


def join_sparse(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    extra_bytes: Column | int = 0,
) -> DataFrame:
    """Join wide rows, such as texts, to a lookup that has only some of their keys.

    `how` is 'inner', 'left_semi' or 'left'. A lookup within the size limit of `with_join_hint` is broadcast. For a
    larger one, only a Bloom filter of `SIEVE_WORDS` 64-bit words is broadcast, and only the rows that pass it are
    shuffled. The false positive rate is about 6% with ten million keys and approaches 100% with far more. The result
    is the same in every case.
    """
    lookup = materialize(lookup)
    if _fits_broadcast(lookup, extra_bytes):
        return rows.join(F.broadcast(lookup), key, how)
    bloom_filter, might_contain = _build_bloom_filter(lookup, key)
    joined = rows.join(bloom_filter, might_contain, "left_semi").join(
        lookup.hint("merge"), key, how
    )
    if how != "left":
        return joined
    return joined.unionByName(
        rows.join(bloom_filter, might_contain, "left_anti"), allowMissingColumns=True
    )


def _fits_broadcast(lookup: DataFrame, extra_bytes: Column | int) -> bool:
    return (
        lookup.agg(F.sum(F.lit(ESTIMATED_ROW_BYTES) + extra_bytes)).first()[0] or 0
    ) <= BROADCAST_BYTES


def _build_bloom_filter(lookup: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """Return a blocked Bloom filter table and the join condition to probe it. Each key sets three bits in one word."""
    index_col = temp_column_name()
    word_col = temp_column_name()
    key_hash = F.xxhash64(
        F.col(key).try_cast(lookup.schema[key].dataType.simpleString())
    )
    word_index = F.pmod(key_hash, F.lit(SIEVE_WORDS))
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (46, 52, 58)
    )
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    key_mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = materialize(
        lookup.groupBy(word_index.alias(index_col)).agg(
            F.bit_or(key_mask).alias(word_col)
        )
    )
    return F.broadcast(bloom_filter), (F.col(index_col) == word_index) & (
        F.col(word_col).bitwiseAND(key_mask) == key_mask
    )


def join_skewed_aggregate(
    rows: DataFrame, totals: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate on an integer key so that adaptive query execution can split the hot keys.

    Spark applies skew join optimization only when both sides come directly from a shuffle. XORing the key with 0 hides
    the aggregate's existing partitioning from the optimizer, which forces another shuffle.
    """
    return rows.join(totals.withColumn(key, F.col(key).bitwiseXOR(0)), key, how)


def with_positions(
    rows: DataFrame, group: str, order: Sequence[Column | str]
) -> DataFrame:
    """Add ``position``, the zero-based row number within each group. Large groups are range-partitioned for sorting."""
    ordered = rows.orderBy(group, *order).withColumns(
        {
            "_stretch": F.struct(group, F.spark_partition_id().alias("task")),
            "_row": F.monotonically_increasing_id(),
        }
    )
    ordered = materialize(ordered)
    partition_stats = ordered.groupBy("_stretch").agg(
        F.count("*").alias("size"), F.min("_row").alias("first")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy(f"_stretch.{group}").orderBy("_stretch.task")
    ) - F.col("size")
    offsets = with_join_hint(
        partition_stats.select(
            "_stretch", (preceding_count - F.col("first")).alias("_shift")
        )
    )
    return ordered.join(offsets, "_stretch").select(
        *rows.columns, (F.col("_row") + F.col("_shift")).alias("position")
    )
