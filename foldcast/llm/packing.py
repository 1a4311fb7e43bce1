"""Pack tokenized documents into training sequences, splitting only documents that exceed the sequence length.

Bin packing is planned once for the whole corpus, from the histogram of piece lengths. Each piece is then assigned a
slot based on its length and its index among the pieces of that length.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldcast.llm.arrays import from_byte_buffer, to_list_array, concat_ranges
from foldcast.llm.bin_packing import BinPattern, plan_bins
from foldcast.llm.byte_bpe import ByteBpe
from foldcast.llm.texts import apply_text_kernel
from foldcast.session import create_local_df, materialize

SLOTS_SCHEMA = "length long, first_number long, end_number long, times long, first_sequence long, first_offset long"


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text with the byte-level BPE file at `vocabulary`, append `end_id` and split it into pieces.

    Returns one row per piece: ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length``,
    and ``ids`` as little-endian uint32 values. Every piece except a document's first has exactly `capacity` tokens.

    A null or empty text yields only the end token. Each row is treated as a separate document, including duplicates
    and rows with a null id. Empty input gives empty output, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(ByteBpe(vocabulary))
    schema = "pieces array<struct<piece: int, start: long, length: long, ids: binary>>"
    tokenized = apply_text_kernel(
        docs.select("doc_id", "text"),
        partial(_split_into_pieces, tokenizer_bc, capacity, end_id),
        schema,
    )
    return tokenized.select("doc_id", F.inline_outer("pieces"))


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, based on its ``length``.

    Sequences are numbered from 0 and filled without gaps; see `plan_bins` for the algorithm. Pieces of equal length
    are ordered by row hash, so the result does not depend on partitioning. Duplicate rows each get their own slot.
    Raises ValueError if a length is null or not between 1 and `capacity`.
    """
    spark = pieces.sparkSession
    row = F.struct("*")
    hashed_pieces = materialize(
        pieces.select(
            F.col("length").cast("long"),
            row.alias("row"),
            F.xxhash64(row).alias("draw"),
        )
    )
    histogram = dict(
        hashed_pieces.groupBy("length").count().limit(capacity + 1).collect()
    )
    slots = create_local_df(
        spark, _allocate_slots(plan_bins(histogram, capacity)), SLOTS_SCHEMA
    )
    assigned = _number_pieces_by_length(hashed_pieces, histogram).join(
        F.broadcast(slots), "length"
    )
    assigned = assigned.filter("number >= first_number AND number < end_number")
    sequence_id = F.expr("first_sequence + (number - first_number) DIV times")
    offset = F.expr("first_offset + (number - first_number) % times * length")
    packed_row = (
        F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return assigned.select(packed_row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with the concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _split_into_pieces(
    vocabulary: Broadcast, capacity: int, end_id: int, texts: pa.BinaryArray
) -> list[pa.Array]:
    ids, offsets = vocabulary.value.encoder.ids(texts)
    ids = np.insert(ids, offsets[1:], end_id)
    offsets = offsets + np.arange(len(offsets))
    token_counts = np.diff(offsets)
    piece_counts = -(-token_counts // capacity)
    doc_idx = np.repeat(np.arange(len(texts)), piece_counts)
    piece_idx = concat_ranges(0, piece_counts)
    start = np.maximum(
        token_counts[doc_idx] - (piece_counts[doc_idx] - piece_idx) * capacity, 0
    )
    boundaries = np.append(offsets[doc_idx] + start, len(ids))
    columns = [
        piece_idx.astype(np.int32),
        start,
        np.diff(boundaries),
        from_byte_buffer(ids, 4 * boundaries),
    ]
    return [
        to_list_array(
            pa.StructArray.from_arrays(columns, ["piece", "start", "length", "ids"]),
            doc_idx,
            len(texts),
        )
    ]


def _allocate_slots(patterns: Iterable[BinPattern]) -> Iterator[tuple]:
    """Yield the range of piece numbers assigned to each pattern, per length. Each length has at most a few patterns."""
    allocated, first_sequence = Counter(), 0
    for items, num_bins in patterns:
        offset = 0
        for length, count_per_bin in items:
            yield length, allocated[length], allocated[
                length
            ] + count_per_bin * num_bins, count_per_bin, first_sequence, offset
            allocated[length] += count_per_bin * num_bins
            offset += count_per_bin * length
        first_sequence += num_bins


def _number_pieces_by_length(
    hashed_pieces: DataFrame, histogram: dict[int, int]
) -> DataFrame:
    """Number the n pieces of each length from 0, hashing them into sqrt(n) buckets to keep window partitions small."""
    bucket_counts = [(length, math.isqrt(count)) for length, count in histogram.items()]
    bucketed = hashed_pieces.join(
        F.broadcast(
            create_local_df(
                hashed_pieces.sparkSession, bucket_counts, "length long, lots long"
            )
        ),
        "length",
    )
    bucketed = bucketed.withColumn("lot", F.pmod("draw", "lots"))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lot")
    ) - F.col("count")
    bucket_offsets = (
        bucketed.groupBy("length", "lot")
        .count()
        .select("length", "lot", preceding_count.alias("earlier"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "lot").orderBy("draw")
    )
    joined = bucketed.join(bucket_offsets.hint("shuffle_hash"), ["length", "lot"])
    return joined.withColumn("number", F.col("earlier") + rank_in_bucket - 1)
