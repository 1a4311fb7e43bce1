"""SimHash near-duplicate detection using an inverted index keyed by fingerprint byte position and value.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. The index counts the matching bytes
of each pair, keeps the pairs that reach this threshold as candidates, and verifies their exact distance.

A single index of 8 x 256 posting lists would compare about 1/30 of all pairs, so the index is sharded. A pair that
reaches the threshold has at least half of those bytes in one half of the fingerprint. There is one shard per value of
each such set of positions (8 sets of 3 bytes for d = 3), which indexes the remaining positions. Sharding therefore
introduces no false negatives.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.llm.arrays import bounded_slices, run_start_mask, concat_ranges
from foldcast.llm.components import connected_components, merge_roots
from foldcast.llm.frames import (
    document_key,
    join_sparse,
    join_skewed_aggregate,
    with_join_hint,
    temp_column_name,
)
from foldcast.llm.texts import apply_text_kernel
from foldcast.session import materialize, ship_package

HASH_SEED = 42
BLOCK_ROWS = 4096
BIT_COUNT_BATCH_PAIRS = 1 << 20


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint``, with the bits set in more than half of the text's XXH64 shingle hashes.

    ASCII letters are lowercased and every occurrence of a shingle is counted. A text shorter than `shingle_words` is
    treated as a single shingle. A null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    return apply_text_kernel(
        docs, partial(_compute_fingerprints, shingle_words), "fingerprint long"
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Documents are connected if their fingerprints differ in at most `max_distance` bits, so all null and blank texts
    form one group. Rows with the same id are each grouped by their own text. Rows with a null id are grouped as usual,
    and ``component_id`` is null only if no member has an id. Empty input produces empty output, and other columns are
    ignored. Very long texts are not split: each is fingerprinted in a single task.
    """
    groups_df = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return groups_df.select("document.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row from each group found by `near_duplicate_groups`, preserving all columns.

    The row with the smallest id is kept. Ties between different texts with that id are broken by text hash, and
    identical rows are deduplicated.
    """
    key_col = temp_column_name()
    is_canonical_col = temp_column_name()
    duplicates_df = materialize(
        _assign_duplicate_groups(docs, shingle_words, max_distance).filter(
            "members > 1"
        )
    )
    canonical_df = (
        duplicates_df.filter("document.doc_id <=> component_id")
        .groupBy("root")
        .agg(F.min("document").alias("document"))
    )
    flags_df = (
        duplicates_df.select("document", F.lit(False))
        .union(canonical_df.select("document", F.lit(True)))
        .toDF(key_col, is_canonical_col)
    )
    flags_df = flags_df.groupBy(key_col).agg(
        F.max(is_canonical_col).alias(is_canonical_col)
    )
    joined_df = join_sparse(
        docs.withColumn(key_col, document_key()), flags_df, key_col, "left"
    )
    return (
        joined_df.filter(F.isnull(is_canonical_col))
        .union(joined_df.filter(is_canonical_col).dropDuplicates([key_col]))
        .drop(key_col, is_canonical_col)
    )


def find_fingerprint_edges(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values that connect all pairs within `max_distance` bits.

    Each task reduces its verified pairs to a spanning forest, which preserves the connected components and limits a
    dense group to no more edges than it has index entries. A shard with more than `BLOCK_ROWS` entries is
    hash-partitioned into blocks, and each pair of blocks is indexed together.
    """
    ship_package(fingerprints.sparkSession)
    masks = F.array(*(F.lit(mask).cast("long") for mask in _shard_masks(max_distance)))
    entries = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    entries = entries.withColumn("shard", F.expr("xxhash64(mask, fingerprint & mask)"))
    block_counts = (
        entries.groupBy("shard")
        .agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
        .filter("blocks > 1")
    )
    bucketed_df = (
        entries.join(with_join_hint(block_counts), "shard", "left")
        .withColumn("block", F.expr("pmod(xxhash64(fingerprint), blocks)"))
        .withColumn(
            "partner",
            F.expr("explode_outer(array_remove(sequence(0, blocks - 1), block))"),
        )
        .selectExpr(
            "xxhash64(shard, least(block, partner), greatest(block, partner)) AS cell",
            "mask",
            "fingerprint",
        )
    )
    find_edges = partial(_link_within_buckets, max_distance)
    return (
        bucketed_df.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(find_edges, "fingerprint long, linked long")
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's document key and fingerprint, with its group's minimum fingerprint, minimum id and size."""
    fingerprints_df = with_fingerprints(
        docs.select(document_key().alias("document"), "text"), shingle_words
    )
    fingerprints_df = materialize(fingerprints_df.drop("text"))
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("document.doc_id").alias("first"), F.count("*").alias("copies")
    )
    distinct_df = materialize(distinct_df)
    roots = connected_components(
        find_fingerprint_edges(distinct_df, max_distance)
    ).toDF("fingerprint", "root")
    components_df = distinct_df.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    group_stats = components_df.groupBy("root").agg(
        F.min("first").alias("component_id"), F.sum("copies").alias("members")
    )
    labels = join_skewed_aggregate(
        components_df.select("fingerprint", "root"),
        group_stats.filter("members > 1"),
        "root",
    )
    labelled_df = join_skewed_aggregate(fingerprints_df, labels, "fingerprint", "left")
    return labelled_df.withColumn(
        "component_id", F.coalesce("component_id", "document.doc_id")
    )


def _compute_fingerprints(
    shingle_words: int, texts: pa.BinaryArray
) -> list[np.ndarray]:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.to_pylist()):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        majority_bits[row] = bit_counts > len(hashes) // 2
    return [np.packbits(majority_bits).view(np.int64)]


def _shard_masks(max_distance: int) -> list[int]:
    """Return byte-position bit masks such that any two fingerprints within `max_distance` match on at least one."""
    if not 0 <= max_distance <= 6:
        raise ValueError("max_distance must be between 0 and 6 bits.")
    bytes_per_mask = (8 - max_distance + 1) // 2
    position_sets = [
        positions
        for half in (range(4), range(4, 8))
        for positions in combinations(half, bytes_per_mask)
    ]
    return [
        int.from_bytes(bytes(255 * (i in positions) for i in range(8)), signed=True)
        for positions in position_sets
    ]


def _link_within_buckets(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_bucket(batches):
        bucket_ids, masks, fingerprints = (
            column.to_numpy() for column in batch.columns
        )
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        for left, right in _count_filter(bucket_ids, masks, fingerprints, max_distance):
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            merge_roots(
                roots, node_indices[left[is_match]], node_indices[right[is_match]]
            )
        is_non_root = nodes[roots] != nodes
        yield pa.record_batch(
            {"fingerprint": nodes[is_non_root], "linked": nodes[roots][is_non_root]}
        )


def _rebatch_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by bucket id (the ``cell`` column) so that no bucket spans two batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        bucket_ids = batch["cell"].to_numpy()
        last_bucket_start = np.searchsorted(bucket_ids, bucket_ids[-1])
        pending = [batch[last_bucket_start:]]
        if last_bucket_start:
            yield batch[:last_bucket_start]
    yield from pending


def _count_filter(
    bucket_ids: np.ndarray,
    masks: np.ndarray,
    fingerprints: np.ndarray,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate pairs of entries in the same bucket that differ in at most `max_distance` unmasked bytes."""
    n_entries = len(fingerprints)
    entry_indices, byte_positions = np.nonzero(
        masks.view(np.uint8).reshape(n_entries, 8) == 0
    )
    terms_per_entry = len(entry_indices) // n_entries
    byte_values = fingerprints.view(np.uint8).reshape(n_entries, 8)[
        entry_indices, byte_positions
    ]
    terms = (
        np.cumsum(run_start_mask(bucket_ids))[entry_indices] * 8 + byte_positions
    ) * 256 + byte_values
    order = np.argsort(terms, kind="stable")
    postings = entry_indices[order]
    # Each entry probes only the postings after its own, so a pair is counted in one direction only.
    probe_starts = np.argsort(order) + 1
    lengths = np.searchsorted(terms[order], terms, side="right") - probe_starts
    for entry_slice in bounded_slices(
        lengths.reshape(n_entries, terms_per_entry).sum(axis=1), BIT_COUNT_BATCH_PAIRS
    ):
        term_slice = slice(
            entry_slice.start * terms_per_entry, entry_slice.stop * terms_per_entry
        )
        pair_keys = (
            np.repeat(entry_indices[term_slice], lengths[term_slice]) * n_entries
            + postings[concat_ranges(probe_starts[term_slice], lengths[term_slice])]
        )
        pairs, shared_bytes = np.unique(pair_keys, return_counts=True)
        yield np.divmod(
            pairs[shared_bytes >= terms_per_entry - max_distance], n_entries
        )
