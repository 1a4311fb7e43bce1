import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldcast.llm import packing, queries
from foldcast.llm.bin_packing import best_fit_decreasing, plan_bins, reduce_by_dominance
from foldcast.session import create_local_df
from tests.llm.corpus import (
    conflicting_columns_preserved,
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    random_words,
    with_clashes,
)
from tests.llm.test_tokenizers import reference_token_ids


def expand_bins(patterns) -> list[list[int]]:
    return [
        [size for size, count in items for _ in range(count)]
        for items, num_bins in patterns
        for _ in range(num_bins)
    ]


@cache
def fewest_bins(sizes: tuple[int, ...], capacity: int, room: int = 0) -> int:
    if not sizes:
        return 0
    return min(
        (size > room)
        + fewest_bins(
            sizes[:i] + sizes[i + 1 :],
            capacity,
            (capacity if size > room else room) - size,
        )
        for i, size in enumerate(sizes)
    )


def assert_contiguous_packing(pieces, capacity: int) -> int:
    """Assert that sequences are numbered from 0, packed without gaps and within capacity. Return the sequence count."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths))[:-1] and sum(lengths) <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


@settings(deadline=None, max_examples=200)
@given(st.lists(st.integers(6, 18) | st.integers(1, 30), max_size=8))
def test_dominance_reduction_preserves_optimal_bin_count(sizes):
    fixed, remaining = reduce_by_dominance(Counter(sizes), 30)
    bins = expand_bins(fixed)
    assert all(sum(items) <= 30 and len(items) <= 3 for items in bins)
    assert sum(map(Counter, bins), remaining) == Counter(sizes)
    assert len(bins) + fewest_bins(
        tuple(sorted(remaining.elements())), 30
    ) == fewest_bins(tuple(sorted(sizes)), 30)


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_histogram_best_fit_matches_per_item_best_fit(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= 20), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    bins = expand_bins(best_fit_decreasing(Counter(sizes), 20))
    assert sorted(map(sum, bins)) == sorted(loads) and sorted(sum(bins, [])) == sorted(
        sizes
    )


def test_dominance_reduction_packs_singles_pairs_and_triples():
    fixed, remaining = reduce_by_dominance(
        {95: 1, 70: 2, 30: 2, 40: 1, 35: 1, 25: 1, 24: 1}, 100
    )
    assert (
        expand_bins(fixed) == [[95], [70, 30], [70, 30], [40, 35, 25], [24]]
        and not remaining
    )


def test_bin_plan_stays_small_for_trillions_of_items():
    histogram = {size: 10**12 // size for size in range(1, 1025)}
    plan = plan_bins(histogram, 1024)
    assert len(plan) < 4 * 1024
    assert (
        sum(num_bins for _, num_bins in plan)
        < 1.001 * sum(size * count for size, count in histogram.items()) / 1024
    )


def test_query_splits_and_packs_every_document(spark, tmp_path):
    boundary_rows = [(size, " a" * size) for size in (1022, 1023, 1024, 2047, 2048)]
    rows = [
        *make_edge_case_rows(),
        *boundary_rows,
        (-1, " ".join(random_words(1, 20_000))),
    ]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, text in rows:
        token_ids = [*reference_token_ids(text), 2]
        ends = sorted(range(len(token_ids), 0, -1024))
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            checksum = zlib.crc32(
                struct.pack(f"<{end - start}I", *token_ids[start:end])
            )
            expected.append((doc_id, piece, start, end - start, checksum))
    actual = queries.packed_pieces(spark, str(tmp_path)).collect()
    assert sort_rows(row[:5] for row in actual) == sort_rows(expected)
    assert assert_contiguous_packing(actual, 1024) == -(
        -sum(row.length for row in actual) // 1024
    )


def test_packing_is_independent_of_partitioning(spark):
    rows = [(i, 3 if i % 3 else 1 + i % 10) for i in range(300)]
    pieces_df = with_clashes(
        create_local_df(spark, rows + rows[:5], "number long, length int")
    )
    single_partition, multi_partition = (
        packing.pack_pieces(pieces_df.repartition(num_partitions), 10).collect()
        for num_partitions in (1, 5)
    )
    assert (
        sorted(single_partition) == sorted(multi_partition)
        and len(single_partition) == 305
        and conflicting_columns_preserved(single_partition)
    )
    assert_contiguous_packing(single_partition, 10)


def test_sequences_are_assembled_in_order(spark):
    pieces_df = packing.tokenize_into_pieces(
        create_documents_df(spark, [(1, "a b c"), (2, "d")]),
        queries.BYTE_VOCABULARY,
        6,
        2,
    )
    (sequence,) = packing.assemble_sequences(
        packing.pack_pieces(pieces_df, 6)
    ).collect()
    assert struct.unpack("<6I", sequence.ids) == (
        *reference_token_ids("a b c"),
        2,
        *reference_token_ids("d"),
        2,
    )
    assert (sequence.doc_ids, sequence.offsets) == ([1, 2], [0, 4])


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_lengths(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        packing.pack_pieces(create_local_df(spark, [(length,)], "length long"), 10)


def test_empty_corpus(spark):
    assert (
        packing.pack_pieces(
            packing.tokenize_into_pieces(
                create_documents_df(spark, []), queries.BYTE_VOCABULARY, 8, 2
            ),
            8,
        ).collect()
        == []
    )
