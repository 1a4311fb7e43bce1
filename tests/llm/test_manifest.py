import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from foldcast.llm.bitmap_ranks import find_missing_ids, build_rank_index, with_ranks
from foldcast.llm.manifest import MerkleLayout, Manifest
from foldcast.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    make_edge_case_rows,
    with_clashes,
)
from tests.llm.merkle import leaf_of, reference_verify_rows


def create_corpus_df(spark, rows):
    return create_local_df(
        spark,
        rows,
        "doc_id long, source string, lang string, n_chars long, text string",
    )


def collect_verified_rows(verified_df) -> list[tuple]:
    return sort_rows(
        (*row[:4], row.proof and list(map(tuple, row.proof)), *row[5:])
        for row in verified_df.collect()
    )


def test_ranks_match_sorted_positions_for_dense_sparse_and_extreme_ids(spark):
    rng = random.Random(0)
    sparse_ids = [
        rng.randrange(-(2**bits), 2**bits) for bits in range(4, 63) for _ in range(5)
    ]
    groups = {
        "dense": range(-70, 4_200),
        "sparse": [None, -(2**63), *sorted(set(sparse_ids)), 2**63 - 1],
        "one": [63],
    }
    members = [(group, member_id) for group, ids in groups.items() for member_id in ids]
    index_df = build_rank_index(
        create_local_df(
            spark, rng.sample(members, len(members)) * 2, "g string, id long"
        ),
        "g",
    )
    non_members = [
        ("one", 62),
        ("one", 64),
        ("one", 10**9),
        ("one", None),
        ("other", 63),
    ]
    actual = with_ranks(
        create_local_df(spark, members + non_members, "g string, id long"),
        index_df,
        "g",
    ).collect()
    expected_ranks = {
        (group, member_id): rank
        for group, ids in groups.items()
        for rank, member_id in enumerate(ids)
    }
    assert {
        (row.g, row.id): row.position for row in actual
    } == expected_ranks | dict.fromkeys(non_members)
    assert all(
        row["size"] == len(groups[row.g]) for row in actual if row.position is not None
    )
    assert index_df.filter("array_contains(words, 0L)").isEmpty()
    for present in (members[::2], members[1::2], members, []):
        missing = find_missing_ids(
            index_df,
            create_local_df(spark, present * 2 + non_members, "g string, id long"),
            "g",
        ).collect()
        assert sort_rows(missing) == sort_rows(set(members) - set(present))


def test_reloaded_manifest_proofs_match_reference_across_edge_cases_and_tree_heights(
    spark, tmp_path
):
    # The last two sources would sort in the opposite order in UTF-16.
    source_sizes = {None: 4, "": 1, "B": 3, "a": 28, "é": 9, "￮": 2, "🙂": 10}
    rows = [
        (7_919 * i**3 - 500, source, "en", i, f"Text {i}")
        for source, size in source_sizes.items()
        for i in range(size)
    ]
    rows += [
        (doc_id, "odd", None, None, text) for doc_id, text in make_edge_case_rows()
    ]
    rows.append((99, "odd", "", 0, "Long " * 400_000))
    # The modified, moved and unknown rows are synthetic test data.
    forged_rows = [
        (*rows[0][:4], "text 0"),
        (0, "odd", None, None, ""),
        (3, "a", None, None, EDGE_CASE_TEXTS[3]),
    ]
    forged_rows.append((5, "new", "en", 1, "x"))
    docs_df = with_clashes(create_corpus_df(spark, rows)).withColumns(
        dict.fromkeys(["tree", "id", "digest", "size"], F.lit(1))
    )
    Manifest.build(docs_df.repartition(3), MerkleLayout(fan_out=3)).save(str(tmp_path))
    manifest = Manifest.load(spark, str(tmp_path))
    expected = reference_verify_rows(rows, rows + forged_rows, 3)
    assert collect_verified_rows(
        manifest.verify(create_corpus_df(spark, rows + forged_rows))
    ) == sort_rows(expected)
    assert manifest.root == expected[0][3]
    assert sum(not result[-1] for result in expected) == len(forged_rows) + 1


def test_missing_reports_deleted_and_moved_rows_but_not_modified_rows(spark):
    keys = [
        (1, "web"),
        (2, "web"),
        (3, "web"),
        (4, "web"),
        (None, "web"),
        (5, None),
        (5, ""),
    ]
    rows = [(*key, "en", 2, "hi") for key in keys]
    manifest = Manifest.build(create_corpus_df(spark, rows))
    # The modified and moved rows are synthetic test data.
    received_df = with_clashes(
        create_corpus_df(
            spark, [rows[0], (2, "web", "en", 2, "ho"), (3, "books", "en", 2, "hi")]
        )
    )
    assert sort_rows(manifest.missing(received_df).collect()) == sort_rows(
        key[::-1] for key in keys[2:]
    )
    assert manifest.missing(create_corpus_df(spark, rows)).isEmpty()


def test_forged_row_with_forged_proof_fails_verification(spark):
    # The forged row is synthetic test data.
    original_row = (1, "web", "en", 2, "hi")
    forged_df = create_corpus_df(spark, [(1, "web", "en", 2, "ho")])
    (result,) = (
        replace(Manifest.build(forged_df), root=leaf_of(original_row))
        .verify(forged_df)
        .collect()
    )
    assert result.folded_root == result.root and not result.verified


def test_single_document_root_equals_its_leaf_hash(spark):
    row = (1, "web", "en", 2, "hi")
    leaf_hash = leaf_of(row)
    docs_df = create_corpus_df(spark, [row])
    assert collect_verified_rows(Manifest.build(docs_df).verify(docs_df)) == [
        (1, leaf_hash, leaf_hash, leaf_hash, [], leaf_hash, True)
    ]


def test_empty_manifest_has_no_root_and_verifies_no_rows(spark):
    manifest = Manifest.build(create_corpus_df(spark, []))
    assert (
        manifest.root is None
        and manifest.missing(create_corpus_df(spark, [])).isEmpty()
    )
    assert collect_verified_rows(
        manifest.verify(create_corpus_df(spark, [(1, "web", "en", 2, "hi")]))
    ) == [(1, *[None] * 5, False)]
    with pytest.raises(ValueError, match="children"):
        MerkleLayout(fan_out=1)
