import random
import re
from itertools import combinations

import pytest
import xxhash

from foldcast.llm import frames, queries, simhash
from foldcast.llm.components import connected_components
from foldcast.session import create_local_df
from tests.llm.corpus import (
    conflicting_columns_preserved,
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    random_words,
    with_clashes,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[pos : pos + 3] for pos in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return components


def cluster_by_hamming_distance(fingerprints, max_distance: int) -> dict:
    pairs = combinations(set(fingerprints), 2)
    return find_connected_components(
        fingerprints,
        [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance],
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    words, edit_chain = random_words(1, 900), []
    for step in range(25):
        words[31 * step] = "edited"
        edit_chain.append((200 - step, " ".join(words)))
    duplicates = [
        (doc_id, " ".join(random_words(2, 40)))
        for doc_id in (-(2**62), -(2**62), *range(300, 330))
    ]
    return [
        *make_edge_case_rows(),
        *edit_chain,
        *duplicates,
        (2**62, " ".join(random_words(3, 70_000))),
    ]


@pytest.fixture(scope="module")
def expected(rows) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    groups = cluster_by_hamming_distance(
        [fingerprint for _, fingerprint in doc_fingerprints], 3
    )
    member_ids = {
        fingerprint: [
            i for i, other in doc_fingerprints if other in group and i is not None
        ]
        for fingerprint, group in groups.items()
    }
    assert any(
        (a ^ b).bit_count() > 3
        for group in groups.values()
        for a, b in combinations(group, 2)
    )
    return [
        (doc_id, f"{fingerprint:016x}", min(member_ids[fingerprint], default=None))
        for doc_id, fingerprint in doc_fingerprints
    ]


def test_groups_match_brute_force(spark, tmp_path, rows, expected):
    with_clashes(create_documents_df(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sort_rows(
        queries.simhash_groups(spark, str(tmp_path)).collect()
    ) == sort_rows(expected)


def test_keeps_one_row_per_group_with_broadcast_disabled(
    spark, monkeypatch, rows, expected
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    docs = with_clashes(create_documents_df(spark, rows))
    deduplicated_df = simhash.drop_near_duplicates(docs)
    actual = deduplicated_df.collect()
    assert deduplicated_df.columns == docs.columns and conflicting_columns_preserved(
        actual
    )
    assert sorted((row.doc_id for row in actual), key=repr) == sorted(
        [4, *{row[2] for row in expected}], key=repr
    )


@pytest.mark.parametrize("distance", [0, 3, 6])
def test_components_match_brute_force_when_shards_are_split(
    spark, monkeypatch, thin_slices, distance
):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 16)
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(150)]
    fingerprints = {
        (centre ^ sum(1 << bit for bit in rng.sample(range(64), n_flips))) - 2**63
        for centre in centres + centres[:1] * 60
        for n_flips in (0, distance, distance + 1)
    }
    edges = simhash.find_fingerprint_edges(
        create_local_df(spark, zip(fingerprints), "fingerprint long"), distance
    ).collect()
    assert find_connected_components(
        fingerprints, edges
    ) == cluster_by_hamming_distance(fingerprints, distance)


@pytest.mark.parametrize("distance", range(7))
def test_fingerprints_within_distance_share_a_shard(distance):
    for differing_bytes in combinations(range(8), distance):
        assert any(
            not mask & sum(1 << 8 * pos for pos in differing_bytes)
            for mask in simhash._shard_masks(distance)
        )


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(5).sample(range(100, 200), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((50, leaf) for leaf in range(20, 50)),
        (7, 7),
        (1, 2),
        (2, 1),
    ]
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_local_df(spark, edges, "a long, b long")
    ).collect()
    assert sorted(actual) == sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def test_no_documents(spark):
    assert simhash.drop_near_duplicates(create_documents_df(spark, [])).collect() == []
