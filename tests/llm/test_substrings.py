import random
import re

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldcast.llm import frames, queries, queries_sql, substrings
from foldcast.llm.suffix_automaton import SuffixAutomaton
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    conflicting_columns_preserved,
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    random_words,
    with_clashes,
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_dedup(rows: list[tuple], window_size: int) -> list[tuple]:
    def extract_windows(words):
        return [
            tuple(words[pos : pos + window_size])
            for pos in range(len(words) - window_size + 1)
        ]

    min_id_by_window = {}
    for doc_id, text in rows:
        for window in extract_windows(split_words(text)) if doc_id is not None else ():
            min_id_by_window[window] = min(doc_id, min_id_by_window.get(window, doc_id))
    results = []
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            pos
            for pos, window in enumerate(extract_windows(words))
            if doc_id is not None and min_id_by_window[window] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window_size)
        }
        results.append(
            (
                doc_id,
                [
                    word
                    for pos, word in enumerate(words)
                    if pos not in removed_positions
                ],
                len(removed_positions),
            )
        )
    return results


def make_overlapping_rows() -> list[tuple]:
    """Build rows with exact and near duplicates, 49-51 word overlaps, boilerplate in varied contexts, and a very long text."""
    long_text = random_words(1, 20_000)
    boilerplate = random_words(2, 60)
    texts = [
        long_text,
        long_text,
        long_text[700:2400],
        ["loop", "again"] * 700,
        ["again", "loop"] * 30,
    ]
    texts += [
        random_words(10 + size, 30)
        + long_text[480 : 480 + size]
        + random_words(20 + size, 30)
        for size in (49, 50, 51)
    ]
    texts += [
        random_words(100 + seed % 23, 25)
        + boilerplate[: 30 + seed]
        + random_words(200 + seed, 20)
        for seed in range(80)
    ]
    texts += [
        [*random_words(3, 200)[:pos], "edited", *random_words(3, 200)[pos + 1 :]]
        for pos in (20, 90, 90, 150)
    ]
    texts.append(random_words(4, 60) * 2)
    ids = random.Random(0).sample(range(-500, 0), len(texts))
    rows = [
        (doc_id, (" ", "\n", " \t ")[doc_id % 3].join(words))
        for doc_id, words in zip(ids, texts)
    ]
    return [
        *rows,
        rows[-1],
        rows[2],
        (rows[2][0], " ".join(random_words(5, 90))),
        (None, rows[2][1]),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize(
    ("broadcast_passages", "broadcast_bytes"), [(256, 1 << 25), (0, -1)]
)
def test_removal_matches_brute_force(
    spark, monkeypatch, broadcast_passages, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    rows = make_overlapping_rows()
    actual = substrings.remove_repeats(
        with_clashes(create_documents_df(spark, rows)), 50, broadcast_passages
    ).collect()
    assert sort_rows(
        (row.doc_id, split_words(row.text), row.n_removed) for row in actual
    ) == sort_rows(brute_force_dedup(rows, 50))
    assert all((row.doc_id, row.text) in rows for row in actual if not row.n_removed)
    assert conflicting_columns_preserved(actual)


def test_short_windows_and_small_vocabulary_with_both_shard_types(spark):
    rows = [
        (doc_id, " ".join(random_words(doc_id, 150, vocabulary=2 + doc_id % 5)))
        for doc_id in range(60)
    ]
    actual = substrings.remove_repeats(
        create_documents_df(spark, rows), 10, broadcast_passages=5
    ).collect()
    assert sort_rows(
        (row.doc_id, split_words(row.text), row.n_removed) for row in actual
    ) == sort_rows(brute_force_dedup(rows, 10))


def test_query_matches_sql(spark, data_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        expected = pa.table(conn.sql(queries_sql.REPEATED_PASSAGE_REMOVAL))
    assert_same_rows(queries.repeated_passage_removal(spark, data_dir), expected)


def test_no_documents(spark):
    assert substrings.remove_repeats(create_documents_df(spark, [])).collect() == []


def test_span_removal_preserves_remaining_whitespace():
    spans = pa.array([[{"start": 1, "end": 3}, {"start": 2, "end": 4}], None])
    assert substrings._remove_spans(pa.array([b" a\nb c\td  e\n", b""]), spans) == [
        [b" a\ne\n", None],
        [3, 0],
    ]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 4), st.text("abc", max_size=12))),
    st.text("abcd"),
    st.integers(0, 5),
)
def test_matching_statistics_match_substring_search(passages, text, doc_id):
    earlier_passages = [
        passage for source_id, passage in passages if source_id < doc_id
    ] + [""]
    expected = [
        max(
            size
            for size in range(end + 1)
            if any(text[end - size : end] in passage for passage in earlier_passages)
        )
        for end in range(1, len(text) + 1)
    ]
    assert list(SuffixAutomaton(passages).matching_statistics(text, doc_id)) == expected
