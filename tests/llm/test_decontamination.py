import re

import pytest
from pyspark.sql import functions as F

from foldcast.llm import decontamination, frames, queries, queries_sql
from foldcast.llm.decontamination import (
    drop_contaminated,
    remove_overlaps,
    with_overlaps,
)
from foldcast.session import create_local_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    conflicting_columns_preserved,
    run_corpus_sql,
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    random_words,
    with_clashes,
)

# The benchmark items and contaminated documents are synthetic.
QUESTION_WORDS = random_words(1, 25)
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION_WORDS)),
    (10, " ".join(QUESTION_WORDS)),
    (9, ", ".join(QUESTION_WORDS[:12]).upper()),
    (3, "two words!"),
    (4, "École"),
    (5, "naïve 東京"),
    (None, "without any id"),
    (6, None),
    (7, "?!"),
]
ROWS = [
    *make_edge_case_rows(),
    (100, f"Intro: {'_'.join(QUESTION_WORDS[3:20])}... and\ntwo-Words end."),
    (101, " ".join(QUESTION_WORDS[:9] + ["gap"] + QUESTION_WORDS[16:])),
    *(
        (
            200 + prefix_len,
            " ".join(random_words(prefix_len, prefix_len) + QUESTION_WORDS[:10]),
        )
        for prefix_len in (118, 119, 127, 128)
    ),
    (300, " ".join((random_words(2, 301) + QUESTION_WORDS) * 150)),
    (301, "two words " * 5_000),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = split_words(item_text)
        width = min(10, len(item_words))
        windows = {
            tuple(item_words[i : i + width])
            for i in range(len(item_words) - width + 1)
            if width
        }
        for i in range(len(words)):
            if tuple(words[i : i + width]) in windows:
                matched_positions.update(range(i, i + width))
                item_ids.add(item_id)
    spans = [
        run.span()
        for run in re.finditer(
            "1+", "".join("01"[i in matched_positions] for i in range(len(words)))
        )
    ]
    return doc_id, len(words), spans, sorted(item_ids - {None})


def collect_matches(df) -> list[tuple]:
    return sort_rows(
        (row.doc_id, row.n_words, list(map(tuple, row.spans)), row["items"])
        for row in df.collect()
    )


@pytest.fixture
def benchmark(spark):
    return create_local_df(spark, BENCHMARK_ITEMS, "item_id long, text string")


@pytest.mark.parametrize("broadcast", [True, False])
def test_overlaps_match_brute_force_with_and_without_broadcast(
    spark, benchmark, monkeypatch, broadcast
):
    if not broadcast:
        monkeypatch.setattr(decontamination, "BROADCAST_HASHES", 0)
        monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    overlaps_df = with_overlaps(
        with_clashes(create_documents_df(spark, ROWS)), with_clashes(benchmark)
    )
    assert collect_matches(overlaps_df) == sort_rows(
        brute_force_contamination(*row) for row in ROWS
    )


def test_hash_collisions_do_not_cause_false_matches(spark, benchmark, monkeypatch):
    original_windows = decontamination._windows
    rows = ROWS[:-2]
    monkeypatch.setattr(
        decontamination,
        "_windows",
        lambda *args: original_windows(*args).withColumn("hash", F.col("hash") % 3),
    )
    assert collect_matches(
        with_overlaps(create_documents_df(spark, rows), benchmark)
    ) == sort_rows(brute_force_contamination(*row) for row in rows)


def test_ngram_shared_by_many_items_matches_once_per_occurrence(spark):
    instruction = " ".join(random_words(3, 30))
    items = [(f"q{i}", f"{instruction} case{i}") for i in range(2_000)]
    items += [(f"a{i}", "Yes") for i in range(2_000)]
    benchmark_df = create_local_df(spark, items, "item_id string, text string")
    docs_df = create_documents_df(
        spark, [(1, "yes, no " * 5_000), (2, f"{instruction} case7"), (3, "no")]
    )
    assert (
        decontamination._hits(
            docs_df, decontamination._build_benchmark_windows(benchmark_df, 10)
        ).count()
        == 5_000 + 22
    )
    assert collect_matches(with_overlaps(docs_df, benchmark_df)) == [
        (
            1,
            10_000,
            [(i, i + 1) for i in range(0, 10_000, 2)],
            sorted(item_id for item_id, _ in items[2_000:]),
        ),
        (2, 31, [(0, 31)], sorted(item_id for item_id, _ in items[:2_000])),
        (3, 1, [], []),
    ]


def test_remove_overlaps_preserves_unmatched_words_and_formatting(spark, benchmark):
    actual = remove_overlaps(
        with_clashes(create_documents_df(spark, ROWS)).withColumn("was", F.col("text")),
        benchmark,
    ).collect()
    assert len(actual) == len(ROWS) and conflicting_columns_preserved(actual)
    for row in actual:
        matched_positions = {
            i
            for span in brute_force_contamination(row.doc_id, row.was)[2]
            for i in range(*span)
        }
        assert split_words(row.text) == [
            word
            for i, word in enumerate(split_words(row.was))
            if i not in matched_positions
        ]
        assert matched_positions or row.text == row.was
    assert [row.text for row in actual if row.doc_id == 100] == ["Intro: and\nend."]


def test_drop_contaminated_keeps_exactly_the_clean_rows(spark, benchmark):
    actual = drop_contaminated(
        with_clashes(create_documents_df(spark, ROWS)), benchmark
    ).collect()
    assert sort_rows(row[:2] for row in actual) == sort_rows(
        row for row in ROWS if not brute_force_contamination(*row)[2]
    )
    assert conflicting_columns_preserved(actual)


def test_empty_tables(spark, benchmark):
    assert (
        collect_matches(with_overlaps(create_documents_df(spark, []), benchmark)) == []
    )
    assert collect_matches(
        with_overlaps(
            create_documents_df(spark, [(1, "two words")]), benchmark.limit(0)
        )
    ) == [(1, 2, [], [])]


def test_query_matches_reference_sql_and_uses_no_python_udfs(spark, data_dir):
    actual = queries.benchmark_overlaps(spark, data_dir).toArrow()
    assert_same_rows(actual, run_corpus_sql(queries_sql.BENCHMARK_OVERLAPS, data_dir))
    assert 0 < sum(actual["contaminated"].to_pylist()) < len(actual) / 10
    benchmark_windows = decontamination._build_benchmark_windows(
        queries.read(spark, data_dir, "benchmark"), 10
    )
    hits_df = decontamination._hits(
        queries.read(spark, data_dir, "documents"), benchmark_windows
    )
    plan = hits_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("BroadcastHashJoin") == 2 and plan.count("regexp_extract_all") == 1
    )
    assert not re.search("Python|Arrow|Pandas", plan)
