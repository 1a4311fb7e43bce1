import math
import re
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from foldcast.llm import copies, frames, quality, queries, queries_sql
from foldcast.session import create_local_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    random_words,
    with_clashes,
)

NEUTRAL_MODEL = quality.RatioModel(np.zeros(16), 2)


def test_counts_match_sql(spark, data_dir, tmp_path):
    repetitive_texts = [
        "a b c d e " * 2 + " ".join(random_words(1, size)) for size in (39, 40)
    ]
    multiline_text = "same line\nsame line\n \n \nsame line \nsame line\r\n#*$%&|<>"
    edge_cases_df = create_documents_df(
        spark,
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *repetitive_texts,
                multiline_text,
                "a " * 6,
                " ".join(random_words(2, 50_000, 12)),
            ],
            -100,
        ),
    )
    docs = edge_cases_df.union(
        queries.read(spark, data_dir, "documents").select("doc_id", "text")
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    queries.read(spark, data_dir, "labels").write.parquet(f"{tmp_path}/labels.parquet")
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS FROM '{tmp_path}/documents.parquet/*.parquet'"
        )
        expected = pa.table(conn.sql(queries_sql.QUALITY_COUNTS))
    actual = queries.quality_verdicts(spark, str(tmp_path)).toArrow()
    assert_same_rows(actual.select(expected.column_names), expected)
    assert not any(row["kept"] and row["base_failed"] for row in actual.to_pylist())


def test_scores_match_unhashed_multinomials(spark):
    def extract_ngrams(text):
        words = text.split()
        return [*words, *zip(words, words[1:])]

    raw_texts = [
        "the cat sat",
        "the dog sat down",
        "buy now buy now",
        "the cat sat",
        "cat",
    ]
    trusted_counts, raw_counts = (
        Counter(sum(map(extract_ngrams, texts), []))
        for texts in (raw_texts[:2], raw_texts)
    )
    scale = trusted_counts.total() / raw_counts.total()
    log_ratios = {
        ngram: math.log((trusted_counts[ngram] + 1) / (count * scale + 1))
        for ngram, count in raw_counts.items()
    }
    docs = create_documents_df(spark, enumerate(raw_texts))
    model = quality.fit_ratio_model(docs.filter("doc_id < 2"), docs, smoothing=1)
    actual = [
        row.log_ratio
        for row in quality.evaluate_quality(docs, model).orderBy("doc_id").collect()
    ]
    assert actual == pytest.approx(
        [
            np.mean([log_ratios[ngram] for ngram in extract_ngrams(text)])
            for text in raw_texts
        ]
    )


def test_counts_and_scores_with_punctuation_match_python_reference(spark):
    def compute_smoothed_counts(extract_terms) -> tuple[dict, dict]:
        trusted_counts, raw_counts = (
            Counter(term for text in texts for term in extract_terms(text.split()))
            for texts in (raw_texts[:2], raw_texts)
        )
        scale = trusted_counts.total() / raw_counts.total()
        return {term: trusted_counts[term] + 4 for term in raw_counts}, {
            term: count * scale + 4 for term, count in raw_counts.items()
        }

    def extract_ngrams(words: list[str]) -> list[tuple]:
        return [*zip(words), *zip(words, words[1:])]

    def extract_word_shapes(words) -> list[str]:
        return [re.sub(r"[^\W_]+", "w", word) for word in words]

    def score_ngram(ngram: tuple) -> float:
        shape_log_ratio = np.mean(
            [
                math.log(trusted_shapes[shape] / raw_shapes[shape])
                for shape in extract_word_shapes(ngram)
            ]
        )
        return (
            math.log(trusted_ngrams[ngram] / raw_ngrams[ngram])
            + 4 / raw_ngrams[ngram] * shape_log_ratio
        )

    raw_texts = [
        "Hi, the café.",
        "the dog's out.\n \n \nYes",
        "buy### now$ <a>\nbuy### now$ <a>",
        "x " + "a b, c d e " * 2,
    ]
    (trusted_ngrams, raw_ngrams), (trusted_shapes, raw_shapes) = (
        compute_smoothed_counts(extract_ngrams),
        compute_smoothed_counts(extract_word_shapes),
    )
    docs = create_documents_df(spark, enumerate(raw_texts))
    for row in quality.evaluate_quality(
        docs, quality.fit_ratio_model(docs.filter("doc_id < 2"), docs)
    ).collect():
        words, lines = row.text.split(), [
            line for line in row.text.split("\n") if line.split()
        ]
        windows = [words[pos : pos + 5] for pos in range(len(words) - 4)]
        repeated_positions = {
            pos + offset
            for pos, window in enumerate(windows)
            if windows.count(window) > 1
            for offset in range(5)
        }
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (
            len(words),
            len("".join(words)),
            len(repeated_positions),
        )
        assert (row.n_symbols, row.n_dup_lines) == (
            sum(map(row.text.count, "#*$%&|<>")),
            len(lines) - len(set(lines)),
        )
        assert row.log_ratio == pytest.approx(
            np.mean(list(map(score_ngram, extract_ngrams(words))))
        )


def test_duplicates_count_once_in_both_corpora(spark):
    texts = [
        *(" ".join(random_words(seed, 100)) for seed in range(4)),
        "one",
        "two words",
        "",
        None,
    ]
    unique_df = create_documents_df(spark, enumerate(texts))
    whitespace_variants = [(0, texts[0] + " " * i) for i in range(30)]
    duplicated_df = create_documents_df(
        spark,
        [
            *enumerate(texts),
            *whitespace_variants,
            *[(1, texts[1]), (3, texts[3]), (4, "one")] * 30,
        ],
    )
    expected = quality.fit_ratio_model(unique_df.filter("doc_id < 2"), unique_df)
    assert np.array_equal(
        quality.fit_quality_model(
            duplicated_df.filter("doc_id < 2"), duplicated_df
        ).log_ratios,
        expected.log_ratios,
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_labelled_model_matches_model_fit_on_deduplicated_corpora(
    spark, monkeypatch, broadcast
):
    texts = [*(" ".join(random_words(seed, 100)) for seed in range(5)), "one", "", None]
    near_duplicates = [(100 + i, texts[0] + " " * i) for i in range(1, 20)]
    exact_duplicates = [
        *((200 + i, texts[1]) for i in range(20)),
        *[(3, texts[3]), (None, texts[4]), (5, "one")] * 7,
    ]
    unique_df = create_documents_df(spark, enumerate(texts))
    expected = quality.fit_ratio_model(unique_df.filter("doc_id < 4"), unique_df)
    if not broadcast:
        monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    trusted_ids_df = create_local_df(
        spark, zip([107, 108, 211, 212, 2, 3, 3, 7, 999, None]), "doc_id long"
    )
    actual = quality.fit_labelled_model(
        with_clashes(
            create_documents_df(
                spark, [*enumerate(texts), *near_duplicates, *exact_duplicates]
            )
        ),
        trusted_ids_df,
    )
    assert np.array_equal(actual.log_ratios, expected.log_ratios) and np.array_equal(
        actual.backoff, expected.backoff
    )


def test_duplicates_without_ids_split_weight_evenly(spark):
    docs = create_local_df(
        spark, zip(["a b c d"] * 4 + ["other words", None]), "text string"
    )
    actual = sorted(map(tuple, copies.compute_dedup_weights(docs).collect()))
    assert actual == [("a b c d", 0.25, 0.0)] * 4 + [("other words", 1.0, 0.0)]


def test_classifies_held_out_documents(spark, data_dir):
    docs, labels = (
        queries.read(spark, Path(data_dir).with_name("sf0.1"), table)
        for table in ("documents", "labels")
    )
    model = quality.fit_ratio_model(
        queries.get_trusted_documents(docs, labels.filter("doc_id % 2 = 0")), docs
    )
    held_out_df = quality.evaluate_quality(docs, model).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    scored_df = held_out_df.filter("NOT base_failed").selectExpr("quality", "int(kept)")
    pass_rates = dict(scored_df.groupBy("quality").avg("kept").collect())
    assert pass_rates[1] >= 0.98 and pass_rates[0] <= 0.1


@pytest.mark.parametrize(
    ("size", "stride"), [("sf0.001", 1), ("sf0.01", 1), ("sf0.1", 1), ("sf0.1", 10)]
)
def test_default_threshold_works_for_small_and_large_trusted_sets(
    spark, data_dir, size, stride
):
    docs, labels = (
        queries.read(spark, Path(data_dir).with_name(size), table)
        for table in ("documents", "labels")
    )
    model = quality.fit_quality_model(
        queries.get_trusted_documents(docs, labels.filter(f"doc_id % {stride} = 0")),
        docs,
    )
    scored_df = (
        quality.evaluate_quality(docs, model)
        .filter("NOT base_failed")
        .join(labels, "doc_id", "left")
    )
    spam_condition = "contains(text, '### ') AND contains(text, '$$$ ')"
    pass_rate_exprs = (
        f"avg(int(kept)) FILTER (WHERE {condition})"
        for condition in ("quality = 1", "quality = 0", spam_condition)
    )
    clean_pass_rate, low_quality_pass_rate, spam_pass_rate = scored_df.selectExpr(
        *pass_rate_exprs
    ).first()
    assert (
        clean_pass_rate >= 0.99
        and low_quality_pass_rate <= 0.03
        and spam_pass_rate <= 0.01
    )


def test_filter_preserves_passing_rows_and_columns(spark):
    valid_row = (None, " ".join(random_words(1, 10)))
    docs = with_clashes(
        create_documents_df(spark, [*make_edge_case_rows(), valid_row, valid_row])
    )
    filtered_df = quality.drop_low_quality(
        docs, NEUTRAL_MODEL, quality.QualityRules(min_log_ratio=0.0)
    )
    actual = filtered_df.collect()
    assert (
        filtered_df.columns == docs.columns
        and [row[:2] for row in actual] == [valid_row, valid_row]
        and conflicting_columns_preserved(actual)
    )


def test_log_ratios_are_zero_without_trusted_text(spark):
    docs = create_documents_df(spark, make_edge_case_rows())
    labels = create_local_df(
        spark,
        [(3, None, 0), (4, 1, 1), (5, 1, 0), (5, 0, 0)],
        "doc_id long, quality int, toxic int",
    )
    assert not quality.fit_ratio_model(
        queries.get_trusted_documents(docs, labels), docs
    ).log_ratios.any()


def test_no_documents(spark):
    docs = create_documents_df(spark, [])
    assert (
        quality.evaluate_quality(docs, quality.fit_ratio_model(docs, docs)).collect()
        == []
    )
    assert not quality.fit_labelled_model(docs, docs).log_ratios.any()


def test_fit_without_trusted_text_logs_warning(spark, caplog):
    docs = create_documents_df(spark, [(1, "some words")])
    assert not quality.fit_ratio_model(
        docs.limit(0), docs, bucket_bits=8
    ).log_ratios.any()
    assert "only the base rules will reject" in caplog.text
