import textwrap
import tracemalloc
from collections import Counter
from itertools import combinations, pairwise

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldcast.llm import license_texts, licenses, queries
from foldcast.llm.licenses import LicenseScanner
from tests.llm.corpus import (
    conflicting_columns_preserved,
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    random_words,
    with_clashes,
)

WORD_LISTS = st.lists(st.sampled_from("abc"), min_size=2, max_size=7)


def brute_force_matches(
    lines: list[list[str]], templates: list[list[str]], min_dice: float
) -> list[tuple]:
    words = sum(lines, [])
    candidates = []
    matches = []
    for start, end in combinations(range(len(words) + 1), 2):
        for i, template in enumerate(templates):
            span_bigrams = Counter(pairwise(words[start:end]))
            template_bigrams = Counter(pairwise(template))
            overlap = (span_bigrams & template_bigrams).total()
            total = span_bigrams.total() + template_bigrams.total()
            if 2 * overlap / total >= min_dice:
                candidates.append(
                    (total - 3 * overlap, start, str(i), 2 * overlap / total, end)
                )
    for _, start, name, dice, end in sorted(candidates):
        if all(end <= accepted[2] or accepted[3] <= start for accepted in matches):
            matches.append((name, dice, start, end))
    return sorted(matches, key=lambda match: match[2])


@settings(deadline=None, max_examples=300)
@given(
    st.lists(WORD_LISTS, max_size=5),
    st.lists(WORD_LISTS, min_size=1, max_size=4),
    st.sampled_from([0.5, 0.8, 1.0]),
)
def test_length_pruning_does_not_drop_matches(lines, templates, min_dice):
    scanner = LicenseScanner(
        [(str(i), " ".join(words)) for i, words in enumerate(templates)], min_dice
    )
    assert scanner.scan(
        "\n".join(map(" ".join, lines)).encode()
    ) == brute_force_matches(lines, templates, min_dice)


def test_detects_every_template_when_reformatted_as_a_comment():
    scanner = LicenseScanner(license_texts.TEMPLATES, 0.9)
    for name, license_text in license_texts.TEMPLATES:
        reformatted = (
            license_text.upper().replace("LICENSE", "LICENCE").replace('"', "“")
        )
        comment = textwrap.indent(textwrap.fill(reformatted, 60), " * ")
        text = f"Copyright 2020 Nobody\n{comment}\nint main() {{ return 0; }}"
        assert [match[:2] for match in scanner.scan(text.encode())] == [(name, 1.0)]


def test_detects_notices_inside_longer_sentences():
    scanner = LicenseScanner(license_texts.TEMPLATES, 0.9)
    # These notices are synthetic test data.
    assert scanner.scan(b"This file is licensed under the MIT License.") == [
        ("MIT", 1.0, 3, 8)
    ]
    assert scanner.scan(b"Released under the MIT License by its authors.") == [
        ("MIT", 1.0, 0, 5)
    ]
    assert scanner.scan(b"Copyright 2020 Acme, all rights reserved.") == [
        ("All-Rights-Reserved", 1.0, 3, 6)
    ]


def test_peak_memory_is_bounded_for_file_with_many_licenses():
    name, license_text = max(
        (template for template in license_texts.TEMPLATES if "BSD" in template[0]),
        key=lambda t: len(t[1]),
    )
    scanner = LicenseScanner(license_texts.TEMPLATES, 0.9)
    text = f"Copyright Nobody\n{license_text}\n".encode() * 100
    tracemalloc.start()
    matches, (_, peak_bytes) = scanner.scan(text), tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [match[:2] for match in matches] == [(name, 1.0)] * 100
    assert peak_bytes < 100 * len(text)


def test_with_licenses_handles_edge_case_long_and_edited_texts(spark):
    edited_license = license_texts.MIT.replace("AUTHORS", "MAKERS")
    long_text = f"{' '.join(random_words(1, 50_000))}\nAll rights reserved. {edited_license}\n{' '.join(random_words(2, 50_000))}"
    rows = [
        *make_edge_case_rows(),
        (50, long_text),
        (51, "This work is licensed under the Unheard Of License."),
    ]
    actual = licenses.with_licenses(
        with_clashes(create_documents_df(spark, rows))
    ).collect()
    expected = [
        (doc_id, ["All-Rights-Reserved", "MIT"] * (doc_id == 50)) for doc_id, _ in rows
    ]
    assert sort_rows(
        (row.doc_id, [match.license for match in row.licenses]) for row in actual
    ) == sort_rows(expected)
    assert conflicting_columns_preserved(actual)
    assert licenses.with_licenses(create_documents_df(spark, [])).collect() == []


def test_query_detects_notices_in_shared_dataset(spark, data_dir):
    license_by_keyword = {
        "MIT Lic": "MIT",
        "Apache": "Apache-2.0",
        "GNU": "GPL-3.0",
        "BY-NC": "CC-BY-NC-4.0",
    }
    license_by_keyword["rights reserved"] = "All-Rights-Reserved"
    expected = {
        row["doc_id"]: next(
            (
                name
                for keyword, name in license_by_keyword.items()
                if keyword in row["text"]
            ),
            None,
        )
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }
    assert {
        row.doc_id: row.license
        for row in queries.document_licenses(spark, data_dir).collect()
    } == expected


@pytest.mark.parametrize(
    ("templates", "min_dice"),
    [([], 0.9), ([("short", "word")], 0.9), ([("x", "a b")], 0)],
)
def test_rejects_invalid_scanner_settings(templates, min_dice):
    with pytest.raises(ValueError):
        LicenseScanner(templates, min_dice)
