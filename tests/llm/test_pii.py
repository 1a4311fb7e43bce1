"""All names, addresses, numbers and keys in this file are synthetic test data."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldcast.llm import pii, queries
from foldcast.llm.pii_rules import BASE_KINDS, find_candidates
from foldcast.llm.weak_labels import estimate_accuracies
from tests.llm.corpus import (
    conflicting_columns_preserved,
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    with_clashes,
)

PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)
SNIPPETS = [
    "a",
    "é",
    "🙂",
    "@",
    ".",
    "-",
    "_",
    " ",
    "+",
    "(",
    "0",
    "7",
    "255",
    "256",
    "1.2",
    "b.c",
    "a@b.c",
]
SNIPPETS += ["4111 1111", "1111 1111", "+1 555 010", "000000000000"]


def reference_pii_spans(text: str) -> list[tuple]:
    def is_valid(kind, matched_text):
        digits = [int(digit) for digit in re.findall("[0-9]", matched_text)]
        luhn = sum(digits[::-2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in matched_text.split("."))
        return {
            "card": 12 <= len(digits) <= 19 and luhn % 10 == 0,
            "phone": 9 <= len(digits) <= 15,
        }.get(kind, True)

    matches = [
        (kind, match)
        for kind, pattern in zip(BASE_KINDS, PATTERNS)
        for match in re.finditer(pattern, text)
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda s: s[1],
    )


def make_masking_cases(seed: int, count: int) -> list[tuple[str, str]]:
    """Generate (sentence, expected masked sentence) pairs."""
    rng, pairs = random.Random(seed), []
    for _ in range(count):
        key = f"{rng.getrandbits(160):040x}"
        digits = f"{rng.randrange(10**12, 10**13)}"
        name = f"{rng.choice(['Maria', 'Klaus', 'Emma', 'Luis'])} {rng.choice(['Weber', 'Smith', 'Vondrell'])}"
        phone = f"{rng.randrange(200, 700)}-555-01{rng.randrange(10, 100)}"
        cases = [
            ("the token = {} works", key, "[SECRET]"),
            ("see commit {} again", key, key),
            ("a letter by {} arrived", name, "[NAME]"),
            (
                "we saw {} today",
                *[rng.choice(["Central Park", "Blue River", "Quiet Morning"])] * 2,
            ),
            ("please call {} soon", phone, "[TELEPHONE]"),
            ("their order {} shipped", phone, phone),
            (
                "my ssn {} is new",
                f"{rng.randrange(100, 600)}-{digits[:2]}-{digits[:4]}",
                "[SSN]",
            ),
            ("he lives at {} now", f"{digits[:2]} Maple Street", "[ADDRESS]"),
        ]
        pairs += [
            (template.format(value), template.format(masked))
            for template, value, masked in cases
        ]
    return pairs


@pytest.fixture(scope="module")
def model(spark) -> pii.PiiModel:
    return pii.fit_pii_model(
        create_documents_df(
            spark,
            [
                *enumerate(text for text, _ in make_masking_cases(1, 60)),
                *make_edge_case_rows(),
            ],
        )
    )


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(SNIPPETS), max_size=14).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert [
        span[:3] for span in find_candidates(text) if span.kind in BASE_KINDS
    ] == reference_pii_spans(text)


def test_long_character_runs_are_scanned_in_linear_time():
    texts = [
        "a" * 300_000 + " @",
        "1" * 300_000,
        "+1" + "(" * 300_000,
        "Aa" * 150_000,
        "0" * 5000 + ".1.1.1",
    ]
    assert [span.kind for text in texts for span in find_candidates(text)] == ["ip"]


def test_estimates_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    true_accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], (40_000, 1))
    votes = (
        true_labels
        * np.where(rng.random((40_000, 4)) < true_accuracies, 1, -1)
        * (rng.random((40_000, 4)) < 0.7)
    )
    estimated = estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True), np.full(4, 0.8)
    )
    assert estimated == pytest.approx(true_accuracies, abs=0.02)


def test_masks_held_out_sentences_and_preserves_edge_case_rows(spark, model):
    texts, expected_texts = zip(
        *make_masking_cases(2, 25),
        ("to a.b@example.org or +4111111111111111", "to [EMAIL] or +[CARD]"),
    )
    docs_df = with_clashes(
        create_documents_df(spark, [*enumerate(texts, 100), *make_edge_case_rows()])
    )
    actual = pii.mask_pii(docs_df, model).collect()
    assert conflicting_columns_preserved(actual) and len(actual[0]) == len(
        docs_df.columns
    )
    assert sort_rows(row[:2] for row in actual if (row.doc_id or 0) < 100) == sort_rows(
        make_edge_case_rows()
    )
    assert len(
        {row[:2] for row in actual} & set(enumerate(expected_texts, 100))
    ) >= 0.97 * len(texts)


def test_classifier_generalizes_to_spans_where_all_labelers_abstain(model):
    positive_span, negative_span = (
        find_candidates(text)[0]
        for text in ("a letter by Zorba Quill arrived", "we saw Zorba Quill")
    )
    assert not any(pii._extract_votes_and_features(positive_span)[0])
    assert model.accepts(positive_span) and not model.accepts(negative_span)


def test_query_reports_base_and_additional_spans(spark, tmp_path):
    texts = [
        "🙂 a@b.co+c@d.org 10.0.0.256 010.0.0.1",
        "+1 (555) 010-0199, +000000000000",
        "pay 4111 1111 1111 1112",
    ]
    rows = [
        *enumerate([*texts, "pay 9807 9157 6280 4491"], 100),
        *make_edge_case_rows(),
    ]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.personal_data_spans(spark, str(tmp_path)).collect()
    expected = []
    for doc_id, text in rows:
        spans = reference_pii_spans(text or "")
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(sum(span[0] == kind for span in spans) for kind in BASE_KINDS),
                digest,
            )
        )
    assert sort_rows(row[:6] for row in actual) == sort_rows(expected)
    spans = {row.doc_id: row.spans for row in actual}
    assert (spans[0], spans[101], spans[103]) == (
        "",
        "phone:0:17,phone:19:32,card:20:32",
        "account:4:23",
    )


def test_empty_corpus(spark):
    docs_df = create_documents_df(spark, [])
    assert pii.with_pii_spans(docs_df, pii.fit_pii_model(docs_df)).collect() == []


def test_masks_pii_kinds_unseen_in_training_at_end_of_long_text(spark):
    model = pii.fit_pii_model(
        create_documents_df(spark, [(1, "write to someone@example.org")])
    )
    filler = "nothing to see here " * 100_000
    (masked_row,) = pii.mask_pii(
        create_documents_df(
            spark, [(2, f"{filler}dear Maria Smith, your ssn 219-09-9999")]
        ),
        model,
    ).collect()
    assert masked_row.text.removeprefix(filler) == "dear [NAME], your ssn [SSN]"
