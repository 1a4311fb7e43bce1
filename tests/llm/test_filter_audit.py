import re
from collections import Counter
from itertools import permutations
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from foldcast.llm import queries, queries_sql
from foldcast.llm.decision_diagram import DecisionDiagram
from foldcast.llm.filter_audit import audit_filters
from foldcast.session import create_local_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    run_corpus_sql,
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    random_words,
    with_clashes,
)


def get_failed_filters(
    doc_id: int | None, text: str | None, rows: list[tuple]
) -> set[str]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    outcomes = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": any(symbol in text for symbol in "#$%&*|"),
        "E": any(
            None not in (doc_id, other_id)
            and other_id < doc_id
            and (other_text or "") == text
            for other_id, other_text, _ in rows
        ),
    }
    return {filter_name for filter_name, failed in outcomes.items() if failed}


def brute_force_audit(rows: list[tuple], labels: dict) -> list[tuple]:
    steps, shapley = [], Counter()
    for group in {source or "" for *_, source in rows}:
        group_docs = [
            (get_failed_filters(*row[:2], rows), *labels.get(row[0], (0, 0)))
            for row in rows
            if (row[2] or "") == group
        ]
        for order in permutations("ABCDE"):
            remaining, already_removed = group_docs, []
            for step, filter_name in enumerate(order, 1):
                removed, remaining = (
                    [doc for doc in remaining if (filter_name in doc[0]) == failed]
                    for failed in (True, False)
                )
                failure_counts = sum(
                    filter_name in doc[0] for doc in already_removed
                ), sum(doc[0] == {filter_name} for doc in group_docs)
                removed_by_label = (
                    sum(doc[label] == 1 for doc in removed) for label in (1, 2)
                )
                steps.append(
                    (
                        group,
                        "".join(order),
                        step,
                        len(remaining),
                        len(removed),
                        *failure_counts,
                        *removed_by_label,
                    )
                )
                already_removed, shapley[group, filter_name] = (
                    already_removed + removed,
                    shapley[group, filter_name] + len(removed),
                )
    return [
        (group, order, step, *counts, shapley[group, order[step - 1]])
        for group, order, step, *counts in steps
    ]


def test_audit_matches_brute_force_on_edge_case_and_boundary_rows(spark, tmp_path):
    unique_words = [f"w{i}" for i in range(200)]
    boundary_cases = [
        unique_words,
        unique_words[:199],
        unique_words[:100] * 2,
        unique_words[:100] * 2 + ["w0"],
        [*unique_words, "a|b"],
    ]
    texts = [
        *map(" ".join, boundary_cases),
        "AB" + "é" * 98,
        "AB" + "é" * 97,
        " ".join(random_words(1, 200_000)),
        "A% " * 300,
    ]
    id_text_pairs = [
        *make_edge_case_rows(),
        *enumerate(texts + texts[:3], 50),
        (-1, texts[1]),
        (None, texts[0]),
    ]
    rows = [
        (*row, ["web", None, "books", ""][i % 4]) for i, row in enumerate(id_text_pairs)
    ]
    labels = {
        doc_id: ([1, 0, None][doc_id % 3], [1, None, 0, 0][doc_id % 4])
        for doc_id in range(-1, 58)
    }
    docs_df = with_clashes(
        create_local_df(spark, rows, "doc_id long, text string, source string")
    )
    docs_df = docs_df.withColumns(dict.fromkeys(["part", "digest", "toxic"], F.lit(1)))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    label_rows = [(doc_id, *label) for doc_id, label in labels.items()]
    create_local_df(
        spark, label_rows * 2, "doc_id long, quality int, toxic int"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    actual = queries.filter_order_audit(spark, str(tmp_path)).collect()
    assert sort_rows(actual) == sort_rows(brute_force_audit(rows, labels))


def test_query_matches_reference_sql(spark, data_dir):
    small_data_dir = str(Path(data_dir).with_name("sf0.001"))
    assert_same_rows(
        queries.filter_order_audit(spark, small_data_dir),
        run_corpus_sql(queries_sql.FILTER_ORDER_AUDIT, small_data_dir),
    )


def test_null_conditions_empty_tables_and_too_many_filters(spark):
    docs_df = create_documents_df(spark, [(1, "x"), (2, None), (3, "long")])
    failure_conditions = {"tiny": F.length("text") < 2}
    assert sort_rows(
        audit_filters(docs_df, F.lit(None), failure_conditions).collect()
    ) == [("", ["tiny"], 1, 2, 1, 0, 1, 1)]
    assert (
        audit_filters(
            create_documents_df(spark, []), F.lit("all"), failure_conditions
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="1 to 7 filters"):
        audit_filters(docs_df, F.lit("all"), dict.fromkeys("abcdefgh", F.lit(True)))


@settings(deadline=None, max_examples=30)
@given(st.integers(1, 5), st.lists(st.integers(0, 31), min_size=1))
def test_swaps_visit_each_permutation_once_and_preserve_mask_counts(num_filters, masks):
    counts = Counter(mask % 2**num_filters for mask in masks)
    diagram = DecisionDiagram(
        {mask: (count,) for mask, count in counts.items()}, num_filters
    )
    orders = []
    for order in diagram.every_order():
        orders.append(order)
        for mask in range(2**num_filters):
            node = diagram._root
            for variable in order:
                node = node.failed if mask >> variable & 1 else node.passed
            assert node.counts == (counts[mask],)
    assert sorted(orders) == list(permutations(range(num_filters)))


def test_equal_subdiagrams_are_shared_in_every_order():
    diagram = DecisionDiagram(dict.fromkeys(range(32), (3,)), 5)
    assert all(
        list(map(len, diagram._levels)) == [1] * 5 for _ in diagram.every_order()
    )
