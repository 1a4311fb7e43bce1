"""The injected documents and the email address in this file are synthetic test data."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from foldcast.llm import queries
from foldcast.session import materialize
from tests.llm.corpus import (
    conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    random_words,
    with_clashes,
)
from tests.llm.test_packing import assert_contiguous_packing
from tests.llm.test_tokenizers import reference_token_ids

CLEAN_TEXT = " ".join(random_words(1, 300))
INJECTED_DOCUMENTS = {
    -10: CLEAN_TEXT,
    -9: CLEAN_TEXT,
    -8: CLEAN_TEXT.upper(),
    -7: "Opening words.\n"
    + " ".join(random_words(1, 300)[100:160])
    + "\n"
    + " ".join(random_words(2, 200)),
    -6: " ".join(random_words(3, 50)) + " write to nobody@example.org today",
    -5: " | ".join(random_words(4, 100)),
}


@pytest.fixture(scope="module")
def stages(spark, data_dir, tmp_path_factory) -> list[list]:
    """Run the pipeline on the shared documents plus injected and edge-case rows, and return each stage's output."""
    tmp_dir = tmp_path_factory.mktemp("corpus")
    injected_df = create_documents_df(
        spark,
        [
            *INJECTED_DOCUMENTS.items(),
            (-10, CLEAN_TEXT),
            (None, " ".join(random_words(5, 40))),
            *make_edge_case_rows(-100),
        ],
    )
    docs = queries.read(spark, data_dir, "documents").unionByName(
        injected_df, allowMissingColumns=True
    )
    with_clashes(docs).withColumn("n_removed", F.lit("own")).write.parquet(
        f"{tmp_dir}/documents.parquet"
    )
    queries.read(spark, data_dir, "labels").write.parquet(f"{tmp_dir}/labels.parquet")
    corpus_pipeline.run(spark, str(tmp_dir), f"{tmp_dir}/out")
    return [
        spark.read.parquet(f"{tmp_dir}/out/{name}").collect()
        for name, _ in corpus_pipeline.STAGES
    ]


def test_each_stage_affects_only_its_target_documents(stages):
    texts_by_stage = [
        {row.doc_id: row.text for row in rows if row.doc_id in INJECTED_DOCUMENTS}
        for rows in stages[:4]
    ]
    assert texts_by_stage[0] == {
        doc_id: text for doc_id, text in INJECTED_DOCUMENTS.items() if doc_id != -5
    }
    assert texts_by_stage[1] == {
        doc_id: INJECTED_DOCUMENTS[doc_id] for doc_id in (-10, -7, -6)
    }
    assert texts_by_stage[2] == texts_by_stage[1] | {
        -7: "Opening words.\n" + " ".join(random_words(2, 200))
    }
    assert texts_by_stage[3] == texts_by_stage[2] | {
        -6: INJECTED_DOCUMENTS[-6].replace("nobody@example.org", "[EMAIL]")
    }


def test_stages_preserve_document_columns(stages):
    assert all(
        rows[0].__fields__ == stages[0][0].__fields__
        and conflicting_columns_preserved(rows)
        for rows in stages[:4]
    )
    assert all(
        row.n_chars == len(row.text) and row.n_removed == "own" for row in stages[3]
    )
    assert (
        len(stages[0])
        > len(stages[1])
        == len(stages[2])
        == len(stages[3])
        == len({row[0] for row in stages[3]})
    )


def test_packs_all_remaining_documents(stages):
    assert_contiguous_packing(stages[4], 1024)
    assert {row.doc_id for row in stages[4]} == {row.doc_id for row in stages[3]}
    assert sum(len(row.ids) for row in stages[4]) == 4 * sum(
        len(reference_token_ids(row.text)) + 1 for row in stages[3]
    )


@pytest.mark.parametrize("copies", [20, 2000])
def test_clean_text_with_unlabelled_duplicates_passes_filter_and_is_deduplicated(
    spark, data_dir, copies
):
    docs, labels = (
        queries.read(spark, data_dir, table) for table in ("documents", "labels")
    )
    docs = docs.select("doc_id", "text")
    trusted_df = queries.get_trusted_documents(docs, labels).filter(
        "length(text) BETWEEN 1500 AND 3000"
    )
    exact_source, near_source = (
        row.text for row in trusted_df.orderBy("doc_id").take(2)
    )
    words = near_source.split(" ")
    edit_positions = [i % len(words) for i in range(copies)]
    near_duplicates = [
        " ".join([*words[:pos], f"edit{i}", *words[pos + 1 :]])
        for i, pos in enumerate(edit_positions)
    ]
    duplicates_df = create_documents_df(
        spark, enumerate([exact_source] * copies + near_duplicates, -2 * copies)
    )
    filtered_df = materialize(
        corpus_pipeline.filter_quality(spark, docs.union(duplicates_df), data_dir)
    )
    assert filtered_df.filter("doc_id < 0").count() == 2 * copies
    assert {exact_source, near_source} <= {
        row.text for row in filtered_df.filter("doc_id >= 0").collect()
    }
    assert (
        corpus_pipeline.drop_near_duplicates(spark, filtered_df, data_dir)
        .filter(F.col("text") == exact_source)
        .count()
        == 1
    )


def test_empty_tables(spark, data_dir, tmp_path):
    for table in ("documents", "labels"):
        queries.read(spark, data_dir, table).filter("false").write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
