"""Helpers for building small test corpora. All texts are synthetic."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcast.session import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "  leading and   trailing\n\n",
    "it's  'LL 12 345.6, (x)\r\n\ty",
    "no-break\u00a0space and\u2003em \u00a0 space\u0085 here \u3000x \x1c y",
    "ÉCOLE école naïve 東京 🙂👍🏽 \x00 end",
    "a<|endoftext|>b  <|endoftext|> <|endoftext| <s> </s> <unk>",
    "x" * 3000 + " " * 70 + "y",
]
# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "document",
    "row",
    "fingerprint",
    "root",
    "count",
    "n_words",
    "kept",
    "spans",
    "shard",
    "a.b c",
)


def random_words(seed: int, num_words: int, vocabulary: int = 5000) -> list[str]:
    """Generate a reproducible list of random words."""
    return [
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocabulary), k=num_words)
    ]


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string").coalesce(3)


def with_clashes(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit("own") for name in CONFLICTING_COLUMNS})


def conflicting_columns_preserved(rows) -> bool:
    return all(row[name] == "own" for row in rows for name in CONFLICTING_COLUMNS)


def make_edge_case_rows(first_id: int = 0) -> list[tuple]:
    """Return the edge-case texts as rows, plus a duplicate row, a different text with the same ID, and a null ID."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    return [
        *rows,
        rows[4],
        (rows[4][0], "another text under the same id"),
        (None, "a text without any id"),
    ]


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def run_corpus_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "labels"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return pa.table(conn.sql(query))
