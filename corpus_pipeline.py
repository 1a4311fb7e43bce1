"""Build packed training sequences from raw documents: filter, deduplicate, mask PII and pack.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All but the last
preserve the input columns. Nulls, blank or very long texts, duplicate rows and empty tables are handled as
documented by each stage's operator; extra columns are passed through regardless of their names.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcast.llm import packing, pii, quality, queries, simhash, substrings
from foldcast.llm.frames import temp_column_name
from foldcast.session import build_session, make_temp_path
from foldcast.sources.files import write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive or dissimilar to the trusted documents in ``labels``."""
    trusted_ids = queries.get_trusted_ids(queries.read(spark, sf_dir, "labels"))
    return quality.drop_low_quality(docs, quality.fit_labelled_model(docs, trusted_ids))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHash fingerprints linked by Hamming distance <= 3."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 or more words that also appear in an earlier document. No rows are dropped."""
    removed_count_col = temp_column_name()
    return _refresh_char_counts(
        substrings.remove_repeats(docs, min_words=50, count_as=removed_count_col).drop(
            removed_count_col
        )
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``, using a model fitted on these documents."""
    return _refresh_char_counts(pii.mask_pii(docs, pii.fit_pii_model(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its offset in a 1,024-token sequence."""
    chunks_df = packing.tokenize_into_pieces(
        docs, queries.BYTE_VOCABULARY, queries.SEQUENCE_TOKENS, queries.END_ID
    )
    packed_df = packing.pack_pieces(chunks_df, queries.SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage's output is written as Parquet under `output_dir` (by default a new directory in
    ``spark.checkpoint.dir``) and read back as input to the next stage.
    """
    output_dir = output_dir or make_temp_path(spark, "corpus")
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from ``text`` if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Prepare a corpus for language-model training."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="gets one Parquet table per stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
