"""Predefined queries over a directory with the tables ``documents``, ``labels``, ``benchmark`` and ``embeddings``.

Each query applies one operator to a full table using its production settings. Vocabulary files are loaded from the
directory set in ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcast.llm import (
    licenses,
    packing,
    piece_codec,
    pii,
    quality,
    simhash,
    substrings,
    token_counts,
    vantage_trees,
)
from foldcast.llm.decontamination import with_overlaps
from foldcast.llm.filter_audit import audit_filters, evaluate_text_filters
from foldcast.llm.frames import join_sparse
from foldcast.llm.manifest import Manifest
from foldcast.llm.piece_model import PieceModel
from foldcast.llm.pii_rules import BASE_KINDS
from foldcast.llm.texts import WORD_PATTERN
from foldcast.sources.tables import get_table_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 1024
END_ID = 2
TOKEN_LIMIT = 512
QUERY_STRIDE = 20
NEIGHBORS = 20
PRUNING_FACTOR = 1.5
FILTER_LETTERS = {
    "A": "short",
    "B": "repetitive",
    "C": "shouting",
    "D": "symbolic",
    "E": "copy",
}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, table))


def get_trusted_ids(labels: DataFrame) -> DataFrame:
    """Return each ``doc_id`` that is labelled good and never bad or toxic. Null labels are ignored."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
    )
    return doc_labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select(
        "doc_id"
    )


def get_trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents selected by `get_trusted_ids`, for use as the trusted corpus when scoring another one."""
    return join_sparse(docs, get_trusted_ids(labels), "doc_id", "left_semi")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = packing.tokenize_into_pieces(
        _read_texts(spark, data_dir), BYTE_VOCABULARY, SEQUENCE_TOKENS, END_ID
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its near-duplicate group (Hamming distance <= 3)."""
    groups = simhash.near_duplicate_groups(
        _read_texts(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license matches and the ``license`` and ``dice`` of the best match (null if none)."""
    matches_df = licenses.with_licenses(_read_texts(spark, data_dir))
    best_match = F.expr(
        "get(licenses, int(array_position(licenses.dice, array_max(licenses.dice))) - 1)"
    )
    return matches_df.select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["dice"].alias("dice"),
        "licenses",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using documents labelled good as the trusted corpus."""
    docs = _read_texts(spark, data_dir)
    model = quality.fit_labelled_model(
        docs, get_trusted_ids(read(spark, data_dir, "labels"))
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality.evaluate_quality(docs, model).select(
        "doc_id", *metric_cols, "base_failed", "kept", "log_ratio"
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in an earlier document and return word counts and a hash of the remaining words."""
    deduplicated_df = substrings.remove_repeats(
        _read_texts(spark, data_dir), min_words=50
    )
    words_df = deduplicated_df.withColumn(
        "kept",
        F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN), 0),
    )
    return words_df.selectExpr(
        "doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(array_join(kept, ' '), 256) AS kept_sha256",
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    model = PieceModel(PIECE_MODEL)
    encoded_df = piece_codec.with_piece_ids(_read_texts(spark, data_dir), model)
    is_restored = piece_codec.decode_pieces("ids", model) == F.coalesce(
        "text", F.lit("")
    )
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_pieces"),
        is_restored.alias("restored"),
        "ids",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbors by inner product for every 20th embedding, excluding the embedding itself."""
    vectors = read(spark, data_dir, "embeddings")
    query_vectors = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return vantage_trees.search(
        vantage_trees.build_index(vectors), query_vectors, NEIGHBORS, PRUNING_FACTOR
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds 512 tokens."""
    counts_df = token_counts.with_token_counts(
        _read_texts(spark, data_dir), BYTE_VOCABULARY
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a hash of the spans of the four base kinds."""
    docs = _read_texts(spark, data_dir)
    spans_df = pii.with_pii_spans(docs, pii.fit_pii_model(docs))
    count_cols = (
        F.size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in BASE_KINDS
    )
    digest = F.sha2(_format_spans(_filter_spans_by_kind(*BASE_KINDS)), 256)
    return spans_df.select(
        "doc_id",
        *count_cols,
        digest.alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in 10-grams shared with the benchmark and a hash of the matched items."""
    overlaps_df = with_overlaps(
        _read_texts(spark, data_dir),
        read(spark, data_dir, "benchmark"),
        window_words=10,
    )
    return overlaps_df.selectExpr(
        "doc_id",
        "n_words",
        "aggregate(spans, 0L, (words, span) -> words + span.end - span.start) AS n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(sort_array(CAST(items AS array<string>)), ','), 256) AS items_sha256",
        "size(spans) > 0 AS contaminated",
    )


def verify_against_manifest(
    reference_df: DataFrame, candidate_df: DataFrame
) -> DataFrame:
    """Verify `candidate_df` against a manifest built from `reference_df`, replacing each proof with its hash."""
    results_df = Manifest.build(reference_df).verify(candidate_df)
    siblings_expr = (
        "array_join(transform(proof, step -> concat(step.left, step.right)), '')"
    )
    return results_df.withColumn(
        "proof", F.sha2(F.expr(siblings_expr), 256)
    ).withColumnRenamed("proof", "proof_sha256")


def filter_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, good and toxic documents that each of five filters removes, per source and filter order."""
    label_aggs = F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(
        F.col("toxic") == 1
    ).alias("toxic")
    labels = (
        read(spark, data_dir, "labels").groupBy("doc_id").agg(*label_aggs).hint("merge")
    )
    docs = evaluate_text_filters(
        read(spark, data_dir, "documents"), F.col("source")
    ).join(labels, "doc_id", "left")
    failures = {letter: F.col(name) for letter, name in FILTER_LETTERS.items()}
    audit_df = audit_filters(
        docs,
        F.col("part"),
        failures,
        {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")},
    )
    return audit_df.withColumn("filter_order", F.array_join("filter_order", ""))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "documents").select("doc_id", "text")


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
