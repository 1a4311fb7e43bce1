"""Find candidate duplicate passages in a corpus, and the candidate source passages to compare each with.

A window's *anchor* is the minimum hash of its shorter n-grams (winnowing; Schleimer et al., 2003). Identical windows
have the same anchor, and adjacent windows usually share one, so only about one value per 16 words is shuffled for
50-word windows. A window whose anchor occurs only once in the corpus cannot be a duplicate.

Hashes are only used to generate candidate pairs. The later comparison determines whether words match and for how long.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.llm.arrays import (
    hash_isin,
    run_start_mask,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    sliding_reduce,
)
from foldcast.llm.frames import document_key, join_sparse, join_skewed_aggregate
from foldcast.llm.texts import WordBatch, apply_text_kernel
from foldcast.session import materialize

EXCERPT_WINDOWS = 512


def find_candidate_excerpts(docs: DataFrame, width: int) -> DataFrame:
    """Return excerpts of up to `EXCERPT_WINDOWS` windows that together cover every repeated window of `width` words.

    Columns: ``document`` (the document key), ``first_word``, ``text`` (the words joined by spaces), its ``digest``,
    and ``crowded`` (the excerpt's frequent anchors, those that occur more than twice).
    """
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        document_key().alias("document"), "text"
    )
    texts = texts.withColumn("row", F.xxhash64("document"))
    with_anchors = apply_text_kernel(
        texts, partial(_extract_anchors, width), "anchors array<long>"
    )
    anchors = materialize(with_anchors.select("row", "anchors")).select(
        "row", F.explode("anchors").alias("anchor")
    )
    repeated_anchors = join_skewed_aggregate(
        anchors, anchors.groupBy("anchor").count().filter("count > 1"), "anchor"
    )
    anchors_by_doc = repeated_anchors.groupBy("row").agg(
        F.expr("collect_set(anchor) FILTER (WHERE count = 2) AS paired"),
        F.expr("collect_set(anchor) FILTER (WHERE count > 2) AS crowded"),
    )
    candidate_docs = join_sparse(
        texts,
        anchors_by_doc,
        "row",
        extra_bytes=8 * (F.size("paired") + F.size("crowded")),
    )
    schema = (
        "excerpts array<struct<first_word: long, text: binary, crowded: array<long>>>"
    )
    with_excerpts = apply_text_kernel(
        candidate_docs,
        partial(_extract_excerpts, width),
        schema,
        "text",
        F.col("paired"),
        F.col("crowded"),
    )
    return with_excerpts.select("document", F.inline("excerpts")).withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )


def deduplicate_passages(excerpts: DataFrame) -> DataFrame:
    """Deduplicate excerpts by text, adding a ``passage`` id and the ``first_doc`` and ``last_doc`` containing it."""
    passages = excerpts.groupBy("digest").agg(
        F.min("document.doc_id").alias("first_doc"),
        F.max("document.doc_id").alias("last_doc"),
        F.first("text").alias("text"),
        F.first("crowded").alias("crowded"),
    )
    return passages.withColumn("passage", F.xxhash64("digest"))


def find_candidate_sources(passages: DataFrame, width: int) -> DataFrame:
    """Return the pairs to compare: a ``passage`` in document ``reader``, and an earlier ``source`` passage.

    A window whose anchor occurs exactly twice can only match the other occurrence. For a frequent anchor, the hash of
    the full window is used to find the first passage containing it. Either way each window has one source, which
    avoids all-pairs comparison of similar passages. All later copies of a passage are covered by a single self-pair,
    with its last document as ``reader``.
    """
    with_keys = apply_text_kernel(
        passages,
        partial(_extract_match_keys, width),
        "keys array<long>",
        "text",
        F.col("crowded"),
    )
    passage_keys = with_keys.select(
        "passage", "first_doc", F.explode(F.array_distinct("keys")).alias("key")
    )
    first_occurrences = passage_keys.groupBy("key").agg(
        F.min("first_doc").alias("source_doc"),
        F.min_by("passage", "first_doc").alias("source"),
        F.count("*").alias("holders"),
    )
    key_matches = join_skewed_aggregate(
        passage_keys, first_occurrences.filter("holders > 1"), "key"
    ).filter("first_doc > source_doc")
    exact_duplicates = passages.filter("last_doc > first_doc").select(
        "passage", "last_doc", "passage"
    )
    return (
        key_matches.select("passage", F.col("first_doc").alias("reader"), "source")
        .distinct()
        .union(exact_duplicates)
    )


class _Windows:
    """All sliding windows of `width` words in a batch of texts, with their anchors."""

    def __init__(self, texts: pa.BinaryArray, width: int):
        self.words = words = WordBatch(texts)
        self.starts = words.window_starts(width)
        self.text_no = words.text_no[self.starts]
        self.first_word = self.starts - words.offsets[self.text_no]
        self.at_seam = self.first_word % EXCERPT_WINDOWS == 0
        ngram_size = max(1, 2 * width // 5)
        self.anchors = sliding_reduce(
            words.window_hashes(ngram_size), width - ngram_size + 1, np.minimum
        )[self.starts].view(np.int64)
        # Count an anchor again at each excerpt boundary, so it never appears in more excerpts than its occurrence count.
        self.new_anchor = run_start_mask(self.anchors) | self.at_seam

    def anchored_by(self, anchors: pa.ListArray) -> np.ndarray:
        return hash_isin(self.anchors, anchors.flatten().to_numpy())


def _extract_anchors(width: int, texts: pa.BinaryArray) -> list[pa.Array]:
    windows = _Windows(texts, width)
    return [
        to_list_array(
            windows.anchors[windows.new_anchor],
            windows.text_no[windows.new_anchor],
            len(texts),
        )
    ]


def _extract_excerpts(
    width: int, texts: pa.BinaryArray, paired: pa.ListArray, crowded: pa.ListArray
) -> list[pa.Array]:
    windows = _Windows(texts, width)
    has_frequent_anchor = windows.anchored_by(crowded)
    is_candidate = has_frequent_anchor | windows.anchored_by(paired)
    is_excerpt_start = is_candidate & (run_start_mask(is_candidate) | windows.at_seam)
    excerpt_idx = np.cumsum(is_excerpt_start) - 1
    word_counts = np.bincount(excerpt_idx[is_candidate]) + width - 1
    words = windows.words.values.take(
        concat_ranges(windows.starts[is_excerpt_start], word_counts)
    )
    is_new_frequent_anchor = has_frequent_anchor & windows.new_anchor
    columns = [
        windows.first_word[is_excerpt_start],
        pc.binary_join(
            pa.ListArray.from_arrays(
                sizes_to_offsets(word_counts).astype(np.int32), words
            ),
            b" ",
        ),
        to_list_array(
            windows.anchors[is_new_frequent_anchor],
            excerpt_idx[is_new_frequent_anchor],
            len(word_counts),
        ),
    ]
    excerpts = pa.StructArray.from_arrays(columns, ["first_word", "text", "crowded"])
    return [to_list_array(excerpts, windows.text_no[is_excerpt_start], len(texts))]


def _extract_match_keys(
    width: int, texts: pa.BinaryArray, crowded: pa.ListArray
) -> list[pa.Array]:
    windows = _Windows(texts, width)
    window_hashes = windows.words.window_hashes(width)[windows.starts].view(np.int64)
    keys = np.where(windows.anchored_by(crowded), window_hashes, windows.anchors)
    is_new_key = run_start_mask(keys) | windows.at_seam
    return [to_list_array(keys[is_new_key], windows.text_no[is_new_key], len(texts))]
