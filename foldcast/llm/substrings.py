"""Removes long word sequences that appear in an earlier document, by streaming text through suffix automata.

The reference set contains the passages that later documents may repeat (see `passages`). It is split into shards of
bounded size, each with its own automaton, and a text is matched only against the shards that contain its sources.

Automata for the most-referenced passages are broadcast, which distributes boilerplate matching across the cluster.
The reference set can be as large as the corpus, so beyond the broadcast limit each shard's automaton is built in the
task that its query passages are shuffled to.
"""

import math
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, compress, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.llm.arrays import covered
from foldcast.llm.frames import (
    document_key,
    join_sparse,
    with_join_hint,
    temp_column_name,
)
from foldcast.llm.passages import (
    deduplicate_passages,
    find_candidate_sources,
    find_candidate_excerpts,
)
from foldcast.llm.suffix_automaton import SuffixAutomaton
from foldcast.llm.texts import apply_text_kernel
from foldcast.session import create_local_df, materialize

PASSAGES_PER_SHARD = 32
BROADCAST_PASSAGES = 256
BROADCAST_PASSAGE_BYTES = 32 << 10
WORD_WITH_SPACE = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")
MATCHES_SCHEMA = "digest binary, first_doc long, reader long, spans array<array<long>>"


def remove_repeats(
    docs: DataFrame,
    min_words: int = 50,
    broadcast_passages: int = BROADCAST_PASSAGES,
    count_as: str = "n_removed",
) -> DataFrame:
    """Remove from each ``text`` any sequence of `min_words` or more words also found in a document with a smaller id.

    Matches are computed on the original input, not on the deduplicated text. Each word is removed with its trailing
    whitespace, and all other text is preserved. The `count_as` column holds the number of words removed. Every row is
    kept, even if all of its words are removed.

    Null, blank and short texts are unchanged. Duplicates within a text, or between rows with the same id, are kept.
    Rows with a null id cannot be ordered, so they are neither modified nor used as a source of matches.
    Very long texts are processed in full. Empty input produces empty output.
    """
    key_col = temp_column_name()
    spans_col = temp_column_name()
    cleaned_col = temp_column_name()
    duplicate_spans = repeated_spans(docs, min_words, broadcast_passages)
    doc_spans = (
        duplicate_spans.groupBy("document")
        .agg(F.collect_set(F.struct("start", "end")))
        .toDF(key_col, spans_col)
    )
    joined = join_sparse(
        docs.withColumn(key_col, document_key()),
        doc_spans,
        key_col,
        "left",
        32 * F.size(spans_col),
    )
    matched_text = F.when(F.col(spans_col).isNotNull(), F.col("text"))
    cleaned = apply_text_kernel(
        joined,
        _remove_spans,
        f"{cleaned_col} binary, {count_as} long",
        matched_text,
        F.col(spans_col),
    )
    return cleaned.withColumn(
        "text", F.coalesce(F.col(cleaned_col).cast("string"), "text")
    ).drop(key_col, spans_col, cleaned_col)


def repeated_spans(
    docs: DataFrame, min_words: int = 50, broadcast_passages: int = BROADCAST_PASSAGES
) -> DataFrame:
    """Return the half-open word spans [``start``, ``end``) that `remove_repeats` removes from each ``document``.

    Spans from different shards may overlap. The broadcast automata hold up to `broadcast_passages` passages of at most
    `BROADCAST_PASSAGE_BYTES` each; `broadcast_passages` does not affect the result.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive.")
    excerpts = materialize(find_candidate_excerpts(docs, min_words))
    passages = materialize(deduplicate_passages(excerpts))
    candidates = materialize(find_candidate_sources(passages, min_words))
    reader_counts = materialize(
        candidates.groupBy("source").agg(F.count("*").alias("readers"))
    )
    texts = passages.select("passage", "digest", "first_doc", "text")

    automata, hot_sources = _broadcast_shards(texts, reader_counts, broadcast_passages)
    hot_readers = texts.join(
        with_join_hint(
            candidates.join(hot_sources, "source").drop("source").distinct()
        ),
        "passage",
    )
    sharded = texts.join(
        with_join_hint(
            _assign_shards(
                candidates, reader_counts.join(hot_sources, "source", "left_anti")
            )
        ),
        "passage",
    )
    matches = hot_readers.mapInArrow(
        partial(_match_broadcast, automata, min_words), MATCHES_SCHEMA
    ).union(
        sharded.groupBy("shard").applyInArrow(
            lambda shard: _match_shard(min_words, shard), MATCHES_SCHEMA
        )
    )
    excerpt_matches = excerpts.select("digest", "document", "first_word").join(
        materialize(matches), "digest"
    )
    doc_spans = excerpt_matches.filter(
        "(document.doc_id > first_doc) = (reader > first_doc)"
    ).withColumn("span", F.explode("spans"))
    return doc_spans.selectExpr(
        "document", "first_word + span[0] AS start", "first_word + span[1] AS end"
    )


def _broadcast_shards(
    texts: DataFrame, reader_counts: DataFrame, limit: int
) -> tuple[list[Broadcast], DataFrame]:
    """Return broadcast automata for the top `limit` sources by reader count, and a ``source`` to ``shard`` lookup."""
    spark = texts.sparkSession
    top_sources = (
        reader_counts.orderBy(F.desc("readers"), "source")
        .limit(limit)
        .select(F.col("source").alias("passage"))
    )
    hot_passages = texts.filter(F.length("text") <= BROADCAST_PASSAGE_BYTES).join(
        F.broadcast(top_sources), "passage"
    )
    shards = list(batched(hot_passages.collect(), PASSAGES_PER_SHARD))
    automata = (
        SuffixAutomaton((row.first_doc, bytes(row.text).split()) for row in shard)
        for shard in shards
    )
    assignments = [
        (row.passage, shard_id)
        for shard_id, shard in enumerate(shards)
        for row in shard
    ]
    shard_lookup = F.broadcast(
        create_local_df(spark, assignments, "source long, shard long")
    )
    return list(map(spark.sparkContext.broadcast, automata)), shard_lookup


def _assign_shards(candidates: DataFrame, reader_counts: DataFrame) -> DataFrame:
    """Assign each ``passage`` to shards, as a query for a ``reader`` or, if ``reader`` is null, as a reference.

    To limit skew, a source with many readers is replicated across shards, once per `PASSAGES_PER_SHARD` readers.
    """
    num_shards = max(1, math.ceil(candidates.count() / PASSAGES_PER_SHARD))
    shard = F.pmod(F.xxhash64("source", "replica"), F.lit(num_shards)).alias("shard")
    sources = reader_counts.select(
        "source", F.ceil(F.col("readers") / PASSAGES_PER_SHARD).alias("replicas")
    )
    readers = candidates.join(sources, "source").withColumn(
        "replica", F.pmod("passage", "replicas")
    )
    references = sources.withColumn(
        "replica", F.expr("explode(sequence(0, replicas - 1))")
    )
    return (
        readers.select("passage", "reader", shard)
        .union(references.select("source", F.lit(None), shard))
        .distinct()
    )


def _match_broadcast(
    automata: list[Broadcast], min_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _with_matched_spans(
            batch,
            [automata[shard_id].value for shard_id in batch["shard"].to_pylist()],
            min_words,
        )


def _match_shard(min_words: int, shard: pa.Table) -> pa.Table:
    reference_rows = shard.filter(shard["reader"].is_null()).to_pylist()
    automaton = SuffixAutomaton(
        (row["first_doc"], row["text"].split()) for row in reference_rows
    )
    return _with_matched_spans(
        shard.filter(shard["reader"].is_valid()), repeat(automaton), min_words
    )


def _with_matched_spans[Rows: (pa.Table, pa.RecordBatch)](
    readers: Rows, automata: Iterable[SuffixAutomaton], min_words: int
) -> Rows:
    """Match each passage against its automaton and return rows conforming to `MATCHES_SCHEMA`."""
    queries = zip(automata, readers["text"].to_pylist(), readers["reader"].to_pylist())
    spans = [
        automaton.repeated_spans(text.split(), reader, min_words)
        for automaton, text, reader in queries
    ]
    spans = pa.array(spans, pa.list_(pa.list_(pa.int64())))
    return readers.select(["digest", "first_doc", "reader"]).append_column(
        "spans", spans
    )


def _remove_spans(texts: pa.BinaryArray, spans: pa.ListArray) -> list[list]:
    cleaned_texts = [None] * len(texts)
    removed_counts = [0] * len(texts)
    for i in np.flatnonzero(spans.is_valid()).tolist():
        text = texts[i].as_py()
        words = WORD_WITH_SPACE.findall(text)
        remove_mask = covered(
            *(spans[i].values.field(bound).to_numpy() for bound in ("start", "end")),
            len(words),
        )
        indent = text[: len(text) - len(text.lstrip())]
        cleaned_texts[i], removed_counts[i] = (
            indent + b"".join(compress(words, (~remove_mask).tolist())),
            remove_mask.sum(),
        )
    return [cleaned_texts, removed_counts]
