"""Benchmark decontamination: find benchmark passages in training documents and remove the passages or the documents.

The hashes of the benchmark's word windows (n-grams) are broadcast as a set. Every document window probes that set
during the scan, and the few candidates are verified word by word. Only hits are shuffled, and no step runs in Python.
Thousands of items may share an instruction or an answer. Such a window is still verified only once per occurrence,
and its items are looked up once per document.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A null text has no words.
Long texts are scanned in full, in segments that overlap by one window. Duplicate rows and rows with a null id are
processed like any other. An empty benchmark matches nothing, and an empty documents table gives an empty result.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcast.llm.frames import (
    document_key,
    join_sparse,
    with_join_hint,
    temp_column_name,
)
from foldcast.session import materialize

WINDOW_WORDS = 10
SEGMENT_WORDS = 128
# About 200 MB as a hash table. Larger benchmarks are prefiltered only by the Bloom filter in `join_sparse`.
BROADCAST_HASHES = 4_000_000

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = f"[^{_SEPARATORS}]+"
_WORD_WITH_SEPARATORS = f"[{_SEPARATORS}]*{_WORD}[{_SEPARATORS}]*"


def with_overlaps(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Add ``n_words``, the word ``spans`` covered by benchmark windows, and the matched benchmark ``items``.

    The benchmark has ``item_id`` and ``text`` columns. A window is `window_words` consecutive words of an item, or the
    whole item if it is shorter. Spans are maximal and sorted, with a zero-based ``start`` and an exclusive ``end``.
    Items are deduplicated and sorted; an item with a null id still contributes spans, but is not listed.
    """
    matches_col = temp_column_name()
    n_words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(_WORD)).cast("long")
    annotated = _with_benchmark_matches(
        docs.withColumn("n_words", n_words), benchmark, window_words, matches_col
    )
    array_columns = {
        field: F.coalesce(F.col(matches_col)[field], F.array())
        for field in ("spans", "items")
    }
    return annotated.withColumns(array_columns).drop(matches_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the documents that contain no benchmark window."""
    matches_col = temp_column_name()
    return (
        _with_benchmark_matches(docs, benchmark, window_words, matches_col)
        .filter(F.col(matches_col).isNull())
        .drop(matches_col)
    )


def remove_overlaps(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove the `with_overlaps` spans and their trailing separators from each document, leaving other text unchanged.

    Windows are matched against the original text, not against the text that remains after removal.
    """
    matches_col = temp_column_name()
    annotated = _with_benchmark_matches(docs, benchmark, window_words, matches_col)
    spans = F.col(matches_col)["spans"]

    def remove_spans(words: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.size(words))
        return F.array_join(
            F.flatten(
                F.zip_with(starts, ends, lambda a, b: F.slice(words, a + 1, b - a))
            ),
            "",
        )

    # Bind the words to a lambda argument so that they are extracted once instead of once per span.
    cleaned = F.transform(
        F.array(F.regexp_extract_all("text", F.lit(_WORD_WITH_SEPARATORS), 0)),
        remove_spans,
    )[0]
    return annotated.withColumn(
        "text", F.when(spans.isNull(), F.col("text")).otherwise(cleaned)
    ).drop(matches_col)


def _with_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int, name: str
) -> DataFrame:
    """Add the column `name`, a struct of ``spans`` and ``items`` that is null for uncontaminated documents."""
    benchmark_windows = _build_benchmark_windows(benchmark, window_words)
    hits = _hits(docs, benchmark_windows).groupBy("document")
    doc_hits = hits.agg(
        F.collect_set(F.struct("start", "width")).alias("hits"),
        F.collect_set("owners").alias("sets"),
    )
    covered = "sort_array(array_distinct(flatten(transform(hits, h -> sequence(h.start, h.start + h.width - 1)))))"
    spans = """zip_with(
        filter(covered, (place, at) -> NOT get(covered, at - 1) <=> place - 1),
        filter(covered, (place, at) -> NOT get(covered, at + 1) <=> place + 1),
        (first, last) -> named_struct('start', first, 'end', last + 1))"""
    # Explode to one row per document and item set (``owners``). Only a document's first row carries its spans.
    explode_expr = f"inline(arrays_zip(array({spans}), sets)) AS (spans, owners)"
    exploded = doc_hits.withColumn("covered", F.expr(covered)).selectExpr(
        "document", explode_expr
    )
    item_lookup = benchmark_windows.select(
        "owners", F.explode("ids").alias("item_id")
    ).distinct()
    joined = exploded.join(
        with_join_hint(item_lookup, F.octet_length(F.col("item_id").cast("string"))),
        "owners",
        "left",
    )
    items = F.sort_array(F.collect_set("item_id"))
    join_key = temp_column_name()
    match_struct = F.struct(
        F.first("spans", ignorenulls=True).alias("spans"), items.alias("items")
    )
    matches = (
        joined.groupBy("document")
        .agg(match_struct.alias(name))
        .withColumnRenamed("document", join_key)
    )
    extra_bytes = F.octet_length(F.to_json(name))
    return join_sparse(
        docs.withColumn(join_key, document_key()),
        matches,
        join_key,
        "left",
        extra_bytes,
    ).drop(join_key)


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct window (``wanted``) with its ``hash``, its item ``ids`` and their digest (``owners``).

    The ``ids`` array is never longer than the ``items`` output for a single document that contains the window.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    items = benchmark.select("item_id", _extract_words().alias("words"))
    windows = _windows(
        items, "item_id", F.array(F.least(F.size("words"), F.lit(window_words)))
    )
    ids = F.sort_array(F.collect_set("item_id"))
    distinct_windows = windows.groupBy("hash", F.col("window").alias("wanted")).agg(
        ids.alias("ids")
    )
    return materialize(
        distinct_windows.withColumn("owners", F.unhex(F.sha2(F.to_json("ids"), 256)))
    )


def _hits(docs: DataFrame, benchmark_windows: DataFrame) -> DataFrame:
    """Return each occurrence of a benchmark window, with its ``document``, ``start``, ``width`` and ``owners``."""
    num_windows, widths = benchmark_windows.agg(
        F.count("*"), F.collect_set(F.size("wanted"))
    ).first()
    tokenized = docs.select(
        document_key().alias("document"), _extract_words().alias("words")
    )
    candidates = _windows(
        tokenized, "document", F.lit(sorted(widths)).cast("array<int>")
    )
    if num_windows <= BROADCAST_HASHES:
        candidates = candidates.join(
            F.broadcast(benchmark_windows.select("hash")), "hash", "left_semi"
        )
    extra_bytes = F.octet_length(F.array_join("wanted", "")) + 16 * F.size("wanted")
    return join_sparse(
        candidates, benchmark_windows.drop("ids"), "hash", "inner", extra_bytes
    ).filter(F.col("window") == F.col("wanted"))


def _extract_words() -> Column:
    text = F.coalesce("text", F.lit(""))
    # `lower` is much faster than `translate`, but would also change non-ASCII letters.
    is_ascii = F.octet_length(text) == F.length(text)
    lowered = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
    return F.regexp_extract_all(lowered, F.lit(_WORD), 0)


def _windows(worded: DataFrame, owner: str, widths: Column) -> DataFrame:
    """Explode ``words`` into every sliding ``window`` of the given widths, with its ``start``, ``width`` and ``hash``.

    Texts are first split into segments so that no step copies the full text for each of its windows. Each word is
    hashed once, and the hash is reused by all windows that contain it.
    """
    segment = f"slice(words, first + 1, {SEGMENT_WORDS - 1} + array_max(widths))"
    segments = f"transform(sequence(0, size(words), {SEGMENT_WORDS}), first -> struct(first, {segment}))"
    return (
        worded.withColumn("widths", widths)
        .selectExpr(owner, "widths", f"inline({segments}) AS (first, segment)")
        .withColumn("hashes", F.expr("transform(segment, word -> xxhash64(word))"))
        .withColumn("width", F.explode("widths"))
        .filter("width BETWEEN 1 AND size(segment)")
        .withColumn(
            "at",
            F.expr(
                f"explode(sequence(0, least(size(segment) - width, {SEGMENT_WORDS - 1})))"
            ),
        )
        .withColumn("hash", F.expr("xxhash64(slice(hashes, at + 1, width))"))
        .selectExpr(
            owner,
            "first + at AS start",
            "width",
            "hash",
            "slice(segment, at + 1, width) AS window",
        )
    )
