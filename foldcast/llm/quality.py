"""Document quality filtering with count-based heuristics and a likelihood ratio between trusted and raw text.

Unigrams and bigrams are hashed into buckets. A multinomial over the buckets is fitted to a trusted corpus and another
to a raw corpus, as in Xie et al. (2023). A document's score is the mean log ratio of the two over its n-grams. Text
similar to the trusted corpus scores about 0 or higher; text that is common only in the raw corpus scores well below 0.

In a small corpus most n-gram counts are sparse, so smoothing them towards a ratio of 1 would shrink all scores to 0.
Rare n-grams instead back off to the ratio of their word shapes, such as ``w,`` or ``w###``. There are few enough shapes
to estimate from a handful of documents, so the same threshold works for both small and large corpora.
"""

import logging
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.llm.arrays import hash_isin, bounded_slices, run_start_mask, covered, mix
from foldcast.llm.copies import compute_dedup_weights
from foldcast.llm.texts import (
    CHUNK_BYTES,
    WordBatch,
    prepare_session,
    apply_text_kernel,
)

SYMBOLS = b"#*$%&|<>"
# ASCII whitespace and UTF-8 continuation bytes.
NON_CHARACTER_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
REPEAT_WINDOW_WORDS = 5
BUCKET_BITS = 20
NGRAM_ORDER = 2
SMOOTHING = 4.0
BUCKETS_PER_CHUNK = 1024
SHAPE_BUCKETS = 1 << 16
ALPHANUMERIC_PATTERN = r"[\pL\pM\pN]+"
METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_ratio double"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet: minimum word count, maximum percentage of repeated words and minimum score."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_log_ratio: float = -0.25


@dataclass(frozen=True)
class RatioModel:
    """Per-bucket log ratios of trusted to raw probability, for n-grams of up to `order` words.

    `backoff` is the fraction of each bucket's raw mass that comes from smoothing. It weights the mean of an n-gram's
    `shape_log_ratios`, which is added to the n-gram's own log ratio. With a backoff of 0, word shapes are ignored.
    """

    log_ratios: np.ndarray
    order: int
    backoff: np.ndarray | float = 0.0
    shape_log_ratios: np.ndarray = field(
        default_factory=partial(np.zeros, SHAPE_BUCKETS)
    )


def fit_quality_model(trusted_df: DataFrame, raw_df: DataFrame) -> RatioModel:
    """Fit a ratio model, counting each group of exact and near duplicates once per corpus.

    Without deduplication, the n-grams of a heavily duplicated clean text would be common only in the raw corpus, so
    it would score as low quality.
    """
    return _build_ratio_model(
        np.vstack(
            [
                _compute_bucket_counts(compute_dedup_weights(corpus), ["weight"])
                for corpus in (trusted_df, raw_df)
            ]
        )
    )


def fit_labelled_model(docs: DataFrame, trusted_ids: DataFrame) -> RatioModel:
    """Fit the same model as `fit_quality_model`, using documents with a ``doc_id`` in `trusted_ids` as trusted.

    The texts are scanned twice: once to find duplicates and once to count both multinomials.
    """
    return _build_ratio_model(
        _compute_bucket_counts(
            compute_dedup_weights(docs, trusted_ids), ["chosen_weight", "weight"]
        )
    )


def fit_ratio_model(
    trusted_df: DataFrame,
    raw_df: DataFrame,
    bucket_bits: int = BUCKET_BITS,
    order: int = NGRAM_ORDER,
    smoothing: float = SMOOTHING,
) -> RatioModel:
    """Fit a ratio model by hashing the ``text`` n-grams into 2^`bucket_bits` buckets, without deduplication.

    The larger corpus's counts are scaled down to the size of the smaller one before `smoothing` is added to both, so
    rare n-grams are scored by their shape. If either corpus has no words, every ratio is 1 and a warning is logged.
    """
    if order < 1 or smoothing <= 0:
        raise ValueError("order and smoothing must be positive.")
    corpora = (
        corpus.selectExpr("text", "1D AS weight") for corpus in (trusted_df, raw_df)
    )
    counts = [
        _compute_bucket_counts(corpus, ["weight"], 1 << bucket_bits, order)
        for corpus in corpora
    ]
    return _build_ratio_model(np.vstack(counts), order, smoothing)


def evaluate_quality(
    docs: DataFrame, model: RatioModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, the ``log_ratio`` score, and the ``base_failed`` and ``kept`` flags to each document.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line) and ``n_repeat_words`` (words in five-word windows that occur more than once in the text).

    Each row is evaluated on its own text, regardless of its id or of duplicate rows. A null or blank text has no
    words, scores 0 and fails the base rules. The score threshold is inclusive. Empty input produces empty output.
    Very long texts are not split: each is processed in a single task.
    """
    metrics_df = apply_text_kernel(
        docs,
        partial(_compute_metrics, docs.sparkSession.sparkContext.broadcast(model)),
        METRICS_SCHEMA,
    )
    n_words = F.col("n_words")
    failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    return metrics_df.withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & (F.col("log_ratio") >= rules.min_log_ratio),
        }
    )


def drop_low_quality(
    docs: DataFrame, model: RatioModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with only their original columns, unchanged."""
    return (
        evaluate_quality(docs.select("text", F.struct("*").alias("row")), model, rules)
        .filter("kept")
        .select("row.*")
    )


def _hash_ngrams(
    words: WordBatch, buckets: int, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram start positions and bucket ids for each n-gram length."""
    for width in range(1, order + 1):
        starts = words.window_starts(width)
        yield starts, words.window_hashes(width)[starts].view(np.int64) & (buckets - 1)


def _hash_word_shapes(words: WordBatch) -> np.ndarray:
    """Return the bucket id of each word's shape, which is the word with each alphanumeric run replaced by ``w``."""
    encoded = words.values.dictionary_encode()
    shapes = pc.replace_substring_regex(
        encoded.dictionary.view(pa.string()), ALPHANUMERIC_PATTERN, "w"
    )
    return WordBatch(shapes.view(pa.binary())).hashes.view(np.int64)[
        encoded.indices.to_numpy()
    ] & (SHAPE_BUCKETS - 1)


def _build_ratio_model(
    counts: np.ndarray, order: int = NGRAM_ORDER, smoothing: float = SMOOTHING
) -> RatioModel:
    """Build a model from `_compute_bucket_counts` output, with trusted counts in row 0 and raw counts in row 1."""
    if not counts.any(axis=1).all():
        logger.warning(
            "The trusted or the raw corpus has no words, so only the base rules will reject documents."
        )
    trusted_mass, raw_mass = _scale_and_smooth(counts[:, :-SHAPE_BUCKETS], smoothing)
    trusted_shapes, raw_shapes = _scale_and_smooth(
        counts[:, -SHAPE_BUCKETS:], smoothing
    )
    return RatioModel(
        np.log(trusted_mass / raw_mass),
        order,
        smoothing / raw_mass,
        np.log(trusted_shapes / raw_shapes),
    )


def _scale_and_smooth(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Scale each corpus's row of counts to the smallest row total, then apply additive smoothing."""
    totals = counts.sum(axis=1, keepdims=True)
    return counts * (totals.min() / np.maximum(totals, 1)) + smoothing


def _compute_bucket_counts(
    corpus: DataFrame,
    weight_cols: Sequence[str],
    buckets: int = 1 << BUCKET_BITS,
    order: int = NGRAM_ORDER,
) -> np.ndarray:
    """Return one row per column in `weight_cols`, holding the weighted n-gram counts followed by the shape counts.

    Each task fills one array, which is split into chunks and summed across the cluster. The weights of a text's rows
    sum to an integer, so rounding removes the accumulated floating-point error.
    """
    prepare_session(corpus.sparkSession)
    schema = "first long, counts binary"
    texts = corpus.select(F.col("text").cast("binary"), *weight_cols).filter(
        "text IS NOT NULL"
    )
    chunks_df = texts.mapInArrow(
        partial(_count_partition_buckets, len(weight_cols), buckets, order), schema
    )
    counts = np.zeros(len(weight_cols) * (buckets + SHAPE_BUCKETS))
    for offset, chunk in (
        chunks_df.repartition("first").mapInArrow(_sum_count_chunks, schema).collect()
    ):
        counts[offset : offset + BUCKETS_PER_CHUNK] = np.frombuffer(chunk)
    return counts.round().reshape(len(weight_cols), -1)


def _count_partition_buckets(
    ways: int, buckets: int, order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(ways * (buckets + SHAPE_BUCKETS))
    for batch in batches:
        texts = batch.column(0).cast(pa.binary())
        for row_slice in bounded_slices(
            pc.binary_length(texts).to_numpy(), CHUNK_BYTES
        ):
            words = WordBatch(texts[row_slice])
            features = [
                (slice(None), buckets + _hash_word_shapes(words)),
                *_hash_ngrams(words, buckets, order),
            ]
            for corpus_counts, weights in zip(
                counts.reshape(ways, -1), batch.columns[1:], strict=True
            ):
                word_weights = weights[row_slice].to_numpy().repeat(words.counts)
                for starts, bucket_ids in features:
                    np.add.at(corpus_counts, bucket_ids, word_weights[starts])
    yield _chunks_to_batch(
        {
            offset: counts[offset : offset + BUCKETS_PER_CHUNK]
            for offset in range(0, len(counts), BUCKETS_PER_CHUNK)
        }
    )


def _sum_count_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(int)
    for batch in batches:
        for offset, chunk in zip(batch["first"].to_pylist(), batch["counts"]):
            totals[offset] += np.frombuffer(chunk.as_buffer())
    yield _chunks_to_batch(totals)


def _chunks_to_batch(chunks: dict[int, np.ndarray]) -> pa.RecordBatch:
    nonzero_chunks = {
        offset: chunk.tobytes() for offset, chunk in chunks.items() if chunk.any()
    }
    columns = pa.array(nonzero_chunks.keys(), pa.int64()), pa.array(
        nonzero_chunks.values(), pa.binary()
    )
    return pa.record_batch(list(columns), names=["first", "counts"])


def _compute_metrics(model: Broadcast, texts: pa.BinaryArray) -> list:
    words = WordBatch(texts)
    text_list = texts.to_pylist()
    return [
        words.counts,
        [len(text.translate(None, NON_CHARACTER_BYTES)) for text in text_list],
        [len(text) - len(text.translate(None, SYMBOLS)) for text in text_list],
        [_count_duplicate_lines(text) for text in text_list],
        _count_repeated_words(words),
        _mean_log_ratios(words, model.value),
    ]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW_WORDS)
    window_hashes = mix(
        words.window_hashes(REPEAT_WINDOW_WORDS)[starts],
        words.text_no[starts].view(np.uint64),
    )
    sorted_hashes = np.sort(window_hashes)
    repeat_starts = starts[
        hash_isin(window_hashes, sorted_hashes[~run_start_mask(sorted_hashes)])
    ]
    repeated_words = covered(
        repeat_starts, repeat_starts + REPEAT_WINDOW_WORDS, len(words.values)
    )
    return np.bincount(words.text_no[repeated_words], minlength=len(words.counts))


def _mean_log_ratios(words: WordBatch, model: RatioModel) -> np.ndarray:
    """Return each text's mean log ratio, summing its terms in order so the score is independent of batching."""
    totals, ngram_counts = np.zeros((2, len(words.counts)))
    shape_scores = model.shape_log_ratios[_hash_word_shapes(words)]
    backoff = np.broadcast_to(model.backoff, len(model.log_ratios))
    for width, (starts, bucket_ids) in enumerate(
        _hash_ngrams(words, len(model.log_ratios), model.order), 1
    ):
        text_indices = words.text_no[starts]
        mean_shape_scores = (
            sum(shape_scores[starts + offset] for offset in range(width)) / width
        )
        totals += np.bincount(
            text_indices,
            model.log_ratios[bucket_ids] + backoff[bucket_ids] * mean_shape_scores,
            len(totals),
        )
        ngram_counts += np.bincount(text_indices, minlength=len(ngram_counts))
    return totals / np.maximum(ngram_counts, 1)
