"""Detect and mask PII with a span classifier trained on the corpus by weak supervision.

Regex, gazetteer and context labelers vote on every candidate span (`pii_rules`). Their accuracy for each kind of span
is estimated from the votes across the whole corpus (`weak_labels`). The resulting soft labels train a logistic
regression, which also uses a span's shape and context words, so it can classify spans that no labeler covers.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.llm.frames import temp_column_name
from foldcast.llm.pii_rules import BASE_KINDS, LABELERS, Candidate, find_candidates
from foldcast.llm.texts import decoded, apply_text_kernel
from foldcast.llm.weak_labels import estimate_accuracies, posterior
from foldcast.session import create_local_df, materialize

UNSUPPORTED_PROBABILITY = 0.2
REGULARISATION = 1e-3
SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class PiiModel:
    """The classifier's feature weights and, for inspection, each labeler's estimated accuracy per kind."""

    weights: dict[str, float]
    accuracies: dict[str, dict[str, float]]

    def accepts(self, span: Candidate) -> bool:
        """Return whether a span is PII. Base kinds are always accepted; other kinds need a probability above 0.5.

        The classifier cannot score kinds absent from its training corpus, so these use the labelers' prior accuracies.
        """
        if span.kind in BASE_KINDS:
            return True
        votes, features = _extract_votes_and_features(span)
        if span.kind in self.accuracies:
            return sum(self.weights.get(name, 0.0) for name in features) > 0
        return (
            any(votes)
            and posterior(np.array([votes]), np.array(list(LABELERS.values())))[0] > 0.5
        )


def fit_pii_model(docs: DataFrame, training_spans: int = 20_000) -> PiiModel:
    """Fit a model on the ``text`` of all rows. If there are no candidate spans, the model uses only the priors.

    Labeler accuracies are estimated from all candidates. The classifier is fitted on a hash-based sample of at most
    `training_spans` of them, stratified evenly by kind and vote pattern so that rare strata are represented.
    """
    schema = "candidates array<struct<kind: string, votes: array<int>, features: array<string>>>"
    candidates = apply_text_kernel(docs.select("text"), _vote, schema).select(
        F.inline("candidates")
    )
    distinct_candidates = materialize(
        candidates.groupBy("kind", "votes", "features").count()
    )
    patterns_by_kind = defaultdict(list)
    # Safe to collect: there is one row per kind and vote pattern, a few hundred at most.
    for kind, *pattern in sorted(
        distinct_candidates.groupBy("kind", "votes")
        .agg(F.sum("count"), F.count("*"))
        .collect()
    ):
        patterns_by_kind[kind].append(pattern)

    accuracies, strata = {}, []
    for kind, patterns in patterns_by_kind.items():
        votes, total_counts, distinct_counts = map(np.array, zip(*patterns))
        kind_accuracies = estimate_accuracies(
            votes, total_counts, np.array(list(LABELERS.values()))
        )
        accuracies[kind] = {
            labeler.__name__: accuracy
            for labeler, accuracy in zip(LABELERS, kind_accuracies.tolist())
        }
        probabilities = np.where(
            votes.any(axis=1),
            posterior(votes, kind_accuracies),
            UNSUPPORTED_PROBABILITY,
        )
        if kind not in BASE_KINDS:
            strata += [
                (kind, *row)
                for row in zip(
                    votes.tolist(), probabilities.tolist(), distinct_counts.tolist()
                )
            ]
    return PiiModel(
        (
            _fit_classifier(
                _stratified_sample(distinct_candidates, strata, training_spans)
            )
            if strata
            else {}
        ),
        accuracies,
    )


def with_pii_spans(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add ``spans``: each detection's ``kind``, ``start`` and ``end`` (in code points), sorted by start and kind.

    Spans of different kinds may overlap. A null or empty text has no spans. Each row is scanned independently,
    regardless of its id or any duplicates, in time linear in its length. Empty input gives empty output.
    """
    return apply_text_kernel(
        docs,
        partial(_find_spans, docs.sparkSession.sparkContext.broadcast(model)),
        SPANS_SCHEMA,
    )


def mask_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each `with_pii_spans` span in ``text`` with a placeholder such as ``[EMAIL]``. No columns are added.

    Overlapping spans are merged and use the first span's placeholder. Null texts and texts without spans are unchanged.
    """
    masked_col = temp_column_name()
    masked_df = apply_text_kernel(
        docs,
        partial(_mask, docs.sparkSession.sparkContext.broadcast(model)),
        f"{masked_col} string",
    )
    return masked_df.withColumn("text", F.coalesce(masked_col, "text")).drop(masked_col)


def _extract_votes_and_features(span: Candidate) -> tuple[list[int], list[str]]:
    """Return a span's labeler votes and features. Features use the span's shape, not its actual letters and digits."""
    votes = [labeler(span) for labeler in LABELERS]
    shape = re.sub(r"[^\W\d]+", "a", re.sub(r"\d+", "9", span.text))
    features = [
        "any",
        f"shape={re.sub(r'[a9]{3,}', 'x', shape)[:24]}",
        f"size={len(span.text).bit_length()}",
        *(
            f"{labeler.__name__}={vote}"
            for labeler, vote in zip(LABELERS, votes)
            if vote
        ),
        *(f"before={word}" for word in span.before),
        *(f"after={word}" for word in span.after),
    ]
    return votes, [f"{span.kind}:{name}" for name in dict.fromkeys(features)]


def _vote(texts: pa.BinaryArray) -> list[list]:
    return [
        [
            [
                (span.kind, *_extract_votes_and_features(span))
                for span in find_candidates(text)
            ]
            for text in decoded(texts)
        ]
    ]


def _stratified_sample(
    distinct_candidates: DataFrame, strata: list[tuple], limit: int
) -> DataFrame:
    """Sample up to `limit` candidates with their ``probability``, round-robin: about one per stratum per ``turn``."""
    strata_df = create_local_df(
        distinct_candidates.sparkSession,
        strata,
        "kind string, votes array<int>, probability double, size long",
    )
    sample_rank = F.expr(
        "floor(pmod(xxhash64(features), 1000000007) / 1000000007 * size)"
    )
    ranked = (
        distinct_candidates.join(F.broadcast(strata_df), ["kind", "votes"])
        .withColumn("turn", sample_rank)
        .filter(F.col("turn") < limit)
    )
    return materialize(
        ranked.orderBy("turn", "features")
        .limit(limit)
        .select("features", "probability")
    )


def _fit_classifier(sample: DataFrame) -> dict[str, float]:
    """Fit a logistic regression on soft labels: each span is a positive example of weight p and a negative of 1 - p."""
    feature_names = sorted(
        {name for row in sample.select("features").collect() for name in row.features}
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        feature_names, inputCol="features", outputCol="vector"
    )
    weighted_labels_expr = (
        "stack(2, 1.0D, probability, 0.0D, 1 - probability) AS (label, weight)"
    )
    estimator = LogisticRegression(
        featuresCol="vector",
        weightCol="weight",
        regParam=REGULARISATION,
        fitIntercept=False,
        standardization=False,
    )
    # Spark ML ignores features that are constant across all examples, so add one neutral example with no features.
    examples = sample.union(
        create_local_df(sample.sparkSession, [([], 0.5)], sample.schema.toDDL())
    ).coalesce(1)
    lr_model = estimator.fit(
        vectorizer.transform(examples).selectExpr("vector", weighted_labels_expr)
    )
    return dict(zip(feature_names, lr_model.coefficients.toArray().tolist()))


def _predict_spans(model: PiiModel, text: str) -> list[tuple[str, int, int]]:
    return [
        (span.kind, span.start, span.end)
        for span in find_candidates(text)
        if model.accepts(span)
    ]


def _find_spans(model: Broadcast, texts: pa.BinaryArray) -> list[list]:
    return [[_predict_spans(model.value, text) for text in decoded(texts)]]


def _mask(model: Broadcast, texts: pa.BinaryArray) -> list[list]:
    return [
        [
            _mask_spans(text, _predict_spans(model.value, text))
            for text in decoded(texts)
        ]
    ]


def _mask_spans(text: str, spans: list[tuple[str, int, int]]) -> str | None:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if spans else None
