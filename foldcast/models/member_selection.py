"""Selects ensemble members by scoring every small combination of models as a trimmed-mean blend.

Nine models give 336 combinations of three to five. Each task blends its Arrow batches for every combination and emits
one row of squared errors per combination, so a single scan of the panel covers them all without exploding its rows.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldcast.functions.statistics import total_squares
from foldcast.operators.batches import list_array_to_matrix
from foldcast.operators.blending import MIDDLE_FRACTION
from foldcast.operators.frames import group_and_aggregate, stack_variants
from foldcast.operators.moments import compute_group_moments
from foldcast.schema import TARGETS, to_ddl, double_fields
from foldcast.session import run_in_parallel, materialize, ship_package

ENSEMBLE_SIZES = (3, 4, 5)
# Caps the size of per-task aggregates and the collected result. Ensembles of three to five hit the cap at 43 models.
MAX_CANDIDATE_ENSEMBLES = 1_000_000


class EnsembleCandidate(NamedTuple):
    """A scored ensemble with its mean R2 and highest pairwise correlation, which is None if any member is constant."""

    members: tuple[str, ...]
    rows: int
    mean_r2: float
    max_correlation: float | None

    @property
    def name(self) -> str:
        return ",".join(self.members)

    def is_diverse(self, threshold: float) -> bool:
        return self.max_correlation is not None and self.max_correlation < threshold


def select_best_ensemble(
    sets: Iterable[EnsembleCandidate], max_correlation: float
) -> EnsembleCandidate | None:
    """Return the best diverse ensemble, or the best overall if none is diverse. Ties go to fewer members, then name."""

    def sort_key(candidate: EnsembleCandidate) -> tuple:
        return (
            not candidate.is_diverse(max_correlation),
            -round(candidate.mean_r2, 9),
            len(candidate.members),
            candidate.name,
        )

    return min(sets, key=sort_key, default=None)


def score_candidate_ensembles(
    panel: DataFrame,
    models: Sequence[str],
    sizes: Sequence[int] = ENSEMBLE_SIZES,
    fraction: float = MIDDLE_FRACTION,
) -> list[EnsembleCandidate]:
    """Score all model combinations of the given sizes on the same labelled panel rows. An empty panel returns []."""
    if sum(comb(len(models), size) for size in sizes) > MAX_CANDIDATE_ENSEMBLES:
        raise ValueError(
            f"{len(models)} candidates make more than {MAX_CANDIDATE_ENSEMBLES} sets; name fewer in the catalog."
        )
    sets = [
        indices for size in sizes for indices in combinations(range(len(models)), size)
    ]
    if not sets:
        return []
    panel = materialize(panel)
    row_count, *sst_by_target = panel.selectExpr(
        "count(*)", *map(total_squares, TARGETS)
    ).first()
    if not row_count:
        return []
    jobs = {
        "errors": partial(_sum_squared_errors, panel, sets, fraction),
        "pairs": partial(_compute_correlation_matrix, panel, models),
    }
    sse_by_set, correlations = run_in_parallel(panel.sparkSession, jobs).values()

    def score_candidate(set_no: int, indices: Sequence[int]) -> EnsembleCandidate:
        r2_scores = [
            float(1 - sse / sst if sst else sse == 0)
            for sse, sst in zip(sse_by_set[set_no], sst_by_target)
        ]
        max_corr = np.max([correlations[pair] for pair in combinations(indices, 2)])
        members = tuple(models[index] for index in indices)
        return EnsembleCandidate(
            members,
            row_count,
            sum(r2_scores) / len(r2_scores),
            None if np.isnan(max_corr) else float(max_corr),
        )

    return [score_candidate(*indexed_set) for indexed_set in enumerate(sets)]


def _compute_correlation_matrix(panel: DataFrame, models: Sequence[str]) -> np.ndarray:
    """Return pairwise correlations of model predictions, pooled over both targets, with NaN for constant models."""
    columns = [f"model_{index}" for index in range(len(models))]
    pooled_df = stack_variants(
        panel,
        [],
        (
            {name: f"preds_{y}[{index}]" for index, name in enumerate(columns)}
            for y in TARGETS
        ),
    )
    covariance = compute_group_moments(pooled_df, columns)[0].covariance
    stddevs = np.sqrt(
        np.where(covariance.diagonal() > 0, covariance.diagonal(), np.nan)
    )
    return (covariance / np.outer(stddevs, stddevs)).clip(-1, 1)


def _sum_squared_errors(
    panel: DataFrame, sets: Sequence[Sequence[int]], fraction: float
) -> dict[int, Sequence[float]]:
    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = {y: np.zeros(len(sets)) for y in TARGETS}
        for batch in batches:
            for y in TARGETS:
                predictions, labels = (
                    np.ascontiguousarray(list_array_to_matrix(batch[f"preds_{y}"])),
                    batch[y].to_numpy(),
                )
                blends = (
                    _trimmed_mean([predictions[index] for index in indices], fraction)
                    for indices in sets
                )
                sums[y] += [np.square(blend - labels).sum() for blend in blends]
        yield pa.record_batch({"set_no": np.arange(len(sets)), **sums})

    ship_package(panel.sparkSession)
    partial_sums_df = panel.mapInArrow(
        aggregate_partition, to_ddl({"set_no": "bigint", **double_fields(TARGETS)})
    )
    totals_df = group_and_aggregate(
        partial_sums_df, ["set_no"], {y: f"sum({y})" for y in TARGETS}
    )
    return {set_no: errors for set_no, *errors in totals_df.collect()}


def _trimmed_mean(arrays: list[np.ndarray], fraction: float) -> np.ndarray:
    """Return the element-wise trimmed mean of the arrays, sorting across them with an insertion sorting network."""
    for i in range(1, len(arrays)):
        for j in range(i, 0, -1):
            arrays[j - 1], arrays[j] = np.minimum(arrays[j - 1], arrays[j]), np.maximum(
                arrays[j - 1], arrays[j]
            )
    num_kept = max(1, int(len(arrays) * fraction))
    start = (len(arrays) - num_kept) // 2
    return sum(arrays[start : start + num_kept]) / num_kept
