"""Mutual information between feature products and targets, estimated from 16 x 16 contingency tables.

With 14 features, each row contributes to 140 tables. Rather than exploding each row 140 times, tasks pre-aggregate
their Arrow batches and Spark sums the partial tables, so only counts are shuffled.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from math import prod
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldcast.functions.expressions import array_of, finite_or_zero
from foldcast.operators.batches import iter_group_matrices, zero_fill_non_finite
from foldcast.operators.frames import (
    group_and_aggregate,
    unpivot_columns,
    with_expr_columns,
)
from foldcast.session import ship_package

BINS = 16
# The relative rank error of the quantile edges is at most 1 / EDGE_ACCURACY.
EDGE_ACCURACY = 2_000

# Two features and the target that their product is scored against.
InteractionCandidate = tuple[str, str, str]
# The columns whose product is binned: two features, or a single target.
_Term = tuple[str, ...]


def _iter_term_values(
    batches: Iterable[pa.RecordBatch], terms: Sequence[_Term]
) -> Iterator[tuple[int, Iterator]]:
    """For each fold in each batch, yield the fold number and an iterator over each term's zero-filled values."""
    columns = sorted({name for term in terms for name in term})
    for fold_no, values in iter_group_matrices(batches, "fold_no", columns):
        values_by_column = dict(zip(columns, values))
        yield fold_no, (
            zero_fill_non_finite(prod(values_by_column[name] for name in term))
            for term in terms
        )


def _build_fold_batch(fold_no: int, **columns: Sequence) -> pa.RecordBatch:
    batch = pa.record_batch(columns)
    return batch.add_column(0, "fold_no", pa.repeat(fold_no, len(batch)))


def _compute_bin_edges(
    agg_expr: str, df: DataFrame, terms: Sequence[_Term]
) -> DataFrame:
    """Compute bin edges per fold and term by applying `agg_expr` to the zero-filled ``value`` column."""
    long_df = unpivot_columns(df, [" * ".join(term) for term in terms], ["fold_no"])
    return group_and_aggregate(
        with_expr_columns(long_df, {"value": finite_or_zero("value")}),
        ["fold_no", "column_no"],
        {"edges": agg_expr},
    )


def _bin_equal_width(values: np.ndarray, edges: Sequence[float]) -> np.ndarray:
    low, high = edges
    return np.minimum((values - low) / (high - low or 1) * BINS, BINS - 1).astype(
        np.uint8
    )


def _bin_by_quantiles(values: np.ndarray, edges: Sequence[float]) -> np.ndarray:
    return np.less.outer(edges, values).sum(axis=0, dtype=np.uint8)


class Binning(NamedTuple):
    """A binning strategy: a SQL aggregate that computes a term's bin edges and a function that maps values to bins."""

    edges: str
    to_bins: Callable[[np.ndarray, Sequence[float]], np.ndarray]

    def information(
        self, train_df: DataFrame, candidates: Sequence[InteractionCandidate]
    ) -> dict[int, dict[InteractionCandidate, float]]:
        """Compute mutual information in nats per ``fold_no`` and candidate. Scans once for edges, once for counts."""
        ship_package(train_df.sparkSession)
        df = train_df.select(
            "fold_no", *sorted({name for candidate in candidates for name in candidate})
        )
        terms = list(
            dict.fromkeys(
                term
                for candidate in candidates
                for term in (candidate[:2], candidate[2:])
            )
        )
        edges = {
            (fold_no, terms[term_no]): term_edges
            for fold_no, term_no, term_edges in _compute_bin_edges(
                self.edges, df, terms
            ).collect()
        }

        def count_joint_bins(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tables = defaultdict(
                lambda: np.zeros((len(candidates), BINS * BINS), np.int64)
            )
            for fold_no, term_values in _iter_term_values(batches, terms):
                bins = {
                    term: self.to_bins(values, edges[fold_no, term])
                    for term, values in zip(terms, term_values)
                }
                for table, candidate in zip(tables[fold_no], candidates):
                    table += np.bincount(
                        BINS * bins[candidate[:2]] + bins[candidate[2:]],
                        minlength=BINS * BINS,
                    )
            for fold_no, counts in tables.items():
                cells = np.flatnonzero(counts)
                yield _build_fold_batch(fold_no, cell=cells, size=counts.take(cells))

        partial_counts_df = df.mapInArrow(
            count_joint_bins, "fold_no bigint, cell bigint, size bigint"
        )
        totals_pdf = (
            group_and_aggregate(
                partial_counts_df, ["fold_no", "cell"], {"size": "sum(size)"}
            )
            .toArrow()
            .to_pandas()
        )
        return {
            fold_no: dict(
                zip(
                    candidates,
                    _mutual_information(
                        np.bincount(
                            fold_pdf["cell"],
                            fold_pdf["size"],
                            len(candidates) * BINS * BINS,
                        )
                    ),
                )
            )
            for fold_no, fold_pdf in totals_pdf.groupby("fold_no")
        }


def _mutual_information(counts: np.ndarray) -> list[float]:
    tables = counts.reshape(-1, BINS, BINS)
    num_rows = tables[0].sum()
    expected = (
        tables.sum(axis=1, keepdims=True) * tables.sum(axis=2, keepdims=True) / num_rows
    )
    pointwise_mi = np.log(
        np.divide(tables, expected, out=np.ones_like(tables), where=tables > 0)
    )
    return ((tables * pointwise_mi).sum(axis=(1, 2)) / num_rows).tolist()


_QUANTILE_PROBABILITIES = array_of(f"{step / BINS}D" for step in range(1, BINS))
EQUAL_WIDTH = Binning("array(min(value), max(value))", _bin_equal_width)
EQUAL_FREQUENCY = Binning(
    f"approx_percentile(value, {_QUANTILE_PROBABILITIES}, {EDGE_ACCURACY})",
    _bin_by_quantiles,
)
