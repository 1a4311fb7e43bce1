"""Tests for the feature matrix's materialized columns, shuffles and per-row computation."""

import numpy as np
import pytest

from foldcast.operators import feature_matrix, moments
from foldcast.operators.feature_matrix import build_feature_matrix
from foldcast.operators.ordering import partition_into_blocks
from foldcast.operators.splits import split_rows
from foldcast.schema import FEATURES, TARGETS, TEMPORAL_FEATURES
from foldcast.session import materialize
from foldcast.settings import FeatureSpec
from foldcast.sources.tables import read_distinct_observations
from tests.compare import assert_same_rows


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def stored(monkeypatch) -> list:
    """Record the column types and executed plan of every DataFrame the feature matrix materializes."""
    recorded = []

    def materialize_spy(df):
        recorded.append(([dtype for _, dtype in df.dtypes], get_executed_plan(df)))
        return materialize(df)

    monkeypatch.setattr(feature_matrix, "materialize", materialize_spy)
    return recorded


def test_materializes_only_window_statistics_and_avoids_per_feature_lambdas(
    spark, learnable_dir, stored
):
    df = read_distinct_observations(spark, learnable_dir)
    matrix, _ = build_feature_matrix(df, split_rows(df))
    ((dtypes, _),) = stored
    assert not any(dtype.startswith("array") for dtype in dtypes)
    assert dtypes.count("double") == len(FEATURES) + len(TARGETS) + 4 * len(
        TEMPORAL_FEATURES
    )
    plan = get_executed_plan(matrix.rows)
    assert (
        "zip_with" not in plan
        and plan.startswith("Project")
        and plan.count("Project") == 1
    )


def test_deduplication_reuses_window_shuffle(spark, learnable_dir, stored, thin_slices):
    df = read_distinct_observations(spark, learnable_dir)
    spec = FeatureSpec(("a",), ("c", "g"), products=2)
    # Training and validation overlap in the second fold; the shared rows must not count as duplicates.
    split = split_rows(df, {1: (0.5, 0.6, 0.9), 2: (0.5, 0.4, 0.9)})
    actual, _ = build_feature_matrix(
        materialize(df.union(df.filter("obs_id % 3 = 0"))), split, spec
    )
    assert stored[0][1].count("Exchange hashpartitioning") == 1
    keys = ["fold_no", "split_role", "obs_id", "series_pos"]
    assert_same_rows(
        actual.as_columns(keys),
        build_feature_matrix(df, split, spec)[0].as_columns(keys),
    )
    assert actual.rows.count() == split.assign(df).count()


def test_rejects_deduplication_of_weighted_rows(spark):
    with pytest.raises(ValueError, match="unweighted"):
        partition_into_blocks(spark.range(3), ["id"], weight="id", distinct=["id"])


def test_cross_product_sums_ignore_all_nan_row():
    values = np.random.default_rng(0).normal(size=(4, 50))
    shifts = np.zeros(4)
    with_nan_row = np.pad(values, [(0, 0), (0, 1)], constant_values=np.nan)
    np.testing.assert_allclose(
        *(
            moments._sum_cross_products(moments._compute_shifted_powers(data, shifts))
            for data in (values, with_nan_row)
        )
    )
