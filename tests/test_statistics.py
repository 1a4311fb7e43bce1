"""Tests comparing quantiles, sketches, moments and mutual information with brute-force results."""

import re
import time
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from foldcast.operators import neighbors, quantiles
from foldcast.operators.correlation import FeatureCorrelations
from foldcast.operators.interactions import rank_pairs, select_pairs, with_products
from foldcast.plans import profiling
from foldcast.schema import FEATURES, TEMPORAL_FEATURES
from foldcast.session import get_shared_dir, shuffle_width
from foldcast.settings import FeatureSpec
from foldcast.sources.tables import read_distinct_observations, observations
from tests import tables


@pytest.mark.parametrize("budget", [64, quantiles.CELL_BUDGET])
def test_quantiles_are_exact_at_any_scale(spark, monkeypatch, budget):
    monkeypatch.setattr(quantiles, "CELL_BUDGET", budget)
    rng = np.random.default_rng(0)
    columns = {
        "tiny": rng.normal(size=1_001) * 1e-200,
        "far": 1e12 + rng.normal(size=1_001),
        "wide": rng.normal(size=1_001) * 10.0 ** rng.integers(-3, 300, 1_001),
        "lumpy": rng.choice([-0.0, 0.0, 1.0, np.nextafter(1, 2)], 1_001),
    }
    df = spark.createDataFrame(pa.table(columns)).selectExpr(
        "*", "double(NULL) AS absent"
    )
    probabilities = [0, 0.1234, 0.5, 1]
    actual = quantiles.exact_quantiles(df, df.columns, probabilities)
    assert list(actual) == list(columns)
    for name, values in columns.items():
        np.testing.assert_allclose(
            actual[name], np.quantile(values, probabilities), rtol=1e-14
        )


def test_approximate_quartiles_have_bounded_rank_error_and_exact_counts(
    spark, data_dir, awkward_dir
):
    for input_dir in (data_dir, awkward_dir):
        history = observations(spark, input_dir).toPandas()
        for row in profiling.approximate_outlier_summary(spark, input_dir).collect():
            values = history[row.column_name].dropna()
            assert row.value_count == len(values)
            if values.empty:
                assert (row.q1, row.lower_fence, row.outlier_count) == (None, None, 0)
                continue
            tolerance = 0.001 * len(values) + 1
            for probability, actual in (
                (0.25, row.q1),
                (0.5, row.median_value),
                (0.75, row.q3),
            ):
                assert (values == actual).any()
                assert (
                    (values < actual).sum() + 1 - tolerance
                    <= probability * len(values)
                    <= (values <= actual).sum() + tolerance
                )
            assert (
                row.outlier_count
                == (
                    ~values.between(row.lower_fence - 1e-9, row.upper_fence + 1e-9)
                ).sum()
            )


def test_sketch_reports_all_heavy_hitters_and_no_rare_values(
    spark, data_dir, awkward_dir
):
    for input_dir in (data_dir, awkward_dir):
        history = observations(spark, input_dir).toPandas()
        counts = (history[list(FEATURES)] + 0.0).melt().value_counts()
        reported = profiling.approximate_spike_values(spark, input_dir).collect()
        actual, frequencies = {
            (name, value): count for name, value, count, _ in reported
        }, counts / len(history)
        assert (
            set(frequencies[frequencies > 0.1].index)
            <= set(actual)
            <= set(frequencies[frequencies >= 0.09].index)
        )
        assert all(
            abs(count - counts[spike]) <= 0.01 * len(history)
            for spike, count in actual.items()
        )


def test_correlation_is_numerically_stable_with_large_offsets_across_partitions(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=2_000)
    pdf = pd.DataFrame(
        {
            "x": 1e9 + x,
            "y": 1e-9 * (x + rng.normal(size=2_000)),
            "stuck": 0.1,
            "gaps": x,
        }
    )
    pdf.loc[:1_499, ["stuck", "gaps"]] = np.c_[x[:1_500], np.full(1_500, np.nan)]
    df = spark.createDataFrame(pa.Table.from_pandas(pdf)).repartitionByRange(7, "x")
    pairs_df = FeatureCorrelations.of(df, df.columns, partners=()).between_features()
    actual = {row[:2]: row.correlation for row in pairs_df.collect()}
    assert actual["x", "y"] == pytest.approx(
        np.corrcoef(pdf["x"] - 1e9, pdf["y"])[0, 1], abs=1e-12
    )
    assert actual["stuck", "gaps"] is None


def pair_score(history: pd.DataFrame, first: str, second: str, mi_estimator) -> float:
    product = (history[first] * history[second]).fillna(0).to_numpy()
    mi_y1, mi_y2 = (
        mi_estimator(product, history[y].fillna(0).to_numpy()) for y in ("y1", "y2")
    )
    return [mi_y1, (mi_y1 + mi_y2) / 2, 1.1 * mi_y2][
        (first in TEMPORAL_FEATURES) + (second in TEMPORAL_FEATURES)
    ]


def binned_mutual_information(x: np.ndarray, y: np.ndarray) -> float:
    bins = [
        np.searchsorted(
            np.quantile(values, np.arange(1, 16) / 16, method="inverted_cdf"), values
        )
        for values in (x, y)
    ]
    joint = np.histogram2d(*bins, bins=np.arange(17))[0] / len(x)
    independent = np.outer(joint.sum(axis=1), joint.sum(axis=0))
    return (joint[joint > 0] * np.log(joint[joint > 0] / independent[joint > 0])).sum()


def knn_mutual_information(x: np.ndarray, y: np.ndarray) -> float:
    noise = 1e-10 * np.random.default_rng(0).normal(size=(2, len(x)))
    distances = [
        np.abs(np.subtract.outer(values, values))
        for values in (x / x.std(), y / y.std()) + noise
    ]
    radius = np.partition(np.maximum(*distances), 3, axis=1)[:, 3:4]
    digamma = np.concatenate([[np.nan, 0], np.cumsum(1 / np.arange(1, len(x)))])
    return (
        digamma[len(x)]
        + digamma[3]
        - sum(digamma[(distance < radius).sum(axis=1)].mean() for distance in distances)
    )


def test_neighbor_information_is_exact_across_many_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "CELL_POINTS", 60)
    target_fns = {
        "unrelated": lambda x, e: e,
        "close": lambda x, e: x + 0.01 * e,
        "fanned": lambda x, e: np.exp(3 * np.clip(x, -3, 3)) * e,
        "noise_free": lambda x, e: x**3 + x,
    }
    folds = {}
    for size in (5, 40, 1_500):
        x, noise = np.random.default_rng(size).standard_t(5, size=(2, size))
        targets = {name: target_fn(x, noise) for name, target_fn in target_fns.items()}
        folds[size] = pd.DataFrame(
            {"fold_no": size, "obs_id": range(size), "a": x, "b": 1.0, **targets}
        )
    df = spark.createDataFrame(pa.table(pd.concat(folds.values(), ignore_index=True)))
    actual = neighbors.neighbor_information(
        df, [("a", "b", name) for name in target_fns]
    )
    for size, fold in folds.items():
        expected = [
            max(0, knn_mutual_information(fold["a"].values, fold[name].values))
            for name in target_fns
        ]
        assert list(actual[size].values()) == pytest.approx(expected, abs=1e-5)


def test_batched_neighbor_information_matches_brute_force_and_releases_storage(
    spark, monkeypatch
):
    x, *targets = np.random.default_rng(2).normal(size=(4, 1_000)).cumsum(axis=0)
    pdf = pd.DataFrame(
        {
            "fold_no": 1,
            "obs_id": range(len(x)),
            "a": x,
            "b": 1.0,
            **dict(zip("uvw", targets)),
        }
    )
    disk_manager = spark._jsc.sc().env().blockManager().diskBlockManager()
    leaks_per_batch = []
    original_estimate = neighbors._estimate

    def list_temp_storage() -> set:
        shuffles = re.findall(r"shuffle_\d+", disk_manager.getAllBlocks().toString())
        return {
            *shuffles,
            *Path(urlparse(get_shared_dir(spark)).path).rglob("scratch-*"),
        }

    def estimate_spy(df, batch):
        storage_before = list_temp_storage()
        result = original_estimate(df, batch)
        # Spark removes shuffle files asynchronously.
        time.sleep(0.5)
        leaks_per_batch.append((len(batch), list_temp_storage() - storage_before))
        return result

    monkeypatch.setattr(
        neighbors, "WAVE_POINTS_PER_TASK", 2_500 // shuffle_width(spark)
    )
    monkeypatch.setattr(neighbors, "_estimate", estimate_spy)
    actual = neighbors.neighbor_information(
        spark.createDataFrame(pa.table(pdf)), [("a", "b", y) for y in "uvw"]
    )
    assert list(actual[1].values()) == pytest.approx(
        [knn_mutual_information(x, y) for y in targets], abs=1e-5
    )
    assert leaks_per_batch == [(2, set()), (1, set())]


def test_neighbor_scores_with_ties_are_deterministic_and_close_to_brute_force(
    spark, learnable_dir
):
    history = tables.replace_inf_with_nan(tables.make_learnable_history())
    spec = FeatureSpec(("a",), ("c", "g"), estimator="neighbors")
    df = read_distinct_observations(spark, learnable_dir)
    actual = rank_pairs(df, spec)
    assert actual == rank_pairs(df.repartition(5), spec)
    for first, second, _, score in actual:
        expected = pair_score(
            history, first, second, lambda x, y: max(0, knn_mutual_information(x, y))
        )
        assert score == pytest.approx(expected, abs=0.02)


def test_min_correlation_excludes_weak_features_from_products(spark, learnable_dir):
    train_df = read_distinct_observations(spark, learnable_dir).selectExpr(
        "*", "1 AS fold_no"
    )
    spec = FeatureSpec((), ("c", "e", "g"), products=2)
    assert select_pairs(train_df, [1], spec) == {1: [("c", "e"), ("c", "g")]}
    assert select_pairs(train_df, [1], replace(spec, min_correlation=0.1)) == {
        1: [("c", "e")]
    }


def test_products_store_pair_metadata_and_require_selected_pairs(spark, awkward_dir):
    df = read_distinct_observations(spark, awkward_dir)
    assert with_products(df, [("c", "a")]).schema["product_01"].metadata == {
        "pair": ["c", "a"]
    }
    with pytest.raises(ValueError, match="No pairs have been selected"):
        with_products(df, None)
