import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from foldcast.llm import queries, vantage_trees
from foldcast.session import create_local_df
from tests.llm.corpus import with_clashes

SCHEMA = "vec_id long, embedding array<double>"
INVALID_ROWS = [
    (900, None),
    (901, []),
    (902, [0.0, -0.0, 0.0]),
    (903, [1.0, None, 1.0]),
    (None, [1.0, 1.0, 1.0]),
]
INVALID_ROWS += [(904, [math.nan, 1.0, 1.0]), (905, [1.0, -math.inf, 1.0])]


def brute_force_knn(rows: list[tuple], stride: int, k: int) -> list[tuple]:
    results = []
    for query_id, query in rows:
        if query_id % stride == 0:
            ids, vectors = zip(*(row for row in rows if len(row[1]) == len(query)))
            scores = np.cumsum(np.array(vectors) * query, axis=1)[:, -1].tolist()
            top_k = sorted(
                (-score, vec_id)
                for score, vec_id in zip(scores, ids)
                if vec_id != query_id
            )[:k]
            results += [
                (query_id, rank, vec_id, -score)
                for rank, (score, vec_id) in enumerate(top_k, 1)
            ]
    return sorted(results)


def recall(actual, expected) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Generate 3-D vectors so that pruning occurs. Norms vary, a third are identical, and a few have other dimensions."""
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 3)) * rng.uniform(0.2, 2, (600, 1))
    vectors[::3] = [2.0, -1.5, 3.0]
    return [
        *enumerate(vectors.tolist()),
        (-5, [1.0, 2.0]),
        (-4, [-1.0, -2.0]),
        (-10, [-3.0]),
    ]


@pytest.fixture(scope="module")
def indexed(spark, rows) -> tuple:
    vectors_df = with_clashes(
        create_local_df(spark, [*rows, *rows[:10], *INVALID_ROWS], SCHEMA)
    )
    return vantage_trees.build_index(
        vectors_df, shard_rows=200, leaf_rows=8
    ), vectors_df.filter("vec_id % 5 = 0")


def test_search_is_exact_with_pruning_factor_one(indexed, rows):
    assert sorted(
        vantage_trees.search(*indexed, k=7, block_rows=50).collect()
    ) == brute_force_knn(rows, 5, 7)


def test_larger_pruning_factor_reduces_recall(indexed, rows):
    lightly_pruned, heavily_pruned = (
        vantage_trees.search(*indexed, k=7, factor=factor).collect()
        for factor in (1.5, 1000)
    )
    expected = brute_force_knn(rows, 5, 7)
    assert (
        len(heavily_pruned) == len(expected)
        and recall(heavily_pruned, expected) < recall(lightly_pruned, expected) < 1
    )


def test_query_meets_recall_target(spark, data_dir):
    table = pq.read_table(f"{data_dir}/embeddings.parquet")
    expected = brute_force_knn(
        list(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist())), 20, 20
    )
    actual_df = queries.nearest_embeddings(spark, data_dir)
    assert actual_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert recall(actual_df.collect(), expected) >= 0.95


def test_batched_queries_meet_recall_target_on_saved_multi_shard_index(
    spark, data_dir, tmp_path, monkeypatch
):
    table = pq.read_table(f"{data_dir}/embeddings.parquet")
    vectors_df = queries.read(spark, data_dir, "embeddings")
    rows = list(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    vantage_trees.build_index(
        vectors_df, shard_rows=len(rows) // 12, leaf_rows=4
    ).write.parquet(f"{tmp_path}/index")
    index_df = spark.read.parquet(f"{tmp_path}/index")
    expected = brute_force_knn(rows, 20, 20)
    monkeypatch.setattr(
        vantage_trees, "WAVE_BYTES", len(rows) // 20 * len(rows[0][1]) * 4
    )
    actual = vantage_trees.search(
        index_df, vectors_df.filter("vec_id % 20 = 0"), 20, queries.PRUNING_FACTOR
    ).collect()
    assert (
        index_df.count() >= 12
        and len(actual) == len(expected)
        and recall(actual, expected) >= 0.9
    )


def test_no_valid_vectors(spark):
    vectors_df = create_local_df(spark, INVALID_ROWS, SCHEMA)
    assert (
        vantage_trees.search(
            vantage_trees.build_index(vectors_df), vectors_df, 3
        ).collect()
        == []
    )
