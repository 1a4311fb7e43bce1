import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from foldcast.operators import frames, ordering
from foldcast.operators.cuts import assign_range_index
from foldcast.operators.ordering import (
    RankIndex,
    forward_fill,
    partition_into_blocks,
    split_into_segments,
    with_row_position,
    with_prior_max,
)
from foldcast.operators.regimes import compute_block_statistics
from foldcast.operators.trailing import STATISTICS, with_trailing_statistics
from foldcast.schema import SERIES_KEYS, TIME_ORDER
from foldcast.session import create_local_df
from foldcast.sources.tables import read_distinct_observations
from tests import tables
from tests.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("thin_slices")


@pytest.fixture
def rows(spark, awkward_dir):
    return read_distinct_observations(spark, awkward_dir).select(
        *SERIES_KEYS, *TIME_ORDER, "f"
    )


@pytest.fixture(scope="module")
def in_order() -> pd.DataFrame:
    return tables.replace_inf_with_nan(tables.make_edge_case_history()).sort_values(
        list(TIME_ORDER), ignore_index=True
    )


def test_rank_predicates_are_exact_within_a_skewed_tick(rows):
    rank_index = RankIndex(rows, TIME_ORDER)
    conditions = rank_index.before([0, 1, 501, 900, 1_299, 2_399, 2_400, 9_999])
    counts = rows.selectExpr(
        *(f"count_if({condition})" for condition in conditions.values())
    ).first()
    assert rank_index.size == 2_400
    assert list(counts) == [min(position, 2_400) for position in conditions]


def test_single_series_and_tick_is_partitioned_into_small_blocks(spark):
    row_count, lookback = 40_000, 96
    df = spark.range(row_count).selectExpr(
        "id AS obs_id", "1L AS series_id", "5L AS tick"
    )
    blocks_df = partition_into_blocks(df, TIME_ORDER, SERIES_KEYS, lookback)
    max_depth, owned_count, shuffled_count, mismatch_count = blocks_df.selectExpr(
        "max(_depth)", "count_if(_own)", "count(*)", "count_if(_position != obs_id)"
    ).first()
    assert (owned_count, mismatch_count) == (row_count, 0)
    assert max_depth < row_count / 16
    assert shuffled_count < 1.3 * row_count


@pytest.mark.parametrize(
    "series, fewest", [("1L", 40), ("IF(id % 4 = 0, -1, id)", 10), ("id", 5)]
)
def test_segments_preserve_order_and_are_sized_by_most_frequent_key(
    spark, monkeypatch, series, fewest
):
    monkeypatch.setattr(ordering, "shuffle_width", lambda _: 8)
    df = spark.range(40_000).selectExpr(
        "id AS obs_id", f"{series} AS series_id", "5L AS tick"
    )
    actual = (
        split_into_segments(df, "stretch", TIME_ORDER, SERIES_KEYS, 1_000)
        .toPandas()
        .sort_values("obs_id")
    )
    assert len(actual) == 40_000 and actual["stretch"].is_monotonic_increasing
    assert (
        actual.value_counts(["stretch", *SERIES_KEYS]).max() <= 1_000
        and actual["stretch"].value_counts().max() <= 8_000
    )
    assert fewest <= actual["stretch"].nunique() <= 1.2 * fewest


@pytest.mark.parametrize(
    "window, skip, lag", [(1, 0, 1), (7, 3, 2), (50, 0, 96), (300, 1, 0)]
)
def test_trailing_statistics_match_brute_force(rows, in_order, window, skip, lag):
    result = with_trailing_statistics(
        rows,
        ["f"],
        STATISTICS,
        TIME_ORDER,
        SERIES_KEYS,
        window=window,
        skip=skip,
        lag=lag,
    )
    result = result.toPandas().set_index("obs_id")
    for _, series in in_order.groupby("series_id"):
        values, actual = (
            series["f"].reset_index(drop=True),
            result.loc[series["obs_id"]],
        )
        windows = [
            values[max(0, end - skip - window) : max(0, end - skip)]
            for end in range(1, len(values) + 1)
        ]
        expected = [
            (frame.count(), frame.mean(), frame.std(), frame.max() - frame.min())
            for frame in windows
        ]
        np.testing.assert_allclose(
            actual[["_f_count", "_f_mean", "_f_std", "_f_range"]], expected, atol=1e-12
        )
        np.testing.assert_array_equal(actual["_f_past"], values.shift(lag))
        np.testing.assert_array_equal(actual["_position"], values.index)


def test_trailing_statistics_are_independent_of_block_boundaries(rows, monkeypatch):
    def compute_statistics() -> pa.Table:
        return with_trailing_statistics(
            rows, ["f"], STATISTICS, TIME_ORDER, (), window=96, lag=96
        ).toArrow()

    multi_block_result = compute_statistics()
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", 10**9)
    assert_same_rows(compute_statistics(), multi_block_result, tolerance=0)


def test_row_position_supports_string_keys_and_weights(spark):
    names = ["it's", "back\\slash", "é", "😀", "Z", "", "${env:HOME}"]
    records = [(name, step, 1 + step % 3) for name in names for step in range(150)]
    df = create_local_df(spark, records, "name string, step bigint, weight bigint")
    actual = (
        with_row_position(df, "place", ["step"], ["name"], weight="weight")
        .toPandas()
        .sort_values(["name", "step"])
    )
    assert (
        actual["place"].tolist()
        == (actual.groupby("name")["weight"].cumsum() - 1).tolist()
    )


def test_prior_max_preserves_int64_precision(spark):
    values = 2**62 + np.random.default_rng(0).integers(0, 500, 600) + np.arange(600)
    df = create_local_df(
        spark,
        [(1, *entry) for entry in enumerate(values.tolist())],
        "key int, step int, value bigint",
    )
    actual = (
        with_prior_max(df, "highest", "value", ["step"], ["key"])
        .orderBy("step")
        .collect()
    )
    assert [row.highest for row in actual] == [
        None,
        *np.maximum.accumulate(values)[:-1].tolist(),
    ]


def test_forward_fill_spans_many_all_null_blocks(spark):
    value_expr = "IF(id IN (40, 41, 42, 9000, 9004) OR id % 997 = 0 AND id > 15000, double(id), NULL)"
    df = spark.range(20_000).selectExpr(
        "IF(id % 1000 = 42, 7, id % 3) AS key", "id AS step", f"{value_expr} AS x"
    )
    actual = (
        forward_fill(df, {"filled": "x"}, ["step"], ["key"])
        .toPandas()
        .sort_values("step")
    )
    np.testing.assert_array_equal(actual["filled"], actual.groupby("key")["x"].ffill())


@pytest.mark.parametrize("count", [0, 31, 32, 1_024, 300_000])
def test_range_index_is_exact_and_plan_stays_small_for_any_boundary_count(spark, count):
    boundaries = np.sort(
        np.random.default_rng(count).choice(10**6, count, replace=False)
    )
    df = spark.range(0, 10**6 + 10, 37).selectExpr(
        "id div 1000 AS high", "id % 1000 AS low"
    )
    indexed_df = assign_range_index(
        df, pa.table({"high": boundaries // 1000, "low": boundaries % 1000}), "below"
    )
    actual = indexed_df.toPandas()
    np.testing.assert_array_equal(
        actual["below"], boundaries.searchsorted(actual.eval("1000 * high + low"))
    )
    assert len(indexed_df._jdf.queryExecution().optimizedPlan().toString()) < 20_000


def test_block_size_stays_bounded_as_table_grows(spark, monkeypatch):
    monkeypatch.setattr(ordering, "shuffle_width", lambda _: 1)
    monkeypatch.setattr(ordering, "MAX_SLICE_ROWS", 20)
    for row_count in (10_000, 100_000):
        blocks_df = partition_into_blocks(spark.range(row_count), ["id"])
        max_depth, mismatch_count = blocks_df.selectExpr(
            "max(_depth)", "count_if(_position != id)"
        ).first()
        assert mismatch_count == 0 and max_depth < 2 * 20 * ordering.SLICES_PER_BLOCK


def test_block_statistics_handle_duplicates_spanning_many_blocks(spark):
    df = spark.range(50_003).selectExpr(
        "least(id, 2) AS obs_id", "least(id, 2) AS tick", "double(least(id, 2)) AS y"
    )
    block_stats = (
        compute_block_statistics(df, ["y"], block_rows=2)
        .toPandas()
        .sort_values("block_no")
    )
    assert block_stats["block_no"].tolist() == list(range(25_001))
    assert block_stats["y_mean"].tolist() == [0.5] + [2.0] * 25_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_join_lookup_matches_plain_join_above_broadcast_threshold(
    spark, monkeypatch, how
):
    df = spark.range(900).selectExpr(
        "IF(id < 300, 6, IF(id < 500, 7, id % 50)) AS key", "id"
    )
    lookup_df = spark.range(0, 60, 2).selectExpr("id AS key", "-id AS value")
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 10)
    assert_same_rows(
        frames.join_lookup(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )
