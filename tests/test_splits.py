import pytest
from hypothesis import given
from hypothesis import strategies as st

from foldcast.operators.ordering import RankIndex
from foldcast.operators.splits import (
    FULL_SIZE_FOLDS,
    HOLDOUT,
    WALK_FORWARD,
    Fold,
    AdaptiveFolds,
    Split,
    check_folds,
    first_rows,
    build_folds_from_fractions,
)
from foldcast.schema import TIME_ORDER


@pytest.mark.parametrize(
    "rule, size, bounds",
    [
        (AdaptiveFolds(), 200, []),
        (AdaptiveFolds(), 600, [(139, 169, 238), (209, 239, 308)]),
        (
            AdaptiveFolds(),
            10_000,
            [(1162, 1662, 2824), (2325, 2825, 3987), (3487, 3987, 5149)],
        ),
        (
            AdaptiveFolds(2, 500, 2_000),
            10_000,
            [(1549, 2049, 3211), (3099, 3599, 4761)],
        ),
        (
            AdaptiveFolds(),
            61_999,
            [(7207, 10306, 17513), (14414, 17513, 24720), (21622, 24721, 31928)],
        ),
        (
            AdaptiveFolds(),
            62_000,
            [(20000, 24000, 34000), (34000, 38000, 48000), (48000, 52000, 62000)],
        ),
    ],
)
def test_adaptive_folds_have_expected_bounds(spark, rule, size, bounds):
    assert rule.for_size(spark, size) == [
        Fold(fold_no, *fold) for fold_no, fold in enumerate(bounds, 1)
    ]


def test_adaptive_folds_have_purge_gap_at_every_row_count(spark):
    folds_df = AdaptiveFolds().bounds(spark.range(70_000).toDF("row_count"))
    purge_condition = "train_end > 100 AND val_start - train_end >= row_count div 50"
    assert folds_df.selectExpr(
        f"bool_and({purge_condition} AND val_start < val_end AND val_end <= row_count)"
    ).first()[0]


def test_fractions_of_80000_rows_match_full_size_folds():
    assert build_folds_from_fractions(80_000, WALK_FORWARD) == list(FULL_SIZE_FOLDS)
    assert build_folds_from_fractions(80_000, HOLDOUT)[0][1:] == (
        68_000,
        68_000,
        80_000,
    )


@given(st.integers(0, 10**15))
def test_validation_ranges_are_disjoint_and_follow_training_ranges(size):
    boundaries = [
        position
        for fold in build_folds_from_fractions(size, {**WALK_FORWARD, **HOLDOUT})
        for position in fold[1:]
    ]
    assert boundaries == sorted(boundaries)
    assert boundaries[-1] == size


def test_check_folds_detects_overlap_and_short_gaps(spark):
    df = spark.range(1_000).selectExpr(
        "id AS obs_id", "id % 2 AS series_id", "id div 4 AS tick"
    )
    bounds = [
        (100, 200, 300),
        (100, 108, 300),
        (102, 102, 300),
        (200, 100, 300),
        (0, 5, 9),
    ]
    folds = [Fold(fold_no, *fold) for fold_no, fold in enumerate(bounds, 1)]
    report_df = check_folds(
        df, Split.by_places(RankIndex(df, TIME_ORDER), folds), 1_000, full_gap=100
    )
    assert [
        tuple(row)
        for row in report_df.select(
            "fold_no", "shared_keys", "passed", "full_gap"
        ).collect()
    ] == [
        (1, 0, True, True),
        (2, 0, False, False),
        (3, 2, False, False),
        (4, 50, False, False),
    ]


def test_earliest_rows_use_time_order_not_storage_order(spark):
    df = spark.range(500).selectExpr("id AS obs_id", "-id AS tick")
    assert sorted(row.obs_id for row in first_rows(df, 3).collect()) == [497, 498, 499]
