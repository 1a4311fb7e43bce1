"""Tests for building folds from a FoldConfig, checked against hand-computed bounds."""

import pytest
from foldcast.operators.splits import build_folds_from_plan
from foldcast.settings import FoldConfig


def test_default_folds_are_chained():
    assert build_folds_from_plan(FoldConfig(), 1_000) == [
        (1, 250, 300, 425),
        (2, 425, 475, 600),
        (3, 600, 650, 775),
    ]


def test_scaled_folds_overlap_and_keep_numbering_when_short_folds_are_dropped():
    config = FoldConfig(
        count=5, gap=0.025, validation=0.15, layout="scaled", min_train_rows=101
    )
    expected = [
        (2, 155, 180, 296),
        (3, 232, 257, 373),
        (4, 310, 335, 451),
        (5, 387, 412, 528),
    ]
    assert build_folds_from_plan(config, 1_001) == expected
    assert build_folds_from_plan(config, 260) == []


@pytest.mark.parametrize("layout", ["chained", "scaled"])
def test_rounding_never_produces_invalid_folds(layout):
    config = FoldConfig(count=4, gap=0.029, validation=0.07, layout=layout)
    assert all(len(build_folds_from_plan(config, size)) == 4 for size in range(3_000))


def test_explicit_bounds_can_reach_gap_and_holdout_limits():
    config = FoldConfig(bounds=((100, 150, 850), (300, 400, 500)))
    assert build_folds_from_plan(config, 1_000) == [
        (1, 100, 150, 850),
        (2, 300, 400, 500),
    ]


@pytest.mark.parametrize(
    "bounds, complaint",
    [
        ((100, 300, 200), "wrong order"),
        ((-1, 300, 400), "wrong order"),
        ((300, 299, 400), "within its 300 training rows"),
        ((300, 349, 400), "gap of 49 rows instead of 50"),
        ((300, 350, 851), "reaches into the holdout"),
    ],
)
def test_rejects_bounds_that_leak_data(bounds, complaint):
    with pytest.raises(ValueError, match=f"Fold 2 .*{complaint}"):
        build_folds_from_plan(FoldConfig(bounds=((100, 150, 200), bounds)), 1_000)
