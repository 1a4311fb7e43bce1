"""Small test cases with hand-computed expected results. The malformed CSV lines are synthetic."""

from datetime import datetime
from math import sqrt

import pytest

from foldcast import schema
from foldcast.operators import backtest, forecast_log, rolling, scoring
from foldcast.operators.splits import check_folds, split_rows
from foldcast.session import create_local_df, materialize
from foldcast.settings import FeatureSpec
from foldcast.sources.csv_files import parse_lines

SPEC = FeatureSpec(("a",), (), window=2, period=2)
ROWS_SCHEMA = "obs_id bigint, series_id bigint, tick bigint, a double"
FEATURES = (
    "a_lag2",
    "a_roll_mean",
    "a_roll_std",
    "a_roll_range",
    "a_roll_zscore",
    "a_seasonal_diff",
)


@pytest.fixture(scope="module")
def tails_and_new_rows(spark):
    """Return series tails and new rows. Series 1 has history 9, 1, 3, then 7, 7, 10; series 2 has no history."""
    history_df = create_local_df(
        spark, [(1, 1, 10, 9.0), (2, 1, 11, 1.0), (3, 1, 12, 3.0)], ROWS_SCHEMA
    )
    new_df = create_local_df(
        spark,
        [(4, 1, 20, 7.0), (5, 1, 21, 7.0), (6, 1, 22, 10.0), (7, 2, 20, 5.0)],
        ROWS_SCHEMA,
    )
    return materialize(rolling.get_series_tails(history_df, SPEC)), new_df


@pytest.mark.parametrize(
    "continuation, expected",
    [
        (
            rolling.continue_frozen,
            [
                (5, 5, 2, 4, 1, 6),
                (7, 7, 1, 0, 0, 4),
                (2, 2, sqrt(2), 2, 8 / sqrt(2), 3),
                (0, 0, 1, 0, 5, 0),
            ],
        ),
        (
            rolling.continue_series,
            [
                (1, 5, sqrt(8), 4, sqrt(0.5), 6),
                (3, 7, 0, 0, 0, 4),
                (7, 8.5, sqrt(4.5), 3, sqrt(0.5), 3),
            ]
            + [(5, 5, 1, 0, 0, 0)],
        ),
    ],
)
def test_rolling_features_continue_from_series_tails(
    tails_and_new_rows, continuation, expected
):
    actual = (
        continuation(*tails_and_new_rows, spec=SPEC)
        .orderBy("obs_id")
        .select(*FEATURES)
        .collect()
    )
    assert list(map(tuple, actual)) == list(map(pytest.approx, expected))


def test_csv_lines_are_classified_by_first_matching_rule(spark):
    expected = {
        "\ufeff A ,time,extra\r": "header",
        "+1.5e1, 7 ,anything": "accepted",
        "N/A,8,": "accepted",
        " \r": "blank",
        "oops,9": "bad_width",
        "oops,-9,": "bad_time",
        "A,time,extra": "bad_time",
        "0x10,9,": "bad_number",
        "1e999,9,": "bad_number",
    }
    lines = [
        (line_id, "one.csv", 1, datetime(2024, 1, 1), line)
        for line_id, line in enumerate(expected)
    ]
    actual = (
        parse_lines(
            create_local_df(spark, lines, schema.to_ddl(schema.CSV_LINES_SCHEMA)), ["a"]
        )
        .orderBy("line_id")
        .collect()
    )
    assert [row.verdict for row in actual] == list(expected.values())
    assert [(row.tick, row.a) for row in actual[1:3]] == [(7, 15.0), (8, None)]


def test_out_of_fold_prefers_latest_fold_then_latest_write_and_ignores_invalid_forecasts(
    spark,
):
    forecasts = [
        (1, 5, "m", 2, "val", 1.0, 1.0),
        (2, 5, "m", 2, "val", 2.0, 2.0),
        (3, 5, "m", 1, "val", 3.0, 3.0),
        (4, 5, "m", 3, "val", 4.0, None),
        (5, 5, "m", 3, "train", 5.0, 5.0),
    ]
    (latest,) = forecast_log.out_of_fold(
        create_local_df(spark, forecasts, schema.to_ddl(schema.FORECASTS_SCHEMA))
    ).collect()
    assert latest.forecast_id == 2


def test_returns_accumulate_daily_and_trades_require_positive_prediction_and_weight(
    spark,
):
    panel_df = create_local_df(
        spark,
        [
            (3, 2.0, 1.5, 9.0, [-1.0, 0.1, 5.0], [0.0] * 3),
            (3, None, 7.0, 9.0, [1.0, 1.0, 1.0], [0.0] * 3),
            (4, -1.0, 7.0, 9.0, [1.0, 1.0, 1.0], [0.0] * 3),
            (8, 0.5, -4.0, 9.0, [1.0, 0.0, -1.0], [0.0] * 3),
        ],
        "day_no int, trade_weight double, y1 double, y2 double, preds_y1 array<double>, preds_y2 array<double>",
    )
    curves = sorted(backtest.compute_return_curves(panel_df).collect())
    assert curves[:3] == [
        ("y1", 3, 2, 3, 0, 3, 0),
        ("y1", 4, 1, 0, 0, 3, 0),
        ("y1", 8, 1, 0, -2, 3, -2),
    ]
    assert curves[-1] == ("y2", 8, 1, 0, 0, 0, 0)


def test_r2_is_relative_to_target_variance_and_can_be_negative(spark):
    rows = [(0.0, 4.0, 2.0, 4.0), (2.0, 4.0, 4.0, 4.0)]
    metrics = scoring.score(
        create_local_df(
            spark, rows, "y1 double, y2 double, pred_y1 double, pred_y2 double"
        )
    ).first()
    assert (metrics.r2_y1, metrics.r2_y2, metrics.mean_r2, metrics.rmse_y1) == (
        -3,
        1,
        -1,
        2,
    )
    assert metrics.joint_loss == pytest.approx(0.4 * 4 + 0.2 * 1)


def test_fold_check_fails_when_train_and_validation_share_a_tick(spark):
    ticks = [1, 2, 3, 4, 4, 4, 5, 6, 7, 8]
    df = create_local_df(
        spark,
        [(obs_id, 1, tick, 0.0) for obs_id, tick in enumerate(ticks)],
        ROWS_SCHEMA,
    )
    report = check_folds(
        df, split_rows(df, {1: (0.4, 0.5, 0.7), 2: (0.7, 0.8, 1.0)}), len(ticks)
    ).collect()
    actual = [
        (fold.last_train_tick, fold.first_val_tick, fold.shared_keys, fold.passed)
        for fold in report
    ]
    assert actual == [(4, 4, 1, False), (5, 7, 0, True)]
