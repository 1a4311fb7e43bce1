"""Rolling and seasonal features, computed over a full series or incrementally for new rows.

The state needed to continue a series is its *tail*: its latest rows, with the series key, the temporal columns,
``tick``, ``row_id``, ``series_pos`` and ``age``, which is 1 for the latest row.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from foldcast.functions import features
from foldcast.functions.expressions import text
from foldcast.operators.frames import (
    group_and_aggregate,
    with_expr_columns,
    join_lookup,
    project,
    stack_variants,
)
from foldcast.operators.ordering import with_row_position
from foldcast.operators.trailing import STATISTICS, with_trailing_statistics
from foldcast.schema import SEASONAL_PERIOD, SERIES_KEYS, TIME_ORDER
from foldcast.session import materialize, shuffle_width
from foldcast.settings import DEFAULT_FEATURE_SPEC, FeatureSpec

FEATURE_STATISTICS = ("mean", "std", "range", "past")


def compute_rolling_features(
    rows: DataFrame,
    columns: Sequence[str],
    window: int = SEASONAL_PERIOD,
    by: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Return the row keys, ``series_pos``, and each column's rolling mean, standard deviation, range and z-score."""
    keys = [*TIME_ORDER, *by]
    stats_df = with_trailing_statistics(
        rows.select(*keys, *columns),
        columns,
        ("mean", "std", "range"),
        TIME_ORDER,
        by,
        window=window,
    )
    feature_exprs = {
        name: expr for x in columns for name, expr in features.rolling(x).items()
    }
    return project(stats_df, keys, {"series_pos": "_position", **feature_exprs})


def compute_seasonal_features(
    rows: DataFrame,
    spec: FeatureSpec = DEFAULT_FEATURE_SPEC,
    by: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Return the row keys and each temporal column's seasonal lag and seasonal difference."""
    keys = [*TIME_ORDER, *by]
    stats_df = with_trailing_statistics(
        rows.select(*keys, *spec.temporal),
        spec.temporal,
        ("mean", "past"),
        TIME_ORDER,
        by,
        window=spec.window,
        lag=spec.period,
    )
    feature_exprs = {}
    for x in spec.temporal:
        feature_exprs |= features.lag_features(
            x, spec.period
        ) | features.seasonal_diff_features(x)
    return project(stats_df, keys, feature_exprs)


def compute_recent_zscores(
    rows: DataFrame,
    columns: Sequence[str],
    window: int = 100,
    by: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Return the row keys and ``x_recent_z``, the z-score of each column x against the preceding `window` rows."""
    keys = [*TIME_ORDER, *by]
    stats_df = with_trailing_statistics(
        rows.select(*keys, *columns),
        columns,
        ("mean", "std"),
        TIME_ORDER,
        by,
        window=window,
        skip=1,
    )
    return project(
        stats_df, keys, {f"{x}_recent_z": features.zscore(x) for x in columns}
    )


def with_gradient(
    rows: DataFrame, signal: str, by: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Add ``gradient``: the signal minus its value in the previous row of the series."""
    lagged_df = with_trailing_statistics(
        rows, [signal], ["past"], TIME_ORDER, by, lag=1
    )
    return project(lagged_df, rows.columns, {"gradient": f"{signal} - _{signal}_past"})


def with_cycle_phase(
    rows: DataFrame, period: int = SEASONAL_PERIOD, by: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Add ``series_pos`` and its sine and cosine encodings. The phase resets for each `by` group."""
    return with_expr_columns(
        with_row_position(rows, "series_pos", TIME_ORDER, by),
        features.cyclical_features("series_pos", period),
    )


def with_temporal_features(
    rows: DataFrame,
    spec: FeatureSpec = DEFAULT_FEATURE_SPEC,
    by: Sequence[str] = SERIES_KEYS,
    distinct: Sequence[str] = (),
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add ``series_pos`` and all rolling and seasonal features.

    `distinct` deduplicates rows as in `partition_into_blocks`. If the result is read repeatedly, pass `store` to
    persist the intermediate window statistics, which have fewer columns than the features.
    """
    stats_df = with_trailing_statistics(
        rows,
        spec.temporal,
        FEATURE_STATISTICS,
        TIME_ORDER,
        by,
        window=spec.window,
        lag=spec.period,
        distinct=distinct,
    )
    feature_exprs = {
        "series_pos": "_position",
        **features.temporal(spec.temporal, spec.period),
    }
    return project(store(stats_df) if store else stats_df, rows.columns, feature_exprs)


def get_series_tails(
    rows: DataFrame,
    spec: FeatureSpec = DEFAULT_FEATURE_SPEC,
    by: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Return the last `spec.history` rows of each series. Materialize or store them before continuing the series.

    Each series is first salted into buckets that are counted and truncated independently, so the sort of a
    skewed series is spread over many tasks regardless of the tail length.
    """
    partition_keys = ", ".join(by)
    latest_first = ", ".join(f"{name} DESC" for name in TIME_ORDER)
    salt = {"_lane": f"pmod(xxhash64(obs_id), {shuffle_width(rows.sparkSession)})"}
    bucket_exprs = {
        "_place": f"row_number() OVER (PARTITION BY {partition_keys}, _lane ORDER BY {latest_first})",
        "_lane_rows": f"count(*) OVER (PARTITION BY {partition_keys}, _lane)",
    }
    salted_df = with_expr_columns(
        project(rows, [*by, *TIME_ORDER, *spec.temporal], salt), bucket_exprs
    )
    series_exprs = {
        "age": f"row_number() OVER (PARTITION BY {partition_keys} ORDER BY {latest_first})",
        "_rows": f"sum(IF(_place = 1, _lane_rows, 0)) OVER (PARTITION BY {partition_keys})",
    }
    latest_df = with_expr_columns(
        salted_df.filter(f"_place <= {spec.history}"), series_exprs
    ).filter(f"age <= {spec.history}")
    position_exprs = {"row_id": "obs_id", "series_pos": "_rows - age", "age": "age"}
    return project(latest_df, [*by, "tick", *spec.temporal], position_exprs)


def _compute_statistics_after_tails(
    tails: DataFrame,
    rows: DataFrame,
    row_id: str,
    statistics: Sequence[str],
    spec: FeatureSpec,
    by: Sequence[str],
) -> DataFrame:
    """Compute trailing statistics for new rows, ordering them directly after their series' tail regardless of tick."""
    # Weight the oldest row of a full tail to account for all earlier rows, so positions stay continuous.
    weight_expr = f"IF(age = {spec.history}, series_pos + 1, 1)"
    sort_keys = {"_new": "0", "tick": "series_pos", row_id: "row_id"}
    history_df = project(
        tails, [*by, *spec.temporal], {**sort_keys, "_places": weight_expr}
    )
    stats_df = with_trailing_statistics(
        with_expr_columns(rows, {"_new": "1", "_places": "1L"}).unionByName(
            history_df, allowMissingColumns=True
        ),
        spec.temporal,
        statistics,
        list(sort_keys),
        by,
        window=spec.window,
        lag=spec.period,
        weight="_places",
    )
    return stats_df.filter("_new = 1")


def continue_series(
    tails: DataFrame,
    rows: DataFrame,
    row_id: str = "obs_id",
    spec: FeatureSpec = DEFAULT_FEATURE_SPEC,
    by: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Add the same features as `with_temporal_features`, continuing windows and positions from the tails.

    A series without a tail starts with no history.
    """
    stats_df = _compute_statistics_after_tails(
        tails, rows, row_id, FEATURE_STATISTICS, spec, by
    )
    return project(
        stats_df,
        rows.columns,
        {"series_pos": "_position", **features.temporal(spec.temporal, spec.period)},
    )


def _aggregate_tails(
    tails: DataFrame, spec: FeatureSpec, by: Sequence[str]
) -> DataFrame:
    """Return one row per series summarizing its tail and the tail's last window."""
    aggs = {
        "_tail_rows": "count(*)",
        "_seen_rows": "max(series_pos) + 1",
        "_last_id": "max_by(row_id, series_pos)",
    }
    for x in spec.temporal:
        recent = f"IF(age <= {spec.window}, {x}, NULL)"
        is_constant = f"min({recent}) = max({recent})"
        aggs |= {
            f"_{x}_tail": f"sort_array(collect_list(struct(series_pos, {x}))).{x}",
            f"_{x}_last_mean": f"IF({is_constant}, min({recent}), avg({recent}))",
            f"_{x}_last_std": f"CASE WHEN count({recent}) < 2 THEN 1D WHEN {is_constant} THEN 0D ELSE std({recent}) END",
            f"_{x}_last_min": f"min({recent})",
            f"_{x}_last_max": f"max({recent})",
        }
    return group_and_aggregate(tails, by, aggs)


def describe_tails(
    tails: DataFrame,
    spec: FeatureSpec = DEFAULT_FEATURE_SPEC,
    by: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Return the tail values (oldest first) and last-window statistics, one row per series and temporal column."""
    return stack_variants(
        _aggregate_tails(tails, spec, by),
        by,
        (
            {
                "feature_name": text(x),
                "tail_values": f"_{x}_tail",
                "last_obs_id": "_last_id",
                **{
                    f"last_{name}": f"_{x}_last_{name}"
                    for name in ("mean", "std", "min", "max")
                },
                "has_season": f"_tail_rows >= {spec.period}",
            }
            for x in spec.temporal
        ),
    )


def continue_frozen(
    tails: DataFrame,
    rows: DataFrame,
    row_id: str = "obs_id",
    spec: FeatureSpec = DEFAULT_FEATURE_SPEC,
    by: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Update rolling statistics for the first `spec.window` new rows, then use the tail's last-window statistics.

    Use this for models validated with frozen statistics; prefer `continue_series` for new models.
    While updating, windows use the population standard deviation and yield neutral values if they contain a null.
    A series without a tail gets neutral values throughout, and the lag feature is always the rolling mean.
    """
    tail_stats_df = materialize(
        _aggregate_tails(tails, spec, by).drop(*(f"_{x}_tail" for x in spec.temporal))
    )
    stats_df = join_lookup(
        _compute_statistics_after_tails(tails, rows, row_id, STATISTICS, spec, by),
        tail_stats_df,
        by,
        "left",
    )
    frozen_exprs = {
        name: expr
        for x in spec.temporal
        for name, expr in _frozen_statistic_exprs(x).items()
    }
    feature_exprs = {}
    for x in spec.temporal:
        feature_exprs |= {
            f"{x}_lag{spec.period}": f"_{x}_mean",
            f"{x}_roll_mean": f"_{x}_mean",
            f"{x}_roll_std": f"_{x}_std",
            f"{x}_roll_range": f"_{x}_range",
            f"{x}_roll_zscore": f"coalesce(({x} - _{x}_mean) / (_{x}_std + {features.EPSILON}), 0D)",
            f"{x}_seasonal_diff": f"IF(_tail_rows >= {spec.period}, {x} - _{x}_past, 0D)",
        }
    window_size = f"least({spec.window}, _position + 1)"
    window_state_exprs = {
        "_moving": f"(_position - _seen_rows < {spec.window}) IS TRUE",
        "_size": f"double({window_size})",
        "_to_population": f"sqrt(1 - 1 / {window_size})",
    }
    return project(
        with_expr_columns(
            with_expr_columns(stats_df, window_state_exprs), frozen_exprs
        ),
        rows.columns,
        feature_exprs,
    )


def _frozen_statistic_exprs(x: str) -> dict[str, str]:
    def select_stat(rolling_expr: str, frozen_expr: str) -> str:
        return (
            f"IF(_moving, IF(_{x}_count = _size, {rolling_expr}, NULL), {frozen_expr})"
        )

    return {
        f"_{x}_mean": select_stat(
            f"_{x}_mean", f"IF(_seen_rows IS NULL, 0D, _{x}_last_mean)"
        ),
        f"_{x}_std": f"coalesce({select_stat(f'IF(_{x}_std > 0, _{x}_std * _to_population, 1D)', f'_{x}_last_std')}, 1D)",
        f"_{x}_range": f"coalesce({select_stat(f'_{x}_range', f'_{x}_last_max - _{x}_last_min')}, 0D)",
    }
