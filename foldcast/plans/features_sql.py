"""Reference SQL implementations of the queries in `foldcast.plans.features`."""

from foldcast.plans.common_sql import (
    FOLD_ASSIGNMENT_CTE,
    HISTORY_CTE,
    ROW_POSITION_CTE,
    cells,
    map_join,
)
from foldcast.schema import FEATURES, NON_TEMPORAL_FEATURES, TEMPORAL_FEATURES


def _rolling_stats_sql(x: str) -> str:
    return f"""
    avg({x}) OVER w AS {x}_roll_mean, coalesce(stddev_samp({x}) OVER w, 1) AS {x}_roll_std,
    coalesce(max({x}) OVER w - min({x}) OVER w, 0) AS {x}_roll_range, {_zscore_sql(x)} AS {x}_roll_zscore"""


def _zscore_sql(x: str) -> str:
    zscore = f"({x} - avg({x}) OVER w) / (stddev_samp({x}) OVER w + 1e-8)"
    return f"coalesce(CASE WHEN min({x}) OVER w < max({x}) OVER w THEN {zscore} END, 0)"


def _seasonal_lag_sql(x: str) -> str:
    return f"coalesce(lag({x}, 96) OVER w, avg({x}) OVER w) AS {x}_lag96"


def _seasonal_diff_sql(x: str) -> str:
    return f"coalesce({x} - lag({x}, 96) OVER w, 0) AS {x}_seasonal_diff"


# Select expressions for all window features. The enclosing query must define a window named w.
TEMPORAL_COLUMNS = map_join(
    TEMPORAL_FEATURES,
    lambda x: f"{_seasonal_lag_sql(x)}, {_rolling_stats_sql(x)}, {_seasonal_diff_sql(x)}",
)

ROLLING_STATISTICS = f"""
WITH {HISTORY_CTE}
SELECT obs_id, series_id, {map_join(TEMPORAL_FEATURES, _rolling_stats_sql)}
FROM history WINDOW w AS (PARTITION BY series_id ORDER BY tick, obs_id ROWS 95 PRECEDING)"""

ROLLING_SINGLE_SERIES = f"""
WITH {ROW_POSITION_CTE}
SELECT obs_id, row_pos, {map_join(TEMPORAL_FEATURES, _rolling_stats_sql)} FROM placed WINDOW w AS (ORDER BY row_pos ROWS 95 PRECEDING)"""

SEASONAL_LAG_FEATURES = f"""
WITH {HISTORY_CTE}
SELECT obs_id, series_id, {map_join(TEMPORAL_FEATURES, lambda x: f"{_seasonal_lag_sql(x)}, {_seasonal_diff_sql(x)}")}
FROM history WINDOW w AS (PARTITION BY series_id ORDER BY tick, obs_id ROWS 95 PRECEDING)"""

CYCLE_PHASE_FEATURES = f"""
WITH {HISTORY_CTE}
SELECT *, sin(2 * pi() * series_pos / 96) AS sin96, cos(2 * pi() * series_pos / 96) AS cos96,
       sin(2 * pi() * series_pos / 48) AS sin48, cos(2 * pi() * series_pos / 48) AS cos48
FROM (SELECT obs_id, row_number() OVER (PARTITION BY series_id ORDER BY tick, obs_id) - 1 AS series_pos FROM history)"""

MAGNITUDE_FEATURES = f"""
WITH {HISTORY_CTE}
SELECT obs_id, {map_join(NON_TEMPORAL_FEATURES, lambda x: f"{x} * {x} AS {x}_squared, abs({x}) AS {x}_abs")},
       (y1 + y2) / 2 AS denoised_target
FROM history"""

RECENT_ZSCORES = f"""
WITH {HISTORY_CTE}
SELECT obs_id, {map_join(FEATURES, lambda x: f"{_zscore_sql(x)} AS {x}_recent_z")}
FROM history WINDOW w AS (PARTITION BY series_id ORDER BY tick, obs_id ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING)"""


def _spike_flag_sql(x: str) -> str:
    return f"coalesce({x} IN (SELECT v FROM spikes WHERE name = '{x}'), false)::INT AS {x}_is_spike"


SPIKE_FLAGS = f"""
WITH {HISTORY_CTE},
spikes AS (
    SELECT name, v FROM ({cells("history", FEATURES)}) WHERE v IS NOT NULL GROUP BY name, v
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, v) <= 10
        AND 10 * max(count(*)) OVER (PARTITION BY name) > (SELECT count(*) FROM history))
SELECT obs_id, {map_join(FEATURES, _spike_flag_sql)} FROM history"""

TRAINING_TAIL_STATE = f"""
WITH {FOLD_ASSIGNMENT_CTE},
tails AS (
    SELECT * FROM training QUALIFY row_number() OVER (PARTITION BY fold_no, series_id ORDER BY row_pos DESC) <= 96)
SELECT fold_no, series_id, name AS feature_name, list(v ORDER BY row_pos) AS tail_values,
       arg_max(obs_id, row_pos) AS last_obs_id, CASE WHEN min(v) = max(v) THEN min(v) ELSE avg(v) END AS last_mean,
       CASE WHEN count(v) < 2 THEN 1 WHEN min(v) = max(v) THEN 0 ELSE stddev_samp(v) END AS last_std,
       min(v) AS last_min, max(v) AS last_max, count(*) = 96 AS has_season
FROM ({cells("tails", TEMPORAL_FEATURES, "fold_no, series_id, obs_id, row_pos,")}) GROUP BY fold_no, series_id, name"""

ROLLING_CONTINUATION = f"""
WITH {FOLD_ASSIGNMENT_CTE}
SELECT obs_id, fold_no, {TEMPORAL_COLUMNS}
FROM assigned WINDOW w AS (PARTITION BY fold_no, series_id ORDER BY row_pos ROWS 95 PRECEDING)
QUALIFY split_role = 'val'"""


def _frozen_stats_sql(x: str) -> str:
    statistics = (
        "lag96",
        "roll_mean",
        "roll_std",
        "roll_range",
        "roll_zscore",
        "seasonal_diff",
    )
    return map_join(
        statistics,
        lambda stat: f"max({stat}) FILTER (WHERE name = '{x}') AS {x}_{stat}",
    )


ROLLING_CONTINUATION_FROZEN = f"""
WITH {FOLD_ASSIGNMENT_CTE},
moving AS (
    SELECT *, avg(v) OVER w AS mean, stddev_pop(v) OVER w AS deviation, max(v) OVER w - min(v) OVER w AS span,
           count(v) OVER w < count(*) OVER w AS has_null, lag(v, 96) OVER w AS past,
           row_number() OVER (PARTITION BY fold_no, series_id, name, split_role ORDER BY row_pos) > 96 AS frozen
    FROM ({cells("assigned", TEMPORAL_FEATURES, "fold_no, series_id, obs_id, row_pos, split_role,")})
    WINDOW w AS (PARTITION BY fold_no, series_id, name ORDER BY row_pos ROWS 95 PRECEDING)),
found AS (
    SELECT obs_id, fold_no, name, has_season IS NULL AS fresh,
           CASE WHEN fresh THEN 0 WHEN frozen THEN last_mean WHEN NOT has_null THEN mean END AS roll_mean,
           CASE WHEN fresh THEN 1 WHEN frozen THEN last_std WHEN has_null OR span = 0 THEN 1 ELSE deviation END
               AS roll_std,
           CASE WHEN fresh THEN 0 WHEN frozen THEN coalesce(last_max - last_min, 0) WHEN has_null THEN 0 ELSE span END
               AS roll_range,
           roll_mean AS lag96, coalesce((v - roll_mean) / (roll_std + 1e-8), 0) AS roll_zscore,
           CASE WHEN has_season THEN v - past ELSE 0 END AS seasonal_diff
    FROM moving
    LEFT JOIN (SELECT *, feature_name AS name FROM ({TRAINING_TAIL_STATE})) USING (fold_no, series_id, name)
    WHERE split_role = 'val')
SELECT obs_id, fold_no, {map_join(TEMPORAL_FEATURES, _frozen_stats_sql)} FROM found GROUP BY obs_id, fold_no"""


def _forward_fill_sql(x: str) -> str:
    return (
        f"last_value({x} IGNORE NULLS) OVER so_far AS {x}_reading"
        if x in TEMPORAL_FEATURES
        else f"{x} AS {x}_reading"
    )


def _robust_scale_sql(x: str) -> str:
    q1, median, q3 = (f"{x}_box[{index}]" for index in (1, 2, 3))
    imputed = f"coalesce({x}_reading, {median})"
    iqr = f"({q3} - {q1})"
    clipped = f"least(greatest({imputed}, {q1} - 1.5 * {iqr}), {q3} + 1.5 * {iqr})"
    return f"""CASE WHEN {median} IS NULL THEN 0 WHEN {iqr} = 0 THEN {imputed} - {median}
        ELSE ({clipped} - {median}) / {iqr} END AS {x}"""


CLEANED_ROWS = f"""
WITH {ROW_POSITION_CTE},
roles AS (
    SELECT *, CASE WHEN row_pos < size * 85 // 100 THEN 'train' ELSE 'holdout' END AS split_role,
           {map_join(FEATURES, _forward_fill_sql)}
    FROM placed WINDOW so_far AS (PARTITION BY series_id ORDER BY tick, obs_id ROWS UNBOUNDED PRECEDING)),
boxes AS (
    SELECT {map_join(FEATURES, lambda x: f"quantile_cont({x}, [0.25, 0.5, 0.75]) AS {x}_box")}
    FROM roles WHERE split_role = 'train')
SELECT obs_id, series_id, tick, split_role, {map_join(FEATURES, _robust_scale_sql)}, y1, y2,
       {map_join(FEATURES, lambda x: f"(roles.{x} IS NULL)::INT", " + ")} AS filled_cells
FROM roles, boxes"""
