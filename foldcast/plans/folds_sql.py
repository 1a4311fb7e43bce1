"""Plain SQL equivalents of the queries in `foldcast.plans.folds`."""

from foldcast.plans.common_sql import (
    FOLD_ASSIGNMENT_CTE,
    HISTORY_CTE,
    ROW_POSITION_CTE,
    cells,
    map_join,
    pearson,
)
from foldcast.schema import FEATURES

ROW_POSITIONS = f"""
WITH {ROW_POSITION_CTE}
SELECT obs_id, series_id, tick, row_pos,
       row_number() OVER (PARTITION BY series_id ORDER BY tick, obs_id) - 1 AS series_pos
FROM placed"""

PURGED_FOLD_REPORT = f"""
WITH {FOLD_ASSIGNMENT_CTE},
keys AS (
    SELECT fold_no, tick, bool_or(split_role = 'train') AS trains, bool_or(split_role = 'val') AS validates
    FROM assigned GROUP BY fold_no, series_id, tick),
sides AS (
    SELECT fold_no, max(tick) FILTER (WHERE trains) AS last_train_tick,
           min(tick) FILTER (WHERE validates) AS first_val_tick, max(tick) FILTER (WHERE validates) AS last_val_tick,
           count(*) FILTER (WHERE trains AND validates) AS shared_keys
    FROM keys GROUP BY fold_no HAVING bool_or(trains) AND bool_or(validates))
SELECT fold_no, train_end, val_start, val_end, val_start - train_end AS gap_rows,
       last_train_tick, first_val_tick, last_val_tick, shared_keys,
       last_train_tick < first_val_tick AND shared_keys = 0 AND gap_rows >= least(4000, size // 50) AS passed,
       gap_rows >= 4000 AS full_gap
FROM bounds JOIN sides USING (fold_no)"""

FOLD_ASSIGNMENTS = f"WITH {FOLD_ASSIGNMENT_CTE} SELECT fold_no, obs_id, row_pos, split_role FROM assigned"

SIZED_FOLD_BOUNDS = f"""
WITH {HISTORY_CTE},
series AS (
    SELECT false AS whole_table, series_id, list(tick ORDER BY tick) AS ticks FROM history GROUP BY series_id
    UNION ALL SELECT true, 0, list(tick ORDER BY tick) FROM history),
folds AS (
    SELECT *, len(ticks) AS row_count, row_count * 0.775::DOUBLE AS u, row_count >= 62000 AS full_size,
           CASE WHEN full_size THEN 6000 + 14000 * i ELSE floor(u * (i / 4) * 0.6::DOUBLE) END::BIGINT AS train_end,
           train_end + CASE WHEN full_size THEN 4000 ELSE least(4000, floor(row_count * 0.05::DOUBLE)) END::BIGINT
               AS val_start,
           CASE WHEN full_size THEN val_start + 10000
                ELSE least(val_start + least(10000, floor(u * 0.15::DOUBLE)), floor(u)) END::BIGINT AS val_end
    FROM series, range(1, 4) steps(i))
SELECT whole_table, series_id, row_number() OVER (PARTITION BY whole_table, series_id ORDER BY i)::INT AS fold_no,
       row_count, train_end, val_start, val_end, ticks[train_end] AS last_train_tick,
       ticks[val_start + 1] AS first_val_tick
FROM folds WHERE train_end > 100"""

HOLDOUT_SPLIT = f"""
WITH {ROW_POSITION_CTE}
SELECT obs_id, series_id, tick, CASE WHEN row_pos < size * 85 // 100 THEN 'train' ELSE 'holdout' END AS split_role
FROM placed"""

EXPLICIT_FOLDS = f"""
WITH {ROW_POSITION_CTE},
roles AS (
    SELECT 'percent' AS scheme, fold_no, obs_id,
           CASE WHEN row_pos < size * x // 100 THEN 'train'
                WHEN row_pos >= size * y // 100 AND row_pos < size * z // 100 THEN 'val' END AS split_role
    FROM placed, (VALUES (1, 60, 65, 80), (2, 40, 45, 60), (3, 20, 25, 40)) shares(fold_no, x, y, z)
    UNION ALL
    SELECT 'days', fold_no, obs_id,
           CASE WHEN day_no BETWEEN 0 AND x THEN 'train' WHEN day_no BETWEEN y AND z THEN 'val' END
    FROM placed, (VALUES (1, 456, 467, 499), (2, 423, 434, 465), (3, 390, 401, 432)) spans(fold_no, x, y, z))
SELECT * FROM roles WHERE split_role IS NOT NULL"""

FORECAST_LEAKAGE_AUDIT = f"""
WITH {HISTORY_CTE}
SELECT model_name, fold_no,
       count(DISTINCT obs_id) FILTER (WHERE stage = 'train') AS train_rows,
       count(DISTINCT obs_id) FILTER (WHERE stage = 'val') AS val_rows,
       train_rows + val_rows - count(DISTINCT obs_id) AS shared_rows,
       max(day_no) FILTER (WHERE stage = 'train') AS last_train_day,
       min(day_no) FILTER (WHERE stage = 'val') AS first_val_day,
       first_val_day - last_train_day - 1 AS gap_days, coalesce(shared_rows = 0 AND gap_days >= 10, false) AS passed
FROM forecasts JOIN history USING (obs_id) WHERE stage IN ('train', 'val') GROUP BY model_name, fold_no"""


def _scaling_stats_sql(x: str) -> str:
    zero_filled = f"coalesce({x}, 0)"
    scale = f"CASE WHEN min({zero_filled}) = max({zero_filled}) THEN 1 ELSE stddev_pop({zero_filled}) END"
    return f"avg({zero_filled}) AS {x}_mean, {scale} AS {x}_scale"


FOLD_STANDARDIZATION = f"""
WITH {FOLD_ASSIGNMENT_CTE}, scaling AS (SELECT fold_no, {map_join(FEATURES, _scaling_stats_sql)} FROM training GROUP BY fold_no)
SELECT fold_no, obs_id, split_role, {map_join(FEATURES, lambda x: f"(coalesce({x}, 0) - {x}_mean) / {x}_scale AS {x}")}
FROM assigned JOIN scaling USING (fold_no)"""

CORRELATION_FEATURE_SCREEN = f"""
WITH {FOLD_ASSIGNMENT_CTE}
SELECT fold_no, name AS feature_name, {pearson("v", "y1")} AS corr_y1, {pearson("v", "y2")} AS corr_y2,
       coalesce(abs(corr_y1) >= 0.1 OR abs(corr_y2) >= 0.1, false) AS kept
FROM (SELECT fold_no, unnest({list(FEATURES)}) AS name FROM bounds)
LEFT JOIN ({cells("training", FEATURES, "fold_no, y1, y2,")}) USING (fold_no, name)
GROUP BY fold_no, name"""
