"""Plain SQL queries that reproduce the final output tables of `foldcast.plans.streams`."""

from foldcast.plans.blends_sql import trimmed_mean_blend_exprs
from foldcast.plans.common_sql import (
    FENCES_CTE,
    HISTORY_CTE,
    LIVE_CTE,
    OUT_OF_FOLD_CTE,
    SCORED_CTE,
    cells,
    mean_r2,
)
from foldcast.plans.features_sql import TEMPORAL_COLUMNS
from foldcast.plans.ingestion_sql import PARSED_LINES_CTES
from foldcast.schema import FEATURES, NUMERIC_COLUMNS, TEMPORAL_FEATURES

CURRENT_TRAINING_ROWS = f"""
WITH {PARSED_LINES_CTES}
SELECT series_id, tick, line_id, delivered_at, {", ".join(NUMERIC_COLUMNS)} FROM accepted
QUALIFY row_number() OVER (PARTITION BY series_id, tick ORDER BY delivered_at DESC, line_id DESC) = 1"""

LIVE_ROLLING_FEATURES = f"""
WITH {HISTORY_CTE}, {LIVE_CTE},
arrivals AS (
    SELECT false AS is_live, NULL AS received_at, obs_id AS event_id, series_id, tick, {", ".join(TEMPORAL_FEATURES)}
    FROM history
    UNION ALL SELECT true, received_at, event_id, series_id, tick, {", ".join(TEMPORAL_FEATURES)} FROM live),
admitted AS (
    SELECT * FROM arrivals
    QUALIFY NOT is_live OR coalesce(tick > max(tick) OVER (
        PARTITION BY series_id ORDER BY is_live, received_at, event_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
SELECT event_id, series_id, tick, {TEMPORAL_COLUMNS}
FROM admitted WINDOW w AS (PARTITION BY series_id ORDER BY tick, event_id ROWS 95 PRECEDING) QUALIFY is_live"""

CURRENT_BLENDS = f"""
WITH {OUT_OF_FOLD_CTE}
SELECT obs_id, count(*)::INT AS model_count, max(forecast_id) AS last_forecast_id, {trimmed_mean_blend_exprs("0.6")}
FROM oof GROUP BY obs_id"""

DAILY_SCORES = f"""
WITH {SCORED_CTE}
SELECT model_name, day_no, count(*) AS scored_rows, sqrt(avg(pow(y1 - pred_y1, 2))) AS rmse_y1,
       sqrt(avg(pow(y2 - pred_y2, 2))) AS rmse_y2, {mean_r2()} AS mean_r2
FROM scored GROUP BY model_name, day_no"""

FEED_HEALTH = f"""
WITH {FENCES_CTE}, {LIVE_CTE},
on_time AS (
    SELECT *, floor(tick / 86400)::BIGINT AS day_no FROM live
    WHERE epoch_us(received_at) <= epoch_us(TIMESTAMP '2024-01-02') + 1000000 * tick::HUGEINT)
SELECT day_no, name AS feature_name, count(*) AS row_count, count(*) - count(v) AS missing_count, avg(v) AS mean_value,
       count(*) FILTER (WHERE v < lower_fence - 1e-9 OR v > upper_fence + 1e-9) AS outlier_count
FROM ({cells("on_time", FEATURES, "day_no,")}) LEFT JOIN fences USING (name) GROUP BY day_no, name"""
