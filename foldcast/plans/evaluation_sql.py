"""Reference SQL implementations of the queries in `foldcast.plans.evaluation`."""

from foldcast.plans.blends_sql import BLENDED_HOLDOUT, ENSEMBLE_METHOD_COMPARISON
from foldcast.plans.common_sql import (
    OUT_OF_FOLD_CTE,
    SCORED_CTE,
    LABELS_CTE,
    latest_forecasts_query,
    histogram_query,
    mean_r2,
    pearson,
    r2,
)

OUT_OF_FOLD_FORECASTS = f"WITH {OUT_OF_FOLD_CTE} SELECT model_name, obs_id, fold_no, forecast_id, pred_y1, pred_y2 FROM oof"

_SCORE_AGGREGATES = f"""count(*) AS scored_rows, {r2("y1", "pred_y1")} AS r2_y1, {r2("y2", "pred_y2")} AS r2_y2,
    (r2_y1 + r2_y2) / 2 AS mean_r2"""


def _unpivot_targets(table: str) -> str:
    return f"""
    SELECT *, 'y1' AS target_name, y1 AS y, pred_y1 AS pred FROM {table}
    UNION ALL SELECT *, 'y2', y2, pred_y2 FROM {table}"""


MODEL_SCORES = f"""
WITH {SCORED_CTE}
SELECT model_name, {_SCORE_AGGREGATES},
       sqrt(avg(pow(y1 - pred_y1, 2))) AS rmse_y1, sqrt(avg(pow(y2 - pred_y2, 2))) AS rmse_y2,
       avg(0.4 * pow(y1 - pred_y1, 2) + 0.4 * pow(y2 - pred_y2, 2) + 0.2 * pow((y1 + y2 - pred_y1 - pred_y2) / 2, 2))
           AS joint_loss
FROM scored GROUP BY model_name"""

_FITS_CTE = f"""{LABELS_CTE},
fits AS (
    SELECT * FROM ({latest_forecasts_query("'train', 'val'", "model_name, fold_no, stage, obs_id")})
    JOIN truth USING (obs_id))"""

TRAIN_VALIDATION_GAP = f"""
WITH {_FITS_CTE},
stages AS (
    SELECT model_name, fold_no, target_name, stage, count(*) AS size, {r2("y", "pred")} AS fit
    FROM ({_unpivot_targets("fits")}) GROUP BY ALL)
SELECT model_name, fold_no, target_name, coalesce(t.size, 0) AS train_rows, coalesce(v.size, 0) AS val_rows,
       t.fit AS train_r2, v.fit AS val_r2, t.fit - v.fit AS gap, coalesce(gap > 0.05, false) AS overfit
FROM (SELECT * FROM stages WHERE stage = 'train') t
FULL JOIN (SELECT * FROM stages WHERE stage = 'val') v USING (model_name, fold_no, target_name)"""

CV_SCORE_SUMMARY = f"""
WITH {_FITS_CTE}, folds AS (SELECT model_name, {_SCORE_AGGREGATES} FROM fits WHERE stage = 'val' GROUP BY model_name, fold_no)
SELECT model_name, count(*)::INT AS fold_count, avg(r2_y1) AS r2_y1_mean, stddev_samp(r2_y1) AS r2_y1_std,
       avg(r2_y2) AS r2_y2_mean, stddev_samp(r2_y2) AS r2_y2_std, avg(mean_r2) AS score_mean,
       stddev_samp(mean_r2) AS score_std, stddev_pop(mean_r2) AS score_pop_std,
       CASE WHEN r2_y1_mean > r2_y2_mean THEN 'y1' ELSE 'y2' END AS better_target,
       abs(r2_y1_mean - r2_y2_mean) AS target_lead, score_mean >= 0.68 AS passed
FROM folds GROUP BY model_name"""

OOF_COVERAGE_SCORES = f"""
WITH {SCORED_CTE},
models AS (
    SELECT model_name, count(*) - count(tick) AS unknown_rows FROM oof LEFT JOIN history USING (obs_id) GROUP BY ALL),
covered AS (SELECT model_name, count(*) AS size, {mean_r2()} AS covered_r2 FROM scored GROUP BY ALL),
filled AS (
    SELECT model_name, {mean_r2("coalesce(pred_y1, 0)", "coalesce(pred_y2, 0)")} AS zero_filled_r2
    FROM (SELECT * FROM models, truth) LEFT JOIN oof USING (model_name, obs_id) GROUP BY ALL)
SELECT model_name, (SELECT count(*) FROM truth) AS labelled_rows, coalesce(size, 0) AS covered_rows, unknown_rows,
       covered_r2, zero_filled_r2
FROM models LEFT JOIN covered USING (model_name) LEFT JOIN filled USING (model_name)"""

SERIES_MODEL_SCORES = f"""
WITH {SCORED_CTE}
SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY round(mean_r2, 9) DESC, model_name) = 1 AS is_best
FROM (SELECT series_id, model_name, {_SCORE_AGGREGATES} FROM scored GROUP BY series_id, model_name)"""

RESIDUAL_HISTOGRAMS = f"""
WITH {SCORED_CTE}, residuals AS (SELECT model_name, target_name, y - pred AS v FROM ({_unpivot_targets("scored")}))
SELECT model_name, target_name, bin_no, bin_low, bin_high, size AS row_count, mean AS mean_residual
FROM ({histogram_query("residuals", "model_name, target_name", 30)})"""

UTILITY_SCORES = f"""
WITH {SCORED_CTE}
SELECT model_name, target_name, count(w) AS trade_count, coalesce(sum(w), 0) AS weight_sum,
       coalesce(sum(w * y), 0) AS weighted_return, sum(w * y) / sqrt(sum(w)) AS utility
FROM (SELECT *, CASE WHEN pred > 0 AND trade_weight > 0 THEN trade_weight END AS w FROM ({_unpivot_targets("scored")}))
GROUP BY model_name, target_name"""

_IMPORTANCE_CTES = """
gains AS (
    SELECT model_name, fold_no, feature_name,
           coalesce(sum(gain) FILTER (WHERE target_name = 'y1'), 0) AS importance_y1,
           coalesce(sum(gain) FILTER (WHERE target_name = 'y2'), 0) AS importance_y2, sum(gain) / 2 AS avg_importance
    FROM (SELECT DISTINCT * FROM tree_splits)
    WHERE target_name IN ('y1', 'y2') AND feature_name IS NOT NULL AND isfinite(gain) AND gain > 0 GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY model_name, fold_no ORDER BY round(avg_importance, 5) DESC, feature_name)::INT AS rank_no
    FROM gains)"""

IMPORTANCE_SUMMARY = f"""
WITH {_IMPORTANCE_CTES}
SELECT model_name, fold_no, feature_name, rank_no, importance_y1, importance_y2, avg_importance,
       sum(avg_importance) OVER (PARTITION BY model_name, fold_no ORDER BY rank_no) AS cumulative_importance,
       cumulative_importance / sum(avg_importance) OVER (PARTITION BY model_name, fold_no) AS cumulative_share
FROM ranked QUALIFY rank_no <= 20"""

IMPORTANCE_BY_GROUP = f"""
WITH {_IMPORTANCE_CTES}
SELECT model_name, fold_no, coalesce(sum(avg_importance) FILTER (WHERE temporal), 0) AS temporal_importance,
       coalesce(sum(avg_importance) FILTER (WHERE NOT temporal), 0) AS other_importance,
       100 * temporal_importance / sum(avg_importance) AS temporal_pct
FROM (SELECT *, regexp_matches(feature_name, '[ABDFIKL]') AS temporal FROM ranked WHERE rank_no <= 15)
GROUP BY model_name, fold_no"""

MODEL_PAIR_CORRELATIONS = f"""
WITH {OUT_OF_FOLD_CTE},
long AS (SELECT obs_id, model_name, unnest(['y1', 'y2']) AS target_name, unnest([pred_y1, pred_y2]) AS pred FROM oof),
pairs AS (
    SELECT p.model_name AS model_1, q.model_name AS model_2, p.pred AS x, q.pred AS z,
           CASE WHEN target_name = 'y1' THEN x END AS x1, CASE WHEN target_name = 'y2' THEN x END AS x2
    FROM long p JOIN long q USING (obs_id, target_name) WHERE p.model_name < q.model_name)
SELECT model_1, model_2, count(x1) AS shared_rows, {pearson("x1", "z")} AS corr_y1, {pearson("x2", "z")} AS corr_y2,
       {pearson("x", "z")} AS corr_pooled, coalesce(corr_pooled < 0.9, false) AS diverse
FROM pairs GROUP BY model_1, model_2"""

ENSEMBLE_DIVERSITY = f"""
WITH {OUT_OF_FOLD_CTE}
SELECT (SELECT count(DISTINCT model_name) FROM oof)::INT AS model_count, count(corr_pooled)::INT AS pair_count,
       coalesce(avg(corr_pooled), 0) AS mean_correlation,
       CASE WHEN mean_correlation > 0.95 THEN 'too_similar' WHEN mean_correlation < 0.5 THEN 'excellent'
            ELSE 'good' END AS band
FROM ({MODEL_PAIR_CORRELATIONS})"""

QUALITY_GATES = f"""
WITH {LABELS_CTE},
singles AS (SELECT * FROM ({CV_SCORE_SUMMARY}) WHERE model_name IN ('deep_a', 'shallow_a', 'net_a')),
gates(gate_name, measured, threshold) AS (
    SELECT 'baseline', max(score_mean), 0.68::DOUBLE FROM singles WHERE model_name = 'deep_a'
    UNION ALL SELECT 'diversity', max(corr_pooled), 0.9
        FROM ({MODEL_PAIR_CORRELATIONS}) WHERE model_1 = 'deep_a' AND model_2 = 'shallow_a'
    UNION ALL SELECT 'improvement', max(mean_r2) - (SELECT max(score_mean) FROM singles), 0.02
        FROM ({ENSEMBLE_METHOD_COMPARISON}) WHERE method_name = 'middle'
    UNION ALL SELECT 'holdout_gap', (SELECT max(score_mean) FROM singles) - {mean_r2("middle_y1", "middle_y2")}, 0.03
        FROM ({BLENDED_HOLDOUT}) JOIN truth USING (obs_id)
    UNION ALL SELECT 'train_val_gap', avg(gap), 0.05 FROM ({TRAIN_VALIDATION_GAP}) WHERE model_name = 'deep_a')
SELECT *, coalesce(CASE gate_name WHEN 'baseline' THEN measured >= threshold
                        WHEN 'improvement' THEN measured > threshold ELSE measured < threshold END, false) AS passed
FROM gates"""
