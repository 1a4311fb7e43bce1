"""Reference SQL implementations of the queries in `foldcast.plans.blends`."""

from foldcast.plans.common_sql import (
    HISTORY_CTE,
    OUT_OF_FOLD_CTE,
    SCORED_CTE,
    LABELS_CTE,
    cells,
    latest_forecasts_query,
    map_join,
    mean_r2,
    trimmed_mean_expr,
    pearson,
    r2,
)
from foldcast.plans.profiling_sql import VOLATILE_DAYS
from foldcast.schema import TARGETS


def trimmed_mean_blend_exprs(fraction: str, prefix: str = "pred") -> str:
    return map_join(
        TARGETS,
        lambda y: f"{trimmed_mean_expr(f'{prefix}_{y}', fraction)} AS blend_{y}",
    )


MEAN_MEDIAN_BLEND = f"""
WITH {OUT_OF_FOLD_CTE}
SELECT obs_id, count(*)::INT AS model_count, avg(pred_y1) AS mean_y1, avg(pred_y2) AS mean_y2,
       median(pred_y1) AS median_y1, median(pred_y2) AS median_y2
FROM oof GROUP BY obs_id"""

MIDDLE_AVERAGE_BLEND = f"""
WITH {OUT_OF_FOLD_CTE} SELECT obs_id, count(*)::INT AS model_count, {trimmed_mean_blend_exprs("0.6")} FROM oof GROUP BY obs_id"""

WEIGHTED_BLEND = f"""
WITH {OUT_OF_FOLD_CTE},
weighted AS (
    SELECT oof.*, count(blend_weight) OVER (PARTITION BY obs_id) = 0 AS equal_weights,
           CASE WHEN equal_weights THEN 1 ELSE blend_weight END AS w
    FROM oof
    LEFT JOIN (SELECT * FROM model_catalog WHERE isfinite(blend_weight) AND blend_weight > 0) USING (model_name))
SELECT obs_id, count(w)::INT AS model_count, equal_weights,
       sum(w * pred_y1) / sum(w) AS blend_y1, sum(w * pred_y2) / sum(w) AS blend_y2
FROM weighted GROUP BY obs_id, equal_weights"""

TWO_LEVEL_BLEND = f"""
WITH {OUT_OF_FOLD_CTE},
families(obs_id, members, family_y1, family_y2) AS (
    SELECT obs_id, count(*), {trimmed_mean_blend_exprs("0.6")}
    FROM oof JOIN model_catalog USING (model_name) GROUP BY obs_id, model_family)
SELECT obs_id, count(*)::INT AS family_count, sum(members)::INT AS model_count, {trimmed_mean_blend_exprs("0.6", "family")}
FROM families GROUP BY obs_id"""

REGIME_SWITCHED_BLEND = f"""
WITH {HISTORY_CTE}, {OUT_OF_FOLD_CTE}
SELECT obs_id, day_no, regime, count(*)::INT AS model_count,
       {trimmed_mean_blend_exprs("CASE regime WHEN 'volatile' THEN 0.5 ELSE 0.6 END")}
FROM oof JOIN history USING (obs_id) JOIN ({VOLATILE_DAYS}) USING (day_no) GROUP BY obs_id, day_no, regime"""

_BLEND_SCORES = f"""count(*) AS scored_rows, {r2("y1", "blend_y1")} AS r2_y1, {r2("y2", "blend_y2")} AS r2_y2,
    (r2_y1 + r2_y2) / 2 AS mean_r2"""

MIDDLE_FRACTION_TUNING = f"""
WITH {SCORED_CTE},
blended AS (
    SELECT fraction_pct, y1, y2, {trimmed_mean_blend_exprs("fraction_pct / 100")}
    FROM scored, (VALUES (50), (60), (70)) fractions(fraction_pct) GROUP BY fraction_pct, obs_id, y1, y2)
SELECT *, row_number() OVER (ORDER BY round(mean_r2, 12) DESC, fraction_pct) = 1 AS is_best
FROM (SELECT fraction_pct, {_BLEND_SCORES} FROM blended GROUP BY fraction_pct)"""


def _core_prediction_exprs(y: str) -> str:
    return map_join(
        ("deep", "shallow", "net"),
        lambda family: f"max(pred_{y}) FILTER (WHERE model_name = '{family}_a') AS {family}_{y}",
    )


def _weighted_blend_expr(y: str) -> str:
    return f"(deep_tenths * deep_{y} + shallow_tenths * shallow_{y} + net_tenths * coalesce(net_{y}, 0)) / 10"


def _trimmed_mean_of_three_expr(y: str) -> str:
    sorted_preds = f"list_sort([deep_{y}, shallow_{y}, net_{y}])"
    return f"CASE WHEN middle_fraction = 0.5 THEN {sorted_preds}[2] ELSE ({sorted_preds}[1] + {sorted_preds}[2]) / 2 END"


_CORE_CTES = f"""{LABELS_CTE},
panel AS (
    SELECT stage, obs_id, {map_join(TARGETS, _core_prediction_exprs)}
    FROM ({latest_forecasts_query("'val', 'holdout'", "stage, model_name, obs_id")}) GROUP BY stage, obs_id
    HAVING deep_y1 + shallow_y1 IS NOT NULL),
fitting AS (SELECT * FROM panel JOIN truth USING (obs_id) WHERE stage = 'val'),
grid AS (
    SELECT x::INT AS deep_tenths, y::INT AS shallow_tenths, (10 - x - y)::INT AS net_tenths,
           CASE WHEN net_tenths = 0 THEN 2 ELSE 3 END AS model_count
    FROM range(1, 10) xs(x), range(1, 10) ys(y) WHERE x + y <= 10),
by_weights AS (
    SELECT *, row_number() OVER (
        PARTITION BY model_count ORDER BY round(mean_r2, 12) DESC, deep_tenths, shallow_tenths) = 1 AS is_best
    FROM (SELECT model_count, deep_tenths, shallow_tenths, net_tenths, {_BLEND_SCORES}
          FROM (SELECT *, {map_join(TARGETS, lambda y: f"{_weighted_blend_expr(y)} AS blend_{y}")}
                FROM fitting JOIN grid ON model_count = 2 OR net_y1 IS NOT NULL)
          GROUP BY model_count, deep_tenths, shallow_tenths, net_tenths)),
by_fraction AS (
    SELECT *, row_number() OVER (ORDER BY round(mean_r2, 12) DESC, middle_fraction) = 1 AS is_best
    FROM (SELECT middle_fraction, {mean_r2(_trimmed_mean_of_three_expr("y1"), _trimmed_mean_of_three_expr("y2"))} AS mean_r2
          FROM fitting, (VALUES (0.5), (0.7)) fractions(middle_fraction) WHERE net_y1 IS NOT NULL GROUP BY ALL))"""

WEIGHT_GRID_SEARCH = f"WITH {_CORE_CTES} SELECT * FROM by_weights"

ENSEMBLE_METHOD_COMPARISON = f"""
WITH {_CORE_CTES},
methods(place, method_name, mean_r2) AS (
    SELECT 1, 'mean', {mean_r2("(deep_y1 + shallow_y1 + net_y1) / 3", "(deep_y2 + shallow_y2 + net_y2) / 3")}
        FROM fitting WHERE net_y1 IS NOT NULL HAVING count(*) > 0
    UNION ALL SELECT 2, 'median', mean_r2 FROM by_fraction WHERE middle_fraction = 0.5
    UNION ALL SELECT 3, 'middle', mean_r2 FROM by_fraction WHERE is_best
    UNION ALL SELECT 4, 'weighted', mean_r2 FROM by_weights WHERE is_best AND model_count = 3)
SELECT method_name, (SELECT count(net_y1) FROM fitting) AS scored_rows, mean_r2,
       row_number() OVER (ORDER BY round(mean_r2, 12) DESC, place) = 1 AS is_best
FROM methods"""

BLENDED_HOLDOUT = f"""
WITH {_CORE_CTES},
chosen AS (
    SELECT (SELECT coalesce(max(middle_fraction), 0.5) FROM by_fraction WHERE is_best)::DOUBLE AS middle_fraction,
           {map_join(("deep", "shallow", "net"), lambda family: f"coalesce(max({family}_tenths), 10 / 3) AS {family}_tenths")}
    FROM by_weights WHERE is_best AND model_count = 3)
SELECT obs_id, {map_join(TARGETS, lambda y: f"{_trimmed_mean_of_three_expr(y)} AS middle_{y}")},
       {map_join(TARGETS, lambda y: f"{_weighted_blend_expr(y)} AS weighted_{y}")}, middle_fraction,
       deep_tenths / 10 AS w_deep, shallow_tenths / 10 AS w_shallow, net_tenths / 10 AS w_net
FROM panel, chosen WHERE stage = 'holdout' AND net_y1 IS NOT NULL"""

RETURN_CURVES = f"""
WITH {LABELS_CTE},
newest AS ({latest_forecasts_query("'val', 'holdout'", "stage, model_name, obs_id")}),
core AS (SELECT * FROM newest JOIN truth USING (obs_id) WHERE model_name IN ('deep_a', 'shallow_a', 'net_a')),
by_target AS (
    SELECT *, 'y1' AS target_name, y1 AS actual, pred_y1 AS predicted FROM core
    UNION ALL SELECT *, 'y2', y2, pred_y2 FROM core),
trades AS (
    SELECT stage, target_name, day_no, obs_id, CASE WHEN trade_weight > 0 THEN trade_weight * actual END AS earning,
           median(predicted) AS blend, max(predicted) FILTER (WHERE model_name = 'deep_a') AS baseline
    FROM by_target GROUP BY ALL HAVING count(*) = 3),
daily AS (
    SELECT stage, target_name, day_no, count(*) AS scored_rows,
           coalesce(sum(earning) FILTER (WHERE blend > 0), 0) AS blend_return,
           coalesce(sum(earning) FILTER (WHERE baseline > 0), 0) AS baseline_return
    FROM trades GROUP BY ALL)
SELECT *, sum(blend_return) OVER so_far AS blend_cumulative, sum(baseline_return) OVER so_far AS baseline_cumulative
FROM daily WINDOW so_far AS (PARTITION BY stage, target_name ORDER BY day_no)"""

MEMBER_SETS = f"""
WITH {LABELS_CTE},
logged AS ({latest_forecasts_query("'val', 'holdout'", "stage, model_name, obs_id")}),
kept AS (FROM logged JOIN truth USING (obs_id) SEMI JOIN model_catalog USING (model_name)),
candidates AS (
    SELECT model_name, 1::BIGINT << (row_number() OVER (ORDER BY model_name) - 1) AS flag
    FROM kept WHERE stage = 'val' GROUP BY model_name),
flagged AS (FROM kept JOIN candidates USING (model_name)),
shared AS (
    FROM flagged WHERE stage = 'val' QUALIFY count(*) OVER (PARTITION BY obs_id) = (SELECT count(*) FROM candidates)),
member_sets AS (
    SELECT flags, string_agg(model_name, ',' ORDER BY model_name) AS members
    FROM (SELECT unnest(range(2 * max(flag))) AS flags FROM candidates) JOIN candidates ON (flags & flag) > 0
    WHERE bit_count(flags) BETWEEN 3 AND 5 GROUP BY flags),
pooled AS ({cells("shared", ["pred_y1", "pred_y2"], "flag, obs_id,")}),
pairs AS (
    SELECT a.flag + b.flag AS pair, {pearson("a.v", "b.v")} AS correlation
    FROM pooled a JOIN pooled b USING (obs_id, name) WHERE a.flag < b.flag GROUP BY ALL),
diversity AS (
    SELECT flags, CASE WHEN count(correlation) = count(*) THEN max(correlation) END AS max_corr
    FROM member_sets JOIN pairs ON (flags & pair) = pair GROUP BY flags),
blends AS (
    SELECT flags, stage, obs_id, y1, y2, {trimmed_mean_blend_exprs("0.6")}
    FROM member_sets JOIN (FROM shared UNION ALL FROM flagged WHERE stage = 'holdout') ON (flags & flag) > 0
    GROUP BY flags, stage, obs_id, y1, y2 HAVING count(*) = bit_count(flags)),
scores AS (SELECT flags, stage, {_BLEND_SCORES} FROM blends GROUP BY flags, stage),
ranked AS (
    SELECT *, row_number() OVER (
        ORDER BY (max_corr < 0.9) IS NOT TRUE, round(mean_r2, 9) DESC, bit_count(flags), members) = 1 AS selected
    FROM member_sets JOIN diversity USING (flags) JOIN scores USING (flags) WHERE stage = 'val')
SELECT members, ranked.scored_rows AS val_rows, ranked.mean_r2 AS val_r2, max_corr, selected, held.mean_r2 AS holdout_r2
FROM ranked LEFT JOIN (FROM scores WHERE stage = 'holdout') held ON selected AND held.flags = ranked.flags"""
