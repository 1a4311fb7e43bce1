"""Plain SQL equivalents of the queries in `foldcast.plans.profiling`."""

from statistics import NormalDist

from foldcast.plans.common_sql import (
    FENCES_CTE,
    HISTORY_CTE,
    STORED_CTE,
    cells,
    map_join,
    histogram_query,
    pearson,
)
from foldcast.schema import FEATURES, NUMERIC_COLUMNS, TARGETS

_FEATURE_NAMES = f"(SELECT unnest({list(FEATURES)}) AS name)"

TABLE_OVERVIEW = f"""
WITH {HISTORY_CTE},
arrived AS (
    SELECT *, max(tick) OVER (PARTITION BY series_id ORDER BY obs_id) AS highest FROM history)
SELECT (SELECT count(*) FROM stored) AS row_count, count(*) AS distinct_rows,
       count(DISTINCT series_id) AS series_count, min(tick) AS first_tick, max(tick) AS last_tick,
       count(*) FILTER (WHERE {map_join(NUMERIC_COLUMNS, lambda x: f"{x} IS NOT NULL", " AND ")}) AS complete_rows,
       count(*) - count(DISTINCT (series_id, tick)) AS tied_rows, count(*) FILTER (WHERE tick < highest) AS late_rows
FROM arrived"""

MISSING_VALUE_REPORT = f"""
WITH {STORED_CTE}
SELECT name AS column_name, count(*) - count(v) AS missing_count, 100 * missing_count / count(*) AS missing_pct,
       row_number() OVER (ORDER BY count(v), name)::INT AS rank_no
FROM ({cells("stored", NUMERIC_COLUMNS)}) GROUP BY name HAVING count(v) < count(*)"""

COLUMN_SUMMARY = f"""
WITH {STORED_CTE}
SELECT name AS column_name, count(v) AS value_count, avg(v) AS mean_value, stddev_samp(v) AS std_value,
       min(v) AS min_value, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median_value,
       quantile_cont(v, 0.75) AS q3, max(v) AS max_value
FROM (SELECT unnest({list(NUMERIC_COLUMNS)}) AS name) LEFT JOIN ({cells("stored", NUMERIC_COLUMNS)}) USING (name) GROUP BY name"""

VALUE_HISTOGRAMS = f"""
WITH {STORED_CTE}, measured AS ({cells("stored", NUMERIC_COLUMNS)})
SELECT name AS column_name, bin_no, bin_low, bin_high, size AS value_count FROM ({histogram_query("measured", "name", 50)})"""

NORMAL_QQ_POINTS = f"""
WITH {STORED_CTE},
targets AS (
    SELECT name, quantile_cont(v, {[percentile / 100 for percentile in range(1, 100)]}) AS quantiles, avg(v) AS mean,
           stddev_samp(v) AS deviation
    FROM ({cells("stored", TARGETS)}) WHERE v IS NOT NULL GROUP BY name),
normal(percent_no, z) AS (
    VALUES {map_join(range(1, 100), lambda percentile: f"({percentile}, '{NormalDist().inv_cdf(percentile / 100)}'::DOUBLE)")})
SELECT name AS target_name, percent_no, quantiles[percent_no] AS sample_quantile, z AS normal_quantile,
       mean + z * deviation AS expected_quantile
FROM targets, normal"""

TARGET_CORRELATION = f"""
WITH {STORED_CTE}
SELECT count(y1 + y2) AS pair_count, {pearson("y1", "y2")} AS correlation,
       CASE WHEN abs(correlation) < 0.3 THEN 'low' WHEN abs(correlation) > 0.9 THEN 'high'
            WHEN correlation IS NOT NULL THEN 'moderate' END AS band
FROM stored"""

FEATURE_TARGET_CORRELATION = f"""
WITH {STORED_CTE},
found AS (
    SELECT name AS feature_name, {pearson("v", "y1")} AS corr_y1, {pearson("v", "y2")} AS corr_y2,
           (abs(corr_y1) + abs(corr_y2)) / 2 AS mean_abs_corr
    FROM {_FEATURE_NAMES} LEFT JOIN ({cells("stored", FEATURES, "y1, y2,")}) USING (name) GROUP BY name)
SELECT *, row_number() OVER (ORDER BY mean_abs_corr DESC NULLS LAST, feature_name)::INT AS rank_no FROM found"""

FEATURE_CORRELATION_MATRIX = f"""
WITH {STORED_CTE},
names AS (SELECT unnest({list(FEATURES)}) AS name, unnest(range(1, {len(FEATURES) + 1})) AS place),
paired AS (
    SELECT p.name AS feature_1, q.name AS feature_2, line[p.place] AS x, line[q.place] AS y
    FROM names p JOIN names q ON p.name < q.name
    LEFT JOIN (SELECT [{", ".join(FEATURES)}] AS line FROM stored) ON true)
SELECT feature_1, feature_2, count(x + y) AS pair_count, {pearson("x", "y")} AS correlation,
       coalesce(abs(correlation) > 0.8, false) AS is_high
FROM paired GROUP BY feature_1, feature_2"""

FEATURE_AUTOCORRELATION = f"""
WITH {HISTORY_CTE},
series AS (
    SELECT name, list(v ORDER BY tick, obs_id) AS line
    FROM ({cells("history", FEATURES, "series_id, tick, obs_id,")}) GROUP BY name, series_id),
lags AS (SELECT name, unnest(range(1, 193))::INT AS lag_rows FROM {_FEATURE_NAMES}),
found AS (
    SELECT name, lag_rows, count(x + y) AS pairs, {pearson("x", "y")} AS correlation
    FROM (SELECT name, lag_rows, unnest(line[lag_rows + 1:]) AS x, unnest(line) AS y FROM series JOIN lags USING (name))
    GROUP BY name, lag_rows)
SELECT name AS feature_name, lag_rows, coalesce(pairs, 0) AS pair_count, correlation
FROM lags LEFT JOIN found USING (name, lag_rows)"""

FEATURE_GROUP_DISCOVERY = f"""
WITH {HISTORY_CTE},
lagged AS (
    SELECT *, lag(v, 96) OVER (PARTITION BY name, series_id ORDER BY tick, obs_id) AS past
    FROM ({cells("history", FEATURES, "series_id, tick, obs_id, y1, y2,")}))
SELECT name AS feature_name, {pearson("v", "past")} AS cycle_corr,
       {pearson("v", "y1")} AS corr_y1, {pearson("v", "y2")} AS corr_y2,
       CASE WHEN cycle_corr >= 0.1 THEN 'temporal' ELSE 'non_temporal' END AS feature_group,
       CASE WHEN abs(corr_y1) >= abs(corr_y2) THEN 'y1' WHEN abs(corr_y1) < abs(corr_y2) THEN 'y2' END AS main_target
FROM {_FEATURE_NAMES} LEFT JOIN lagged USING (name) GROUP BY name"""

SPIKE_FEATURE_REPORT = f"""
WITH {STORED_CTE}
SELECT name AS feature_name, row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, v)::INT AS rank_no,
       v AS spike_value, count(*) AS value_count, count(*) / (SELECT count(*) FROM stored) AS row_share
FROM ({cells("stored", FEATURES)}) WHERE v IS NOT NULL GROUP BY name, v
QUALIFY rank_no <= 5 AND 10 * max(count(*)) OVER (PARTITION BY name) > (SELECT count(*) FROM stored)"""

_OUTLIER_FLAG_CTES = f"""{FENCES_CTE},
fenced AS (
    SELECT *, CASE WHEN v < lower_fence - 1e-9 THEN 'low' WHEN v > upper_fence + 1e-9 THEN 'high' END AS side
    FROM measured JOIN fences USING (name))"""

OUTLIER_SUMMARY = f"""
WITH {_OUTLIER_FLAG_CTES}
SELECT name AS column_name, lower_fence, upper_fence, count(side) AS outlier_count,
       100 * count(side) / count(*) AS outlier_pct, outlier_pct > 5 AS is_high,
       row_number() OVER (ORDER BY count(side) DESC, name)::INT AS rank_no
FROM (SELECT unnest({list(NUMERIC_COLUMNS)}) AS name) LEFT JOIN fenced USING (name) GROUP BY name, lower_fence, upper_fence"""

OUTLIER_CELLS = f"""
WITH {_OUTLIER_FLAG_CTES}
SELECT DISTINCT obs_id, name AS column_name, series_id, tick, v AS cell_value, side
FROM fenced WHERE side IS NOT NULL"""

BOXPLOT_STATISTICS = f"""
WITH {_OUTLIER_FLAG_CTES}
SELECT name AS column_name, row_number() OVER (ORDER BY count(side) DESC, name)::INT AS rank_no,
       least(q1, min(v) FILTER (WHERE side IS NULL)) AS whisker_low, q1, median_value, q3,
       greatest(q3, max(v) FILTER (WHERE side IS NULL)) AS whisker_high,
       count(*) FILTER (WHERE side = 'low') AS low_outliers, count(*) FILTER (WHERE side = 'high') AS high_outliers
FROM fenced WHERE v IS NOT NULL GROUP BY name, q1, median_value, q3 QUALIFY rank_no <= 4"""

BLOCK_STATISTICS = f"""
WITH {STORED_CTE}
SELECT block_no, min(tick) AS first_tick, max(tick) AS last_tick,
       {map_join(TARGETS, lambda y: f"avg({y}) AS {y}_mean, stddev_samp({y}) AS {y}_std")},
       {map_join("abcde", lambda x: f"avg({x}) AS {x}_mean")}
FROM (SELECT *, (row_number() OVER (ORDER BY tick, obs_id) - 1) // 1000 AS block_no FROM stored)
GROUP BY block_no HAVING count(*) = 1000"""


def _regime_shift_sql(y: str) -> str:
    return f"""
    SELECT '{y}' AS target_name, count(*) AS block_count, min({y}_mean) AS min_mean, max({y}_mean) AS max_mean,
           min({y}_std) AS min_std, max({y}_std) AS max_std, avg({y}_std) AS avg_std,
           coalesce(max_mean - min_mean > avg_std, false) AS shifted
    FROM blocks"""


REGIME_SHIFT_CHECK = f"WITH blocks AS ({BLOCK_STATISTICS}) {map_join(TARGETS, _regime_shift_sql, ' UNION ALL ')}"

VOLATILE_DAYS = f"""
WITH {HISTORY_CTE},
steps AS (SELECT day_no, abs(a - lag(a) OVER (PARTITION BY series_id ORDER BY tick, obs_id)) AS step FROM history)
SELECT day_no, count(*) AS row_count, count(step) AS gradient_count, avg(step) AS mean_abs_gradient,
       CASE WHEN avg(step) > 1.25 * (SELECT avg(step) FROM steps) THEN 'volatile' ELSE 'regular' END AS regime
FROM steps GROUP BY day_no"""

PROFILE_FINDINGS = f"""
SELECT 'rows' AS finding, 'all' AS subject, count(*)::DOUBLE AS amount FROM observations
UNION ALL SELECT 'missing_pct', 'all',
    100 * coalesce(sum(missing_count), 0) / (SELECT 17 * nullif(count(*), 0) FROM observations)
    FROM ({MISSING_VALUE_REPORT})
UNION ALL SELECT 'target_corr', 'all', correlation FROM ({TARGET_CORRELATION})
UNION ALL SELECT 'spike', feature_name, 100 * row_share FROM ({SPIKE_FEATURE_REPORT}) WHERE rank_no = 1
UNION ALL SELECT 'top_feature', feature_name, mean_abs_corr FROM ({FEATURE_TARGET_CORRELATION})
    WHERE rank_no <= 5 AND mean_abs_corr IS NOT NULL
UNION ALL SELECT 'outliers', column_name, outlier_pct FROM ({OUTLIER_SUMMARY}) WHERE outlier_pct > 5
UNION ALL SELECT 'shift', target_name, max_mean - min_mean FROM ({REGIME_SHIFT_CHECK}) WHERE shifted
UNION ALL SELECT 'high_corr', feature_1 || ',' || feature_2, abs(correlation) FROM ({FEATURE_CORRELATION_MATRIX})
    WHERE is_high"""
