"""Pieces shared by the ``*_sql`` modules.

Those modules restate the queries beside them in plain DuckDB SQL, with global windows and self-joins and no regard
for scale. They expect each input table as a view of its name. The tests compare every query with its statement.
"""

from collections.abc import Callable, Iterable

from foldcast.schema import FEATURES, NUMERIC_COLUMNS


def map_join(names: Iterable, make: Callable[..., str], separator: str = ", ") -> str:
    return separator.join(map(make, names))


def _null_if_non_finite(names: Iterable[str]) -> str:
    return map_join(names, lambda x: f"CASE WHEN isfinite({x}) THEN {x} END AS {x}")


def cells(table: str, columns: Iterable[str], keep: str = "") -> str:
    """The table in long form, as ``name`` and ``v``."""
    return map_join(
        columns,
        lambda x: f"SELECT {keep} '{x}' AS name, {x} AS v FROM {table}",
        " UNION ALL ",
    )


def pearson(x: str, y: str) -> str:
    paired = f"FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL)"
    varies = f"min({x}) {paired} < max({x}) {paired} AND min({y}) {paired} < max({y}) {paired}"
    return f"CASE WHEN {varies} THEN corr({x}, {y}) END"


def r2(y: str, prediction: str) -> str:
    residual = f"sum(pow({y} - ({prediction}), 2))"
    explained = f"1 - {residual} / var_pop({y}) / count({y})"
    return f"CASE WHEN min({y}) = max({y}) THEN ({residual} = 0)::DOUBLE ELSE {explained} END"


def mean_r2(first: str = "pred_y1", second: str = "pred_y2") -> str:
    return f"({r2('y1', first)} + {r2('y2', second)}) / 2"


def trimmed_mean_expr(value: str, fraction: str) -> str:
    """An aggregate: the middle average of the group's values."""
    kept = f"greatest(1, floor(count(*) * {fraction}))::BIGINT"
    skipped = f"(count(*) - {kept}) // 2"
    return f"list_avg(list_sort(list({value}))[{skipped} + 1 : {skipped} + {kept}])"


def latest_forecasts_query(stages: str, key: str) -> str:
    return f"""
    SELECT * FROM forecasts WHERE stage IN ({stages}) AND isfinite(pred_y1) AND isfinite(pred_y2)
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY fold_no DESC, forecast_id DESC) = 1"""


STORED_CTE = f"stored AS (SELECT obs_id, series_id, tick, day_no, {_null_if_non_finite([*NUMERIC_COLUMNS, 'trade_weight'])} FROM observations)"
HISTORY_CTE = f"{STORED_CTE}, history AS (SELECT DISTINCT * FROM stored)"
LIVE_CTE = f"live AS (SELECT DISTINCT event_id, series_id, tick, received_at, {_null_if_non_finite(FEATURES)} FROM live_ticks)"

ROW_POSITION_CTE = f"""{HISTORY_CTE},
placed AS (SELECT *, row_number() OVER (ORDER BY tick, obs_id) - 1 AS row_pos, count(*) OVER () AS size FROM history)"""

FOLD_ASSIGNMENT_CTE = f"""{ROW_POSITION_CTE},
bounds AS (
    SELECT fold_no, size, size * x // 1000 AS train_end, size * y // 1000 AS val_start, size * z // 1000 AS val_end
    FROM (VALUES (1, 250, 300, 425), (2, 425, 475, 600), (3, 600, 650, 775)) shares(fold_no, x, y, z),
         (SELECT count(*) AS size FROM history)),
assigned AS (
    SELECT fold_no, CASE WHEN row_pos < train_end THEN 'train' ELSE 'val' END AS split_role, placed.*
    FROM placed JOIN bounds ON row_pos < train_end OR (row_pos >= val_start AND row_pos < val_end)),
training AS (SELECT * FROM assigned WHERE split_role = 'train')"""

FENCES_CTE = f"""{STORED_CTE},
measured AS ({cells("stored", NUMERIC_COLUMNS, "obs_id, series_id, tick,")}),
fences AS (
    SELECT name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median_value, quantile_cont(v, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM measured GROUP BY name)"""

OUT_OF_FOLD_CTE = (
    f"""oof AS ({latest_forecasts_query("'val'", "model_name, obs_id")})"""
)
LABELS_CTE = f"{HISTORY_CTE}, truth AS (SELECT * FROM history WHERE y1 IS NOT NULL AND y2 IS NOT NULL)"
SCORED_CTE = f"{LABELS_CTE}, {OUT_OF_FOLD_CTE}, scored AS (SELECT * FROM oof JOIN truth USING (obs_id))"


def histogram_query(values: str, by: str, bins: int) -> str:
    """Equal-width bins of the column ``v`` per group, with ``size`` and the group's ``mean``."""
    return f"""
    WITH ranges AS (
        SELECT {by}, min(v) - 0.5 * (min(v) = max(v))::INT AS lo, max(v) + 0.5 * (min(v) = max(v))::INT AS hi,
               avg(v) AS mean
        FROM {values} WHERE v IS NOT NULL GROUP BY ALL),
    counts AS (
        SELECT {by}, least(floor((v - lo) / (hi - lo) * {bins}), {bins - 1})::INT AS bin_no, count(*) AS size
        FROM {values} JOIN ranges USING ({by}) WHERE v IS NOT NULL GROUP BY ALL)
    SELECT {by}, bin_no, lo + bin_no * (hi - lo) / {bins} AS bin_low,
           lo + (bin_no + 1) * (hi - lo) / {bins} AS bin_high, coalesce(size, 0) AS size, mean
    FROM (SELECT *, unnest(range({bins}))::INT AS bin_no FROM ranges) LEFT JOIN counts USING ({by}, bin_no)"""
