"""Plain SQL equivalent of the only query in `foldcast.plans.training` that can be expressed in SQL."""

from foldcast.plans.common_sql import FOLD_ASSIGNMENT_CTE


def _linear_fit_sql(y: str, x: str) -> str:
    zero_filled = f"coalesce({x}, 0)"
    slope = f"CASE WHEN min({zero_filled}) = max({zero_filled}) THEN 0 ELSE regr_slope({y}, {zero_filled}) END"
    return f"{slope} AS {y}_slope, avg({y}) - {y}_slope * avg({zero_filled}) AS {y}_intercept"


SIMPLE_REGRESSION_CV = f"""
WITH {FOLD_ASSIGNMENT_CTE},
fitted AS (
    SELECT fold_no, {_linear_fit_sql("y1", "c")}, {_linear_fit_sql("y2", "a")} FROM training WHERE y1 + y2 IS NOT NULL GROUP BY fold_no)
SELECT obs_id, fold_no, y1, y2, y1_intercept + y1_slope * coalesce(c, 0) AS pred_y1,
       y2_intercept + y2_slope * coalesce(a, 0) AS pred_y2
FROM assigned LEFT JOIN fitted USING (fold_no) WHERE split_role = 'val'"""
