"""Plain SQL equivalents of the queries in `foldcast.plans.selection`."""

from foldcast.plans.common_sql import FOLD_ASSIGNMENT_CTE, HISTORY_CTE, cells, map_join
from foldcast.schema import FEATURES, TEMPORAL_FEATURES


def _bin_index_sql(expr: str) -> str:
    low = f"min({expr}) OVER pair"
    high = f"max({expr}) OVER pair"
    return f"CASE WHEN {low} = {high} THEN 0 ELSE least(floor(({expr} - {low}) / ({high} - {low}) * 16), 15) END"


def _mutual_information_sql(target_bin: str) -> str:
    def count_sql(extra_keys: str = "") -> str:
        return f"sum(count(*)) OVER (PARTITION BY fold_no, feature_1, feature_2 {extra_keys})"

    return f"""
    SELECT fold_no, feature_1, feature_2, pair_group, sum(p * ln(p / (px * py))) AS with_{target_bin}
    FROM (SELECT fold_no, feature_1, feature_2, pair_group, count(*) / {count_sql()} AS p,
                 {count_sql(", bin_x")} / {count_sql()} AS px, {count_sql(f", {target_bin}")} / {count_sql()} AS py
          FROM binned GROUP BY fold_no, feature_1, feature_2, pair_group, bin_x, {target_bin})
    GROUP BY ALL"""


# Rank feature pairs within each fold. Requires a table or CTE named `training`.
_RANKED_PAIRS_CTES = f"""
names AS (SELECT name, name IN {TEMPORAL_FEATURES} AS temporal FROM (SELECT unnest({list(FEATURES)}) AS name)),
pairs AS (
    SELECT p.name AS feature_1, q.name AS feature_2,
           CASE WHEN p.temporal THEN 'temporal' WHEN q.temporal THEN 'cross' ELSE 'non_temporal' END AS pair_group
    FROM names p JOIN names q ON (p.temporal, p.name) < (q.temporal, q.name)),
factors AS ({cells("training", FEATURES, "fold_no, obs_id, y1, y2,")}),
products AS (
    SELECT fold_no, obs_id, pairs.*, p.v * q.v AS product, p.y1, p.y2
    FROM factors p JOIN factors q USING (fold_no, obs_id) JOIN pairs ON p.name = feature_1 AND q.name = feature_2),
binned AS (
    SELECT fold_no, feature_1, feature_2, pair_group, {_bin_index_sql("coalesce(product, 0)")} AS bin_x,
           {_bin_index_sql("coalesce(y1, 0)")} AS bin_y1, {_bin_index_sql("coalesce(y2, 0)")} AS bin_y2
    FROM products WINDOW pair AS (PARTITION BY fold_no, feature_1, feature_2)),
scores AS (
    SELECT fold_no, feature_1, feature_2, pair_group,
           CASE pair_group WHEN 'non_temporal' THEN with_bin_y1 WHEN 'temporal' THEN 1.1 * with_bin_y2
                ELSE (with_bin_y1 + with_bin_y2) / 2 END AS score
    FROM ({_mutual_information_sql("bin_y1")}) NATURAL JOIN ({_mutual_information_sql("bin_y2")})),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY fold_no ORDER BY round(score, 12) DESC, feature_1 DESC, feature_2 DESC)::INT AS rank_no
    FROM scores)"""

_GLOBAL_RANKED_PAIRS_CTES = f"{HISTORY_CTE}, training AS (SELECT 0 AS fold_no, * FROM history), {_RANKED_PAIRS_CTES}"

INTERACTION_SCORES = f"""
WITH {_GLOBAL_RANKED_PAIRS_CTES}
SELECT *, rank_no <= 35 AS selected
FROM (SELECT pairs.*, coalesce(score, 0) AS score,
             coalesce(rank_no, row_number() OVER (ORDER BY feature_1 DESC, feature_2 DESC))::INT AS rank_no
      FROM pairs LEFT JOIN ranked USING (feature_1, feature_2))"""

INTERACTION_SELECTION_BY_FOLD = f"""
WITH {FOLD_ASSIGNMENT_CTE}, {_RANKED_PAIRS_CTES}
SELECT * EXCLUDE (pair_group), (count(*) OVER (PARTITION BY feature_1, feature_2))::INT AS folds_selected
FROM ranked WHERE rank_no <= 35"""

TOP_INTERACTION_FEATURES = f"""
WITH {_GLOBAL_RANKED_PAIRS_CTES}
SELECT obs_id, {map_join(range(1, 36), lambda rank: f"max(product) FILTER (WHERE rank_no = {rank}) AS product_{rank:02d}")}
FROM products JOIN ranked USING (feature_1, feature_2) GROUP BY obs_id"""
