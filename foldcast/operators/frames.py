"""Shared DataFrame helpers for reshaping, ranking and joining."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.functions.expressions import (
    alias_columns,
    array_of,
    typed_literal,
    record,
)
from foldcast.session import materialize

BROADCAST_ROWS = 200_000


def with_expr_columns(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add or replace columns, given as SQL expressions, in one projection."""
    return rows.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def project(
    rows: DataFrame, keep: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Select the `keep` columns, followed by new columns given as SQL expressions."""
    return rows.selectExpr(*keep, *alias_columns(columns))


def group_and_aggregate(
    rows: DataFrame, by: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    return rows.groupBy(*by).agg(*map(F.expr, alias_columns(columns)))


def stack_variants(
    rows: DataFrame, keep: Sequence[str], variants: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Explode each row into one row per variant. All variants must define the same columns."""
    return rows.selectExpr(*keep, f"inline({array_of(map(record, variants))})")


def unpivot_columns(
    rows: DataFrame, columns: Iterable[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` to long format: the `keep` columns, a zero-based ``column_no`` and its ``value``."""
    return rows.selectExpr(
        *keep, f"posexplode({array_of(columns)}) AS (column_no, value)"
    )


def lookup_by_column_no(values: Iterable, kind: str) -> str:
    """Return a SQL expression that indexes `values` by the ``column_no`` from `unpivot_columns`."""
    return f"get({typed_literal(list(values), f'array<{kind}>')}, column_no)"


def get_latest_records(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` values per key. Hot keys are reduced map-side before the shuffle."""
    fields = [
        *order_by,
        *(name for name in rows.columns if name not in (*key, *order_by)),
    ]
    latest = group_and_aggregate(
        rows, key, {"winner": f"max(struct({', '.join(fields)}))"}
    )
    return latest.selectExpr(
        *(name if name in key else f"winner.{name}" for name in rows.columns)
    )


def top_n_per_group(
    rows: DataFrame, order_by: str, limit: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first `limit` rows per group in the given SQL order, with a one-based ``rank_no``.

    Spark applies the limit in every task before the shuffle, so a skewed group is never sent to one task in full.
    This holds for limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, 1,000 rows by default.
    """
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    ranked = rows.selectExpr(
        "*", f"row_number() OVER ({partition_clause} ORDER BY {order_by}) AS rank_no"
    )
    return ranked.filter(f"rank_no <= {limit}")


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a narrow lookup table with one row per key, handling skewed join keys.

    A lookup of up to `BROADCAST_ROWS` rows is broadcast. For larger lookups, only the entries for hot keys are
    broadcast; each remaining key covers a tiny fraction of the rows, so those use a sort-merge join.
    The lookup is read more than once, so materialize it first if it is expensive to compute.
    """
    key = list(key)
    if lookup.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), key, how)
    key_counts = materialize(rows.groupBy(*key).count())
    total_rows = key_counts.agg(F.sum("count")).first()[0] or 0
    hot_keys = F.broadcast(
        key_counts.filter(F.col("count") > total_rows / BROADCAST_ROWS).select(*key)
    )
    hot_df = rows.join(hot_keys, key, "left_semi").join(
        F.broadcast(lookup.join(hot_keys, key, "left_semi")), key, how
    )
    cold_df = rows.join(hot_keys, key, "left_anti").join(lookup.hint("merge"), key, how)
    return hot_df.unionByName(cold_df)
