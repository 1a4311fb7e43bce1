"""Assign rows to key ranges, broadcasting the sorted boundaries so that the query plan does not grow with them.

The boundaries form a search tree with one table row per node; only the root (at most 31 keys) is inlined in the plan.
Each input row traverses the tree with one broadcast hash join per level and a short binary search within each node.
This needs no shuffle and runs entirely in generated code.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.functions.expressions import typed_literal
from foldcast.operators.frames import with_expr_columns, project
from foldcast.schema import to_ddl

NODE_BITS = 5
_FAN_OUT = 1 << NODE_BITS


def assign_range_index(
    df: DataFrame, boundaries: pa.Table, output_col: str
) -> DataFrame:
    """Add `output_col` with the number of boundaries strictly less than each row's key.

    `boundaries` must consist of the key columns and be sorted by them. It is broadcast, so the caller must limit
    its size.
    """
    key_types = dict(df.select(boundaries.column_names).dtypes)
    key_expr = f"struct({', '.join(key_types)})"
    node_type = f"array<struct<{to_ddl(key_types)}>>"

    def search_node(node_df: DataFrame) -> DataFrame:
        step_exprs, position = {}, "0"
        for step in (1 << bit for bit in reversed(range(NODE_BITS))):
            step_exprs[f"_step{step}"] = (
                f"{position} + IF(get(_cuts, {position} + {step - 1}) < {key_expr}, {step}, 0)"
            )
            position = f"_step{step}"
        return project(
            project(node_df, ["*"], step_exprs),
            df.columns,
            {output_col: f"{output_col} * {_FAN_OUT} + {position}"},
        )

    *levels, root = _levels(boundaries)
    indexed_df = search_node(
        with_expr_columns(
            df, {output_col: "0", "_cuts": typed_literal(root.to_pylist(), node_type)}
        )
    )
    if levels:
        nodes = pa.concat_tables(
            _build_search_tree_nodes(level, height, len(levels))
            for height, level in enumerate(levels)
        )
        tree_df = F.broadcast(
            df.sparkSession.createDataFrame(nodes, f"_node bigint, _cuts {node_type}")
        )
        for height in reversed(range(len(levels))):
            keyed_df = with_expr_columns(
                indexed_df, {"_node": f"{output_col} * {len(levels)}L + {height}"}
            )
            indexed_df = search_node(keyed_df.join(tree_df, "_node", "left"))
    # explode() blocks predicate pushdown, which would inline the steps and double the filter expression per step.
    return indexed_df.selectExpr(
        *df.columns, f"explode(array({output_col})) AS {output_col}"
    )


def _levels(boundaries: pa.Table) -> list[pa.Table]:
    """Build the tree levels bottom-up: all boundaries, then each level's separator keys, up to a single root node."""
    levels = [boundaries]
    while len(levels[-1]) >= _FAN_OUT:
        levels.append(
            levels[-1].take(np.arange(_FAN_OUT - 1, len(levels[-1]), _FAN_OUT))
        )
    return levels


def _build_search_tree_nodes(
    boundaries: pa.Table, height: int, num_levels: int
) -> pa.Table:
    node_indices = np.arange(len(boundaries) // _FAN_OUT + 1)
    offsets = np.append(node_indices * _FAN_OUT, len(boundaries)).astype(np.int32)
    node_boundaries = pa.ListArray.from_arrays(
        offsets, boundaries.to_struct_array().combine_chunks()
    )
    return pa.table(
        {"_node": node_indices * num_levels + height, "_cuts": node_boundaries}
    )
