"""Exact positions, ranks and windows over ordered rows, without sorting an entire long series in a single task.

Sampled keys range-partition each long series into small *slices*; short series are not split. A scan of the key
columns then counts each *run* (the rows of one long series in one slice), and cumulative counts give each run's start
offset. Consecutive runs are grouped into evenly sized *blocks*, and a block that needs lookback rows also receives
copies of the preceding runs. Full rows are shuffled once, by series and block; all other work is local to a block.

Sampling only affects partition boundaries: every row is processed, and results do not depend on the sample.
Key columns must be non-null numbers or strings. The order columns must uniquely identify a row within its series,
so drop or aggregate duplicates first, or have `partition_into_blocks` deduplicate them.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.functions.expressions import sql_literal, lexicographic_less_than
from foldcast.operators.cuts import assign_range_index
from foldcast.operators.frames import group_and_aggregate, with_expr_columns, project
from foldcast.schema import to_ddl
from foldcast.session import shuffle_width

MIN_SLICE_ROWS = 64
MAX_SLICE_ROWS = 65_536
MAX_SLICES = (1 << 22) - 1
SLICES_PER_BLOCK = 16
BLOCKS_PER_TASK = 8


class _RangeSlices:
    """Rows range-partitioned into slices, using every `stride`-th sampled key as an inclusive upper bound.

    There are enough boundaries to give each task several blocks, and more if slices would otherwise exceed
    `MAX_SLICE_ROWS`. This limits a block to about a million rows for tables of up to roughly 270 billion rows.
    `MAX_SLICES` bounds the size of everything this class collects or broadcasts.
    """

    def __init__(
        self,
        rows: DataFrame,
        order_by: Sequence[str],
        by: Sequence[str],
        stride: int = 1,
    ):
        self.columns = rows.columns
        self.order = list(order_by)
        self.by = list(by)
        self.spark = rows.sparkSession
        self.key_types = dict(rows.select(*by, *order_by).dtypes)
        num_cuts = min(
            MAX_SLICES,
            shuffle_width(self.spark) * BLOCKS_PER_TASK * SLICES_PER_BLOCK - 1,
        )
        keys, estimated_rows = self._sample_keys(rows, num_cuts)
        if (
            required_cuts := min(MAX_SLICES, estimated_rows // MAX_SLICE_ROWS)
        ) > num_cuts:
            keys, estimated_rows = self._sample_keys(rows, required_cuts)
        self.slice_rows = max(MIN_SLICE_ROWS, estimated_rows // max(1, len(keys)))
        if by:
            keys = keys[
                keys.groupby(self.by)[self.order[0]].transform("size")
                > SLICES_PER_BLOCK
            ]
        self.cuts = keys.sort_values(list(self.key_types), ignore_index=True)[
            stride - 1 :: stride
        ]
        self.rows = assign_range_index(
            rows, pa.Table.from_pandas(self.cuts, preserve_index=False), "_slice"
        )

    def _sample_keys(self, rows: DataFrame, num_cuts: int) -> tuple[pd.DataFrame, int]:
        """Return up to `num_cuts` sampled keys and an estimated row count.

        Uses a hash filter because, unlike `DataFrame.sample`, it is pushed down to the scan.
        """
        sampled_df = rows.where(
            f"xxhash64({', '.join(self.order)}) <= {2**64 // MIN_SLICE_ROWS - 2**63 - 1}"
        )
        key_hash = f"xxhash64(1, {', '.join(self.key_types)})"
        key_aggregates = {
            name: f"min_by({name}, {key_hash})" for name in self.key_types
        }
        bucketed_df = with_expr_columns(
            sampled_df, {"_lot": f"pmod({key_hash}, {num_cuts})"}
        )
        sample = (
            group_and_aggregate(
                bucketed_df, ["_lot"], {**key_aggregates, "_drawn": "count(*)"}
            )
            .toArrow()
            .to_pandas()
        )
        return sample[list(self.key_types)], MIN_SLICE_ROWS * int(
            sample["_drawn"].sum()
        )

    def _broadcast(self, rows: pd.DataFrame, columns: Mapping[str, str]) -> DataFrame:
        table = pa.Table.from_pandas(rows[list(columns)], preserve_index=False)
        return F.broadcast(self.spark.createDataFrame(table, to_ddl(columns)))

    @property
    def _series_types(self) -> dict[str, str]:
        return {name: self.key_types[name] for name in self.by}

    def runs(
        self, aggregates: Mapping[str, str], distinct: Sequence[str] = ()
    ) -> pd.DataFrame:
        """Collect aggregates for each run, sorted by series and slice, with a series index in ``_series``.

        If `distinct` is given, each run is deduplicated on those columns before aggregating.
        """
        df = self.rows
        if self.by:
            df = df.join(
                self._broadcast(self.cuts.drop_duplicates(self.by), self._series_types),
                self.by,
                "semi",
            )
        if distinct:
            df = df.select(*self.by, "_slice", *distinct).distinct()
        aggregated_df = group_and_aggregate(df, [*self.by, "_slice"], aggregates)
        runs = (
            aggregated_df.toArrow()
            .to_pandas()
            .sort_values([*self.by, "_slice"], ignore_index=True)
        )
        return runs.assign(_series=runs.groupby(self.by).ngroup() if self.by else 0)

    def attach(self, runs: pd.DataFrame, values: Mapping[str, str]) -> DataFrame:
        """Broadcast-join per-run columns onto the rows. `values` maps their names to types; short series get nulls."""
        join_keys = self._series_types | {"_slice": "int"}
        return self.rows.join(
            self._broadcast(runs, join_keys | values), list(join_keys), "left"
        )


def partition_into_blocks(
    rows: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    lookback: int = 0,
    weight: str = "1",
    distinct: Sequence[str] = (),
) -> DataFrame:
    """Partition each series into sorted, evenly sized blocks, each prefixed with at least `lookback` preceding rows.

    Without `by`, the whole table is one series. Each output partition holds complete blocks in sorted order.
    The added columns are:

    ``_own``
        false for lookback copies, so it is true exactly once per input row;
    ``_depth``
        the number of preceding rows in the block, including lookback copies;
    ``_position``
        the row's zero-based position in its series. A row of weight w spans w positions and gets the last one.

    `distinct` lists the columns to deduplicate each series on and must start with the order columns. The sort already
    makes duplicates adjacent, which avoids the extra shuffle of deduplicating beforehand.
    """
    if distinct and (
        weight != "1" or list(distinct[: len(order_by)]) != list(order_by)
    ):
        raise ValueError(
            "Copies can only be dropped from unweighted rows, by columns that start with their order."
        )
    slices = _RangeSlices(rows, order_by, by)
    runs = slices.runs({"_total": f"bigint(sum({weight}))"}, distinct)
    return _sort_into_blocks(slices, runs, lookback, weight, distinct)


def _sort_into_blocks(
    slices: _RangeSlices,
    runs: pd.DataFrame,
    lookback: int = 0,
    weight: str = "1",
    distinct: Sequence[str] = (),
) -> DataFrame:
    by, order_by = slices.by, distinct or slices.order
    routes = _route_runs(runs, slices.slice_rows * SLICES_PER_BLOCK, lookback)
    routed_df = with_expr_columns(
        slices.attach(routes, dict.fromkeys(["_block", "_home", "_first"], "bigint")),
        {"_own": "_block <=> _home", "_block": "coalesce(_block, 0)"},
    )
    window = f"OVER (PARTITION BY {', '.join([*by, '_block'])} ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING)"
    block_rank = f"row_number() {window}"
    cumulative_weight = f"sum({weight}) {window}"
    keep_condition = "true"
    if distinct:
        block_rank = cumulative_weight = f"dense_rank() {window}"
        keep_condition = f"row_number() {window} = rank() {window}"
    window_exprs = {
        "_depth": f"{block_rank} - 1",
        "_position": f"coalesce(_first, 0) + {cumulative_weight} - 1",
        "_kept": keep_condition,
    }
    ranked_df = with_expr_columns(routed_df, window_exprs).where("_kept")
    return ranked_df.sortWithinPartitions(*by, "_block", *order_by).select(
        *slices.columns, "_own", "_depth", "_position"
    )


def _route_runs(runs: pd.DataFrame, block_rows: int, lookback: int) -> pd.DataFrame:
    """Assign each run to the block where it starts, and replicate it to later blocks that need it for lookback."""
    block_rows = max(block_rows, lookback)
    end = runs.groupby("_series")["_total"].cumsum()
    start = end - runs["_total"]
    runs = runs.assign(_start=start, _home=start // block_rows)
    lookback_blocks = (
        [end // block_rows, (end + lookback - 1) // block_rows] if lookback else []
    )
    routes = pd.concat(
        [runs.assign(_block=block) for block in [runs["_home"], *lookback_blocks]]
    ).drop_duplicates()
    nonempty_blocks = routes.loc[
        routes["_block"] == routes["_home"], ["_series", "_block"]
    ].drop_duplicates()
    routes = routes.merge(nonempty_blocks)
    return routes.assign(
        _first=routes.groupby(["_series", "_block"])["_start"].transform("min")
    )


def with_row_position(
    rows: DataFrame,
    name: str,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    weight: str = "1",
) -> DataFrame:
    """Add each row's zero-based position within its series, or within the whole table if `by` is empty."""
    return partition_into_blocks(rows, order_by, by, weight=weight).selectExpr(
        *rows.columns, f"_position AS {name}"
    )


def with_prior_max(
    rows: DataFrame, name: str, value: str, order_by: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Add the maximum of a non-null integer column over the preceding rows of each series; null for the first row."""
    slices = _RangeSlices(rows, order_by, by)
    runs = slices.runs({"_total": f"bigint(max({value}))"})
    running_max = runs.groupby("_series")["_total"].cummax().astype("Int64")
    joined_df = slices.attach(
        runs.assign(_carried=running_max.groupby(runs["_series"]).shift()),
        {"_carried": "bigint"},
    )
    window = (
        f"PARTITION BY {', '.join([*by, '_slice'])} ORDER BY {', '.join(order_by)} "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return joined_df.selectExpr(
        *rows.columns, f"greatest(_carried, max({value}) OVER ({window})) AS {name}"
    )


def forward_fill(
    rows: DataFrame,
    columns: Mapping[str, str],
    order_by: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Forward-fill DOUBLE columns with unbounded lookback. `columns` maps output names to source columns.

    Each block of a long series is seeded with the last non-null value from earlier blocks, so blocks can be filled
    independently. Values must not be NaN.
    """
    blocks = _RangeSlices(rows, order_by, by, SLICES_PER_BLOCK)
    order_sql = ", ".join(order_by)
    last_exprs = {
        f"_carried_{col}": f"max_by({col}, struct({order_sql})) FILTER (WHERE {col} IS NOT NULL)"
        for col in columns.values()
    }
    runs = blocks.runs(last_exprs)
    runs[list(last_exprs)] = (
        runs.groupby("_series")[list(last_exprs)]
        .ffill()
        .groupby(runs["_series"])
        .shift()
    )
    window = f"OVER (PARTITION BY {', '.join([*by, '_slice'])} ORDER BY {order_sql} ROWS UNBOUNDED PRECEDING)"
    fill_exprs = {
        name: f"coalesce(last({col}) IGNORE NULLS {window}, _carried_{col})"
        for name, col in columns.items()
    }
    return project(
        blocks.attach(runs, dict.fromkeys(last_exprs, "double")),
        rows.columns,
        fill_exprs,
    )


def split_into_segments(
    rows: DataFrame,
    name: str,
    order_by: Sequence[str],
    key: Sequence[str],
    max_task_rows: int,
) -> DataFrame:
    """Split the ordered table into segments that can each be shuffled by `key`, and add a zero-based segment index.

    A segment ends before any one key, or the average task, could exceed `max_task_rows` rows. Segments are therefore
    short around hot keys and otherwise scale with the cluster. Each holds at least one slice. Finding the boundaries
    only shuffles key counts; the rows are not sorted.
    """
    slices = _RangeSlices(rows, order_by, ())
    load_aggregate = {
        "_load": f"greatest(max(_rows), sum(_rows) / {shuffle_width(rows.sparkSession)})"
    }
    key_counts_df = group_and_aggregate(
        slices.rows, ["_slice", *key], {"_rows": "count(*)"}
    )
    runs = (
        group_and_aggregate(key_counts_df, ["_slice"], load_aggregate)
        .toArrow()
        .to_pandas()
        .sort_values("_slice")
    )
    runs[name] = np.fromiter(_pack_next_fit(runs["_load"], max_task_rows), np.int64)
    return slices.attach(runs, {name: "bigint"}).select(*rows.columns, name)


def _pack_next_fit(loads: Iterable[float], capacity: int) -> Iterator[int]:
    bin_no, remaining = -1, 0
    for load in loads:
        if load > remaining:
            bin_no, remaining = bin_no + 1, capacity
        remaining -= load
        yield bin_no


class RankIndex:
    """Translates row positions in an ordered table into key predicates that can be pushed down to the scan."""

    def __init__(self, rows: DataFrame, order_by: Sequence[str]):
        self._slices = _RangeSlices(rows.select(*order_by), order_by, ())
        self._runs = self._slices.runs({"_total": "count(*)"})
        self.size = int(self._runs["_total"].sum())

    def numbered(self, name: str) -> DataFrame:
        """Return the order columns and zero-based position of every row."""
        return _sort_into_blocks(self._slices, self._runs).selectExpr(
            *self._slices.order, f"_position AS {name}"
        )

    def before(self, places: Iterable[int]) -> dict[int, str]:
        """Map each position p to a SQL predicate that matches exactly the first p rows."""
        predicates = {
            position: "true" if position > 0 else "false" for position in places
        }
        interior_positions = [
            position for position in predicates if 0 < position < self.size
        ]
        for position, key in self._keys_at(interior_positions).items():
            predicates[position] = lexicographic_less_than(
                self._slices.order, [sql_literal(value) for value in key]
            )
        return predicates

    def _keys_at(self, places: Sequence[int]) -> dict[int, Sequence]:
        """Look up the row keys at the given positions, sorting only the slices that contain them."""
        if not places:
            return {}
        slice_nos = self._runs["_slice"].to_numpy()
        sizes = self._runs["_total"].to_numpy()
        starts = sizes.cumsum() - sizes
        position_lookup = {
            (int(slice_nos[run]), int(position - starts[run])): position
            for position, run in zip(
                places, np.searchsorted(starts, places, side="right") - 1
            )
        }
        order_by = self._slices.order
        offset_in_slice = f"row_number() OVER (PARTITION BY _slice ORDER BY {', '.join(order_by)}) - 1"
        matched_df = (
            self._slices.rows.where(
                " OR ".join(self._within(slice_no) for slice_no, _ in position_lookup)
            )
            .selectExpr("_slice", f"{offset_in_slice} AS _offset", *order_by)
            .where(
                " OR ".join(
                    f"_slice = {slice_no} AND _offset = {offset}"
                    for slice_no, offset in position_lookup
                )
            )
        )
        return {
            position_lookup[slice_no, offset]: key
            for slice_no, offset, *key in matched_df.collect()
        }

    def _within(self, slice_no: int) -> str:
        cuts = self._slices.cuts
        order_by = self._slices.order

        def greater_than_cut(cut_no: int) -> str:
            (cut,) = cuts[cut_no : cut_no + 1].to_dict("records")
            return lexicographic_less_than(
                [sql_literal(cut[name]) for name in order_by], order_by
            )

        lower_predicate = greater_than_cut(slice_no - 1) if slice_no > 0 else "true"
        upper_predicate = (
            f"NOT {greater_than_cut(slice_no)}" if slice_no < len(cuts) else "true"
        )
        return f"({lower_predicate} AND {upper_predicate})"
