"""Purged walk-forward splits, with a gap between the training data and the later validation data."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from foldcast.functions.expressions import array_of, record
from foldcast.operators.frames import group_and_aggregate, stack_variants
from foldcast.operators.ordering import RankIndex, with_row_position
from foldcast.schema import TIME_ORDER
from foldcast.session import create_local_df
from foldcast.settings import FoldConfig


class Fold(NamedTuple):
    """A fold that trains on positions [0, `train_end`) and validates on [`val_start`, `val_end`)."""

    fold_no: int
    train_end: int
    val_start: int
    val_end: int


FoldFractions = Mapping[int, tuple[float, float, float]]

# Fold number -> (training end, validation start, validation end), as fractions of the total row count.
WALK_FORWARD: FoldFractions = {
    1: (0.25, 0.30, 0.425),
    2: (0.425, 0.475, 0.60),
    3: (0.60, 0.65, 0.775),
}
WALK_BACKWARD: FoldFractions = {
    1: (0.60, 0.65, 0.80),
    2: (0.40, 0.45, 0.60),
    3: (0.20, 0.25, 0.40),
}
FINAL_FIT = 0
HOLDOUT: FoldFractions = {FINAL_FIT: (0.85, 0.85, 1.0)}

# Folds over 500 whole days, each with a gap of ten days.
DAY_FOLDS = (Fold(1, 457, 467, 500), Fold(2, 424, 434, 466), Fold(3, 391, 401, 433))

# Fixed folds for a series with enough rows to cover the last fold.
FULL_SIZE_FOLDS = (
    Fold(1, 20_000, 24_000, 34_000),
    Fold(2, 34_000, 38_000, 48_000),
    Fold(3, 48_000, 52_000, 62_000),
)
FULL_SIZE_GAP_ROWS = 4_000
MIN_GAP_FRACTION = 0.02
# Upper bound on the expanding training window of scaled folds, as a fraction of the usable rows.
SCALED_TRAIN_FRACTION = 0.6

_FOLD_REPORT_SCHEMA = (
    "fold_no int, train_end bigint, val_start bigint, val_end bigint, gap_rows bigint, last_train_tick bigint, "
    "first_val_tick bigint, last_val_tick bigint, shared_keys bigint, passed boolean, full_gap boolean"
)


def fraction_to_count(total: int, fraction: float) -> int:
    """Return `fraction` of `total`, rounded down, without floating-point error."""
    return int(total * Fraction(str(fraction)))


def build_folds_from_fractions(row_count: int, fractions: FoldFractions) -> list[Fold]:
    return [
        Fold(fold_no, *(fraction_to_count(row_count, fraction) for fraction in bounds))
        for fold_no, bounds in fractions.items()
    ]


def build_folds_from_plan(config: FoldConfig, row_count: int) -> list[Fold]:
    """Build the configured folds for `row_count` rows. Raises `ValueError` if any fold would leak data."""
    gap = (
        int(row_count * config.gap)
        if config.layout == "scaled"
        else fraction_to_count(row_count, config.gap)
    )
    if config.bounds:
        folds = [
            Fold(fold_no, *bounds) for fold_no, bounds in enumerate(config.bounds, 1)
        ]
    elif config.layout == "scaled":
        usable_rows = row_count * config.end
        steps = config.count + 1
        train_ends = {
            fold_no: int(usable_rows * (fold_no / steps) * SCALED_TRAIN_FRACTION)
            for fold_no in range(1, steps)
        }
        folds = [
            Fold(
                fold_no,
                end,
                end + gap,
                end + gap + int(usable_rows * config.validation),
            )
            for fold_no, end in train_ends.items()
        ]
    else:
        folds = build_folds_from_fractions(row_count, config.walk_forward)
    folds = [fold for fold in folds if not 0 <= fold.train_end < config.min_train_rows]
    for fold in folds:
        validate_purged_fold(
            fold,
            max(gap, config.min_gap_rows),
            fraction_to_count(row_count, config.holdout_start),
        )
    return folds


def validate_purged_fold(fold: Fold, gap_rows: int, holdout_start: int) -> None:
    """Raise `ValueError` unless the training, gap, validation and holdout row ranges are ordered and disjoint."""
    fold_no, train_end, val_start, val_end = fold
    if train_end < 0 or val_end < val_start:
        raise ValueError(
            f"Fold {fold_no} has its bounds in the wrong order: {train_end}, {val_start}, {val_end}."
        )
    if val_start < train_end:
        raise ValueError(
            f"Fold {fold_no} validates from row {val_start}, within its {train_end} training rows."
        )
    if val_start - train_end < gap_rows:
        raise ValueError(
            f"Fold {fold_no} leaves a gap of {val_start - train_end} rows instead of {gap_rows}."
        )
    if val_end > holdout_start:
        raise ValueError(
            f"Fold {fold_no} reaches into the holdout, which starts at row {holdout_start}."
        )


@dataclass(frozen=True)
class Split:
    """A set of folds and, for each fold boundary, a SQL predicate matching the rows before it.

    Applying a split only filters on the key columns, so it needs no join and no numbering of the full rows.
    """

    folds: Sequence[Fold]
    before: Mapping[int, str]

    @classmethod
    def by_places(cls, rank_index: RankIndex, folds: Sequence[Fold]) -> "Split":
        return cls(
            folds,
            rank_index.before(
                {0, *(position for fold in folds for position in fold[1:])}
            ),
        )

    @classmethod
    def by_shares(cls, rank_index: RankIndex, fractions: FoldFractions) -> "Split":
        return cls.by_places(
            rank_index, build_folds_from_fractions(rank_index.size, fractions)
        )

    @classmethod
    def by_column(cls, column: str, folds: Sequence[Fold]) -> "Split":
        """Create a split whose bounds are values of an integer column, such as ``day_no`` to keep days intact."""
        return cls(
            folds,
            {
                bound: f"({column} < {bound})"
                for fold in folds
                for bound in (0, *fold[1:])
            },
        )

    @property
    def fold_numbers(self) -> list[int]:
        return [fold.fold_no for fold in self.folds]

    def only(self, fold_numbers: Collection[int]) -> "Split":
        return Split(
            [fold for fold in self.folds if fold.fold_no in fold_numbers], self.before
        )

    def condition(self, fold: Fold, role: str) -> str:
        start, end = {
            "train": (0, fold.train_end),
            "val": (fold.val_start, fold.val_end),
        }[role]
        return f"(NOT {self.before[start]} AND {self.before[end]})"

    def assign(
        self, rows: DataFrame, roles: Sequence[str] = ("train", "val")
    ) -> DataFrame:
        """Return each row once per fold that uses it, adding ``fold_no`` and ``split_role``."""
        assignments = [
            {
                "fold_no": str(fold.fold_no),
                "split_role": f"'{role}'",
                "_used": self.condition(fold, role),
            }
            for fold in self.folds
            for role in roles
        ] or [{"fold_no": "0", "split_role": "'train'", "_used": "false"}]
        filtered_df = rows.filter(
            " OR ".join(assignment["_used"] for assignment in assignments)
        )
        return (
            stack_variants(filtered_df, rows.columns, assignments)
            .filter("_used")
            .drop("_used")
        )


def split_rows(rows: DataFrame, fractions: FoldFractions = WALK_FORWARD) -> Split:
    """Split deduplicated rows chronologically into folds at the given fractions."""
    return Split.by_shares(RankIndex(rows, TIME_ORDER), fractions)


def first_rows(rows: DataFrame, count: int) -> DataFrame:
    """Return the earliest `count` rows of a deduplicated DataFrame."""
    return rows.filter(RankIndex(rows, TIME_ORDER).before([count])[count])


def check_folds(
    rows: DataFrame, split: Split, row_count: int, full_gap: int = FULL_SIZE_GAP_ROWS
) -> DataFrame:
    """Check the ordering, gap and overlap of each fold that has both training and validation rows.

    A fold passes if the last training tick precedes the first validation tick, no (series, tick) key is in both
    sets, and the gap is at least `full_gap` rows or, for a small table, 2% of the total `row_count`.
    """
    assigned_df = split.assign(rows)
    tick_aggs = {
        "last_train": "max(tick) FILTER (WHERE split_role = 'train')",
        "first_val": "min(tick) FILTER (WHERE split_role = 'val')",
        "last_val": "max(tick) FILTER (WHERE split_role = 'val')",
    }
    ticks_by_fold = {
        fold_no: ticks
        for fold_no, *ticks in group_and_aggregate(assigned_df, ["fold_no"], tick_aggs)
        .dropna()
        .collect()
    }
    min_gap = min(full_gap, fraction_to_count(row_count, MIN_GAP_FRACTION))
    report = []
    for fold in split.only(ticks_by_fold).folds:
        last_train, first_val, last_val = ticks_by_fold[fold.fold_no]
        is_ordered = last_train < first_val
        overlap_df = assigned_df.filter(
            f"fold_no = {fold.fold_no} AND tick BETWEEN {first_val} AND {last_train}"
        )
        overlap_count = 0 if is_ordered else _count_overlapping_keys(overlap_df)
        gap = fold.val_start - fold.train_end
        report.append(
            (
                *fold,
                gap,
                *ticks_by_fold[fold.fold_no],
                overlap_count,
                is_ordered and gap >= min_gap,
                gap >= full_gap,
            )
        )
    return create_local_df(rows.sparkSession, report, _FOLD_REPORT_SCHEMA)


def _count_overlapping_keys(assigned_df: DataFrame) -> int:
    train_df, val_df = (
        assigned_df.filter(f"split_role = '{role}'").select("series_id", "tick")
        for role in ("train", "val")
    )
    return train_df.distinct().intersect(val_df.distinct()).count()


@dataclass(frozen=True)
class AdaptiveFolds:
    """Folds sized by series length: `FULL_SIZE_FOLDS` for long series and scaled folds for short ones."""

    count: int = 3
    max_gap: int = FULL_SIZE_GAP_ROWS
    max_val_rows: int = 10_000
    min_train_rows: int = 101

    def bounds(self, counts_df: DataFrame) -> DataFrame:
        """Explode `counts_df`, which must have ``row_count``, into one row per fold. Short series may get no folds."""
        usable_rows = "(row_count * 0.775D)"
        scaled_folds = []
        for step in range(1, self.count + 1):
            train_end = f"floor({usable_rows} * ({step}D / {self.count + 1}D) * {SCALED_TRAIN_FRACTION}D)"
            val_start = f"{train_end} + least({self.max_gap}, floor(row_count * 0.05D))"
            val_end = f"least({val_start} + least({self.max_val_rows}, floor({usable_rows} * 0.15D)), floor({usable_rows}))"
            scaled_folds.append((train_end, val_start, val_end))
        full_folds = [
            [f"{position}L" for position in fold[1:]] for fold in FULL_SIZE_FOLDS
        ]
        full_folds, scaled_folds = (
            array_of(record(dict(zip(Fold._fields[1:], fold))) for fold in folds)
            for folds in (full_folds, scaled_folds)
        )
        valid_scaled_folds = (
            f"filter({scaled_folds}, fold -> fold.train_end >= {self.min_train_rows})"
        )
        folds_expr = f"IF(row_count >= {FULL_SIZE_FOLDS[-1].val_end}, {full_folds}, {valid_scaled_folds})"
        exploded_df = counts_df.selectExpr(
            "*", f"posexplode({folds_expr}) AS (_index, _fold)"
        )
        return exploded_df.selectExpr(
            *counts_df.columns, "_index + 1 AS fold_no", "_fold.*"
        )

    def for_size(self, spark: SparkSession, row_count: int) -> list[Fold]:
        bounds_df = self.bounds(
            create_local_df(spark, [(row_count,)], "row_count bigint")
        )
        return sorted(Fold(*row) for row in bounds_df.select(*Fold._fields).collect())

    def per_series(self, rows: DataFrame, by: Sequence[str]) -> DataFrame:
        """Return the folds of each series, with their last training tick and first validation tick."""
        bounds_df = self.bounds(
            group_and_aggregate(rows, by, {"row_count": "count(*)"})
        )
        gap_boundaries = [
            {"_trains": "true", "_place": "train_end - 1"},
            {"_trains": "false", "_place": "val_start"},
        ]
        positioned_df = with_row_position(
            rows.select(*by, *TIME_ORDER), "_place", TIME_ORDER, by
        )
        return group_and_aggregate(
            stack_variants(bounds_df, bounds_df.columns, gap_boundaries).join(
                positioned_df, [*by, "_place"]
            ),
            bounds_df.columns,
            {
                "last_train_tick": "max(tick) FILTER (WHERE _trains)",
                "first_val_tick": "max(tick) FILTER (WHERE NOT _trains)",
            },
        )
