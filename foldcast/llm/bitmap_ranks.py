"""Rank ids within their groups using compressed bitmaps, without sorting the rows.

A *container* covers 4,096 consecutive ids of a group in up to 64 words of 64 bits. It stores only the non-zero words,
a ``summary`` bitmask of which words are stored, and a ``directory`` with the number of set bits before each of them.
The number of set bits in a group's earlier containers comes from hierarchical prefix sums over progressively wider id
ranges. Each task therefore holds a bounded part of a group, however large or sparse the group is.

A bitmap is a set, so duplicate ids share one rank. A null id ranks first.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.operators.frames import group_and_aggregate, with_expr_columns, project
from foldcast.session import materialize

DIRECTORY_BITS = 16

_NULL_CONTAINER_KEY = f"{-(2**51) - 1}L"
_CONTAINER_KEY_EXPR = f"coalesce(shiftright(id, 12), {_NULL_CONTAINER_KEY})"
_WORD_INDEX_EXPR = "coalesce(int(shiftright(id, 6) & 63), 0)"
_BIT_INDEX_EXPR = "coalesce(int(id & 63), 0)"


def build_rank_index(df: DataFrame, group_col: str) -> DataFrame:
    """Build the bitmap containers of the ``id`` column for each value of `group_col`, which must not be null.

    Each container also has ``before``, the number of the group's ids in earlier containers, and ``size``, the group's
    total. Bits are partially aggregated within each task before the shuffle.
    """
    words = _build_bitmap_words(df, group_col)
    container_aggs = {
        "summary": "bit_or(shiftleft(1L, word_no))",
        "words": "sort_array(collect_list(struct(word_no, bits))).bits",
        "ones": "sum(bit_count(bits))",
    }
    directory_expr = "transform(words, (word, at) -> aggregate(slice(words, 1, at), 0, (n, bits) -> n + bit_count(bits)))"
    containers = materialize(
        with_expr_columns(
            group_and_aggregate(words, [group_col, "container"], container_aggs),
            {"directory": directory_expr},
        )
    )
    min_key, max_key = containers.selectExpr(
        "coalesce(min(container), 0)", "coalesce(max(container), 0)"
    ).first()
    index_df = _with_prefix_counts(
        with_expr_columns(containers, {"place": f"container - ({min_key}L)"}),
        group_col,
        max_key - min_key,
    )
    return materialize(index_df.drop("place", "ones"))


def with_ranks(df: DataFrame, index_df: DataFrame, group_col: str) -> DataFrame:
    """Add the zero-based ``position`` of each row's ``id`` in its group (null if absent) and the group's ``size``."""

    def count_bits_below(word_expr: str, bit_index_expr: str) -> str:
        return f"bit_count({word_expr} & ~shiftleft(-1L, {bit_index_expr}))"

    slot_expr = count_bits_below("summary", _WORD_INDEX_EXPR)
    word_expr = f"get(words, {slot_expr})"
    is_present_expr = f"getbit(summary, {_WORD_INDEX_EXPR}) = 1 AND getbit({word_expr}, {_BIT_INDEX_EXPR}) = 1"
    rank_expr = f"before + get(directory, {slot_expr}) + {count_bits_below(word_expr, _BIT_INDEX_EXPR)}"
    joined_df = with_expr_columns(df, {"container": _CONTAINER_KEY_EXPR}).join(
        index_df.hint("shuffle_hash"), [group_col, "container"], "left"
    )
    return project(
        joined_df,
        df.columns,
        {"position": f"IF({is_present_expr}, {rank_expr}, NULL)", "size": "size"},
    )


def find_missing_ids(index_df: DataFrame, df: DataFrame, group_col: str) -> DataFrame:
    """Return the group and ``id`` of each indexed id that is missing from `df`. Ids are compared 64 at a time."""
    words_expr = f"zip_with({_set_bit_positions('summary')}, words, (word_no, indexed) -> struct(word_no, indexed))"
    index_words = index_df.selectExpr(
        group_col, "container", f"inline({words_expr}) AS (word_no, indexed)"
    )
    joined_df = index_words.join(
        _build_bitmap_words(df, group_col).hint("merge"),
        [group_col, "container", "word_no"],
        "left",
    )
    missing_df = with_expr_columns(
        joined_df, {"lacking": "indexed & ~coalesce(bits, 0L)"}
    ).filter("lacking != 0")
    id_expr = f"IF(container = {_NULL_CONTAINER_KEY}, NULL, shiftleft(container, 12) + 64 * word_no + bit_no)"
    return project(
        missing_df.withColumn(
            "bit_no", F.explode(F.expr(_set_bit_positions("lacking")))
        ),
        [group_col],
        {"id": id_expr},
    )


def _build_bitmap_words(df: DataFrame, group_col: str) -> DataFrame:
    """Return the ``bits`` of each non-zero bitmap word, keyed by group, ``container`` and ``word_no``."""
    bit_positions = project(
        df,
        [group_col],
        {
            "container": _CONTAINER_KEY_EXPR,
            "word_no": _WORD_INDEX_EXPR,
            "bit_no": _BIT_INDEX_EXPR,
        },
    )
    return group_and_aggregate(
        bit_positions,
        [group_col, "container", "word_no"],
        {"bits": "bit_or(shiftleft(1L, bit_no))"},
    )


def _set_bit_positions(word_expr: str) -> str:
    return f"filter(sequence(0, 63), place -> getbit({word_expr}, place) = 1)"


def _with_prefix_counts(df: DataFrame, group_col: str, max_offset: int) -> DataFrame:
    """Add each group's exclusive prefix sum and total of ``ones``, recursing over blocks of 2^16 ``place`` values."""
    partition_clause = f"PARTITION BY {group_col}, block"
    window_exprs = {
        "before": f"sum(ones) OVER ({partition_clause} ORDER BY place) - ones",
        "size": f"sum(ones) OVER ({partition_clause})",
    }
    df = with_expr_columns(df, {"block": f"shiftright(place, {DIRECTORY_BITS})"})
    counts_df = with_expr_columns(df, window_exprs)
    if max_offset >> DIRECTORY_BITS:
        block_totals = group_and_aggregate(
            df, [group_col, "block"], {"ones": "sum(ones)"}
        ).withColumnRenamed("block", "place")
        block_offsets = _with_prefix_counts(
            block_totals, group_col, max_offset >> DIRECTORY_BITS
        )
        block_offsets = project(
            block_offsets,
            [group_col, "size"],
            {"block": "place", "before_block": "before"},
        )
        counts_df = with_expr_columns(
            counts_df.drop("size").join(block_offsets, [group_col, "block"]),
            {"before": "before_block + before"},
        )
    return counts_df.drop("block", "before_block")
