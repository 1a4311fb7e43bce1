"""Validates incoming CSV training files line by line.

Spark's CSV reader applies one column order to all files and does not report why it rejected a line. Files are
therefore read as a table of lines: each file's header is reduced to column positions and joined back, so a large file
is still parsed in parallel. Fields are comma-separated and never quoted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from foldcast import schema
from foldcast.functions.expressions import array_of, finite_or_null, text
from foldcast.operators.frames import (
    group_and_aggregate,
    with_expr_columns,
    join_lookup,
    project,
)
from foldcast.operators.ordering import with_row_position
from foldcast.schema import NUMERIC_COLUMNS
from foldcast.session import materialize

# Lowercase tokens that represent a missing value.
NULL_TOKENS = ("", "na", "n/a", "nan", "null")
# Validation statuses for non-header lines, in the order the checks are applied.
LINE_STATUSES = (
    "blank",
    "bad_header",
    "bad_width",
    "bad_time",
    "bad_number",
    "accepted",
)
# The series ID comes from the file's parent directory, such as ``s42``, and defaults to 0.
SERIES_ID_PATTERN = r"/s(-?[0-9]{1,18})/[^/]*$"
TEXT_OPTIONS = {
    "lineSep": "\n",
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.{csv,csv.gz}",
}

_BYTE_ORDER_MARK = "\ufeff"
_TRIM_CHARS = f" \r{_BYTE_ORDER_MARK}"
_NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_NUMERIC_FIELD_PATTERN = rf"[{_TRIM_CHARS}]*+(?:{_NUMBER_PATTERN}|(?i:{'|'.join(NULL_TOKENS)}))[{_TRIM_CHARS}]*+"
_NUMERIC_FIELDS_PATTERN = rf"\A{_NUMERIC_FIELD_PATTERN}(?:,{_NUMERIC_FIELD_PATTERN})*\z"
_TIME_PATTERN = r"\A[0-9]{1,18}\z"


def _trim_sql(expr: str) -> str:
    return f"btrim({expr}, {text(_TRIM_CHARS)})"


def add_file_metadata(lines_df: DataFrame) -> DataFrame:
    """Add source file metadata and the file split offset to lines from a batch or streaming text source."""
    series_id_expr = f"try_cast(regexp_extract(_metadata.file_path, {text(SERIES_ID_PATTERN)}, 1) AS bigint)"
    return project(
        lines_df,
        [],
        {
            "file_name": "_metadata.file_path",
            "series_id": f"coalesce({series_id_expr}, 0L)",
            "delivered_at": "_metadata.file_modification_time",
            "raw_line": "value",
            "part_start": "_metadata.file_block_start",
        },
    )


def assign_line_ids(lines_df: DataFrame) -> DataFrame:
    """Add a ``line_id`` to the output of `add_file_metadata`, increasing in line order within each file."""
    indexed_df = materialize(
        with_expr_columns(lines_df, {"read_no": "monotonically_increasing_id()"})
    )
    return with_row_position(
        indexed_df, "line_id", ["file_name", "part_start", "read_no"]
    ).select(*schema.CSV_LINES_SCHEMA)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw lines of a CSV file, or of all CSV files under a directory."""
    return assign_line_ids(
        add_file_metadata(
            spark.read.options(**TEXT_OPTIONS).schema("value string").text(path)
        )
    )


def parse_headers(
    lines_df: DataFrame, numeric_cols: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Return each file's header line ID, field count, required column positions, and missing or duplicate columns.

    A header must contain ``time`` and the uppercase name of each of `numeric_cols` exactly once.
    """
    names_expr = f"transform(split(coalesce(min_by(raw_line, line_id), ''), ',', -1), name -> {_trim_sql('name')})"
    required = array_of(map(text, ["time", *map(str.upper, numeric_cols)]))
    return project(
        group_and_aggregate(
            lines_df,
            ["file_name"],
            {"header_line_id": "min(line_id)", "names": names_expr},
        ),
        ["file_name", "header_line_id"],
        {
            "width": "size(names)",
            "places": f"transform({required}, wanted -> int(array_position(names, wanted)) - 1)",
            "bad_columns": f"array_join(filter({required}, wanted -> size(filter(names, x -> x = wanted)) != 1), ',')",
        },
    )


def parse_lines(
    lines_df: DataFrame, numeric_cols: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Add each line's ``verdict`` ('header' or one of `LINE_STATUSES`), tick, numeric values and ``bad_columns``."""
    joined_df = join_lookup(
        lines_df, materialize(parse_headers(lines_df, numeric_cols)), ["file_name"]
    )
    # Concatenate the numeric fields in schema order so that a single regex and a single cast handle all of them.
    fields_df = with_expr_columns(
        with_expr_columns(joined_df, {"fields": "split(raw_line, ',', -1)"}),
        {
            "field_count": "size(fields)",
            "time_text": _trim_sql("get(fields, places[0])"),
            "measures": f"array_join(transform(slice(places, 2, {len(numeric_cols)}), at -> get(fields, at)), ',')",
        },
    )
    numbers_expr = f"try_cast(split(replace(measures, {text(_BYTE_ORDER_MARK)}, ''), ',', -1) AS array<double>)"
    status_expr = f"""CASE
        WHEN line_id = header_line_id THEN 'header'
        WHEN raw_line IS NULL OR field_count = 1 AND {_trim_sql("raw_line")} = '' THEN 'blank'
        WHEN bad_columns != '' THEN 'bad_header'
        WHEN field_count != width THEN 'bad_width'
        WHEN time_text NOT RLIKE {text(_TIME_PATTERN)} THEN 'bad_time'
        WHEN measures NOT RLIKE {text(_NUMERIC_FIELDS_PATTERN)}
            OR array_contains(numbers, double('inf')) OR array_contains(numbers, double('-inf')) THEN 'bad_number'
        ELSE 'accepted' END"""
    value_exprs = {
        name: finite_or_null(f"get(numbers, {index})")
        for index, name in enumerate(numeric_cols)
    }
    return project(
        with_expr_columns(fields_df, {"numbers": numbers_expr}),
        [*lines_df.columns, "bad_columns"],
        {
            "tick": "try_cast(time_text AS bigint)",
            **value_exprs,
            "verdict": status_expr,
        },
    )


def split_valid_and_rejected(
    lines_df: DataFrame, numeric_cols: Sequence[str] = NUMERIC_COLUMNS
) -> tuple[DataFrame, DataFrame]:
    """Parse the lines once and return the valid rows and the rejected lines with their ``reason``."""
    parsed_df = materialize(
        with_expr_columns(
            parse_lines(lines_df, numeric_cols),
            {"raw_line": "IF(verdict = 'accepted', NULL, raw_line)"},
        )
    )
    valid_df = parsed_df.filter("verdict = 'accepted'").drop(
        "raw_line", "bad_columns", "verdict"
    )
    rejected_df = parsed_df.filter("verdict NOT IN ('accepted', 'header', 'blank')")
    return valid_df, rejected_df.selectExpr(
        "file_name", "line_id", "verdict AS reason", "raw_line"
    )


def build_validation_report(lines_df: DataFrame) -> DataFrame:
    """Return each file's header errors and line counts by validation status."""
    return group_and_aggregate(
        with_expr_columns(parse_lines(lines_df), {"header_ok": "bad_columns = ''"}),
        ["file_name", "header_ok", "bad_columns"],
        {
            "body_lines": "count(*) - 1",
            **{
                f"{status}_lines": f"count_if(verdict = '{status}')"
                for status in LINE_STATUSES
            },
        },
    )
