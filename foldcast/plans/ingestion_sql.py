"""Plain SQL equivalents of the queries in `foldcast.plans.ingestion`."""

from foldcast.plans.common_sql import map_join
from foldcast.schema import NUMERIC_COLUMNS

_REQUIRED_COLUMNS = str(["time", *(name.upper() for name in NUMERIC_COLUMNS)])
_TRIM_CHARS = "' ' || chr(13) || chr(65279)"
_LINE_STATUSES = (
    "blank",
    "bad_header",
    "bad_width",
    "bad_time",
    "bad_number",
    "accepted",
)


def _field_sql(column: str) -> str:
    return f"fields[list_position(names, '{column}')]"


def _parse_number_sql(x: str) -> str:
    field = _field_sql(x.upper())
    is_numeric = f"regexp_full_match({field}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
    return f"CASE WHEN {is_numeric} AND isfinite(try_cast({field} AS DOUBLE)) THEN try_cast({field} AS DOUBLE) END"


def _is_invalid_number_sql(x: str) -> str:
    return f"({_parse_number_sql(x)} IS NULL AND lower({_field_sql(x.upper())}) NOT IN ('', 'na', 'n/a', 'nan', 'null'))"


PARSED_LINES_CTES = f"""
divided AS (
    SELECT *, list_transform(string_split(coalesce(raw_line, ''), ','), lambda x: trim(x, {_TRIM_CHARS})) AS fields
    FROM csv_lines),
headers AS (
    SELECT file_name, line_id AS header_id, fields AS names,
           coalesce(array_to_string(
               list_filter({_REQUIRED_COLUMNS}, lambda r: len(list_filter(fields, lambda x: x = r)) <> 1), ','), ''
           ) AS bad_columns
    FROM divided QUALIFY line_id = min(line_id) OVER (PARTITION BY file_name)),
judged AS (
    SELECT *, CASE
        WHEN line_id = header_id THEN 'header'
        WHEN trim(coalesce(raw_line, ''), {_TRIM_CHARS}) = '' THEN 'blank'
        WHEN bad_columns <> '' THEN 'bad_header'
        WHEN len(fields) <> len(names) THEN 'bad_width'
        WHEN NOT regexp_full_match({_field_sql("time")}, '[0-9]{{1,18}}') THEN 'bad_time'
        WHEN {map_join(NUMERIC_COLUMNS, _is_invalid_number_sql, " OR ")} THEN 'bad_number'
        ELSE 'accepted' END AS verdict
    FROM divided JOIN headers USING (file_name)),
accepted AS (
    SELECT line_id, file_name, series_id, delivered_at, try_cast({_field_sql("time")} AS BIGINT) AS tick,
           {map_join(NUMERIC_COLUMNS, lambda x: f"{_parse_number_sql(x)} AS {x}")}
    FROM judged WHERE verdict = 'accepted')"""

INGEST_TRAINING_FILES = f"""
WITH {PARSED_LINES_CTES}
SELECT line_id, file_name, series_id, row_number() OVER (PARTITION BY file_name ORDER BY line_id) - 1 AS row_no,
       tick, {", ".join(NUMERIC_COLUMNS)}
FROM accepted"""

FILE_VALIDATION_REPORT = f"""
WITH {PARSED_LINES_CTES}
SELECT file_name, bad_columns = '' AS header_ok, bad_columns, count(*) - 1 AS body_lines,
       {map_join(_LINE_STATUSES, lambda status: f"count(*) FILTER (WHERE verdict = '{status}') AS {status}_lines")}
FROM judged GROUP BY file_name, bad_columns"""
