"""Parse the raw text lines of station files into clean readings.

Spark's CSV reader applies one file's header to all files and silently swaps reordered columns. Instead,
each header is parsed into a row of column positions and joined to its file's lines, so a single scan
handles any number of layouts and large files are still split across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levelcast.columns import (
    FLAGS,
    HEADER_ALIASES,
    MEASURES,
    OPTIONAL_FLAG,
    REQUIRED_COLUMNS,
)
from levelcast.functions.parsing import (
    is_flag,
    parse_flag,
    parse_number,
    parse_time,
    split_cells,
)
from levelcast.functions.sql import evaluate_once
from levelcast.operators.skew import lookup_join
from levelcast.sources.scratch import materialize

FILE_SUFFIX = ".csv"

_KNOWN_COLUMNS = (*REQUIRED_COLUMNS, OPTIONAL_FLAG)


def parse_headers(headers: DataFrame) -> DataFrame:
    """Parse and validate the ``header`` line of each ``file_name``.

    Adds ``station_id``, the ``positions`` of the known columns, ``missing_columns``,
    ``has_frozen_high`` and a ``status`` of accepted, rejected or ignored (for other file extensions).
    """
    alias_cases = " ".join(
        f"WHEN '{alias}' THEN '{name}'" for alias, name in HEADER_ALIASES.items()
    )
    names_expr = f"transform({split_cells('header')}, name -> CASE name {alias_cases} ELSE name END)"
    positions_sql = ", ".join(
        f"int(array_position(names, '{name}')) - 1" for name in _KNOWN_COLUMNS
    )
    missing_sql = ", ".join(
        f"if(array_contains(names, '{name}'), NULL, '{name}')"
        for name in REQUIRED_COLUMNS
    )
    parsed = headers.withColumn("names", F.expr(names_expr)).selectExpr(
        *(name for name in headers.columns if name != "header"),
        f"left(file_name, length(file_name) - {len(FILE_SUFFIX)}) AS station_id",
        f"array({positions_sql}) AS positions",
        f"concat_ws(',', {missing_sql}) AS missing_columns",
        f"array_contains(names, '{OPTIONAL_FLAG}') AS has_frozen_high",
    )
    status_expr = (
        f"CASE WHEN NOT endswith(file_name, '{FILE_SUFFIX}') THEN 'ignored' "
        "WHEN missing_columns != '' THEN 'rejected' ELSE 'accepted' END"
    )
    return parsed.withColumn("status", F.expr(status_expr))


def extract_cells(lines: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Extract each known column as unquoted, trimmed text from lines joined to their parsed header."""
    cells = lines.selectExpr(
        *passthrough_cols, "positions", f"{split_cells('line_text')} AS cells"
    )
    column_exprs = (
        f"nvl(get(cells, positions[{index}]), '') AS {name}"
        for index, name in enumerate(_KNOWN_COLUMNS)
    )
    return cells.selectExpr(*passthrough_cols, *column_exprs)


def clean_readings(lines: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Parse lines joined to their header into typed readings, dropping headers and lines with no valid timestamp."""
    cells = extract_cells(lines, ["station_id", "has_frozen_high"])
    parsed = cells.selectExpr(
        "*", f"{evaluate_once(parse_time('time', time_formats))} AS parsed_time"
    )
    return parsed.filter("parsed_time IS NOT NULL").selectExpr(
        "station_id",
        "parsed_time AS time",
        *(f"{parse_number(measure)} AS {measure}" for measure in MEASURES),
        *(f"{parse_flag(flag)} AS {flag}" for flag in FLAGS),
        f"if(has_frozen_high, {parse_flag(OPTIONAL_FLAG)}, NULL) AS {OPTIONAL_FLAG}",
    )


def extract_file_headers(numbered_lines: DataFrame) -> DataFrame:
    """Extract and parse each file's header from a table of ``file_name``, ``line_no`` and ``line_text``."""
    first_lines = numbered_lines.groupBy("file_name").agg(
        F.expr("min(line_no) AS header_line_no"),
        F.expr("min_by(line_text, line_no) AS header"),
    )
    return materialize(parse_headers(first_lines))


def audit_files(
    numbered_lines: DataFrame, headers: DataFrame, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Report each file's validation status, missing columns and row counts before and after cleaning."""
    status_cols = ["file_name", "status", "missing_columns", "has_frozen_high"]
    cells = _extract_audit_cells(numbered_lines, headers, status_cols)
    time_expr = (
        f"if(status = 'accepted', {parse_time('time', time_formats)}, NULL) AS time"
    )
    agg_exprs = (
        "count_if(is_data) AS data_lines",
        "count(time) AS kept_rows",
        "min(time) AS first_time",
        "max(time) AS last_time",
    )
    return (
        cells.selectExpr(*status_cols, "is_data", time_expr)
        .groupBy(*status_cols)
        .agg(*map(F.expr, agg_exprs))
    )


def audit_cells(
    numbered_lines: DataFrame, headers: DataFrame, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Count valid, blank and invalid cells per accepted station and required column."""
    checks = {
        "time": f"{parse_time('time', time_formats)} IS NOT NULL",
        **{measure: f"{parse_number(measure)} IS NOT NULL" for measure in MEASURES},
        **{flag: is_flag(flag) for flag in FLAGS},
    }
    cells = _extract_audit_cells(
        numbered_lines, headers.filter("status = 'accepted'"), ["station_id"]
    )
    counts = cells.groupBy("station_id").agg(
        F.expr("count_if(is_data) AS lines"),
        *(
            F.expr(f"sum(int(is_data AND {is_valid})) AS valid_{name}")
            for name, is_valid in checks.items()
        ),
        *(
            F.expr(f"sum(int(is_data AND {name} = '')) AS blank_{name}")
            for name in checks
        ),
    )
    stack_args = ", ".join(
        f"'{name}', valid_{name}, blank_{name}, lines - valid_{name} - blank_{name}"
        for name in checks
    )
    return counts.selectExpr(
        "station_id",
        f"stack({len(checks)}, {stack_args}) AS (column_name, valid_cells, blank_cells, invalid_cells)",
    )


def dropped_lines(
    numbered_lines: DataFrame, headers: DataFrame, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Return the data lines of accepted files that cleaning drops for a missing or invalid timestamp."""
    source_cols = ["file_name", "line_no", "line_text"]
    cells = _extract_audit_cells(
        numbered_lines, headers.filter("status = 'accepted'"), source_cols
    )
    parsed = cells.selectExpr(
        *source_cols,
        "is_data",
        f"{evaluate_once(parse_time('time', time_formats))} AS parsed_time",
    )
    return parsed.filter("is_data AND parsed_time IS NULL").select(*source_cols)


def _extract_audit_cells(
    numbered_lines: DataFrame, headers: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    lines = lookup_join(numbered_lines, headers, ["file_name"])
    flagged_lines = lines.withColumn(
        "is_data", F.expr("line_no > header_line_no AND line_text != ''")
    )
    return extract_cells(flagged_lines, [*passthrough_cols, "is_data"])
