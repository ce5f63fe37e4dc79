"""DuckDB reference SQL for the station file queries."""

from levelcast.columns import (
    ALL_FLAGS,
    FLAGS,
    LEVEL_FEATURES,
    MEASURES,
    REQUIRED_COLUMNS,
)
from levelcast.queries.shared_sql import (
    format_each,
    features,
    finite_or_null_sql,
    grid,
    label_rows_sql,
)

_SPLIT_LINES = r"""
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header, list_transform(
        regexp_extract_all(',' || line_text, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
        lambda cell: regexp_replace(
            regexp_replace(cell, '^"((?:[^"]|"")*)"?', '\1'), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS cells
    FROM station_lines"""

_CELLS = f"""
    WITH split_lines AS MATERIALIZED ({_SPLIT_LINES}), named AS (
        SELECT file_name,
               list_transform(cells, lambda name: if(name = 'value_no_errors', 'value_no_err', name)) AS names
        FROM split_lines WHERE is_header
    ), headers AS (
        SELECT *, list_contains(names, 'frozen_high') AS has_frozen_high,
               concat_ws(',', {format_each("if(list_contains(names, '{0}'), NULL, '{0}')", REQUIRED_COLUMNS)})
                   AS missing_columns,
               CASE WHEN NOT ends_with(file_name, '.csv') THEN 'ignored'
                    WHEN missing_columns != '' THEN 'rejected' ELSE 'accepted' END AS status
        FROM named
    )
    SELECT headers.*, left(file_name, -4) AS station_id, NOT is_header AND line_text != '' AS is_data,
           {format_each("coalesce(cells[list_position(names, '{0}')], '') AS {0}", (*REQUIRED_COLUMNS, 'frozen_high'))}
    FROM split_lines JOIN headers USING (file_name)"""


def _parse_number_sql(cell: str) -> str:
    is_decimal = rf"regexp_full_match({cell}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    return f"CASE WHEN {is_decimal} THEN {finite_or_null_sql(f'try_cast({cell} AS DOUBLE)')} END"


def _parse_timestamp_sql(cell: str) -> str:
    datetime_pattern = r"\d\d\d\d-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    offset_minutes = rf"""CASE WHEN regexp_matches({cell}, '[+-]\d\d:\d\d$')
        THEN if({cell}[-6] = '-', -1, 1) * ({cell}[-5:-4]::INT * 60 + {cell}[-2:]::INT) ELSE 0 END"""
    return rf"""CASE WHEN regexp_full_match({cell}, '{datetime_pattern}(\.\d+)?(Z|[+-]\d\d:\d\d)?')
        THEN try_cast(regexp_extract({cell}, '{datetime_pattern}(\.\d{{1,6}})?') AS TIMESTAMP) - to_minutes({offset_minutes}) END"""


INGEST_STATION_FILES = f"""
    SELECT * FROM (
        SELECT station_id, {_parse_timestamp_sql('c.time')} AS time, {format_each(_parse_number_sql('{0}') + ' AS {0}', MEASURES)},
               {format_each("(upper({0}) IN ('1', 'TRUE'))::INT AS {0}", FLAGS)},
               CASE WHEN has_frozen_high THEN (upper(frozen_high) IN ('1', 'TRUE'))::INT END AS frozen_high
        FROM ({_CELLS}) c WHERE status = 'accepted' AND is_data)
    WHERE time IS NOT NULL"""

_INGESTED = (
    f"SELECT * EXCLUDE (time), epoch_us(time) AS us FROM ({INGEST_STATION_FILES})"
)

BUILD_TRAINING_DATASET = f"""
    SELECT station_id, time, {format_each('{0}', MEASURES + ALL_FLAGS + LEVEL_FEATURES)}, hour, day_of_week, future_level,
           target, split
    FROM ({label_rows_sql(features(grid(_INGESTED, MEASURES, ALL_FLAGS)))})"""

STATION_FILE_AUDIT = f"""
    SELECT file_name, status, missing_columns, has_frozen_high, count(*) FILTER (is_data) AS data_lines,
           count(kept) AS kept_rows, min(kept) AS first_time, max(kept) AS last_time
    FROM (SELECT *, CASE WHEN status = 'accepted' AND is_data THEN {_parse_timestamp_sql('c.time')} END AS kept FROM ({_CELLS}) c)
    GROUP BY ALL"""

CELL_PARSE_AUDIT = f"""
    WITH single_cells AS (
        SELECT station_id, is_data, unnest({list(REQUIRED_COLUMNS)}) AS column_name,
               unnest([{format_each('c.{0}', REQUIRED_COLUMNS)}]) AS cell
        FROM ({_CELLS}) c WHERE status = 'accepted'
    ), judged AS (
        SELECT *, CASE WHEN column_name = 'time' THEN ({_parse_timestamp_sql('cell')}) IS NOT NULL
                       WHEN column_name IN {MEASURES} THEN ({_parse_number_sql('cell')}) IS NOT NULL
                       ELSE lower(cell) IN ('0', '1', 'true', 'false') END AS is_valid
        FROM single_cells
    )
    SELECT station_id, column_name, count(*) FILTER (is_data AND is_valid) AS valid_cells,
           count(*) FILTER (is_data AND cell = '') AS blank_cells,
           count(*) FILTER (is_data AND cell != '' AND NOT is_valid) AS invalid_cells
    FROM judged GROUP BY ALL"""

MERGE_STATION_FILES = f"""
    WITH delivered AS MATERIALIZED ({INGEST_STATION_FILES}), earlier AS (
        SELECT station_id, make_timestamp(epoch_us(time)) AS time,
               {format_each(finite_or_null_sql('{0}') + ' AS {0}', MEASURES)}, {format_each('{0}', ALL_FLAGS)}
        FROM station_readings WHERE time IS NOT NULL
    )
    SELECT *, 'stored' AS origin FROM earlier ANTI JOIN delivered USING (station_id, time)
    UNION ALL SELECT *, 'delivered' FROM delivered"""
