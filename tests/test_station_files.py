"""Tests for ingesting directories of station files. All file contents, including corrupted cells, are synthetic."""

import csv
import gzip
import io
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from levelcast.columns import READINGS_SCHEMA
from levelcast.plans.ingest import (
    audit_and_quarantine,
    ingest_station_files,
    read_station_folder,
)
from levelcast.settings import IngestSettings
from levelcast.sources.csv import read_csv
from levelcast.sources.csv_records import read_records_in_range
from levelcast.sources.data_folder import DataFolder
from levelcast.sources.station_files import (
    list_files,
    number_lines,
    read_headers,
    read_lines,
    write_station_files,
)
from tests.builders import HEADER, at, collect_column, line, records
from tests.comparison import assert_same_rows

NORTH_LINES = [
    HEADER,
    line("2024-01-01T00:30:00Z", 20),
    line("2024-01-01T00:00:00Z", 10),
    line("2024-01-01T00:04:59Z", 14, '" true "'),
    line("2024-01-01T01:05:00+01:00", 15, "0"),
    line("not-a-time", 99, "TRUE"),
    line("2024-01-01T00:20:00Z", 24, "yes"),
    line("2024-01-01T00:25:00Z", "bad", "1"),
    line("2024-01-01 00:35:00", ""),
]

SOUTH_LINES = [
    ' level ,"note", frozen_high,time,raw_value,value_no_errors,man_remove,ffill,stamp,outbound,frozen,outlier,depth_s',
    '7,"wiped, ""ok""",TRUE,2024-01-01T00:00:00.1234567Z,1,2,0,0,0,0,0,0,3',
]


@pytest.fixture
def folder(tmp_path):
    station_dir = tmp_path / "süd stations+50%"
    station_dir.mkdir()
    (station_dir / "north.csv").write_text("\n".join(NORTH_LINES))
    (station_dir / "south a+b 50%25.v2.csv").write_bytes(
        ("﻿" + "\r\n".join(SOUTH_LINES) + "\r\n").encode()
    )
    (station_dir / "shallow.csv").write_text(
        HEADER.replace(",depth_s", "") + "\n" + line("2024-01-01T00:00:00Z", 1)
    )
    (station_dir / "north.csv.bak").write_text("\n".join(NORTH_LINES))
    (station_dir / "north.csv.gz").write_bytes(
        gzip.compress("\n".join(NORTH_LINES).encode())
    )
    (station_dir / "older").mkdir()
    (station_dir / "older" / "west.csv").write_text("\n".join(NORTH_LINES))
    return station_dir


def test_columns_are_mapped_from_each_file_header(spark, folder, tmp_path):
    result = ingest_station_files(spark, str(folder), str(tmp_path / "out"))

    assert result.files == 2
    north = records(result.readings.filter("station_id = 'north'"), "time")
    assert [row["level"] for row in north] == [10, 14, 15, 24, None, 20, None]
    assert [row["time"] for row in north if row["outlier"]] == [
        at("00:04:59"),
        at("00:25"),
    ]
    assert {row["frozen_high"] for row in north} == {None}
    [south] = records(result.readings.filter("station_id != 'north'"))
    assert (south["station_id"], south["time"]) == (
        "south a+b 50%25.v2",
        at("00:00:00.123456"),
    )
    assert (
        south["level"],
        south["value_no_err"],
        south["depth_s"],
        south["frozen_high"],
    ) == (7, 2, 3, 1)


def test_outputs_are_sorted_and_overwritten_on_rerun(spark, folder, tmp_path):
    for _ in range(2):
        result = ingest_station_files(spark, str(folder), str(tmp_path / "out"))

    assert_same_rows(
        read_csv(spark, str(tmp_path / "out/combined_readings"), READINGS_SCHEMA),
        result.readings,
    )
    part_files = sorted(Path(tmp_path / "out/combined_readings").glob("part-*"))
    written_keys = [
        text.split(",")[:2]
        for part_file in part_files
        for text in part_file.read_text().splitlines()[1:]
    ]
    assert written_keys == sorted(written_keys)
    rejected = records(read_csv(spark, str(tmp_path / "out/rejected_files")))
    assert rejected == [{"file_name": "shallow.csv", "missing_columns": "depth_s"}]


def test_strict_mode_error_reports_file_and_missing_column(spark, folder, tmp_path):
    with pytest.raises(ValueError, match="shallow.csv lacks depth_s"):
        ingest_station_files(
            spark, str(folder), str(tmp_path / "out"), IngestSettings(strict=True)
        )
    assert not (tmp_path / "out/combined_readings").exists()


def test_reads_hidden_files_with_underscore_or_dot_prefix(spark, tmp_path):
    for name in ("north.csv", "_south.csv", ".east.csv"):
        (tmp_path / name).write_text("\n".join(NORTH_LINES))
    result = ingest_station_files(
        spark, str(tmp_path), str(tmp_path / "out"), IngestSettings(strict=True)
    )
    assert dict(result.readings.groupBy("station_id").count().collect()) == {
        "north": 7,
        "_south": 7,
        ".east": 7,
    }


def test_every_empty_file_is_reported_before_strict_mode_fails(spark, tmp_path):
    names = [f"empty{i:02}.csv" for i in range(13)]
    for name in names:
        (tmp_path / name).touch()
    with pytest.raises(
        ValueError,
        match="13 rejected station files: empty00.csv lacks time,.*; and 3 more$",
    ):
        ingest_station_files(
            spark, str(tmp_path), str(tmp_path / "strict"), IngestSettings(strict=True)
        )
    assert ingest_station_files(
        spark, str(tmp_path), str(tmp_path / "lenient")
    ).readings.isEmpty()

    for mode in ("strict", "lenient"):
        report = records(
            read_csv(spark, str(tmp_path / mode / "rejected_files")), "file_name"
        )
        assert report == [
            {"file_name": name, "missing_columns": HEADER} for name in names
        ]


@pytest.mark.parametrize("end", ["\n", "\r\n", "\r"])
def test_multiline_fields_and_unterminated_quotes_do_not_drop_readings(
    spark, tmp_path, end
):
    lines = [
        f"note,{HEADER},remark",
        f'"wiped,{end}{end}""twice""",{line(at(0).isoformat(), 77, "1")}',
        f',{line(at(1).isoformat(), 78)},"cut sho',
        f',{line(at(2).isoformat(), 79)},"whole"',
    ]
    (tmp_path / "north.csv").write_bytes(end.join(lines).encode())
    rows = records(
        read_station_folder(spark, str(tmp_path), str(tmp_path / "out")).readings,
        "time",
    )
    assert [(row["level"], row["outlier"]) for row in rows] == [
        (77, 1),
        (78, 0),
        (79, 0),
    ]


@settings(database=None, derandomize=True, deadline=None)
@given(
    st.lists(
        st.lists(st.text('ab,"\r\né', max_size=4), min_size=1, max_size=3),
        min_size=1,
        max_size=8,
    ),
    st.sampled_from(["\n", "\r\n", "\r"]),
    st.integers(1, 30),
)
def test_csv_records_round_trip_for_any_split_size(
    tmp_path_factory, rows, line_ending, split_bytes
):
    path = tmp_path_factory.getbasetemp() / "records.csv"
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_ending, quoting=csv.QUOTE_ALL).writerows(
        rows
    )
    size = path.write_bytes(buffer.getvalue().encode("utf-8-sig"))
    splits = (
        read_records_in_range(f"file:{path}", start, start + split_bytes, False)
        for start in range(0, size, split_bytes)
    )
    assert [
        next(csv.reader([record.decode()]))
        for split in splits
        for record in split.to_pylist()
    ] == rows


def test_headers_of_any_length_are_read_without_scanning_or_sorting_lines(
    spark, tmp_path, capsys
):
    (tmp_path / "wide.csv").write_text("x" * 100_000 + "\n" + "\n".join(NORTH_LINES))
    headers_df = read_headers(list_files(spark, str(tmp_path)))
    assert collect_column(headers_df, "header") == ["x" * 100_000]
    headers_df.explain()
    assert not {"Sort", "SortAggregate", "FileScan"} & set(
        capsys.readouterr().out.split()
    )


def test_ingest_raises_when_no_csv_files_are_found(spark, tmp_path):
    (tmp_path / "north.CSV").write_text("\n".join(NORTH_LINES))
    for input_dir in (tmp_path, tmp_path / "absent"):
        with pytest.raises(FileNotFoundError, match="no CSV file"):
            ingest_station_files(spark, str(input_dir), str(tmp_path / "out"))


def test_custom_time_formats_are_parsed_as_utc(spark, tmp_path):
    (tmp_path / "east.csv").write_text(
        "\n".join(
            [HEADER, line("01/01/2024 10:00", 1), line("2024-01-01T11:00:00Z", 2)]
        )
    )
    day_first_settings = IngestSettings(time_formats=("dd/MM/yyyy HH:mm",))
    result = read_station_folder(
        spark, str(tmp_path), str(tmp_path / "out"), day_first_settings
    )
    assert collect_column(result.readings, "time") == [at("10:00"), at("11:00")]


def test_large_file_is_read_in_multiple_splits(spark, tmp_path):
    lines = [HEADER, *(line(at(minute).isoformat(), minute) for minute in range(6000))]
    (tmp_path / "long.csv").write_text("\n".join(lines))
    files = list_files(spark, str(tmp_path))

    assert read_lines(files).select("split_start").distinct().count() > 5
    result = read_station_folder(spark, str(tmp_path), str(tmp_path / "out"))
    assert collect_column(result.readings, "level") == list(range(6000))
    numbered_lines = records(number_lines(files, split_bytes=4096), "line_no")
    assert [(row["line_no"], row["line_text"]) for row in numbered_lines] == list(
        enumerate(lines, 1)
    )


def test_lines_round_trip_when_written_in_parts(spark, awkward_dir, tmp_path):
    lines_df = DataFolder(spark, awkward_dir).table("station_lines")
    write_station_files(lines_df, str(tmp_path / "parts"), part_lines=25)
    assert_same_rows(
        number_lines(list_files(spark, str(tmp_path / "parts"), suffix="")), lines_df
    )


def test_dropped_lines_are_quarantined_with_file_name_and_line_number(
    spark, folder, tmp_path
):
    audit_df = audit_and_quarantine(
        number_lines(list_files(spark, str(folder))), str(tmp_path / "out")
    )

    quarantined = records(read_csv(spark, str(tmp_path / "out/quarantined_lines")))
    assert quarantined == [
        {"file_name": "north.csv", "line_no": "6", "line_text": NORTH_LINES[5]}
    ]
    [level_audit] = records(
        audit_df.filter("station_id = 'north' AND column_name = 'level'")
    )
    assert (
        level_audit["valid_cells"],
        level_audit["blank_cells"],
        level_audit["invalid_cells"],
    ) == (6, 1, 1)
