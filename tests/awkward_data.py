"""Generate a small edge-case dataset for the tests. All names, values and malformed strings are synthetic."""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from levelcast.columns import ALL_FLAGS, FEATURES, MEASURES
from levelcast.queries.snapshot import EXPORTED_AT
from tests.builders import HEADER, line

NAN, INFINITY = float("nan"), float("inf")
HUGE_ID = 2**62 + 1

_TIME = pa.timestamp("us", "UTC")
_NODE = pa.struct(
    {
        "feature": pa.string(),
        "threshold": pa.float64(),
        "left_child": pa.int32(),
        "right_child": pa.int32(),
    }
    | {"probability": pa.float64()}
)
_TYPES = {
    **dict.fromkeys(("time", "time_stamp", "predicted_hazard_ts"), _TIME),
    **dict.fromkeys(
        (
            *ALL_FLAGS,
            "prediction_horizon_steps",
            "prediction_horizon_minutes",
            "num_csv_files",
        ),
        pa.int32(),
    ),
    "nodes": pa.list_(_NODE),
}


def write_edge_case_data(folder: Path) -> str:
    rng = random.Random(7)
    tables = {
        "station_lines": _generate_station_lines(rng),
        "station_readings": _generate_station_readings(rng),
        "sensor_reading": _generate_sensor_readings(rng),
        "prediction": _generate_predictions(rng),
        **_build_sensor_tables(),
        **_generate_model_tables(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        columns = {
            key: pa.array([row.get(key) for row in rows], _TYPES.get(key))
            for key in max(rows, key=len)
        }
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


def _generate_level(rng, minute):
    if rng.random() < 0.15:
        return rng.choice([None, NAN, INFINITY, -INFINITY, -999.0, 0.0])
    return round(90 + 40 * math.sin(minute / 47) + rng.random(), 2)


def _generate_station_readings(rng):
    # The weekend when daylight saving time starts in North America.
    start = datetime(2025, 3, 9, 2, tzinfo=UTC)
    offsets_by_station = {
        name: [rng.uniform(0, 400) for _ in range(60)]
        for name in (
            "north",
            "North",
            "north ",
            'weir, "old"',
            "007",
            "süd 水門",
            "",
            "two\nlines",
            "back\\slash",
        )
    }
    offsets_by_station |= {
        "same instant": [100] * 9,
        "five rows": [0, 10, 20, 30, 40],
        "one row": [5],
        "no level": range(0, 90, 7),
    }
    offsets_by_station["long silence"] = [-45_000, -44_995, *range(0, 200, 5)]
    offsets_by_station["over the epoch"] = [
        (datetime(1970, 1, 1, tzinfo=UTC) - start).total_seconds() / 60 + m
        for m in range(-42, 42, 4)
    ]
    rows = [{"station_id": "no time", "level": 1.0} for _ in range(7)]
    for name, offsets in offsets_by_station.items():
        for minute in offsets:
            row = {"station_id": name, "time": start + timedelta(minutes=minute)}
            row |= {measure: _generate_level(rng, minute) for measure in MEASURES}
            row |= {flag: rng.choice([0, 0, 0, 0, 1, None, 2]) for flag in ALL_FLAGS}
            rows += [row | ({"level": NAN} if name == "no level" else {})] * (
                2 if name == "north" and minute < 80 else 1
            )
    rows += [{"station_id": "north", "level": 5.0, "outlier": 1}]
    ids = rng.sample(range(-1000, 1000), len(rows) - 1) + [HUGE_ID]
    return [
        {"reading_id": reading_id, **row}
        for reading_id, row in zip(ids, rows, strict=True)
    ]


def _generate_station_lines(rng):
    def generate_lines(count):
        return [
            line(
                f"2025-03-09T{2 + n // 12:02}:{n % 12 * 5:02}:00Z",
                _generate_level(rng, n * 5),
            )
            for n in range(count)
        ]

    timestamps = (
        "2025-03-09 03:40:00",
        "2025-03-09T03:41:00.1234567891",
        "2025-03-09T09:27:00+05:45",
        '" 2025-03-09T00:13:00.5-03:30　"',
        "2025-02-30T03:00:00Z",
        "2025-03-09T24:00:00Z",
        "2025-03-09T03:00:60Z",
        "2025-03-09T03:00Z",
        "2025-03-09",
        "2025-3-9 03:00:00",
        "2025-03-09T03:00:00 UTC",
        "09/03/2025 03:00",
    )
    numbers = (
        "1e999",
        "1E-2",
        "+.5",
        "5.",
        ".",
        "1f",
        "0x1p3",
        "Infinity",
        "١٢",
        '" 7 "',
        '"1,5"',
        "\t8 ",
        "1 2",
        '""',
    )
    flags = ("true", '" tRuE "', "1.0", "yes", "01", "", "\u00851")
    files = {
        "north.csv": [
            HEADER,
            *generate_lines(40),
            *(line(timestamp, 3) for timestamp in timestamps),
            "",
            HEADER,
            " ",
            "2025-03-09T04:00:00Z,2",
        ],
        "same instant.csv": [
            HEADER,
            line("2025-03-09T05:40:00+02:00", ""),
            line("2025-03-09T03:40:00Z", 4) + ",more,cells",
        ],
        "cells.csv": [
            HEADER,
            *(
                line("2025-03-09T03:00:00Z", n, flags[i % len(flags)])
                for i, n in enumerate(numbers)
            ),
        ],
        "notes.csv": [
            f'"a, ""b""",{HEADER},level',
            *(f'"{"x, \"\"y\"\" " * 2000}",{text},9' for text in generate_lines(9)),
        ],
        "high.csv": [
            f" frozen_high ,value_no_errors,{HEADER}",
            *(f"TRUE,77,{text}" for text in generate_lines(9)),
        ],
        "header only.csv": [HEADER],
        "blank header.csv": ["", HEADER, *generate_lines(2)],
        "lacking.csv": [
            HEADER.replace("time", "Time").replace(",depth_s", ""),
            *generate_lines(2),
        ],
        "upper.CSV": [HEADER, *generate_lines(2)],
        "backup.csv.bak": ["time"],
    }
    for name in (
        "a+b 50%25 (1).csv.csv",
        "0042.csv",
        "_under.csv",
        ".csv",
        "a:b=c*[d]{e}#?.csv",
        "süd 水門.csv",
    ):
        files[name] = [HEADER, *generate_lines(30)]
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def _build_sensor_tables():
    types = {
        1: "Ultrasonic",
        2: " sealed ULTRASONIC\t",
        3: "Ultra-sonic",
        4: None,
        5: "Ultrasonic",
    }
    nodes = {10: 100, 11: 100, 12: None, 13: HUGE_ID, 14: 104, 15: 105, 16: 106}
    sensors = [
        (1, 1, 10),
        (2, 2, 11),
        (3, 1, 12),
        (4, 1, 99),
        (5, 1, None),
        (6, 3, 10),
        (7, None, 10),
        (8, 4, 10),
    ]
    sensors += [
        (HUGE_ID, 1, 13),
        (-9, 2, 14),
        (10, 1, 15),
        (11, 1, 15),
        (12, 1, 15),
        (13, 1, 16),
        (14, 1, 16),
    ]
    return {
        "sensor": [
            dict(zip(("sensor_id", "sensor_type_id", "node_id"), row, strict=True))
            for row in sensors
        ],
        "sensor_type": [
            {"sensor_type_id": key, "type_name": name} for key, name in types.items()
        ],
        "sensor_node": [
            {"node_id": key, "location_id": location} for key, location in nodes.items()
        ],
    }


def _generate_sensor_readings(rng):
    offsets_by_sensor = {
        sensor_id: [rng.uniform(-1600, 0) for _ in range(150)]
        for sensor_id in (1, 2, 3, 4, 5, 6, 7, HUGE_ID, None, 404)
    }
    offsets_by_sensor[1] += [0, -6, -6, -18, -360, -1440, -29_000_000]
    offsets_by_sensor[2] += [85.5]
    offsets_by_sensor |= {
        -9: range(-700, -200, 10),
        10: [-360, -330],
        11: [-360.001, -25, 0],
        12: [-100, -50, -1],
        14: [-900, -850, -3],
    }
    rows = [{"sensor_id": 1, "time_stamp": None, "raw_value": 1.0}]
    for sensor_id, offsets in offsets_by_sensor.items():
        for minute in offsets:
            value = {12: NAN, 10: 40.0, 14: 70.0}.get(
                sensor_id, _generate_level(rng, minute)
            )
            value = value * 10 if sensor_id == HUGE_ID and value else value
            rows.append(
                {
                    "sensor_id": sensor_id,
                    "time_stamp": EXPORTED_AT + timedelta(minutes=minute),
                    "raw_value": value,
                }
            )
    return rows + rows[5:40]


def _generate_predictions(rng):
    malformed_metadata = [
        "",
        "null",
        "[1]",
        '[{"station_id": "1"}]',
        '{"station_id": "1"',
        '{"station_id": "1"} x',
        "{'station_id': '1'}",
    ]
    rows = []
    for _ in range(250):
        timestamp = EXPORTED_AT - timedelta(
            minutes=rng.randrange(10, 300, 5) + rng.choice([0, 0, 0, 1.5, 4.99])
        )
        metadata = {"station_id": rng.choice(["1", "2", "01", 1, str(HUGE_ID), None])}
        metadata |= {
            "model_version": rng.choice(["v1", "V1", None]),
            "hazard_threshold": rng.choice([100, 90.5, None]),
        }
        rows.append(
            {
                "location_id": rng.choice([100, 104, 777]),
                "time_stamp": timestamp,
                "risk_score": rng.choice([0.35, 0.65, 0.5, NAN, 0.0, rng.random()]),
                "risk_level": rng.choice(["low", "medium", "high", "High"]),
                "predicted_hazard_ts": timestamp
                + timedelta(minutes=rng.choice([15, 30])),
                "meta_json": (
                    rng.choice(malformed_metadata)
                    if rng.random() < 0.15
                    else json.dumps(metadata)
                ),
            }
        )
    boundary_row = {
        **rows[0],
        "location_id": 105,
        "time_stamp": EXPORTED_AT - timedelta(minutes=5),
    }
    return [*rows, *rows[:30], boundary_row]


def _generate_model_tables(rng):
    def make_bundle(name, model_name, features):
        weights = [
            rng.uniform(-0.02, 0.02) + 0.1 * (feature == "level_signal")
            for feature in features
        ]
        return {
            "bundle_name": name,
            "main_signal": "level",
            "resample_rule": "5min",
            "prediction_horizon_steps": 6,
            "prediction_horizon_minutes": 30,
            "hazard_percentile": 0.9,
            "hazard_threshold": 110.0,
            "feature_columns": list(features),
            "best_model_name": model_name,
            "num_csv_files": 3,
            "medians": [rng.uniform(0, 50) for _ in features],
            "weights": weights if model_name == "logistic_regression" else [],
            "intercept": -11.0 if model_name == "logistic_regression" else 0.0,
        }

    def make_split_node(feature, threshold, left, right):
        return {
            "feature": feature,
            "threshold": threshold,
            "left_child": left,
            "right_child": right,
        }

    trees = [
        [{"probability": 0.25}],
        [
            make_split_node("level_lag_6", 100.0001, 2, 1),
            {"probability": 1.0},
            {"probability": 0.0},
        ],
        [
            make_split_node("hour", 5.0, 1, 2),
            {"probability": 0.4},
            make_split_node("outlier", 0.0, 4, 3),
            {"probability": 0.1},
            {"probability": 0.9},
        ],
    ]
    return {
        "model_bundle": [
            make_bundle("current", "logistic_regression", FEATURES),
            make_bundle("previous", "logistic_regression", FEATURES[::-1]),
            make_bundle("forest", "random_forest", FEATURES[::-1]),
        ],
        "model_tree": [
            {"tree_id": tree_id, "bundle_name": "forest", "nodes": nodes}
            for tree_id, nodes in enumerate(trees)
        ],
    }
