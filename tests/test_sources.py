"""Test parsing and formatting. The malformed messages and lines are synthetic test data."""

import json
import math

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from emberline.functions.printing import format_number
from emberline.sources import tables
from emberline.sources.console import parse_console_lines
from emberline.sources.messages import INCOMPLETE, MALFORMED, OK, parse_messages
from tests.notation import frame, values

TS = "2025-06-15T02:00:01.5+02:00"
COMMON_JSON_FIELDS = f'"seq":1,"rack_id":2,"ts":"{TS}"'

MESSAGE_CASES = [
    ("json", f'{{{COMMON_JSON_FIELDS},"kind":"power","voltage":99}}', OK),
    (
        "json",
        f' {{"diag":{{"seq":"x"}},{COMMON_JSON_FIELDS},"temperature":1e2,"voltage":null}} ',
        OK,
    ),
    ("json", f'{{"seq":1,"Rack_id":2,"ts":"{TS}"}}', INCOMPLETE),
    ("json", "{}", INCOMPLETE),
    ("json", f'{{"seq":"1","rack_id":2,"ts":"{TS}"}}', MALFORMED),
    ("json", f'{{"seq":1.5,"rack_id":2,"ts":"{TS}"}}', MALFORMED),
    ("json", f'{{"seq":9223372036854775808,"rack_id":2,"ts":"{TS}"}}', MALFORMED),
    ("json", '{"seq":1,"rack_id":2,"ts":1749945601}', MALFORMED),
    ("json", '{"rack_id":"n/a"}', MALFORMED),
    ("json", f'{{{COMMON_JSON_FIELDS},"kind":7}}', MALFORMED),
    ("json", f'{{{COMMON_JSON_FIELDS},"kind":["power"]}}', MALFORMED),
    ("json", f'{{{COMMON_JSON_FIELDS},"voltage":"99"}}', MALFORMED),
    ("json", f'{{{COMMON_JSON_FIELDS},"voltage":true}}', MALFORMED),
    ("json", f'{{{COMMON_JSON_FIELDS},"voltage":NaN}}', MALFORMED),
    ("json", f'{{{COMMON_JSON_FIELDS},"voltage":1e999}}', MALFORMED),
    ("json", f"{{{COMMON_JSON_FIELDS}}} trailing", MALFORMED),
    ("json", f"{{{COMMON_JSON_FIELDS}}}]", MALFORMED),
    ("json", f'{{{COMMON_JSON_FIELDS}}},"x":1', MALFORMED),
    ("json", f'{{{COMMON_JSON_FIELDS}}},"closed":true}} junk', MALFORMED),
    ("json", f"{{{COMMON_JSON_FIELDS}}},{{{COMMON_JSON_FIELDS}}}", MALFORMED),
    ("json", f"[{{{COMMON_JSON_FIELDS}}}]", MALFORMED),
    ("json", "null", MALFORMED),
    ("json", "", MALFORMED),
    ("json", None, MALFORMED),
    ("csv", f'1,2,{TS}, "odd kind" ,-1.5e1,', OK),
    ("csv", "1,2,2025-06-15T00:00:01.500Z,,,", OK),
    ("csv", ",,,,,", INCOMPLETE),
    ("csv", f"1,2,{TS},power,", MALFORMED),
    ("csv", f"1,2,{TS},power,,,", MALFORMED),
    ("csv", f"1, 2,{TS},power,,", MALFORMED),
    ("csv", f"1,2,{TS},power,,99\n", MALFORMED),
    ("csv", f"1,2,{TS},power,,99d", MALFORMED),
    ("csv", f"1,2,{TS},power,,Infinity", MALFORMED),
    ("csv", "1,2,2025-06-15T00:00:01,power,,", MALFORMED),
    ("csv", "1,2,2025-02-30T00:00:01Z,power,,", MALFORMED),
    ("CSV", f"1,2,{TS},power,,", MALFORMED),
    (None, f"1,2,{TS},power,,", MALFORMED),
]

TIMESTAMP_CASES = {
    "2025-06-14T22:00Z": -7200,
    "2025-06-14T22:00+02:00": -14400,
    "20250614T220000Z": -7200,
    "20250615T0131+0130": 60,
    "2025-06-14T23-01": 0,
    "2025-06-15T00:00:01,25Z": 1.25,
    "2025-06-15T00:00:00.000001000Z": 0.000001,
    "2025-0615T00:00Z": None,
    "2025-06-15T00:00:Z": None,
    "2025-06-15T00:61Z": None,
    "2025-06-15T00:00Z\n": None,
    "2025-06-15 00:00Z": None,
    "2025-06-15T00:00": None,
}

CONSOLE_LINE_CASES = {
    "TemperatureEvent(3, 99.5)": (3, 99.5, None),
    "  12> PowerEvent(-4, 5.0E-4) ": (-4, None, 0.0005),
    "TemperatureEvent(3, -127)": (3, -127.0, None),
    "temperatureevent(3, 99.5)": None,
    "TemperatureEvent(3,99.5)": None,
    "TemperatureEvent(3, 99.5)\n": None,
    "\tTemperatureEvent(3, 99.5)": None,
    "TemperatureEvent(٣, 99.5)": None,
    "TemperatureEvent(9223372036854775808, 99.5)": None,
    "TemperatureEvent(3, Infinity)": None,
    "retrying PowerEvent(3, 99.5)": None,
    "TemperatureWarning(3, 105.0)": None,
}

NUMBER_FORMAT_CASES = [
    (100.0, "100.0"),
    (0.1 + 0.2, "0.30000000000000004"),
    (0.001, "0.001"),
    (0.0005, "5.0E-4"),
    (9999999.5, "9999999.5"),
    (1e7, "1.0E7"),
    (-12345678.9, "-1.23456789E7"),
    (2e23, "2.0E23"),
    (1e-100, "1.0E-100"),
    (-0.0, "-0.0"),
    (math.nan, "NaN"),
    (-math.inf, "-Infinity"),
]


@pytest.fixture(scope="module")
def parsed_messages(spark):
    rows = [
        (line_id, line_format, body)
        for line_id, (line_format, body, _) in enumerate(MESSAGE_CASES)
    ]
    lines_df = spark.createDataFrame(
        rows, "line_id INT, line_format STRING, body STRING"
    )
    return values(
        parse_messages(lines_df), "line_id", "status", "reason", "seq", "rack_id", "ts"
    )


@pytest.mark.parametrize("number", range(len(MESSAGE_CASES)))
def test_parses_message(parsed_messages, number):
    _, status, reason, *event = parsed_messages[number]
    assert status == MESSAGE_CASES[number][2], MESSAGE_CASES[number]
    assert (reason is None) == (status == OK)
    assert event == ([1, 2, 1.5] if status == OK else [None] * 3)


def test_parses_console_lines(spark):
    rows = [(0, None, body) for body in CONSOLE_LINE_CASES]
    lines_df = spark.createDataFrame(rows, tables.SCHEMAS["console_lines"])
    actual = {
        row.body: row.rack_id and (row.rack_id, row.temperature, row.voltage)
        for row in parse_console_lines(lines_df).collect()
    }
    assert actual == CONSOLE_LINE_CASES


def test_format_number_uses_fewest_digits(spark):
    numbers, expected = zip(*NUMBER_FORMAT_CASES, strict=True)
    df = spark.createDataFrame(pa.table({"value": numbers}))
    formatted_df = df.select(format_number(F.col("value")))
    assert tuple(text for (text,) in formatted_df.collect()) == expected


@pytest.mark.parametrize("file_format", ["json", "csv", "orc"])
def test_telemetry_can_be_read_from_other_formats(spark, tmp_path, file_format):
    telemetry_df = frame(spark, "T101.5@0.25+1 P99@1/2")
    path = str(tmp_path / "telemetry")
    telemetry_df.write.format(file_format).save(path)
    actual_df = tables.read(spark, "telemetry", path, file_format)
    assert values(actual_df, *actual_df.columns) == values(
        telemetry_df, *telemetry_df.columns
    )


def test_parses_extended_and_basic_iso_8601_timestamps(spark):
    bodies = [
        json.dumps({"seq": 1, "rack_id": 2, "ts": text}) for text in TIMESTAMP_CASES
    ]
    columns = {
        "line_id": range(len(TIMESTAMP_CASES)),
        "line_format": ["json"] * len(TIMESTAMP_CASES),
        "body": bodies,
    }
    parsed_df = parse_messages(spark.createDataFrame(pa.table(columns)))
    assert [row[1:] for row in values(parsed_df, "line_id", "status", "ts")] == [
        (MALFORMED if second is None else OK, second)
        for second in TIMESTAMP_CASES.values()
    ]
