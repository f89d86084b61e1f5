"""Small, fully synthetic test tables covering the edge cases their schemas allow.

Gaps between events fall exactly on the rule boundaries and one microsecond either side. The data
also includes a skewed rack with a third of the events, a stuck clock, a heavily duplicated event,
and timestamps that are off by years.
"""

import json
import math
from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from emberline.functions.times import SECOND
from tests.notation import TIMESTAMP_TYPE, TELEMETRY_SCHEMA, at

HOT_RACK, STUCK_RACK = 7, 3
RACKS = (-5, 0, 1, 2, STUCK_RACK, 4, 5, 6, HOT_RACK, 8, 9, 2**40)
EDGE_CASE_NUMBERS = (
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    0.0005,
    -127.0,
    255.0,
    2e7,
)
SHORT_GAPS = (0, 0, 1, 1, 1, 2, 2, 3, 5, 5)
BOUNDARY_GAPS = (9.999999, 10, 10.000001, 20, 30, 59.999999, 60, 60.000001, 120, 300)


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> None:
    """Generate every input table and write it to `data_dir` as Parquet."""
    rng = Random(seed)
    events = _events(rng)
    duplicates = events[:1] * 200
    tables = {
        "telemetry": pa.Table.from_pylist(
            _with_duplicates(rng, events + duplicates), TELEMETRY_SCHEMA
        ),
        "telemetry_fixes": _make_fixes(rng, events),
        "feed_lines": _make_feed_lines(rng, events),
        "console_lines": _make_console_lines(rng, events),
        "probe_uploads": _make_probe_uploads(rng),
        "racks": _make_racks(rng),
        "airflow_links": _make_airflow_links(rng),
        "rack_limits": _make_rack_limits(rng, events),
        "maintenance_windows": _make_maintenance_windows(rng, events),
        "shutdowns": _make_shutdowns(rng, events),
        "pattern_rules": _make_pattern_rules(),
        "events": _make_user_actions(rng),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")


def _maybe_edge_case(rng: Random, default: object, *edge_cases: object) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.06 else default


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(all_rows)
    return all_rows


def _sample_valid_events(
    rng: Random, events: list[dict], sample_size: int
) -> list[dict]:
    """Sample events with non-null `rack_id` and `ts` so other tables can reuse their timestamps."""
    return rng.sample(
        [row for row in events if None not in (row["rack_id"], row["ts"])], sample_size
    )


def _events(rng: Random) -> list[dict]:
    rows = []
    seqs = iter(rng.sample(range(-1000, 10**6), 3000))
    for rack in RACKS:
        ts = at(rng.choice([-900, -600, -300, 3000] if rack < HOT_RACK else [-1200]))
        rack_temperature = 100
        for event_index in range(900 if rack == HOT_RACK else 170):
            if rack != STUCK_RACK or event_index > 100:
                ts += timedelta(
                    seconds=_maybe_edge_case(
                        rng, rng.choice(SHORT_GAPS), *BOUNDARY_GAPS
                    )
                )
            if event_index % 80 > 15:
                rack_temperature = min(
                    130,
                    max(
                        80, rack_temperature + rng.choice([-25, -5, -5, 0, 5, 5, 5, 25])
                    ),
                )
            kind = rng.choice(["temperature"] * 3 + ["power"])
            voltage = rng.choice([75, 85, 90, 100, 110, 115, 115, 125])
            temperature = rack_temperature if kind == "temperature" else None
            delay = _maybe_edge_case(
                rng, rng.choice([0, 0, 1, 5]), 5.001, 30, 301, 4000, -2, -1000
            )
            rows.append(
                {
                    "seq": next(seqs),
                    "rack_id": _maybe_edge_case(rng, rack, rack, rack, None),
                    "ts": _maybe_edge_case(
                        rng, ts, *[ts] * 6, None, at(-2e9 - 0.5), at(4e8)
                    ),
                    "kind": _maybe_edge_case(
                        rng, kind, None, "", "fan", "POWER", "temperature "
                    ),
                    "temperature": _maybe_edge_case(
                        rng, temperature, *EDGE_CASE_NUMBERS
                    ),
                    "voltage": _maybe_edge_case(
                        rng, voltage if kind == "power" else None, *EDGE_CASE_NUMBERS
                    ),
                    "arrived_at": ts + timedelta(seconds=delay),
                }
            )
    return rows


def _make_fixes(rng: Random, events: list[dict]) -> pa.Table:
    rows = []
    for fix_id, event in enumerate(rng.choices(rng.sample(events, 120), k=200)):
        other_event = rng.choice(events)
        rows.append(
            {
                "fix_id": fix_id,
                "seq": _maybe_edge_case(rng, event["seq"], 10**7 + fix_id),
                "issued_at": at(rng.choice([9000, 9001])),
                "fix_type": _maybe_edge_case(
                    rng, rng.choice(["upsert", "delete"]), None, "DELETE"
                ),
                "rack_id": _maybe_edge_case(
                    rng, event["rack_id"], other_event["rack_id"], None
                ),
                "ts": rng.choice([event["ts"], event["ts"], other_event["ts"]]),
                **{
                    name: other_event[name]
                    for name in ("kind", "temperature", "voltage")
                },
            }
        )
    return pa.Table.from_pylist(_with_duplicates(rng, rows))


def _make_feed_lines(rng: Random, events: list[dict]) -> pa.Table:
    rows = []
    for line_id, event in enumerate(events[:400]):
        fields = {name: event[name] for name in TELEMETRY_SCHEMA.names[:-1]}
        fields["ts"] = fields["ts"] and fields["ts"].isoformat()
        line_format = rng.choice(["json", "csv"])
        csv_line = ",".join(
            "" if value is None else str(value) for value in fields.values()
        )
        body = json.dumps(fields) if line_format == "json" else csv_line
        rows.append(
            {
                "line_id": line_id,
                "received_at": event["arrived_at"],
                "line_format": _maybe_edge_case(rng, line_format, None, "JSON"),
                "body": _maybe_edge_case(
                    rng, body, None, "", body[:30], body.replace("-06-", "-13-")
                ),
            }
        )
    return pa.Table.from_pylist(rows)


def _make_console_lines(rng: Random, events: list[dict]) -> pa.Table:
    rows = []
    for event in events:
        event_type = "PowerEvent" if event["kind"] == "power" else "TemperatureEvent"
        measurement = _maybe_edge_case(
            rng, event["temperature"] or 99.5, "NaN", "1.05E2", "5.0E-4", "-1"
        )
        body = (
            f"{rng.choice(['', '12> '])}{event_type}({event['rack_id']}, {measurement})"
        )
        body = _maybe_edge_case(
            rng, body, None, "", f"  {body} ", f"{body}\n", body.lower(), body[:-1]
        )
        rows.append(
            {"line_id": event["seq"], "logged_at": event["arrived_at"], "body": body}
        )
    return pa.Table.from_pylist(_with_duplicates(rng, rows))


def _make_probe_uploads(rng: Random) -> pa.Table:
    def make_readings(field_name: str) -> list | None:
        reading = {
            "ts": rng.choice([None, at(1)]),
            field_name: rng.choice(EDGE_CASE_NUMBERS),
        }
        return rng.choice(
            [
                None,
                [],
                [None, reading, reading],
                [{"ts": None, field_name: None}, reading],
            ]
        )

    rows = [
        {
            "upload_id": upload_id,
            "rack_id": _maybe_edge_case(rng, rng.choice(RACKS), None),
            "received_at": at(upload_id),
            "temperatures": make_readings("temperature"),
            "voltages": make_readings("voltage"),
        }
        for upload_id in range(40)
    ]
    return pa.Table.from_pylist(_with_duplicates(rng, rows))


def _make_racks(rng: Random) -> pa.Table:
    return pa.Table.from_pylist(
        [
            {
                "rack_id": rack,
                "site": rng.choice(["north", "süd", "", None]),
                "aisle_id": None if rack == 9 else 1,
                "model": rng.choice(["a", "b", None]),
                "remark": "",
            }
            for rack in (*RACKS[1:], 99)
        ]
    )


def _make_airflow_links(rng: Random) -> pa.Table:
    num_rows = 28
    travel_seconds = [5, 5, 10, 2**31 - 1, 0, -1, None]
    return pa.table(
        {
            "link_id": range(num_rows),
            "from_rack_id": rng.choices((*RACKS, 50, 51, 52), k=num_rows),
            "to_rack_id": rng.choices((*RACKS, 50, 51, 52), k=num_rows),
            "air_share": rng.choices(
                [0.1, 0.5, 0.5, 1.0, 1.0, 0.0, None, math.nan], k=num_rows
            ),
            "travel_s": pa.array(rng.choices(travel_seconds, k=num_rows), "int32"),
        }
    )


def _make_rack_limits(rng: Random, events: list[dict]) -> pa.Table:
    sampled_events = rng.choices(_sample_valid_events(rng, events, 50), k=80)
    return pa.table(
        {
            "change_id": range(len(sampled_events)),
            "rack_id": [event["rack_id"] for event in sampled_events],
            "valid_from": [event["ts"] for event in sampled_events],
            "threshold": rng.choices(
                [90.0, 100.0, 115.0, None, math.nan], k=len(sampled_events)
            ),
        }
    )


def _make_maintenance_windows(rng: Random, events: list[dict]) -> pa.Table:
    rows = [
        {
            "window_id": window_id,
            "rack_id": event["rack_id"],
            "starts_at": event["ts"],
            "ends_at": _maybe_edge_case(
                rng, event["ts"] + rng.randint(-5, 90) * SECOND, None
            ),
            "remark": "",
        }
        for window_id, event in enumerate(_sample_valid_events(rng, events, 80))
    ]
    return pa.Table.from_pylist(rows)


def _make_shutdowns(rng: Random, events: list[dict]) -> pa.Table:
    rows = [
        {
            "shutdown_id": shutdown_id,
            "rack_id": _maybe_edge_case(rng, event["rack_id"], 50),
            "tripped_at": event["ts"] + timedelta(seconds=rng.choice([0, 60, 120])),
            "cause": rng.choice(["thermal", "thermal", "power", None]),
            "remark": "",
        }
        for shutdown_id, event in enumerate(_sample_valid_events(rng, events, 60))
    ]
    return pa.Table.from_pylist(_with_duplicates(rng, rows))


def _make_pattern_rules() -> pa.Table:
    hot_step = {"kind": "temperature", "low": 100.0}
    wildcard = {}
    rules = [
        (True, 10_000, [hot_step, hot_step]),
        (
            True,
            30_000,
            [
                hot_step,
                wildcard,
                None,
                wildcard,
                wildcard,
                wildcard,
                wildcard,
                hot_step,
            ],
        ),
        (True, 2**31 - 1, [{"kind": "fan"}, wildcard]),
        (True, 1, [{"low": 115.0, "high": 125.0}]),
        (True, 5_000, [{"kind": "power", "high": 90.0}, {"high": math.inf}]),
        (True, 5_000, [{"high": math.nan}]),
        (True, 5_000, [{"low": math.nan}]),
        (True, 0, [hot_step]),
        (False, 5_000, [hot_step]),
        (None, 5_000, [hot_step]),
        (True, 5_000, []),
        (True, 5_000, None),
    ]
    enabled, within_ms, steps = zip(*rules, strict=True)
    step_type = pa.struct(
        {"kind": pa.string(), "low": pa.float64(), "high": pa.float64()}
    )
    return pa.table(
        {
            "rule_id": [2**35 * index for index in range(len(rules))],
            "rule_name": ["rule"] * len(rules),
            "enabled": enabled,
            "within_ms": pa.array(within_ms, "int32"),
            "steps": pa.array(steps, pa.list_(step_type)),
        }
    )


def _make_user_actions(rng: Random) -> pa.Table:
    num_rows = 1500
    actions = ["view", "click", "purchase"] * 3 + ["error", None]
    timestamps = pa.array(
        [at(7200 * rng.randrange(400)) for _ in range(num_rows)], TIMESTAMP_TYPE
    )
    return pa.table(
        {
            "event_id": rng.choices(range(3), k=num_rows),
            "ts": timestamps.cast(pa.timestamp("us")),
            "user_id": rng.choices([1, 1, 2, 3, None], k=num_rows),
            "event_type": rng.choices(actions, k=num_rows),
            "value": rng.choices(
                [10.0, 25.0, 30.0, 40.0, 50.0, None, math.nan], k=num_rows
            ),
            "props": rng.choices(["a", "b"], k=num_rows),
        }
    )
