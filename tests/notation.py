"""A compact DSL for building telemetry test data.

`T110@2` is a temperature of 110 at second 2, `P@2` a power event and `H@2` a heartbeat. Events
default to rack 1 and no arrival delay. A suffix such as `/2` sets the rack, and `T110@2+7` delays
arrival by 7 seconds. `seq` is assigned in the order the events are written.
"""

import re
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from emberline.functions.times import gap_us, timestamp_literal
from emberline.sources.tables import read_stream

START = datetime(2025, 6, 15, tzinfo=UTC)
TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
TELEMETRY_SCHEMA = pa.schema(
    {
        "seq": pa.int64(),
        "rack_id": pa.int64(),
        "ts": TIMESTAMP_TYPE,
        "kind": pa.string(),
        "temperature": pa.float64(),
        "voltage": pa.float64(),
        "arrived_at": TIMESTAMP_TYPE,
    }
)

_EVENT_PATTERN = re.compile(r"([TPH])([^@]*)@([\d.]+)([-+][\d.]+)?(?:/(\w+))?")


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `START`."""
    return START + timedelta(seconds=seconds)


def parse(text: str, first_seq: int = 1) -> list[dict]:
    """Parse a DSL string into telemetry rows."""
    rows = []
    for seq, token in enumerate(text.split(), start=first_seq):
        kind_code, measurement, second, delay, rack = _EVENT_PATTERN.fullmatch(
            token
        ).groups()
        row = {"arrived_at": at(float(second) + float(delay or 0))}
        if kind_code != "H":
            kind, column = (
                ("temperature", "temperature")
                if kind_code == "T"
                else ("power", "voltage")
            )
            row |= {
                "seq": seq,
                "rack_id": None if rack == "null" else int(rack or 1),
                "ts": at(float(second)),
                "kind": kind,
                column: None if measurement == "null" else float(measurement or 100),
            }
        rows.append(row)
    return rows


def frame(spark: SparkSession, rows: str | list[dict]) -> DataFrame:
    """Build a telemetry DataFrame from a DSL string or parsed rows."""
    parsed = parse(rows) if isinstance(rows, str) else rows
    return spark.createDataFrame(pa.Table.from_pylist(parsed, TELEMETRY_SCHEMA))


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values (tuples for multiple columns), with timestamps as seconds since `START`."""
    dtypes = dict(df.dtypes)
    select_exprs = [
        (
            gap_us(timestamp_literal(START), name) / 1e6
            if dtypes.get(name) == "timestamp"
            else F.col(name)
        )
        for name in columns
    ]
    result_df = df.select(*select_exprs).toDF(*map(str, range(len(select_exprs))))
    return [
        row[0] if len(row) == 1 else tuple(row)
        for row in result_df.sort(*result_df.columns).collect()
    ]


class Inbox:
    """A streaming source directory that tests write to one file at a time."""

    def __init__(
        self, spark: SparkSession, folder: Path, table: str = "telemetry"
    ) -> None:
        folder.mkdir()
        self.folder = folder
        self.stream = read_stream(spark, table, str(folder))
        self._numbers = count()

    def deliver(self, rows: str | list[dict]) -> None:
        """Write one Parquet file from a DSL string or from rows matching the stream's schema."""
        file_index = next(self._numbers)
        if isinstance(rows, str):
            rows = parse(rows, first_seq=100 * file_index + 1)
        schema = to_arrow_schema(self.stream.schema)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), self.folder / f"{file_index}.parquet"
        )
