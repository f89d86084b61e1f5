"""Detect rising temperatures with Python callbacks, in batch or streaming."""

from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.operators.callbacks import (
    make_iterative_condition,
    flat_map_matches,
    map_matches,
)
from emberline.operators.patterns import Pattern
from emberline.sources.telemetry import ARRIVAL_ORDER, RACK
from emberline.workspace import materialized

CLIMB_PATTERN = Pattern(
    {"first": None, "second": None, "third": None}, within=timedelta(seconds=10)
)
TEMPERATURE_LEVELS = (90, 100, 110)
# Columns that the callbacks below read from each step.
CAPTURED_COLUMNS = ("kind", "temperature")

RECORD_SCHEMA = "record_type STRING, rack_id BIGINT, arrived_at TIMESTAMP, seq BIGINT, level INT, rise DOUBLE"


def is_higher(event: pd.DataFrame, earlier: list[pd.DataFrame]) -> pd.Series:
    """Return whether each event is a finite temperature reading higher than all earlier steps."""
    mask = (event["kind"] == "temperature") & np.isfinite(event["temperature"])
    for step in earlier:
        mask &= event["temperature"] > step["temperature"]
    return mask


def total_rise(matches: pd.DataFrame) -> pd.DataFrame:
    """Return one record per match with the temperature rise from its first step to its last."""
    return pd.DataFrame(
        {"rise": matches["third_temperature"] - matches["first_temperature"]}
    )


def crossed_levels(matches: pd.DataFrame) -> pd.DataFrame:
    """Return one record per temperature level that a match crosses (first < level <= last)."""
    first = matches["first_temperature"]
    last = matches["third_temperature"]
    rises = total_rise(matches)
    return pd.concat(
        rises[(first < level) & (level <= last)].assign(level=level)
        for level in TEMPERATURE_LEVELS
    )


def climb_records(matches: DataFrame) -> DataFrame:
    """Emit a `climb` per strictly rising `CLIMB_PATTERN` match and a `crossing` per level crossed."""
    key_columns = [*RACK, *ARRIVAL_ORDER]
    rising = materialized(
        matches.where(make_iterative_condition(is_higher, CLIMB_PATTERN.steps))
    )
    climbs = map_matches(rising, total_rise, "rise DOUBLE").select(*key_columns, "rise")
    crossings = flat_map_matches(
        rising, crossed_levels, "level INT, rise DOUBLE", key_columns
    )
    return crossings.select(F.lit("crossing").alias("record_type"), "*").unionByName(
        climbs.withColumn("record_type", F.lit("climb")), allowMissingColumns=True
    )
