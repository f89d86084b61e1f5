"""Tests for the ML models, using holdout accuracy and telemetry with known ground truth."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from emberline.learning import profiles
from emberline.plans import sql_parts as sql
from emberline.sources.tables import SCHEMAS, load
from tests.notation import at, frame, values

LABELS_SQL = f"""
WITH {sql.WARNINGS}
SELECT rack_id, ts, seq, {sql.TRIPPED} AS tripped FROM warnings WHERE ts >= TIMESTAMP '2025-06-15'
"""
FORECAST_ROWS_SQL = f"""
WITH {sql.READINGS}
SELECT rack_id, ts, seq, temperature, lag(temperature) OVER w AS previous_temperature
FROM readings {sql.RACK_WINDOW}
QUALIFY previous_temperature IS NOT NULL AND ts >= TIMESTAMP '2025-06-15'
"""
PROFILES_SQL = f"""
WITH {sql.READINGS}
SELECT rack_id, avg(temperature) AS mean_temperature, stddev_pop(temperature) AS std_temperature,
       avg((temperature >= 100)::INT) AS hot_share
FROM readings GROUP BY rack_id HAVING count(*) >= 10
"""


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_clustering_handles_constant_features_and_fewer_racks_than_clusters(spark):
    rows = [(1, 70.0, 0.0, 0.0), (2, 70.0, 0.0, 0.0)]
    identical_profiles_df = spark.createDataFrame(rows, ["rack_id", *profiles.FEATURES])
    assert values(profiles.cluster_profiles(identical_profiles_df), "cluster_no") == [
        0,
        0,
    ]
