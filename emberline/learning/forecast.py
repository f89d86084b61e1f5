"""Train a model to predict a rack's next temperature reading."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Interaction, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.times import MINUTE, SECOND, is_gap_below, gap_us, to_micros
from emberline.learning.features import (
    clipped,
    plausible,
    with_background,
    with_model_bucket,
)
from emberline.operators.folds import count_fold, sum_fold
from emberline.sources.telemetry import EVENT_ORDER, RACK, event_timeline, is_reading
from emberline.workspace import constant_rows

# Temperature and voltage differences are clipped to this magnitude.
MAX_DIFFERENCE = 80.0

# Exponential decay time constant in seconds: a reading's weight falls to 1/e after this long.
MEMORY_S = 45.0

_FEATURE_NAMES = ("second_last", "third_last", "usual", "resting", "load", "constant")
_ANCHOR_AGE_BUCKETS = ("fresh", "stale")


def build_reading_features(telemetry: DataFrame, racks: DataFrame) -> DataFrame:
    """Build features from prior events for every reading except each rack's first.

    The `anchor` is the latest plausible reading, and temperature features are relative to it.
    Racks report infrequently when idle, so readings after long gaps estimate resting temperature.
    """
    events = with_background(
        event_timeline(telemetry, "kind", "temperature", "voltage")
    )
    lag_names = ["last", "second_last", "third_last"]
    resting_temperature = F.when(
        ~is_gap_below("last.ts", "ts", MINUTE), plausible(F.col("temperature"))
    )
    readings = (
        events.where(is_reading())
        .lag(lag_names, ["ts", "temperature"])
        .before(
            rest_sum=sum_fold(resting_temperature),
            rest_count=count_fold(resting_temperature.isNotNull()),
        )
        .where(F.col("last.ts").isNotNull())
    )
    lagged_temperatures = [
        plausible(F.col(f"{name}.temperature")) for name in lag_names
    ]
    anchor = F.coalesce(*lagged_temperatures, "last.temperature")
    levels = {
        "second_last": lagged_temperatures[1],
        "third_last": lagged_temperatures[2],
        "usual": F.col("usual_temperature"),
        "resting": F.try_divide("rest_sum", "rest_count"),
    }
    decay_weight = F.exp(-gap_us("last.ts", "ts") / to_micros(SECOND) / MEMORY_S)
    features = readings.frame(
        *RACK,
        *EVENT_ORDER,
        "temperature",
        F.col("last.temperature").alias("previous_temperature"),
        anchor.alias("anchor"),
        *[
            clipped(level - anchor, MAX_DIFFERENCE).alias(name)
            for name, level in levels.items()
        ],
        clipped(F.col("load"), MAX_DIFFERENCE).alias("load"),
        F.lit(1.0).alias("constant"),
        decay_weight.alias("fresh"),
        (1 - decay_weight).alias("stale"),
    )
    return with_model_bucket(features, racks)


def fit_forecaster(readings: DataFrame) -> PipelineModel:
    """Fit a ridge regression for the change from the anchor, solved in one pass over the readings.

    Fresh and stale anchors have separate coefficients, and each rack model has its own response
    to load. One all-zero example acts as a prior, so the forecast falls back to the anchor when
    there is no training data.
    """
    label = clipped(F.col("temperature") - F.col("anchor"), MAX_DIFFERENCE)
    zero_columns = [
        F.lit(0).alias(name)
        for name in (*_FEATURE_NAMES, *_ANCHOR_AGE_BUCKETS, "model_bucket", "label")
    ]
    prior = constant_rows(readings.sparkSession, *zero_columns)
    stages = [
        VectorAssembler(inputCols=list(_FEATURE_NAMES), outputCol="signals"),
        VectorAssembler(inputCols=list(_ANCHOR_AGE_BUCKETS), outputCol="ages"),
        Interaction(inputCols=["ages", "signals"], outputCol="shared"),
        Interaction(inputCols=["model_bucket", "ages", "load"], outputCol="by_model"),
        VectorAssembler(inputCols=["shared", "by_model"], outputCol="features"),
        LinearRegression(regParam=0.1, standardization=False, solver="normal"),
    ]
    training_data = readings.withColumn("label", label).unionByName(
        prior, allowMissingColumns=True
    )
    return Pipeline(stages=stages).fit(training_data)


def forecast(model: PipelineModel, readings: DataFrame) -> DataFrame:
    """Return each reading with its `previous_temperature` and `predicted` temperature."""
    predicted = (F.col("anchor") + F.col("prediction")).alias("predicted")
    return model.transform(readings).select(
        *RACK, *EVENT_ORDER, "temperature", "previous_temperature", predicted
    )
