"""Train a classifier to predict which warnings are followed by a thermal shutdown."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.times import HOUR, SECOND, is_gap_below, gap_us, to_micros
from emberline.learning.features import clipped, with_background, with_model_bucket
from emberline.monitor import ALERT_COLUMNS, DEFAULT_RULES, Rules, find_warnings
from emberline.sources.telemetry import event_timeline
from emberline.workspace import constant_rows

FEATURES = (
    "excess",
    "above_usual",
    "step",
    "trend",
    "load",
    "since_last",
    "since_third_last",
)


def build_warning_features(
    telemetry: DataFrame, racks: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each warning with its rack's `model_bucket` and point-in-time `FEATURES`."""
    events = with_background(
        event_timeline(telemetry, "kind", "temperature", "voltage")
    )
    temperature_delta = (
        F.col("second.temperature") - F.col("first.temperature")
    ).alias("step")
    warnings = find_warnings(
        events, rules, temperature_delta, "usual_temperature", "load"
    ).settled()
    lagged = warnings.lag(
        ["last", "second_last", "third_last"], ["ts", "average_temperature"]
    )

    def log_seconds_since(lag_name: str) -> Column:
        return F.log1p(
            F.least(gap_us(f"{lag_name}.ts", "ts"), F.lit(to_micros(HOUR)))
            / to_micros(SECOND)
        )

    average = F.col("average_temperature")
    is_recent = is_gap_below("last.ts", "ts", rules.alert_within)
    features = lagged.frame(
        *ALERT_COLUMNS,
        clipped(average - rules.threshold, 50).alias("excess"),
        clipped(average - F.col("usual_temperature"), 100).alias("above_usual"),
        clipped(F.col("step"), 30).alias("step"),
        clipped(
            F.when(is_recent, average - F.col("last.average_temperature")), 30
        ).alias("trend"),
        clipped(F.col("load"), 50).alias("load"),
        log_seconds_since("last").alias("since_last"),
        log_seconds_since("third_last").alias("since_third_last"),
    )
    return with_model_bucket(features, racks)


def fit_risk_model(labelled_warnings: DataFrame) -> PipelineModel:
    """Fit a random forest that predicts `tripped` from the features and the rack model.

    One all-zero example per class acts as a prior, so a model can be fitted even before the
    first shutdown has been observed.
    """
    zero_columns = [F.lit(0).alias(name) for name in (*FEATURES, "model_bucket")]
    class_labels = F.explode(F.lit([0.0, 1.0])).alias("label")
    training_data = labelled_warnings.withColumn(
        "label", F.col("tripped").cast("double")
    ).unionByName(
        constant_rows(labelled_warnings.sparkSession, class_labels, *zero_columns),
        allowMissingColumns=True,
    )
    stages = [
        VectorAssembler(inputCols=[*FEATURES, "model_bucket"], outputCol="features"),
        RandomForestClassifier(numTrees=40, maxDepth=5, minInstancesPerNode=20, seed=0),
    ]
    return Pipeline(stages=stages).fit(training_data)


def score_warnings(model: PipelineModel, warnings: DataFrame) -> DataFrame:
    """Add `risk`, the estimated probability of a shutdown, to warnings with features."""
    risk = vector_to_array(F.col("probability"))[1]
    return model.transform(warnings).select(*warnings.columns, risk.alias("risk"))
