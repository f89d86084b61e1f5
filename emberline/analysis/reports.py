"""Reports on warnings and alerts by rack, aisle and site.

Each report pre-aggregates by rack to avoid skew in the inventory join.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.conditions import HOT_TEMPERATURE, is_hot
from emberline.functions.times import HOUR, period_start, utc_date
from emberline.monitor import DEFAULT_RULES, Rules, flag_events, build_monitor_timeline
from emberline.operators.joins import lookup_join
from emberline.operators.ranks import order_statistic
from emberline.sources.inventory import with_rack_columns
from emberline.sources.telemetry import is_reading
from emberline.workspace import materialized


def build_rack_funnel(
    telemetry: DataFrame, racks: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count events, hot events, warnings and alerts for each rack in `racks` or with events."""
    count_exprs = {
        "event_count": F.count("*"),
        "hot_events": F.count_if(is_hot(rules.threshold)),
        "warnings": F.count_if("is_warning"),
        "alerts": F.count_if("is_alert"),
    }
    events = flag_events(build_monitor_timeline(telemetry), rules).frame()
    counts = events.groupBy("rack_id").agg(
        *[expr.alias(name) for name, expr in count_exprs.items()],
        F.max(F.when(F.col("is_alert"), F.col("ts"))).alias("last_alert_at"),
    )
    inventory = racks.select("rack_id", F.lit(True).alias("listed"))
    return (
        inventory.join(counts, "rack_id", "full")
        .fillna(False)
        .fillna(0, list(count_exprs))
    )


def build_site_rollup(warnings: DataFrame, racks: DataFrame) -> DataFrame:
    """Roll up the monitor's warnings into hourly totals at aisle, site and fleet level."""
    per_rack = warnings.groupBy(
        "rack_id", period_start("ts", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("warnings"),
        F.count_if("is_alert").alias("alerts"),
        F.max("average_temperature").alias("peak_average"),
    )
    levels = ["hour_start", "site", "aisle_id"]
    scope = F.when(F.grouping("site") == 1, "fleet").when(
        F.grouping("aisle_id") == 1, "site"
    )
    totals = (
        with_rack_columns(per_rack, racks, "site", "aisle_id")
        .groupingSets([levels, levels[:2], levels[:1]], *levels)
        .agg(
            scope.otherwise("aisle").alias("scope"),
            F.sum("warnings").alias("warnings"),
            F.sum("alerts").alias("alerts"),
            F.count_if(F.col("alerts") > 0).alias("alerted_racks"),
            F.max("peak_average").alias("peak_average"),
        )
    )
    return totals.select(
        "scope", *levels, "warnings", "alerts", "alerted_racks", "peak_average"
    )


def rank_racks_by_alerts(
    warnings: DataFrame, racks: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` racks by alert count per site and day, breaking ties by lowest rack id."""
    per_rack = (
        warnings.where("is_alert")
        .groupBy("rack_id", utc_date("ts").alias("event_date"))
        .agg(
            F.count("*").alias("alerts"),
            F.max("average_temperature").alias("peak_average"),
        )
    )
    # Spark pushes the limit on `place` below the shuffle, so each site's partition stays small.
    rank_window = Window.partitionBy("site", "event_date").orderBy(
        F.desc("alerts"), "rack_id"
    )
    return (
        with_rack_columns(per_rack, racks, "site")
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select("site", "event_date", "place", "rack_id", "alerts", "peak_average")
    )


def find_aisle_hot_spots(
    telemetry: DataFrame,
    racks: DataFrame,
    threshold: float = HOT_TEMPERATURE,
    window_size: timedelta = timedelta(minutes=5),
    min_racks: int = 3,
) -> DataFrame:
    """Return per-window rack peaks at or above `threshold`, with the aisle's median peak.

    `aisle_wide` is true if the median also reaches `threshold`.
    """
    peaks = (
        telemetry.where(is_reading())
        .groupBy("rack_id", period_start("ts", window_size).alias("window_start"))
        .agg(F.max("temperature").alias("peak_temperature"))
    )
    peaks = materialized(
        with_rack_columns(peaks, racks, "aisle_id").dropna(subset="aisle_id")
    )
    aisle_keys = ["window_start", "aisle_id"]
    medians = (
        order_statistic(
            peaks, aisle_keys, "peak_temperature", lambda size: F.ceil(size / 2)
        )
        .toDF(*aisle_keys, "reporting_racks", "aisle_median")
        .where(F.col("reporting_racks") >= min_racks)
    )
    return (
        lookup_join(
            peaks.where(F.col("peak_temperature") >= threshold), medians, aisle_keys
        )
        .select(
            "rack_id",
            *aisle_keys,
            "peak_temperature",
            "reporting_racks",
            "aisle_median",
        )
        .withColumn("aisle_wide", F.col("aisle_median") >= threshold)
    )
