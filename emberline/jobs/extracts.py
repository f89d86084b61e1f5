"""Smaller tables derived from telemetry: per-minute statistics, rack samples and rack sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.analysis.series import compute_minute_stats
from emberline.functions.times import HOUR, period_start, utc_date
from emberline.operators.folds import count_fold
from emberline.operators.ranks import with_row_number
from emberline.operators.timeline import Timeline
from emberline.sinks.writing import partitioned_writer
from emberline.sources.inventory import with_rack_columns
from emberline.sources.telemetry import is_event
from emberline.workspace import materialized

# A sketch of 2**14 registers takes at most 16 KB and has a standard error under 1%.
SKETCH_PRECISION = 14
_SKETCH_SCHEMA = "site STRING, hour_start TIMESTAMP, warnings BIGINT, racks BINARY"


def write_minute_stats(telemetry: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite `minute_stats` under `output_dir`, partitioned by UTC date, and return it."""
    path = f"{output_dir}/minute_stats"
    stats = compute_minute_stats(telemetry)
    stats_with_date = stats.withColumn("event_date", utc_date("minute_start"))
    partitioned_writer(stats_with_date, "event_date").parquet(path, "overwrite")
    return (
        telemetry.sparkSession.read.schema(stats_with_date.schema)
        .parquet(path)
        .select(*stats.columns)
    )


def sample_racks(
    telemetry: DataFrame,
    racks: DataFrame,
    output_dir: str,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Sample `fraction` of each site's racks (at least one) and write all their events to `sample`.

    Sampling is by rack because dropping individual events would make non-consecutive events
    adjacent. It is deterministic for a given seed and set of racks. Returns the sampled racks
    with the number of events written for each.
    """
    if not 0 < fraction <= 1:
        raise ValueError("share must be above 0 and at most 1")
    events = telemetry.where(is_event())
    active_racks = with_rack_columns(events.select("rack_id").distinct(), racks, "site")
    hashed_racks = materialized(
        active_racks.withColumn("lot", F.xxhash64(F.lit(seed), "rack_id"))
    )
    ranked_racks = with_row_number(
        Timeline.of(hashed_racks, ["site"], ["lot", "rack_id"]), "place"
    ).after(rest=count_fold())
    site_rack_count = F.col("place") + F.zeroifnull("rest")
    sample_size = F.greatest(F.lit(1), F.round(site_rack_count * fraction))
    top_ranked = ranked_racks.where(F.col("place") <= sample_size)
    sampled_racks = materialized(
        top_ranked.frame("rack_id", "site", site_rack_count.alias("site_racks"))
    )

    sampled_events = (
        events.join(sampled_racks, "rack_id", "left_semi")
        .select(*telemetry.columns)
        .distinct()
    )
    path = f"{output_dir}/sample"
    sampled_events.write.parquet(path, "overwrite")
    written_events = telemetry.sparkSession.read.schema(sampled_events.schema).parquet(
        path
    )
    counts = written_events.groupBy("rack_id").agg(F.count("*").alias("event_count"))
    return sampled_racks.join(counts, "rack_id").select(
        "rack_id", "site", "event_count", "site_racks"
    )


def write_rack_sketches(warnings: DataFrame, racks: DataFrame, output_dir: str) -> None:
    """Overwrite `rack_sketches` with a HyperLogLog sketch of the warned racks per site and hour."""
    hourly_rack_counts = warnings.groupBy(
        "rack_id", period_start("ts", HOUR).alias("hour_start")
    ).count()
    sketches = (
        with_rack_columns(hourly_rack_counts, racks, "site")
        .groupBy("site", "hour_start")
        .agg(
            F.sum("count").alias("warnings"),
            F.hll_sketch_agg("rack_id", SKETCH_PRECISION).alias("racks"),
        )
    )
    sketches.write.parquet(f"{output_dir}/rack_sketches", "overwrite")


def estimate_warned_racks(spark: SparkSession, output_dir: str) -> DataFrame:
    """Roll up warning counts and approximate distinct rack counts using only `rack_sketches`.

    The result has rows at the site-hour, site and fleet levels.
    """
    rollup_cols = ["site", "hour_start"]
    scope = F.when(F.grouping("site") == 1, "fleet").when(
        F.grouping("hour_start") == 1, "site"
    )
    estimates = (
        spark.read.schema(_SKETCH_SCHEMA)
        .parquet(f"{output_dir}/rack_sketches")
        .rollup(*rollup_cols)
        .agg(
            scope.otherwise("site_hour").alias("scope"),
            F.sum("warnings").alias("warnings"),
            F.hll_sketch_estimate(F.hll_union_agg("racks")).alias("racks_estimate"),
        )
    )
    return estimates.select("scope", *rollup_cols, "warnings", "racks_estimate")
