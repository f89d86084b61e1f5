"""Merge the events from all collectors into one ordered timeline per rack."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.conditions import measure_for_kind
from emberline.operators.timeline import Timeline
from emberline.sources.console import parse_console_lines
from emberline.sources.messages import parse_messages
from emberline.sources.probes import explode_probe_uploads
from emberline.sources.telemetry import RACK, is_event
from emberline.workspace import materialized

# `seq` alone cannot break ties: it is assigned per collector and shared within a probe upload.
COLLECTOR_ORDER = ("ts", "collector", "seq", "entry_no", "kind", "measure")


def collector_timeline(
    telemetry: DataFrame,
    messages: DataFrame,
    console_lines: DataFrame,
    uploads: DataFrame,
) -> Timeline:
    """Union gateway, raw message, console and probe events into a per-rack timeline."""
    parsed_dfs = [
        _tag_with_collector(parse_messages(messages), "messages"),
        _tag_with_collector(parse_console_lines(console_lines), "console"),
        _tag_with_collector(
            explode_probe_uploads(uploads).withColumnRenamed("upload_id", "seq"),
            "probes",
        ),
    ]
    events = _tag_with_collector(telemetry, "gateway").union(
        materialized(reduce(DataFrame.union, parsed_dfs))
    )
    return Timeline.of(events.where(is_event()), RACK, COLLECTOR_ORDER, has_copies=True)


def _tag_with_collector(events: DataFrame, collector: str) -> DataFrame:
    entry_no = F.col("entry_no") if "entry_no" in events.columns else F.lit(1)
    tags = {
        "collector": F.lit(collector),
        "entry_no": entry_no,
        "measure": measure_for_kind(),
    }
    return events.withColumns(tags).select(*RACK, *COLLECTOR_ORDER, "temperature")
