"""Flatten uploads from clip-on probes into events tagged by kind."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.conditions import POWER, TEMPERATURE
from emberline.sources.telemetry import nullify_mismatched_measures

_ENTRIES_SCHEMA = "ARRAY<STRUCT<ts: TIMESTAMP, measure: DOUBLE>>"


def explode_probe_uploads(uploads: DataFrame) -> DataFrame:
    """Deduplicate uploads that have a `rack_id` and explode them into one event per array entry.

    An entry without a timestamp falls back to its upload's `received_at` and is flagged `stamped`.
    """
    entries_by_kind = F.array(
        *[
            F.struct(
                F.lit(kind).alias("kind"),
                F.col(column).cast(_ENTRIES_SCHEMA).alias("entries"),
            )
            for kind, column in ((TEMPERATURE, "temperatures"), (POWER, "voltages"))
        ]
    )
    upload_columns = ["upload_id", "rack_id", "received_at"]
    entries = (
        uploads.where(F.col("rack_id").isNotNull())
        .dropDuplicates(["upload_id"])
        .select(*upload_columns, F.inline(entries_by_kind))
        .select(
            *upload_columns, "kind", F.posexplode("entries").alias("index", "entry")
        )
        .where(F.col("entry").isNotNull())
    )
    events = entries.select(
        "upload_id",
        "kind",
        (F.col("index") + 1).alias("entry_no"),
        "rack_id",
        F.coalesce("entry.ts", "received_at").alias("ts"),
        F.col("entry.ts").isNull().alias("stamped"),
        F.col("entry.measure").alias("temperature"),
        F.col("entry.measure").alias("voltage"),
    )
    return nullify_mismatched_measures(events)
