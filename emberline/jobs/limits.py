"""Maintain the history of per-rack thresholds."""

from pyspark.sql import DataFrame

from emberline.analysis.limits import HISTORY_SCHEMA, build_limit_history
from emberline.operators.joins import lookup_join
from emberline.sinks.versioned import rack_bucketed_table
from emberline.sources.tables import SCHEMAS
from emberline.workspace import materialized, scratch


def merge_limit_changes(changes: DataFrame, output_path: str) -> DataFrame:
    """Merge changes, including backdated ones, into `history` under `output_path` and return it.

    The full change log is stored alongside the history, because a no-op change can take effect
    when an earlier change arrives late. Only the racks in `changes` are recomputed.
    """
    spark = changes.sparkSession
    change_log = rack_bucketed_table(
        spark, f"{output_path}/changes", SCHEMAS["rack_limits"]
    )
    history = rack_bucketed_table(spark, f"{output_path}/history", HISTORY_SCHEMA)
    change_log.upsert(changes, ["change_id"])
    affected_rack_changes = lookup_join(
        change_log.read(), changes.select("rack_id").distinct(), ["rack_id"]
    )
    with scratch(spark):
        history.upsert(
            materialized(build_limit_history(affected_rack_changes)), ["rack_id"]
        )
    return history.read()
