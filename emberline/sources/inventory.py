"""Enrich rows with attributes from the rack inventory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of salt values used to spread one rack's rows across partitions in a streaming join.
STREAM_SALTS = 32
BROADCAST_BYTES = 32 << 20


def with_rack_columns(rows: DataFrame, racks: DataFrame, *columns: str) -> DataFrame:
    """Left join the inventory's `columns` on `rack_id`. They are null for unmatched racks.

    The inventory grows with the fleet, so Spark decides whether to broadcast it based on its size.
    If it does not, adaptive query execution (AQE) splits skewed partitions. Stateful streams run
    without AQE, so streams measure the inventory and use a salted join if it is large.
    """
    inventory = racks.select("rack_id", *columns)
    if not rows.isStreaming:
        return rows.join(inventory, "rack_id", "left")
    (size_bytes,) = inventory.agg(
        F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()
    if (size_bytes or 0) <= BROADCAST_BYTES:
        return rows.join(F.broadcast(inventory), "rack_id", "left")
    salted_rows = rows.withColumn("_salt", F.pmod(F.hash("seq"), F.lit(STREAM_SALTS)))
    salted_inventory = inventory.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(STREAM_SALTS - 1)))
    )
    return salted_rows.join(
        salted_inventory.hint("merge"), ["rack_id", "_salt"], "left"
    ).drop("_salt")
