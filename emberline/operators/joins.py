"""Join a DataFrame to a lookup table that has one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Add the non-key columns of `lookup_df` to `df` using a null-safe join on `keys`.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. In a plain equi-join, a `lookup_df` that was just aggregated by these keys does not.
    Null-safe join keys force a separate shuffle for it.
    """
    key_aliases = {key: f"_of_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())
