"""Use plain Python functions as step conditions and to map matches to records.

Prefer Column expressions, which are faster. Where they do not suffice, these adapters call a
function with one pandas DataFrame per batch of rows. Each step's fields are flattened into
columns named like `first_voltage`.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BatchFunction = Callable[[pd.DataFrame], pd.DataFrame]
StepFunction = Callable[[pd.DataFrame, list[pd.DataFrame]], pd.Series]


def make_udf_condition(
    predicate: Callable[[pd.DataFrame], pd.Series], columns: Sequence[str]
) -> Column:
    """Build a step condition from a pandas predicate on `columns` that returns a Boolean per row."""
    return F.pandas_udf(lambda pdf: predicate(pdf), "boolean")(F.struct(*columns))


def make_iterative_condition(predicate: StepFunction, steps: Iterable[str]) -> Column:
    """Build a condition that is true if `predicate` accepts each of a match's `steps` in order.

    The predicate receives the current step's events and a list of the previous steps' events, all
    sharing one index. Once it rejects a match, that match's remaining steps are not evaluated.
    """

    def evaluate_steps(events: Sequence[pd.DataFrame]) -> pd.Series:
        candidates = events[0].index
        for step_index in range(len(events)):
            *previous, current = (
                step.loc[candidates] for step in events[: step_index + 1]
            )
            candidates = candidates[predicate(current, previous).to_numpy(bool)]
        return pd.Series(events[0].index.isin(candidates))

    return F.pandas_udf(lambda *events: evaluate_steps(events), "boolean")(*steps)


def map_matches(matches: DataFrame, func: BatchFunction, schema: str) -> DataFrame:
    """Append the `schema` columns computed by `func`, which must return one record per match."""
    record = F.pandas_udf(lambda pdf: func(pdf), schema)(
        F.struct(*_flatten_columns(matches))
    )
    return matches.withColumn("_record", record).select(*matches.columns, "_record.*")


def flat_map_matches(
    matches: DataFrame,
    func: BatchFunction,
    schema: str,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Map each match to zero or more records of `schema`, preceded by its `passthrough_cols`.

    The index of the DataFrame returned by `func` identifies each record's source match.
    """
    record_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(record_schema)
    passthrough_names = list(passthrough_cols)

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = func(batch.to_pandas())
            passthrough = batch.select(passthrough_names).take(
                records.index.to_numpy("int64")
            )
            generated = pa.RecordBatch.from_pandas(
                records, arrow_schema, preserve_index=False
            )
            yield pa.record_batch(
                passthrough.columns + generated.columns,
                passthrough_names + arrow_schema.names,
            )

    output_schema = StructType(
        [*(matches.schema[name] for name in passthrough_cols), *record_schema]
    )
    return matches.select(*_flatten_columns(matches)).mapInArrow(
        expand_batches, output_schema
    )


def _flatten_columns(matches: DataFrame) -> list[Column]:
    columns = []
    for field in matches.schema:
        if isinstance(field.dataType, StructType):
            step = F.col(field.name)
            columns += [
                step[name].alias(f"{field.name}_{name}")
                for name in field.dataType.names
            ]
        else:
            columns.append(F.col(field.name))
    return columns
