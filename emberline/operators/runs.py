"""Group consecutive rows into runs of any length, starting a new run where a condition holds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberline.operators.folds import nearest_non_null_fold
from emberline.operators.ranks import with_row_number
from emberline.operators.timeline import Timeline


def label_runs(timeline: Timeline, is_run_start: Column, **labels: Column) -> Timeline:
    """Forward-fill the non-null `labels` from each run's first row, for use as grouping keys."""
    start_labels = {name: F.when(is_run_start, value) for name, value in labels.items()}
    filled = timeline.before(
        **{name: nearest_non_null_fold(value) for name, value in start_labels.items()}
    )
    return filled.with_columns(
        **{name: F.coalesce(value, name) for name, value in start_labels.items()}
    )


def number_within_runs(
    timeline: Timeline, is_run_start: Column, output_col: str
) -> Timeline:
    """Add a 1-based row number within each run."""
    labelled = label_runs(
        with_row_number(timeline, "_row_no"), is_run_start, _start_no=F.col("_row_no")
    )
    run_row_number = F.col("_row_no") - F.col("_start_no") + 1
    return labelled.select(*timeline.payload, run_row_number.alias(output_col))
