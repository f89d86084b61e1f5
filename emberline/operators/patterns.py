"""Find consecutive rows that match a sequence of named steps within a time bound."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.times import is_gap_below
from emberline.operators.timeline import Timeline


@dataclass(frozen=True)
class Pattern:
    """Consecutive steps, each with a name and a condition on one row (None accepts any row).

    Matching requires strict contiguity within a key, and matches may overlap. The last
    row must be less than `within` after the first.
    """

    steps: Mapping[str, Column | None]
    within: timedelta | None = None

    def __post_init__(self) -> None:
        if not self.steps:
            raise ValueError("a pattern needs at least one step")


def match_pattern(
    df: DataFrame,
    pattern: Pattern,
    keys: Sequence[str],
    order: Sequence[str],
    capture: Sequence[str] | None = None,
) -> DataFrame:
    """Return the matches of `pattern` in `df`, with keys, order columns and one struct per step.

    The first order column is the event time. Rows are deduplicated on `keys` and `order`. A match
    takes the order columns of its last row, so matches can be the input of another pattern.
    The structs hold the order columns and the `capture` columns, by default the whole payload.
    """
    timeline = Timeline.of(df, keys, order, has_copies=True)
    return find_matches(timeline, pattern, capture).frame(*keys, *order, *pattern.steps)


def find_matches(
    timeline: Timeline, pattern: Pattern, capture: Sequence[str] | None = None
) -> Timeline:
    """Keep the rows that complete a match; see `mark_matches` for their columns."""
    marked = mark_matches(timeline, pattern, capture)
    return marked.where("matched").select(*timeline.payload, *pattern.steps)


def mark_matches(
    timeline: Timeline, pattern: Pattern, capture: Sequence[str] | None = None
) -> Timeline:
    """Add one struct per step and a `matched` flag that is true if the row completes a match.

    The structs hold the order columns and the `capture` columns, by default the whole payload.
    """
    step_names = list(pattern.steps)
    conflicting_cols = {*step_names, "matched"}.intersection(timeline.rows.columns)
    if conflicting_cols:
        raise ValueError(
            f"the input already has columns named {sorted(conflicting_cols)}"
        )
    fields = [*timeline.order, *(timeline.payload if capture is None else capture)]

    # Evaluate conditions as flags before the shuffle, so their input columns need not be shuffled.
    flags, flag_by_step = _build_flag_columns(pattern)
    lagged = timeline.with_columns(**flags).lag(step_names[-2::-1], [*fields, *flags])
    lagged = lagged.with_columns(**{step_names[-1]: F.struct(*fields, *flags)})

    conditions = [F.col(name)[flag] for name, flag in flag_by_step.items()]
    start_time = F.col(step_names[0])[timeline.order[0]]
    end_time = F.col(timeline.order[0])
    if pattern.within is not None:
        conditions.append(is_gap_below(start_time, end_time, pattern.within))
    matched = F.coalesce(reduce(and_, conditions, start_time.isNotNull()), F.lit(False))
    structs = [
        F.struct(*[F.col(name)[field].alias(field) for field in fields]).alias(name)
        for name in step_names
    ]
    return lagged.select(*timeline.payload, *structs, matched.alias("matched"))


def _build_flag_columns(pattern: Pattern) -> tuple[dict[str, Column], dict[str, str]]:
    """Return one flag column per distinct condition, and a mapping from step name to flag name."""
    flags: dict[str, Column] = {}
    flag_by_step: dict[str, str] = {}
    for name, condition in pattern.steps.items():
        if condition is not None:
            reusable_flags = (
                flag for flag, existing in flags.items() if existing is condition
            )
            flag_by_step[name] = next(reusable_flags, f"_fits_{len(flags)}")
            flags[flag_by_step[name]] = condition
    return flags, flag_by_step
