"""Convert pairs of chosen and rejected conversations into preference training examples.

Uses only built-in Spark functions. The text of normal-sized pairs is shuffled once. A pair that is
too long for one task has its turns indexed by a distributed sort and is split into parts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.operators.joins import lookup_join
from emberline.workspace import materialized, release, materialize_and_release

SIDES = ("chosen", "rejected")

# Maximum number of turns per side in one output row.
PART_TURNS = 2048


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering a turn. Defaults to the ChatML format.

    `marker_start` is the prefix of the special tokens. In roles and texts it is escaped as
    `defused`, so that a message cannot inject an end-of-turn token.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    marker_start: str = "<|im_"
    defused: str = "< |im_"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"


def format_preferences(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """Build one preference training example per `pair_id`.

    Input rows also have `side` (chosen or rejected), `turn`, `role` and `text`.

    The `prompt` is the common prefix of both sides, matched on role and text, and is `prompt_turns`
    turns long. The rest of each side is its completion, `chosen` or `rejected`. The loss masks,
    `chosen_mask` and `rejected_mask`, are run-length encoded: each run has a length in code points
    (`chars`) and a `loss` flag. Loss applies to the trained role's text and end tokens, never to
    the prompt. A pair is `usable` if both completions contribute to the loss, which excludes
    identical and one-sided pairs.

    An example is one row unless a side has more than `part_turns` turns. It is then split into
    `parts` rows; concatenate their texts and masks in order of the 0-based `part` to rebuild it.

    Turns are ordered by number (nulls last), then by role and text. Duplicate rows are dropped. A
    null role is treated as unknown and a null text as empty. Text is never truncated. Rows without
    a `pair_id` or a valid `side` are dropped. Other columns are ignored, and an empty input returns
    no rows.
    """
    if part_turns < 1:
        raise ValueError("part_turns must be positive")
    entries = _build_turn_entries(turns, template)
    turn_counts = entries.groupBy("pair_id").count()
    long_pairs = materialized(
        turn_counts.where(F.col("count") > part_turns).select("pair_id")
    )

    def compare_as_single_part(short_entries: DataFrame) -> DataFrame:
        compared = _compare_sides(
            short_entries.withColumn("part", F.lit(0)), template, part_turns
        )
        return compared.withColumn("parts", F.lit(1))

    if long_pairs.isEmpty():
        parts = compare_as_single_part(entries)
        release(long_pairs)
    else:
        long_pair_parts = _compare_sides_in_parts(
            entries.join(long_pairs, "pair_id", "left_semi"), template, part_turns
        )
        parts = compare_as_single_part(
            entries.join(long_pairs, "pair_id", "left_anti")
        ).unionByName(long_pair_parts)
    return _render_examples(parts, template, part_turns)


def _build_turn_entries(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Convert each turn to an `entry` struct that sorts in conversation order."""

    def escape_special_tokens(col_name: str, default: str) -> Column:
        value = F.coalesce(col_name, F.lit(default))
        return F.replace(
            value, F.lit(template.marker_start), F.lit(template.defused)
        ).alias(col_name)

    message = F.struct(
        escape_special_tokens("role", template.unknown_role),
        escape_special_tokens("text", ""),
    ).alias("message")
    entry = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", message).alias(
        "entry"
    )
    is_paired = F.col("pair_id").isNotNull() & F.col("side").isin(*SIDES)
    return turns.where(is_paired).select("pair_id", "side", entry)


def _compare_sides(
    entries: DataFrame, template: ChatTemplate, part_turns: int
) -> DataFrame:
    """Collect and compare both sides' messages for each pair and `part`.

    Adds the index of the first differing turn (`fork`) and of each side's last trained-role turn.
    Indices are 0-based within the whole conversation, and null if the part has no such turn.
    """
    part_offset = F.col("part").cast("long") * part_turns

    def collect_messages(side: str) -> Column:
        side_entries = F.collect_set(F.when(F.col("side") == side, F.col("entry")))
        return F.sort_array(side_entries)["message"].alias(side)

    def get_index_if_trained(turn: Column, index: Column) -> Column:
        return F.when(turn["role"] == template.trained_role, part_offset + index)

    turns_match = F.zip_with(
        *SIDES, lambda chosen, rejected: chosen.eqNullSafe(rejected)
    )
    index_cols = {
        f"last_{side}": F.array_max(F.transform(side, get_index_if_trained))
        for side in SIDES
    }
    index_cols["fork"] = (
        part_offset + F.nullifzero(F.array_position(turns_match, False)) - 1
    )
    return (
        entries.groupBy("pair_id", "part")
        .agg(*map(collect_messages, SIDES))
        .withColumns(index_cols)
    )


def _compare_sides_in_parts(
    entries: DataFrame, template: ChatTemplate, part_turns: int
) -> DataFrame:
    """Apply `_compare_sides` in parts to pairs of any length, aggregating the indices per pair."""
    range_partitioned = entries.distinct().repartitionByRange(
        "pair_id", "side", "entry"
    )
    with_range_id = materialized(
        range_partitioned.withColumn("range", F.spark_partition_id())
    )
    keys = ["pair_id", "side", "range"]
    running_count = F.sum("count").over(
        Window.partitionBy("pair_id", "side").orderBy("range")
    )
    offsets = (
        with_range_id.groupBy(*keys)
        .count()
        .select(*keys, (running_count - F.col("count")).alias("start"))
    )
    turn_index = (
        F.col("start")
        + F.row_number().over(Window.partitionBy(*keys).orderBy("entry"))
        - 1
    )
    with_part = lookup_join(with_range_id, offsets, keys).withColumn(
        "part", F.floor(turn_index / part_turns)
    )
    parts = materialize_and_release(
        with_range_id, _compare_sides(with_part, template, part_turns)
    )

    pair_stats = parts.groupBy("pair_id").agg(
        F.count("*").alias("parts"),
        F.min("fork").alias("fork"),
        *[F.max(f"last_{side}").alias(f"last_{side}") for side in SIDES],
    )
    return lookup_join(parts.select("pair_id", "part", *SIDES), pair_stats, ["pair_id"])


def _render_examples(
    parts: DataFrame, template: ChatTemplate, part_turns: int
) -> DataFrame:
    """Render the turns before `fork` as the prompt and the rest as completions with loss masks."""

    def render_header(turn: Column) -> Column:
        return F.concat(
            F.lit(template.before_role), turn["role"], F.lit(template.after_role)
        )

    def render_body(turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(template.after_text))

    def render_turns(turns: Column) -> Column:
        return F.array_join(
            F.transform(turns, lambda t: F.concat(render_header(t), render_body(t))), ""
        )

    def build_loss_mask(turn: Column) -> Column:
        segments = (
            (render_header(turn), F.lit(False)),
            (render_body(turn), turn["role"] == template.trained_role),
        )
        return F.array(
            *[
                F.struct(F.length(text).alias("chars"), loss.alias("loss"))
                for text, loss in segments
            ]
        )

    fork = F.col("fork")
    part = F.col("part").cast("long")
    prompt_turns = F.col("prompt_turns")
    turns_before_fork = F.when(
        fork.isNotNull(), F.greatest(fork - part * part_turns, F.lit(0))
    )
    chosen, rejected = completions = [
        F.slice(side, prompt_turns + 1, F.size(side)) for side in SIDES
    ]
    both_have_loss = (F.col("last_chosen") >= fork) & (F.col("last_rejected") >= fork)
    return parts.withColumn(
        "prompt_turns", F.least(turns_before_fork, F.size("chosen")).cast("int")
    ).select(
        "pair_id",
        prompt_turns,
        render_turns(F.slice("chosen", 1, prompt_turns)).alias("prompt"),
        *[
            render_turns(completion).alias(side)
            for side, completion in zip(SIDES, completions, strict=True)
        ],
        F.flatten(F.transform(chosen, build_loss_mask)).alias("chosen_mask"),
        F.flatten(F.transform(rejected, build_loss_mask)).alias("rejected_mask"),
        F.coalesce(both_have_loss, F.lit(False)).alias("usable"),
        part,
        F.col("parts").cast("long"),
    )
