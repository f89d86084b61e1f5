"""Mix the sources of a corpus to target weights by systematic sampling.

Within each source, the documents' expected copy counts form a cumulative sum that starts at a random
offset. A document is emitted once for each integer its interval crosses. Documents are sorted by
size, so a source's sampled word count differs from its target by less than its longest document.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.llm.frames import doc_key, stored, make_unique_column_name
from emberline.llm.text import count_words
from emberline.operators.joins import lookup_join
from emberline.operators.ranks import with_row_number
from emberline.operators.timeline import Timeline
from emberline.workspace import release

# Takes a DataFrame with one row per `source` and adds a `weight` column.
WeightFunction = Callable[[DataFrame], DataFrame]

# Documents with the same source and size, such as mass duplicates, are salted to avoid skew.
SALT_BUCKETS = 1024

# Fixed-point sums are order-independent, which keeps reruns and retries deterministic.
_DECIMAL_TYPE = "decimal(27, 12)"


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Weight sources by name, with None for the null source. Unlisted sources get weight 0."""
    names = [source for source in weights if source is not None]
    values = [float(weights[name]) for name in names]

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_map = F.map_from_arrays(
            F.lit(names).cast("array<string>"), F.lit(values)
        )
        source = F.col("source")
        weight = F.when(source.isNull(), float(weights.get(None, 0))).otherwise(
            weight_map[source]
        )
        return sources.withColumn("weight", F.zeroifnull(weight))

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        keyed = sources.withColumns(
            {"corpus": F.lit(0), "unnamed": F.col("source").isNull()}
        )
        ranked = with_row_number(
            Timeline.of(keyed, ["corpus"], ["unnamed", "source"]), "place"
        )
        weight = F.get(
            F.lit([float(value) for value in weights]),
            (F.col("place") - 1) % len(weights),
        )
        return ranked.frame(*sources.columns, weight.alias("weight"))

    return add_weights


def compute_source_targets(
    sources: DataFrame, total_share: float, max_repeats: float
) -> DataFrame:
    """Add each source's `target` word count, given its `source_size` and `weight`.

    A budget of `total_share` times the total size is allocated by weight. Targets are capped at
    `max_repeats` times the source's size, and the excess is redistributed until none exceeds its cap.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * float(max_repeats)
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining_budget, uncapped_weight, num_capped = sources.agg(
            F.sum(size) * float(total_share)
            - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(is_capped),
        ).first()
        if not uncapped_weight or num_capped == prev_num_capped:
            return sources.withColumn("target", F.least(weight * words_per_weight, cap))
        words_per_weight = max(words_per_weight, remaining_budget / uncapped_weight)
        prev_num_capped = num_capped


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    total_share: float,
    max_repeats: float,
    seed: int = 0,
) -> DataFrame:
    """Return each row's `doc_id`, `source`, `size`, `source_size`, `target` and `copies` to emit.

    Sizes are word counts of the full text, split on ASCII whitespace; see `compute_source_targets`
    for targets. Null is treated as a regular source. Null texts and texts without words are never
    sampled. Duplicate rows and rows with a null id count as separate documents. Documents of equal
    size are ordered by a seeded hash. Other columns are not read, and empty input gives empty output.
    """
    projected_docs = docs.select("doc_id", "source", "text")
    planned_docs, plan_col = _with_copies(
        projected_docs, weight_fn, total_share, max_repeats, seed
    )
    return planned_docs.select("doc_id", "source", f"{plan_col}.*")


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    total_share: float,
    max_repeats: float,
    seed: int = 0,
) -> DataFrame:
    """Emit each row of `docs` as many times as `plan_mix` specifies, with a 1-based `copy` number.

    An existing `copy` column is preserved, and the new column's name is prefixed with an underscore.
    """
    planned_docs, plan_col = _with_copies(
        docs, weight_fn, total_share, max_repeats, seed
    )
    copies = F.col(plan_col)["copies"]
    copy_number = F.explode(F.sequence(F.lit(1), copies))
    return (
        planned_docs.where(copies > 0)
        .withColumn(make_unique_column_name(docs, "copy"), copy_number)
        .drop(plan_col)
    )


def _with_copies(
    docs: DataFrame,
    weight_fn: WeightFunction,
    total_share: float,
    max_repeats: float,
    seed: int,
) -> tuple[DataFrame, str]:
    """Return `docs` with the sampling plan added as a struct column, and that column's name.

    To avoid a single window partition per source, the prefix sum is computed at three levels: the
    distinct sizes within a source, the salt buckets within a size, and the documents within a bucket.
    """
    doc_hash = F.xxhash64(F.lit(seed), doc_key())
    bucket_key = (
        "source",
        F.arrow_udf(count_words, "long")("text").alias("size"),
        F.pmod(doc_hash, F.lit(SALT_BUCKETS)).alias("salt"),
    )
    size, count = F.col("size"), F.col("count")
    bucket_counts = stored(
        docs.select(*bucket_key).groupBy("source", "size", "salt").count()
    )
    size_counts = stored(
        bucket_counts.groupBy("source", "size").agg(F.sum(count).alias("count"))
    )
    sources = stored(
        weight_fn(
            size_counts.groupBy("source").agg(F.sum(size * count).alias("source_size"))
        )
    )

    sampling_rate = F.when(size > 0, F.col("target") / F.col("source_size")).otherwise(
        0
    )
    random_offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(10**9)) / 10**9
    expected_copies = (F.col("expected") * count.cast("decimal(15, 0)")).cast(
        _DECIMAL_TYPE
    )
    size_offset = random_offset.cast(_DECIMAL_TYPE) + _exclusive_prefix_sum(
        expected_copies, ["source"], ["size"]
    )
    size_starts = (
        lookup_join(
            size_counts,
            compute_source_targets(sources, total_share, max_repeats),
            ["source"],
        )
        .withColumn("expected", sampling_rate.cast("decimal(22, 12)"))
        .withColumn("start", size_offset)
        .drop("count")
    )
    bucket_offset = F.col("start") + _exclusive_prefix_sum(
        expected_copies, ["source", "size"], ["salt"]
    )
    bucket_col, plan_col, order_col = (
        make_unique_column_name(docs, name) for name in ("cell", "plan", "order")
    )
    bucket_starts = stored(
        lookup_join(bucket_counts, size_starts, ["source", "size"]).select(
            F.struct("source", "size", "salt").alias(bucket_col),
            F.struct(
                "source_size", "target", "expected", bucket_offset.alias("start")
            ).alias(plan_col),
        )
    )
    release(bucket_counts, size_counts, sources)

    plan = F.col(plan_col)
    start = plan["start"] + _exclusive_prefix_sum(
        plan["expected"], [bucket_col], [order_col, "doc_id"]
    )
    copies = (
        (F.floor(start + plan["expected"]) - F.floor(start)).cast("int").alias("copies")
    )
    source_totals = [plan[field].alias(field) for field in ("source_size", "target")]
    planned_docs = (
        docs.withColumns({bucket_col: F.struct(*bucket_key), order_col: doc_hash})
        .join(bucket_starts.hint("shuffle_hash"), bucket_col, "left")
        .withColumn(
            plan_col,
            F.struct(F.col(bucket_col)["size"].alias("size"), *source_totals, copies),
        )
    )
    return planned_docs.drop(bucket_col, order_col), plan_col


def _exclusive_prefix_sum(
    value: Column, partition_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.zeroifnull(F.sum(value).over(window)).cast(_DECIMAL_TYPE)
