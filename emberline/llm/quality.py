"""Score document quality by perplexity under a language model trained on trusted text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.frames import IDENTITY, doc_key, stored
from emberline.llm.kneser_ney import compute_log_likelihoods, train_model
from emberline.operators.joins import lookup_join

KEEP_QUANTILE = 0.9
# Thresholds are quantized to this many steps per unit of log-perplexity, so an exact quantile only
# has to count roughly ten thousand distinct values, however many documents a language has.
GRID_STEPS = 1000


def compute_held_out_likelihoods(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Run `compute_log_likelihoods` out of fold, for `docs` that include the `trusted` texts.

    A model memorizes its training texts, which would inflate their likelihoods and shift every
    threshold. To avoid this leakage, both inputs are split into two folds by text hash, and each
    fold is scored by a model trained on the other.
    """
    fold_col = F.pmod(F.xxhash64("text"), F.lit(2))
    fold_results = []
    for fold in (0, 1):
        model = train_model(trusted.where(fold_col != fold))
        fold_results.append(
            compute_log_likelihoods(docs.where(fold_col == fold), model)
        )
        model.discard()
    return DataFrame.union(*fold_results)


def evaluate_quality(
    docs: DataFrame, likelihoods: DataFrame, keep_quantile: float = KEEP_QUANTILE
) -> DataFrame:
    """Flag the documents to keep using a per-language perplexity threshold.

    Returns `doc_id`, `lang`, `tokens`, `perplexity`, `threshold` and `keep` for each input row.

    The threshold is the lowest grid value that at least `keep_quantile` of the language's documents
    do not exceed, computed without sampling. Documents at or below it are kept. A null `lang` is
    treated as its own language. `likelihoods` is the output of `compute_log_likelihoods` or
    `compute_held_out_likelihoods`.

    Text is never truncated. A null or empty text has no perplexity and is not kept. Each text is
    scored independently, even if its `doc_id` is null or not unique, and duplicate rows get the
    same result. Other columns are ignored, and an empty input returns no rows.
    """
    entropy = -F.col("log_likelihood") / F.col("tokens")
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"), doc_key().alias("doc_key"), "lang"
    )
    scored = stored(
        lookup_join(keyed_docs, likelihoods, IDENTITY, "left").select(
            "doc_id",
            "lang",
            F.zeroifnull("tokens").alias("tokens"),
            F.exp(entropy).alias("perplexity"),
            F.ceil(entropy * GRID_STEPS).alias("step"),
        )
    )
    quantile = F.expr(
        f"percentile_disc({float(keep_quantile)}) WITHIN GROUP (ORDER BY step)"
    )
    thresholds = scored.groupBy("lang").agg(quantile.alias("last_step"))
    return lookup_join(scored, thresholds, ["lang"], "left").select(
        "doc_id",
        "lang",
        "tokens",
        "perplexity",
        F.exp(F.col("last_step") / GRID_STEPS).alias("threshold"),
        F.coalesce(F.col("step") <= F.col("last_step"), F.lit(False)).alias("keep"),
    )
