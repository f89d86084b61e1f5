"""Predefined queries that run the text operators on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.decontamination import build_contamination_report
from emberline.llm.frames import with_join_hint
from emberline.llm.language import fit_languages, identify_languages
from emberline.llm.mixing import plan_mix, cyclic_weights
from emberline.llm.neighbours import find_nearest_neighbours
from emberline.llm.quality import compute_held_out_likelihoods, evaluate_quality
from emberline.llm.simhash import find_near_duplicate_groups
from emberline.llm.suffixes import remove_duplicate_spans
from emberline.llm.tables import load
from emberline.llm.toxicity import fit_toxicity, score_toxicity
from emberline.llm.wrappers import extract_main_text, induce_wrappers

# Default data mix: source weights (assigned cyclically), size relative to the corpus, and the
# limit on how often a source may be repeated.
MIX_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MIX_REPEATS = 2


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size and the number of words it contributes to the default mix."""
    docs = load(spark, data_dir, "documents")
    plan = plan_mix(docs, cyclic_weights(MIX_WEIGHTS), MIX_SHARE, MIX_REPEATS)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained with one of five folds held out."""
    docs = load(spark, data_dir, "documents")
    is_held_out = _in_fold(0, of=5)
    model = fit_toxicity(
        docs.where(~is_held_out), load(spark, data_dir, "labels").where(~is_held_out)
    )
    scores = score_toxicity(docs, model)
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "lang_pred"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector whose id is divisible by 50, find the five nearest of all other vectors."""
    vectors = load(spark, data_dir, "embeddings")
    result = find_nearest_neighbours(
        vectors.where(F.col("vec_id") % 50 == 0), vectors, count=5
    )
    return result.neighbours.withColumns(
        {
            "measured_recall": F.lit(result.measured_recall),
            "window_share": F.lit(result.window_share),
        }
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = load(spark, data_dir, "pages")
    return extract_main_text(pages, induce_wrappers(pages))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(load(spark, data_dir, "documents"))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and keep flag, training on other documents labelled good."""
    docs = load(spark, data_dir, "documents")
    trusted_ids = (
        load(spark, data_dir, "labels").where(F.col("quality") == 1).select("doc_id")
    )
    trusted = docs.join(
        with_join_hint(trusted_ids, row_bytes=16), "doc_id", "left_semi"
    )
    return evaluate_quality(docs, compute_held_out_likelihoods(docs, trusted))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated with benchmark items, and with which ones."""
    docs = load(spark, data_dir, "documents")
    return build_contamination_report(docs, load(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen spans of 50 or more words from each document and report the removals."""
    return remove_duplicate_spans(load(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages with a model trained with one of four folds held out."""
    docs = load(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, fit_languages(docs.where(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "proportions"
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
