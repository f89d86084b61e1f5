"""Score documents for toxicity with a convolutional classifier, calibrated by language.

Language is inferred from the text itself, so scores do not depend on any other column.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.arrays import SpanHasher, sizes_to_offsets, concat_ranges
from emberline.llm.convnet import ConvNet, Examples, sigmoid, hash_to_slots, train
from emberline.llm.frames import Batches, with_join_hint, stored, select_texts
from emberline.llm.language import LanguageModel, fit_languages
from emberline.llm.text import Words, chunk_batches, letters_and_digits, tokenize_chunks
from emberline.workspace import release

# The classifier is trained in a single process on untruncated texts, subject to both limits.
MAX_EXAMPLES = 16_000
MAX_EXAMPLE_CHARS = 48_000_000
# Hold out every Nth example from training so that some remain for threshold calibration.
CALIBRATION_STRIDE = 5
# Regularisation strength that shrinks each language's threshold towards the global threshold.
THRESHOLD_SHRINKAGE = 2.0
# Histogram bins per logit unit, which is finer than the threshold search grid.
BINS_PER_LOGIT = 100


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier with per-language thresholds: the logits at which P(toxic) is 0.5."""

    net: ConvNet
    languages: LanguageModel
    thresholds: dict[str, float]
    common_threshold: float

    def judge(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Return the toxicity probability and predicted language of each text."""
        languages = self.languages.infer(texts).main
        thresholds = [
            self.thresholds.get(lang, self.common_threshold) for lang in languages
        ]
        logits = self.net.logits(Words.of(texts, letters_and_digits))
        return sigmoid(logits - thresholds), languages


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_chars: int = MAX_EXAMPLE_CHARS,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a toxicity model on the `docs` whose `toxic` value in `labels` is 0 or 1.

    Only the network is trained on a sample, selected by a hash of `doc_id`: up to half of
    `max_examples` per class and `max_chars` characters in total. The language identifier is fitted
    on all `docs`, labelled or not, and the thresholds on all labelled texts not used for training.

    Calibration restores the original class balance. Exact duplicates and most near-duplicates count
    as one example. Rows with a null id, text or label are not used as examples. If there are no
    examples, every text gets the same low score.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).where(
        F.col("toxic").isin(0, 1)
    )
    class_counts = dict(valid_labels.groupBy("toxic").count().collect())
    sample_df = stored(_sample_examples(docs, valid_labels, max_examples, seed))
    table = _limit_total_chars(sample_df, max_chars)
    release(sample_df)

    slots, distinct_indices, signatures = _encode_examples(table)
    examples = Examples(slots, table["toxic"].to_numpy()[distinct_indices])
    indices_by_label = np.argsort(examples.labels, kind="stable")
    holdout_indices = indices_by_label[CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE]
    train_indices = np.setdiff1d(indices_by_label, holdout_indices)
    net = train(examples, train_indices, seed)

    language_model = fit_languages(docs)
    train_keys = set(
        zip(
            examples.labels[train_indices].tolist(),
            signatures[train_indices].tolist(),
            strict=True,
        )
    )
    histogram = _build_logit_histogram(
        _join_labels(docs, valid_labels), train_keys, net, language_model
    )
    languages, targets, counts = (
        histogram[name].to_numpy() for name in ("lang", "toxic", "count")
    )
    logits = histogram["bin"].to_numpy() / BINS_PER_LOGIT
    class_priors = np.array([class_counts.get(label, 0) for label in (0, 1)]) / sum(
        class_counts.values(), 1
    )
    weights = (
        counts
        * (class_priors * counts.sum())[targets]
        / np.bincount(targets, counts)[targets]
    )
    global_threshold = _fit_threshold(logits, targets, weights, prior=0.0, firmness=0.1)
    thresholds = {}
    for lang in language_model.languages:
        lang_arrays = (
            values[languages == lang] for values in (logits, targets, weights)
        )
        thresholds[lang] = _fit_threshold(
            *lang_arrays, global_threshold, THRESHOLD_SHRINKAGE
        )
    return ToxicityModel(net, language_model, thresholds, global_threshold)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1), `predicted` (1 if score >= 0.5) and `lang_pred` per row.

    Texts are scored in full, and nulls are treated as empty strings. Rows are scored independently
    regardless of id, so duplicate rows get the same score. Other columns are ignored, and empty
    input produces empty output.
    """

    def score_batches(batches: Batches) -> Batches:
        for chunk in chunk_batches(batches):
            scores, languages = model.judge(chunk["text"].to_pylist())
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "score": scores, "lang_pred": languages}
            )

    scored_df = select_texts(docs).mapInArrow(
        score_batches, "doc_id BIGINT, score DOUBLE, lang_pred STRING"
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select("doc_id", "score", predicted, "lang_pred")


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Sample up to `max_examples` labelled texts, each with a pseudorandom sort key, `lot`."""
    sample_key = F.xxhash64(F.lit(seed), "doc_id")
    negatives, positives = (
        labels.where(F.col("toxic") == label)
        .orderBy(sample_key)
        .limit(max_examples // 2)
        for label in (0, 1)
    )
    sample_df = docs.select("doc_id", "text").join(
        F.broadcast(negatives.union(positives)), "doc_id"
    )
    # Keep one example per id, even if the id is duplicated in either table.
    return (
        sample_df.dropna(subset="text")
        .groupBy(F.xxhash64(sample_key).alias("lot"))
        .agg(F.max(F.struct("toxic", "text")).alias("example"))
        .select("lot", "example.*")
    )


def _limit_total_chars(sample_df: DataFrame, max_chars: int) -> pa.Table:
    """Collect examples in `lot` order, up to a total of `max_chars` characters."""
    eligible_df = sample_df.where(F.length("text") <= max_chars)
    sizes = (
        eligible_df.select("lot", F.length("text").alias("chars"))
        .toArrow()
        .sort_by("lot")
    )
    sort_keys = sizes["lot"].to_numpy()[
        np.cumsum(sizes["chars"].to_numpy()) <= max_chars
    ]
    cutoff_key = int(sort_keys[-1]) if len(sort_keys) else 0
    return eligible_df.where(F.col("lot") <= cutoff_key).toArrow().sort_by("lot")


def _encode_examples(
    table: pa.Table,
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Deduplicate by label and signature, and return the hash slots, row indices and signatures."""
    first_by_key: dict[tuple[int, int], tuple[np.ndarray, int]] = {}
    row_offset = 0
    for chunk, words in tokenize_chunks(table.to_batches(), letters_and_digits):
        signatures, slots = _compute_minhash_signatures(words), hash_to_slots(words)
        for i, label in enumerate(chunk["toxic"].to_pylist()):
            start, end = words.bounds[i : i + 2]
            first_by_key.setdefault(
                (label, signatures[i]), (slots[start:end], row_offset + i)
            )
        row_offset += len(chunk)
    examples = first_by_key.values()
    signatures = np.array([signature for _, signature in first_by_key], np.int64)
    return (
        [slots for slots, _ in examples],
        np.array([row for _, row in examples], np.int64),
        signatures,
    )


def _compute_minhash_signatures(words: Words) -> np.ndarray:
    """Return each text's minimum 5-word shingle hash, shared by exact and most near-duplicates."""
    counts = np.maximum(words.sizes - 4, 1)
    starts = concat_ranges(words.bounds[:-1], counts)
    ends = np.repeat(words.bounds[1:], counts)
    hashes = SpanHasher(words.hashes())(starts, np.minimum(starts + 5, ends))
    return np.minimum.reduceat(hashes, sizes_to_offsets(counts)[:-1]).view(np.int64)


def _join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join each `text` to its label. An id with conflicting labels is treated as `toxic`."""
    doc_labels = with_join_hint(
        labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), row_bytes=48
    )
    return (
        docs.select("doc_id", "text")
        .dropna()
        .join(doc_labels, "doc_id")
        .select("toxic", "text")
    )


def _build_logit_histogram(
    labelled_df: DataFrame,
    train_keys: set[tuple[int, int]],
    net: ConvNet,
    language_model: LanguageModel,
) -> pa.Table:
    """Count deduplicated examples by `lang`, `toxic` and logit `bin`.

    Examples whose (label, signature) pair is in `train_keys` are excluded.
    """

    def bin_logits(batches: Batches) -> Batches:
        for chunk, words in tokenize_chunks(batches, letters_and_digits):
            signatures = _compute_minhash_signatures(words)
            columns = {
                "toxic": chunk["toxic"],
                "signature": signatures,
                "lot": chunk["lot"],
                "lang": language_model.infer(chunk["text"].to_pylist()).main,
                "bin": np.rint(net.logits(words) * BINS_PER_LOGIT).astype(np.int64),
            }
            keys = zip(chunk["toxic"].to_pylist(), signatures.tolist(), strict=True)
            yield pa.record_batch(columns).filter(
                [key not in train_keys for key in keys]
            )

    return (
        labelled_df.withColumn("lot", F.xxhash64("text"))
        .mapInArrow(
            bin_logits,
            "toxic INT, signature BIGINT, lot BIGINT, lang STRING, bin BIGINT",
        )
        .groupBy("toxic", "signature")
        .agg(F.min(F.struct("lot", "lang", "bin")).alias("example"))
        .groupBy("example.lang", "toxic", "example.bin")
        .count()
        .toArrow()
        .sort_by([(name, "ascending") for name in ("lang", "toxic", "bin")])
    )


def _fit_threshold(
    logits: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    prior: float,
    firmness: float,
) -> float:
    """Grid-search for the logit threshold that minimises regularised, weighted logistic loss.

    `firmness` is the strength of the L2 penalty on the distance from `prior`.
    """
    candidates = prior + np.arange(-200, 201) / 20
    margins = (logits - candidates[:, None]) * (2 * targets - 1)
    losses = (
        np.logaddexp(0, -margins) @ weights + firmness * (candidates - prior) ** 2 / 2
    )
    return float(candidates[losses.argmin()])
