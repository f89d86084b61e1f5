"""Identify the languages of documents, and their proportions, with a mixture model.

Each word is assumed to come from one language, with a likelihood given by its character n-grams.
Expectation-maximization (EM) estimates the proportions. Languages are then selected greedily in
descending order of proportion, as long as each improves the penalized likelihood. This follows Lui,
Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual Documents" (2014).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.arrays import (
    HASH_BASE,
    sizes_to_offsets,
    to_list_array,
    concat_ranges,
)
from emberline.llm.frames import Batches, sum_partition_arrays, select_texts
from emberline.llm.text import Words, chunk_batches, letters, tokenize_chunks

UNDETERMINED = "und"

LONGEST_NGRAM = 4
BUCKET_BITS = 17
# The model has one set of buckets per language and is sent to every task, so cap it at 128 MB.
MAX_LANGUAGES = 256
# Fraction of a language's probability mass that is distributed uniformly over all n-grams.
SMOOTHING = 0.05
# Lower bound on a word's likelihood in any language, relative to its most likely language.
LEAST_LIKELIHOOD = 1e-4
EM_ITERATIONS = 12
# Each additional language must raise the log-likelihood by this plus half the log of the word count.
LANGUAGE_PENALTY = 10.0

# Each distinct word is scored once per chunk, so larger chunks avoid more duplicate work.
_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class Mixtures:
    """Each text's main language, that language's proportion, and all proportions in `shares`.

    `shares` has one column per trained language, plus a final column for words that match none.
    """

    main: np.ndarray
    score: np.ndarray
    shares: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability ratios against a uniform distribution, by hashed n-gram and language."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    def infer(self, texts: Sequence[str | None]) -> Mixtures:
        """Infer the language mixture of each text independently."""
        shares = np.zeros((len(texts), len(self.languages) + 1))
        main_ids = np.full(len(texts), len(self.languages))
        valid_indices = [i for i, text in enumerate(texts) if _has_letter(text)]
        if valid_indices and self.languages:
            words = Words.of([texts[i] for i in valid_indices], letters)
            log_ratios = self._word_evidence(words)
            shares[valid_indices] = _select_languages(
                _compute_likelihoods(log_ratios), words.sizes
            ).T
            # Fall back to the closest language for texts that match none.
            closest_ids = np.add.reduceat(log_ratios, words.bounds[:-1], axis=1).argmax(
                axis=0
            )
            known_shares = shares[valid_indices, :-1]
            main_ids[valid_indices] = np.where(
                known_shares.any(axis=1), known_shares.argmax(axis=1), closest_ids
            )
        labels = np.array([*self.languages, UNDETERMINED], object)
        return Mixtures(labels[main_ids], shares[:, :-1].max(axis=1, initial=0), shares)

    def _word_evidence(self, words: Words) -> np.ndarray:
        """Return log-likelihood ratios by language and word, averaged over the n-gram lengths."""
        unique_indices, inverse_indices = _factorize_keys(words.hashes())
        buckets, lengths = _ngram_buckets(words, unique_indices)
        char_scores = (
            sum(self.log_ratios.take(row, axis=0) for row in buckets) / LONGEST_NGRAM
        )
        word_scores = np.add.reduceat(char_scores, sizes_to_offsets(lengths)[:-1])
        return word_scores.T.take(inverse_indices, axis=1)


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Fit a model from the character n-gram counts of `text`, grouped by `lang`.

    Rows with a null in either column are skipped, as are `und` and languages without any letters.
    """
    labeled_docs = docs.select("lang", "text").where(F.col("lang") != UNDETERMINED)
    lang_rows = (
        labeled_docs.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    lang_to_id = {lang: lang_id for lang_id, (lang,) in enumerate(sorted(lang_rows))}
    shape = (len(lang_to_id), 1 << BUCKET_BITS)

    def count_ngrams(batches: Batches) -> np.ndarray:
        counts = np.zeros(shape[0] * shape[1])
        for chunk, words in tokenize_chunks(batches, letters, _CHUNK_BYTES):
            lang_ids = np.repeat(
                [lang_to_id[label] for label in chunk["lang"].to_pylist()], words.sizes
            )
            unique_indices, inverse_indices = _factorize_keys(
                words.hashes() + lang_ids.astype(np.uint64)
            )
            buckets, lengths = _ngram_buckets(words, unique_indices)
            row_starts = np.repeat(lang_ids[unique_indices] << BUCKET_BITS, lengths)
            frequencies = np.repeat(np.bincount(inverse_indices), lengths).astype(float)
            for row in buckets:
                np.add.at(counts, row_starts + row, frequencies)
        return counts

    counts = sum_partition_arrays(labeled_docs, count_ngrams, shape)
    has_ngrams = counts.any(axis=1)
    ratios = counts[has_ngrams] / counts[has_ngrams].mean(axis=1, keepdims=True)
    log_ratios = np.log((1 - SMOOTHING) * ratios + SMOOTHING).T.astype(
        np.float32, order="C"
    )
    return LanguageModel(
        tuple(lang for lang in lang_to_id if has_ngrams[lang_to_id[lang]]), log_ratios
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred`, its proportion as `score`, and all `proportions` for each row.

    `proportions` lists the selected languages, with `und` for words that match none. If a text is
    null or has no letters, or the model has no languages, the result is `und` with score 0 and no
    proportions. Ties are broken by language sort order. Each row is classified independently on its
    full text, regardless of its id. Other columns are not read, and empty input gives empty output.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)

    def predict_batches(batches: Batches) -> Batches:
        for chunk in chunk_batches(batches, _CHUNK_BYTES):
            mixtures = model.infer(chunk["text"].to_pylist())
            selected = mixtures.shares > 0
            fields = [
                pa.array(labels[selected.nonzero()[1]], pa.string()),
                mixtures.shares[selected],
            ]
            proportions = pa.StructArray.from_arrays(fields, ["lang", "share"])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "lang_pred": mixtures.main,
                    "score": mixtures.score,
                    "proportions": to_list_array(selected.sum(axis=1), proportions),
                }
            )

    return select_texts(docs).mapInArrow(
        predict_batches,
        "doc_id BIGINT, lang_pred STRING, score DOUBLE,"
        " proportions ARRAY<STRUCT<lang: STRING, share: DOUBLE>>",
    )


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Sequence[str] | None = None,
    least_share: float = 0.5,
) -> DataFrame:
    """Filter to rows whose main language is in `wanted` with a proportion of at least `least_share`.

    `wanted` defaults to all of the model's languages. Null texts and texts without letters are
    always dropped; if the model has no languages, all other rows are kept. Rows are returned
    unchanged, and duplicates are either all kept or all dropped.
    """
    allowed_langs = set(model.languages if wanted is None else wanted)

    def filter_batches(batches: Batches) -> Batches:
        for chunk in chunk_batches(batches, _CHUNK_BYTES):
            texts = chunk["text"].to_pylist()
            keep_mask = np.array([_has_letter(text) for text in texts])
            if model.languages:
                mixtures = model.infer(texts)
                keep_mask &= (mixtures.score >= least_share) & [
                    lang in allowed_langs for lang in mixtures.main
                ]
            yield chunk.filter(keep_mask)

    return docs.mapInArrow(filter_batches, docs.schema)


def _has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct key, and the inverse indices that map `keys` onto them."""
    encoded = pa.array(keys).dictionary_encode()
    inverse_indices = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[inverse_indices] = np.arange(len(keys))
    return unique_indices, inverse_indices


def _ngram_buckets(
    words: Words, word_indices: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the given words' hash buckets for each n-gram length, and the n-gram count per word.

    An n-gram ends at each letter and at the trailing separator, and is left-padded with separators.
    """
    starts = words.starts[word_indices]
    lengths = words.ends[word_indices] - starts + 1
    end_positions = concat_ranges(starts, lengths)
    pad_positions = np.repeat(starts - 1, lengths)
    hashes = np.zeros(len(end_positions), np.uint64)
    buckets = []
    for offset in range(LONGEST_NGRAM):
        hashes = (
            hashes + words.points[np.maximum(end_positions - offset, pad_positions)] + 1
        ) * HASH_BASE
        buckets.append((hashes >> (64 - BUCKET_BITS)).view(np.int64))
    return buckets, lengths


def _compute_likelihoods(log_ratios: np.ndarray) -> np.ndarray:
    """Return relative word likelihoods per language, plus a final row for uniform n-grams."""
    log_ratios = np.pad(log_ratios, ((0, 1), (0, 0)))
    return np.exp(
        np.maximum(
            log_ratios - log_ratios.max(axis=0), np.float32(np.log(LEAST_LIKELIHOOD))
        )
    )


def _fit_shares(
    likelihoods: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM and return the proportions by language and text, and each text's log-likelihood."""
    starts = sizes_to_offsets(sizes)[:-1]
    shares = np.full((len(likelihoods), len(sizes)), 1 / len(likelihoods), np.float32)
    for _ in range(EM_ITERATIONS if len(likelihoods) > 1 else 0):
        joint = likelihoods * np.repeat(shares, sizes, axis=1)
        joint /= joint.sum(axis=0)
        # Clamp tiny shares to avoid subnormal floats, which are slow on CPUs.
        shares = np.maximum(
            np.add.reduceat(joint, starts, axis=1) / sizes, 1e-12, dtype=np.float32
        )
    mixture_likelihoods = (likelihoods * np.repeat(shares, sizes, axis=1)).sum(axis=0)
    return shares, np.add.reduceat(
        np.log(mixture_likelihoods), starts, dtype=np.float64
    )


def _select_languages(likelihoods: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Greedily select each text's languages and return the proportions by language and text."""
    ranking = np.argsort(-_fit_shares(likelihoods, sizes)[0], axis=0, kind="stable")
    penalty = LANGUAGE_PENALTY + np.log(sizes) / 2
    starts = sizes_to_offsets(sizes)[:-1]
    best_shares = np.zeros(ranking.shape)
    best_scores = np.full(len(sizes), -np.inf)
    active_texts = np.arange(len(sizes))
    for num_langs in range(1, len(likelihoods) + 1):
        lang_ids = ranking[:num_langs, active_texts]
        active_sizes = sizes[active_texts]
        word_indices = concat_ranges(starts[active_texts], active_sizes)
        candidate_likelihoods = likelihoods[
            np.repeat(lang_ids, active_sizes, axis=1), word_indices
        ]
        shares, log_likelihood = _fit_shares(candidate_likelihoods, active_sizes)
        penalized_scores = log_likelihood - num_langs * penalty[active_texts]
        improved = penalized_scores > best_scores[active_texts]
        if not improved.any():
            break
        active_texts = active_texts[improved]
        best_scores[active_texts] = penalized_scores[improved]
        best_shares[lang_ids[:, improved], active_texts] = shares[:, improved]
    return best_shares / best_shares.sum(axis=0)
