"""Latent semantic retrieval: find corpus passages that are similar to query passages.

Texts are split into passages with a sliding window of two word blocks and a stride of one block.
Each passage is a TF-IDF vector over the query vocabulary, since other words cannot match a query.
A randomized SVD of all passages (Halko, Martinsson and Tropp, "Finding Structure with Randomness",
2011) gives the latent space in which they are compared. The corpus and the queries are weighted
equally; otherwise a large corpus would dominate the rare words that distinguish queries.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from emberline.llm.arrays import (
    sizes_to_offsets,
    is_run_start,
    sizes_to_run_ids,
    concat_ranges,
)
from emberline.llm.frames import Batches, sum_partition_arrays
from emberline.llm.text import Words, letters_and_digits, tokenize_chunks

BLOCK_WORDS = 16
PASSAGE_WORDS = 2 * BLOCK_WORDS
OVERSAMPLING = 16

_QUERIES_PER_PRODUCT = 1024
_PAIRS_PER_COMPARISON = 4096


@dataclass(frozen=True)
class Passages:
    """Sparse passage-term matrix for a batch of texts.

    `hashes` holds the hash of every word. Each row of `blocks` holds a block's distinct term ids,
    padded with `blank`. Passage i consists of the two blocks `halves[i]` and starts at word
    `starts[i]` of text `owners[i]`.
    """

    hashes: np.ndarray
    blank: int
    blocks: np.ndarray
    halves: np.ndarray
    owners: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, words: Words, vocabulary: pd.Index) -> "Passages":
        pad_id, hashes = len(vocabulary), words.hashes()
        terms = vocabulary.get_indexer(hashes)
        terms = terms + (terms < 0) * (pad_id + 1)
        block_counts = np.maximum(-(-words.sizes // BLOCK_WORDS), 2)
        block_offsets = sizes_to_offsets(block_counts)[:-1]
        blocks = np.full((block_counts.sum(), BLOCK_WORDS), pad_id, np.int32)
        blocks.ravel()[concat_ranges(block_offsets * BLOCK_WORDS, words.sizes)] = terms
        blocks.sort(axis=1)
        blocks[:, 1:][blocks[:, 1:] == blocks[:, :-1]] = pad_id
        left_blocks = concat_ranges(block_offsets, block_counts - 1)
        text_ids = sizes_to_run_ids(block_counts - 1)
        starts = (left_blocks - block_offsets[text_ids]) * BLOCK_WORDS
        return cls(
            hashes,
            pad_id,
            blocks,
            np.stack([left_blocks, left_blocks + 1], axis=1),
            text_ids,
            starts,
        )

    def frequencies(self) -> np.ndarray:
        """Return the number of blocks containing each term, followed by the total block count."""
        counts = np.bincount(self.blocks.ravel(), minlength=self.blank + 1)
        return np.append(counts[:-1], len(self.blocks))

    def rows(self, passage_ids: np.ndarray) -> np.ndarray:
        """Return the term ids of the given passages."""
        return self.blocks.take(self.halves[passage_ids], axis=0).reshape(
            -1, PASSAGE_WORDS
        )

    def holding(self, text_id: int, word_index: int) -> int:
        """Return the last passage of text `text_id` that contains the word at `word_index`."""
        start, end = np.searchsorted(self.owners, [text_id, text_id + 1])
        return min(start + word_index // BLOCK_WORDS, end - 1)

    def times(self, term_matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix that has one row per term and a final row of zeros."""
        block_matrix = term_matrix.take(self.blocks[:, 0], axis=0)
        for column in self.blocks.T[1:]:
            block_matrix += term_matrix.take(column, axis=0)
        return block_matrix[self.halves[:, 0]] + block_matrix[self.halves[:, 1]]

    def transposed_times(
        self, passage_matrix: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Multiply the transpose by a dense matrix; return the terms present and their result rows."""
        block_matrix = np.zeros((len(self.blocks), passage_matrix.shape[1]), np.float32)
        for half in self.halves.T:
            block_matrix[half] += passage_matrix
        block_ids, terms = np.nonzero(self.blocks != self.blank)[0], self.blocks.ravel()
        terms = terms[terms != self.blank]
        order = np.argsort(terms)
        terms, block_ids = terms[order], block_ids[order]
        run_starts = np.flatnonzero(is_run_start(terms))
        columns = [
            np.add.reduceat(values.take(block_ids), run_starts)
            for values in block_matrix.T.copy()
        ]
        return terms[run_starts], np.transpose(columns)


def multiply_gram(
    passage_batches: Iterable[Passages], term_matrix: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    """Compute `A.T @ A @ term_matrix`, where A is the TF-IDF matrix of all `passage_batches`."""
    weighted = (term_matrix * idf[:, None]).astype(np.float32)
    product = np.zeros(term_matrix.shape)
    for passages in passage_batches:
        terms, rows = passages.transposed_times(passages.times(weighted))
        product[terms] += rows
    return product * idf[:, None]


@dataclass(frozen=True)
class LatentIndex:
    """Index of query passages, with the `projection` of terms into the latent space."""

    vocabulary: pd.Index
    idf: np.ndarray
    projection: np.ndarray
    queries: Passages
    directions: np.ndarray
    fullness: np.ndarray

    def search(
        self, passages: Passages, min_cosine: float, min_overlap: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of candidate pairs as (passage ids, query passage ids, cosine similarities).

        The threshold is lowered for partially filled query passages, which inherently score lower.
        A candidate must also contain at least `min_overlap` of the query passage's terms by IDF weight.
        """
        embeddings = _normalize_rows(passages.times(self.projection))
        thresholds = (min_cosine * np.sqrt(self.fullness)).astype(np.float32)
        for offset in range(0, len(thresholds), _QUERIES_PER_PRODUCT):
            query_slice = slice(offset, offset + _QUERIES_PER_PRODUCT)
            cosines = embeddings @ self.directions[query_slice].T
            pairs = np.flatnonzero(cosines >= thresholds[query_slice])
            for start in range(0, len(pairs), _PAIRS_PER_COMPARISON):
                passage_ids, query_ids = divmod(
                    pairs[start:][:_PAIRS_PER_COMPARISON], cosines.shape[1]
                )
                query_terms = self.queries.rows(query_ids + offset).T.copy()
                has_term = np.zeros(query_terms.shape, bool)
                for terms in passages.rows(passage_ids).T.copy():
                    has_term |= query_terms == terms
                weights = self.idf.take(query_terms)
                is_match = (weights * has_term).sum(
                    axis=0
                ) >= min_overlap * weights.sum(axis=0)
                yield passage_ids[is_match], query_ids[is_match] + offset, cosines[
                    passage_ids, query_ids
                ][is_match]

    def cosine(self, passages: Passages, passage_id: int, query_id: int) -> float:
        """Return the latent-space cosine similarity between a passage and a query passage."""
        embedding = _normalize_rows(
            self.projection[passages.rows(np.array([passage_id]))].sum(axis=1)
        )
        return float(embedding[0] @ self.directions[query_id])


def build_index(
    texts: DataFrame, queries: Words, rank: int, seed: int = 0
) -> LatentIndex:
    """Index `queries` in a latent space fitted on them and every `text`, scanning `texts` twice."""
    vocabulary = pd.Index(np.unique(queries.hashes()))
    query_passages = Passages.of(queries, vocabulary)

    def iter_passages(batches: Batches) -> Iterator[Passages]:
        for _, words in tokenize_chunks(batches, letters_and_digits):
            yield Passages.of(words, vocabulary)

    def count_terms(batches: Batches) -> np.ndarray:
        return sum(
            (passages.frequencies() for passages in iter_passages(batches)),
            np.zeros(query_passages.blank + 1),
        )

    corpus_counts = sum_partition_arrays(
        texts, count_terms, (query_passages.blank + 1,)
    )
    frequencies = corpus_counts + query_passages.frequencies()
    idf = np.append(1 + np.log(frequencies[-1] / frequencies[:-1]), 0).astype(
        np.float32
    )

    # Run a cheap power iteration of the random probe on the queries before the one on the corpus.
    shape = (len(idf), min(rank + OVERSAMPLING, query_passages.blank))
    noise = np.random.default_rng(seed).standard_normal(shape, np.float32)
    probe = np.ascontiguousarray(
        np.linalg.qr(multiply_gram([query_passages], noise, idf)).Q, np.float32
    )
    sketch = sum_partition_arrays(
        texts, lambda batches: multiply_gram(iter_passages(batches), probe, idf), shape
    )
    sketch = sketch / max(corpus_counts[-1], 1) + multiply_gram(
        [query_passages], probe, idf
    ) / len(query_passages.blocks)
    basis, variances = _decompose(probe, sketch, rank)
    # The top components, such as a text's language, are the least useful for distinguishing queries.
    variances = np.maximum(variances, variances[: len(queries.sizes)][-1])
    projection = np.ascontiguousarray(basis * idf[:, None] / variances, np.float32)
    fill_ratios = (
        np.minimum(
            queries.sizes[query_passages.owners] - query_passages.starts, PASSAGE_WORDS
        )
        / PASSAGE_WORDS
    )
    embeddings = _normalize_rows(query_passages.times(projection))
    return LatentIndex(
        vocabulary, idf, projection, query_passages, embeddings, fill_ratios
    )


def _decompose(
    probe: np.ndarray, sketch: np.ndarray, rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate A's top right singular vectors and squared singular values with the Nystrom method.

    `sketch` is `A.T @ A @ probe`.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(probe.T @ sketch)
    is_significant = eigenvalues > eigenvalues[-1] * 1e-6
    factor = sketch @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    basis, singular_values, _ = np.linalg.svd(factor, full_matrices=False)
    return basis[:, :rank], singular_values[:rank] ** 2


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.maximum(norms, 1e-12)[:, None]
