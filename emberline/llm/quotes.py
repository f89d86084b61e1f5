"""Exact-match retrieval: find where texts contain word shingles (n-grams) from a set of queries.

Shingles are looked up by hash, so recall for one query does not degrade as queries are added.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from emberline.llm.arrays import (
    SpanHasher,
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
)
from emberline.llm.text import Words


@dataclass(frozen=True)
class QuoteIndex:
    """Inverted index of the queries' `width`-word shingles.

    The postings for the shingle with hash `keys[i]` are rows `bounds[i]:bounds[i + 1]` of
    `sources`. Each holds a query index and the word offset at which the shingle starts.
    """

    width: int
    keys: pd.Index
    bounds: np.ndarray
    sources: np.ndarray

    @classmethod
    def of(cls, queries: Words, width: int, least_share: float) -> "QuoteIndex":
        """Index a shingle of every quote with at least `width` words and `least_share` of its query.

        A shingle common to many queries is pruned from those where every such quote has a rarer one.
        """
        keys, query_ids, offsets = _hash_shingles(
            queries.hashes(), queries.bounds, width
        )
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        freqs = counts[inverse]
        keep_mask = np.zeros(len(keys), bool)
        shingle_bounds = np.searchsorted(query_ids, np.arange(len(queries.bounds)))
        for size, start, end in zip(
            queries.sizes, shingle_bounds[:-1], shingle_bounds[1:], strict=True
        ):
            if len(query_freqs := freqs[start:end]):
                shingles_per_quote = min(
                    max(int(least_share * size) - width + 1, 1), len(query_freqs)
                )
                keep_mask[start:end] = (
                    query_freqs
                    <= sliding_window_view(query_freqs, shingles_per_quote)
                    .min(axis=1)
                    .max()
                )
        unique_keys, posting_counts = np.unique(keys[keep_mask], return_counts=True)
        postings = np.stack([query_ids, offsets], axis=1)[keep_mask][
            np.argsort(keys[keep_mask], kind="stable")
        ]
        return cls(
            width,
            pd.Index(unique_keys),
            sizes_to_offsets(posting_counts),
            postings.astype(np.int32),
        )

    def search(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, text offset, query index, query offset) for each shingle match.

        Offsets are in words. The word hashes of text i are `hashes[bounds[i]:bounds[i + 1]]`.
        """
        keys, text_ids, offsets = _hash_shingles(hashes, bounds, self.width)
        key_indices = self.keys.get_indexer(keys)
        hits = np.flatnonzero(key_indices >= 0)
        for text_id, text_offset, key_idx in np.stack(
            [text_ids[hits], offsets[hits], key_indices[hits]], 1
        ).tolist():
            for query_id, query_offset in self.sources[
                self.bounds[key_idx] : self.bounds[key_idx + 1]
            ].tolist():
                yield text_id, text_offset, query_id, query_offset


def _hash_shingles(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, text index and word offset of every `width`-word shingle in each text."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    starts = concat_ranges(bounds[:-1], counts)
    text_ids = sizes_to_run_ids(counts)
    return (
        SpanHasher(hashes)(starts, starts + width),
        text_ids,
        starts - bounds[text_ids],
    )
