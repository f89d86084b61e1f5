"""Tokenize texts in batches without allocating a Python object per word."""

import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from emberline.llm.arrays import SpanHasher, sizes_to_offsets, is_run_start

WHITE_SPACE = " \t\n\v\f\r"

# Tasks process about this much text at a time, which bounds memory use and is CPU cache friendly.
CHUNK_BYTES = 1 << 18

# An alphabet maps a character to its normalised form, or to "" if it is a word separator.
Alphabet = Callable[[str], str]


def verbatim(character: str) -> str:
    """Treat ASCII whitespace as a separator and keep all other characters unchanged."""
    return "" if character in WHITE_SPACE else character


def letters(character: str) -> str:
    """Lowercase letters and combining marks, and treat all other characters as separators."""
    return character.lower()[0] if unicodedata.category(character)[0] in "LM" else ""


def letters_and_digits(character: str) -> str:
    """Normalise like `letters`, but also keep digits."""
    return character if character.isdigit() else letters(character)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored in order in flat arrays.

    `points` holds one code per character across all texts, with 0 for separators. Text i starts at
    `offsets[i]` in `points` and contains words `bounds[i]:bounds[i + 1]`. `starts` and `ends` give
    each word's range in `points`.
    """

    points: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str | None], alphabet: Alphabet) -> "Words":
        """Tokenize `texts`, treating nulls as empty strings."""
        texts = [text or "" for text in texts]
        codes = np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32)
        unique_codes = np.flatnonzero(np.bincount(codes))
        lookup = np.zeros(unique_codes[-1] + 1, np.uint32)
        lookup[unique_codes] = [
            ord(mapped) + 1 if (mapped := alphabet(chr(code))) else 0
            for code in unique_codes
        ]
        points = lookup[codes]
        boundaries = np.flatnonzero(np.diff(points != 0)) + 1
        offsets = sizes_to_offsets(np.array([len(text) + 1 for text in texts])) + 1
        return cls(
            points,
            offsets,
            np.searchsorted(boundaries[::2], offsets),
            boundaries[::2],
            boundaries[1::2],
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return SpanHasher(self.points)(self.starts, self.ends)


def count_words(texts: pa.Array) -> pa.Array:
    """Count the words in each text, splitting on ASCII whitespace. Nulls count as 0."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return pa.array([len((text or b"").split()) for text in encoded], pa.int64())


def chunk_batches(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about `size` bytes of `text` each."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy()) // size
        )
        for start, end in pairwise(
            [*np.flatnonzero(is_run_start(chunk_ids)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def tokenize_chunks(
    batches: Iterable[pa.RecordBatch], alphabet: Alphabet, size: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Split batches into chunks and yield each chunk with its tokenized `text` column."""
    for chunk in chunk_batches(batches, size):
        yield chunk, Words.of(chunk["text"].to_pylist(), alphabet)
