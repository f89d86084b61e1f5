"""Tests that vectorized tokenization and hashing match word-by-word processing."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberline.llm import frames
from emberline.llm.text import (
    Words,
    chunk_batches,
    count_words,
    letters_and_digits,
    verbatim,
)

TEXTS = st.lists(st.none() | st.text("ab \t\n\x00\xa0\x1cÉ😀", max_size=12), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_word_counts_and_hashes_match_regex_tokenization(texts):
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    words = Words.of(texts, verbatim)
    assert words.sizes.tolist() == [len(tokens) for tokens in expected]
    assert count_words(pa.array(texts, pa.string())).to_pylist() == words.sizes.tolist()
    all_words = [word for tokens in expected for word in tokens]
    hashes = words.hashes().tolist()
    assert (
        len(set(all_words))
        == len(set(hashes))
        == len(set(zip(all_words, hashes, strict=True)))
    )


def test_letters_and_digits_ignores_case_and_punctuation():
    hashes = Words.of(["École, 42!", "éCOLE--42"], letters_and_digits).hashes()
    assert hashes[:2].tolist() == hashes[2:].tolist()


def test_chunking_keeps_rows_intact():
    texts = ["a" * 7, None, "b" * 50, "", "c"]
    batch = pa.record_batch({"text": texts})
    parts = [
        chunk["text"].to_pylist()
        for chunk in chunk_batches([batch, batch.slice(0, 0)], size=10)
    ]
    assert len(parts) > 1
    assert [text for part in parts for text in part] == texts


@pytest.mark.parametrize("partitions_per_sum", [1, 256])
def test_sums_arrays_across_partitions(spark, monkeypatch, partitions_per_sum):
    monkeypatch.setattr(frames, "PARTITIONS_PER_SUM", partitions_per_sum)

    def count_by_bucket(batches):
        ids = np.concatenate([batch["id"].to_numpy() for batch in batches])
        return np.bincount(ids % 3 * 20_000, minlength=60_000)

    total = frames.sum_partition_arrays(
        spark.range(10, numPartitions=3), count_by_bucket, (3, 20_000)
    )
    assert total[:, 0].tolist() == [4, 3, 3]
    assert total.sum() == 10


def test_join_hint_broadcasts_only_small_tables(spark):
    def get_join_plan(row_bytes: int) -> str:
        joined = spark.range(9).join(
            frames.with_join_hint(spark.range(2), row_bytes), "id"
        )
        return joined._jdf.queryExecution().executedPlan().toString()

    assert "BroadcastHashJoin" in get_join_plan(8)
    assert "ShuffledHashJoin" in get_join_plan(frames.BROADCAST_BYTES)
