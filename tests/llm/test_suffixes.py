"""Tests for duplicate span removal, checked against a brute-force sliding-window scan."""

import re
from itertools import groupby
from random import Random

import pytest

from emberline.llm.suffixes import drop_repeated_passages, remove_duplicate_spans
from tests.llm.corpus import collect_by_id, make_documents, make_edge_case_rows, prose


def reference_remove_duplicate_spans(rows: list[tuple], width: int) -> dict[int, tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        words, removed = list(re.finditer(r"(\S+)\s*", text)), set()
        for start in range(len(words) - width + 1):
            window = tuple(word[1] for word in words[start : start + width])
            if window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        spans = [(words[run[0]].start(), words[run[-1]].end(1)) for run in runs]
        remaining_text = "".join(
            word[0] for i, word in enumerate(words) if i not in removed
        )
        results[doc_id] = (doc_id, remaining_text, len(words), len(removed), spans)
    return results


@pytest.mark.parametrize("width, anchor", [(8, 3), (50, 20)])
def test_span_removal_matches_brute_force_scan(spark, width, anchor):
    rng = Random(width)
    vocabulary = ["a", "é", "😀b"]
    shared_words = rng.choices(vocabulary, k=4 * width)

    def generate_text() -> str:
        words = []
        for _ in range(rng.randint(0, 3)):
            start = rng.randrange(3 * width)
            words += rng.choices(vocabulary, k=rng.randint(0, width))
            words += shared_words[start : start + rng.randint(width - 2, width + 6)]
        return "".join(word + rng.choice([" ", "\n", "  "]) for word in words)

    texts = [generate_text() for _ in range(150)] + ["x " * 3 * width, "x y " * width]
    texts += texts[:5]
    rows = list(zip(rng.sample(range(-99, 999), len(texts)), texts, strict=True))
    actual = collect_by_id(
        remove_duplicate_spans(make_documents(spark, rows), width, anchor)
    )
    assert actual == reference_remove_duplicate_spans(rows, width)
    assert 0 < sum(row.removed_words > 0 for row in actual.values()) < len(rows)


def test_keeps_first_occurrence_and_preserves_edge_case_rows(spark):
    rng = Random(0)
    passage = prose(rng, 50)
    short_passage = prose(rng, 49)
    rows = [
        (1, f"one {passage} and {short_passage} end"),
        (2, f"two {passage} or {short_passage} stop"),
        (3, passage),
        *make_edge_case_rows(),
    ]
    expected = make_documents(
        spark, [rows[0], (2, f"two or {short_passage} stop"), *make_edge_case_rows()]
    )
    deduplicated = drop_repeated_passages(make_documents(spark, rows))
    assert deduplicated.dtypes == expected.dtypes
    assert sorted(deduplicated.collect(), key=repr) == sorted(
        expected.collect(), key=repr
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_passages(make_documents(spark, [])).collect() == []
