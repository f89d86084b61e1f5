"""Test detection of injected benchmark leaks, and its helpers against reference implementations."""

from random import Random

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberline.llm.decontamination import (
    CHUNK_CHARS,
    lcs_length,
    build_contamination_report,
    drop_contaminated,
    find_leaks,
)
from emberline.llm.latent import Passages, multiply_gram
from emberline.llm.quotes import QuoteIndex
from emberline.llm.tables import SCHEMAS
from emberline.llm.text import Words, letters_and_digits
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    make_edge_case_rows,
    prose,
    table,
)

TERMS = st.lists(st.integers(0, 4), max_size=80)
BENCHMARK_ITEMS = [
    (item_id, prose(Random(item_id), 14 + 8 * item_id)) for item_id in range(20)
]
EDGE_CASE_ITEMS = [(50, None), (51, ""), (52, "ka"), BENCHMARK_ITEMS[0]]


def perturb_words(rng: Random, text: str, every: int) -> str:
    words = text.split()
    words[::every] = [prose(rng, 1, "xb") for _ in words[::every]]
    return " ".join(words)


def embed_passage(rng: Random, passage: str) -> str:
    return f"{prose(rng, rng.randint(0, 300))} {passage} {prose(rng, 40)}"


@settings(deadline=None)
@given(TERMS, TERMS)
def test_lcs_length_matches_dynamic_programming_reference(first, second):
    row = [0] * (len(second) + 1)
    for term in first:
        prev_row, row = row, [0]
        for j, other_term in enumerate(second):
            row.append(
                prev_row[j] + 1 if term == other_term else max(prev_row[j + 1], row[-1])
            )
    assert lcs_length(first, second) == row[-1]


def test_sparse_gram_product_matches_dense():
    words = Words.of([prose(Random(0), 90), None, "ka lo"], letters_and_digits)
    passages = Passages.of(words, pd.Index(np.unique(words.hashes())[::2]))
    rows = passages.rows(np.arange(len(passages.owners)))
    idf = np.append(np.linspace(1, 3, passages.blank), 0)
    dense = np.array([np.bincount(row, minlength=len(idf)) for row in rows]) * idf
    probe = np.random.default_rng(0).standard_normal((len(idf), 3))
    assert multiply_gram([passages], probe, idf) == pytest.approx(
        dense.T @ dense @ probe, abs=1e-3
    )


def test_flags_only_copies_and_paraphrases(spark):
    rng = Random(100)
    rows = make_edge_case_rows()
    expected_leaks = {}
    for item_id, text in BENCHMARK_ITEMS:
        variants = [
            text,
            text.upper().replace(" ", ",\n"),
            perturb_words(rng, text, every=4),
        ]
        for variant_index, passage in enumerate(variants):
            rows.append((10 * item_id + variant_index, embed_passage(rng, passage)))
            expected_leaks[10 * item_id + variant_index] = [item_id]
        shuffled = " ".join(rng.sample(text.split(), len(text.split())))
        rows += [
            (10 * item_id + 3, embed_passage(rng, shuffled)),
            (10 * item_id + 4, prose(rng, 500)),
        ]
    rows.append(
        (800, f"{BENCHMARK_ITEMS[1][1]} {prose(rng, 60_000)} {BENCHMARK_ITEMS[0][1]}")
    )
    expected_leaks[800] = [0, 1]

    benchmark = table(spark, SCHEMAS["benchmark"], BENCHMARK_ITEMS + EDGE_CASE_ITEMS)
    report = build_contamination_report(
        make_documents(spark, rows), benchmark
    ).collect()
    assert len(report) == len(rows)
    assert {
        row.doc_id: row.item_ids for row in report if row.contaminated
    } == expected_leaks
    overlaps = {row.doc_id: row.overlap for row in report}
    assert [overlaps[doc_id] for doc_id in (190, 191, 192, 193)] == pytest.approx(
        [1, 1, 0.75, 0], abs=0.01
    )


def test_loose_paraphrase_requires_answer_with_chunked_benchmark(spark):
    rng = Random(101)
    items = [
        (item_id, text, f"answer number {item_id}")
        for item_id, text in BENCHMARK_ITEMS[4:8]
    ]
    rows = []
    for item_id, text, answer in items:
        paraphrase = perturb_words(rng, text, every=2)
        rows += [
            (item_id, embed_passage(rng, f"{paraphrase} so: {answer}")),
            (-item_id, embed_passage(rng, paraphrase)),
        ]
    benchmark = table(spark, f"{SCHEMAS['benchmark']}, answer STRING", items)
    leaks = find_leaks(
        make_documents(spark, rows), benchmark, part_chars=1000
    ).collect()
    actual = sorted((row.doc_id, row.item_id, row.has_answer) for row in leaks)
    assert actual == [(item_id, item_id, True) for item_id in range(4, 8)]


def test_finds_all_quotes_among_thousands_of_items(spark):
    rng = Random(102)
    items = [(item_id, prose(rng, rng.randint(6, 60))) for item_id in range(8500)]
    assert 0.9 * CHUNK_CHARS < sum(len(text) for _, text in items) < CHUNK_CHARS
    full_quotes = items[:1000]
    excerpts = [(item_id, text.split()) for item_id, text in items[1000:1500]]
    excerpts = [
        (item_id, " ".join(words[-max(len(words) // 2 + 1, 6) :]))
        for item_id, words in excerpts
    ]
    docs = make_documents(
        spark,
        [
            (item_id, embed_passage(rng, text))
            for item_id, text in full_quotes + excerpts
        ],
    )

    leaks = find_leaks(docs, table(spark, SCHEMAS["benchmark"], items)).collect()
    leaks_by_item = {row.item_id: row for row in leaks if row.doc_id == row.item_id}
    assert len(leaks_by_item) == len(full_quotes + excerpts)
    assert all(leaks_by_item[item_id].overlap == 1 for item_id, _ in full_quotes)
    assert all(abs(row.cosine) < 1.001 for row in leaks)


def test_common_phrase_matches_only_items_with_enough_overlap():
    phrase = "which of the following is the best"
    items = [
        *(f"{phrase} {prose(Random(seed), 30)}" for seed in range(50)),
        phrase,
        "ka",
        None,
    ]
    index = QuoteIndex.of(
        Words.of(items, letters_and_digits), width=6, least_share=0.45
    )
    texts = [f"so {phrase} one", "which of the", "following is the best", items[7]]
    words = Words.of(texts, letters_and_digits)
    hits = index.search(words.hashes(), words.bounds)
    actual = {
        (text_id, item_id, position - offset)
        for text_id, position, item_id, offset in hits
    }
    assert actual == {(0, 50, 1), (3, 50, 0), (3, 7, 0)}


def test_drops_only_contaminated_rows(spark):
    text = BENCHMARK_ITEMS[3][1]
    docs = make_documents(
        spark, [(1, text), (1, text), (None, text), (907, text), *make_edge_case_rows()]
    )
    clean_docs = drop_contaminated(
        docs, table(spark, SCHEMAS["benchmark"], [(None, text)])
    )
    expected = make_documents(spark, make_edge_case_rows())
    assert sorted(clean_docs.collect(), key=repr) == sorted(
        expected.collect(), key=repr
    )


def test_handles_empty_documents_or_benchmark(spark):
    def make_benchmark(items: list[tuple]):
        return table(spark, SCHEMAS["benchmark"], items)

    assert (
        build_contamination_report(
            make_documents(spark, []), make_benchmark(BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    report = build_contamination_report(
        make_documents(spark, [(1, "ka")]), make_benchmark([])
    )
    assert collect_by_id(report) == {1: (1, False, [], 0)}
