"""Tests for sharded Kneser-Ney scoring (against a dict-based model) and perplexity thresholds."""

import math
from collections import Counter, defaultdict
from collections.abc import Callable
from random import Random

import pytest

from emberline.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    IDS,
    compute_log_likelihoods,
    train_model,
)
from emberline.llm.quality import compute_held_out_likelihoods, evaluate_quality
from emberline.session import configured
from tests.llm.corpus import collect_by_id, make_documents, make_edge_case_rows, prose

RANDOM = Random(0)
TRUSTED_TEXTS = [
    f"the {prose(RANDOM, 60)}".replace(" ", " the ", 20) for _ in range(150)
]


def trigrams(text: str) -> list[tuple]:
    tokens = ["<s>", "<s>", *text.split(), "</s>"]
    return list(zip(tokens, tokens[1:], tokens[2:], strict=False))


def build_reference_model(counts: Counter) -> Callable[[tuple], float]:
    """Return a function giving P(last word | context) for n-grams of the order in `counts`."""
    if () in counts:
        return lambda ngram: 1 / IDS
    lower_order = build_reference_model(Counter(ngram[1:] for ngram in counts))
    n = Counter(counts.values())
    y = n[1] / (n[1] + 2 * n[2])
    discounts = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
    discounts = [0, *(discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS)]
    totals = defaultdict(int)
    backoff_mass = defaultdict(float)
    for ngram, count in counts.items():
        totals[ngram[:-1]] += count
        backoff_mass[ngram[:-1]] += discounts[min(count, 3)]

    def probability(ngram: tuple) -> float:
        count, context = counts[ngram], ngram[:-1]
        if context not in totals:
            return lower_order(ngram[1:])
        discounted_count = count - discounts[min(count, 3)]
        return (
            discounted_count + backoff_mass[context] * lower_order(ngram[1:])
        ) / totals[context]

    return probability


@pytest.fixture(scope="module")
def model(spark):
    return train_model(
        make_documents(spark, enumerate([*TRUSTED_TEXTS, None, ""])), shard_tokens=2500
    )


def test_log_likelihoods_match_reference_model(spark, model):
    assert model.layout.spreads.max() > 1
    assert model.unigrams.value.sum(dtype=float) == pytest.approx(1)
    probability = build_reference_model(
        Counter(ngram for text in TRUSTED_TEXTS for ngram in trigrams(text))
    )
    texts = [
        *TRUSTED_TEXTS[:5],
        prose(Random(1), 300),
        "the",
        "never the seen the the words",
    ]
    expected = [
        sum(math.log(probability(ngram)) for ngram in trigrams(text)) for text in texts
    ]
    with configured(
        spark, {"spark.sql.shuffle.partitions": str(2 * model.layout.shards)}
    ):
        by_id = collect_by_id(
            compute_log_likelihoods(
                make_documents(spark, enumerate(texts)), model, passes=3
            )
        )
    assert [by_id[n].log_likelihood for n in range(len(texts))] == pytest.approx(
        expected
    )
    assert [by_id[n].tokens for n in range(len(texts))] == [
        len(trigrams(text)) for text in texts
    ]


def test_applies_per_language_thresholds_and_handles_edge_case_rows(spark, model):
    rng = Random(2)
    rows = [(n, prose(rng, 80), "known") for n in range(18)]
    # Synthetic low-quality text: every word is followed by symbols.
    rows += [(n, prose(rng, 80).replace(" ", "### "), "known") for n in (18, 19)]
    rows += [
        (n, f"{prose(rng, 400 - 10 * n)} {'üb ' * 200}", "rare") for n in range(20, 40)
    ]
    docs = make_documents(spark, rows + make_edge_case_rows())
    result = evaluate_quality(docs, compute_log_likelihoods(docs, model)).collect()
    by_id = {row.doc_id: row for row in result}

    assert len(result) == len(rows + make_edge_case_rows())
    assert [n for n in range(20) if not by_id[n].keep] == [18, 19]
    assert sum(by_id[n].keep for n in range(20, 40)) == 18
    assert by_id[20].threshold > by_id[0].threshold
    assert all(
        row.keep == (row.perplexity <= row.threshold) for row in result if row.tokens
    )
    assert [(by_id[n].perplexity, by_id[n].keep) for n in (900, 901, 902)] == [
        (None, False)
    ] * 3
    assert (by_id[904].tokens, by_id[906].tokens) == (60_001, 71)
    assert sorted(row.tokens for row in result if row.doc_id is None) == [0, 71]
    assert by_id[905].keep


def test_score_is_unaffected_by_null_or_duplicate_ids(spark, model):
    # Ordinary prose and synthetic low-quality text.
    clean, junk = prose(Random(3), 80), "#~ " * 40
    baseline = [(1, clean), (2, junk)]
    edge_cases = [
        (None, clean),
        (None, junk),
        (3, clean),
        (3, junk),
        (3, junk),
        *[(4, clean)] * 3,
    ]
    docs = make_documents(spark, baseline + edge_cases)
    result = evaluate_quality(docs, compute_log_likelihoods(docs, model)).collect()
    actual = [(row.doc_id, (row.tokens, row.perplexity)) for row in result]
    score_by_text = {text: dict(actual)[doc_id] for doc_id, text in baseline}
    assert score_by_text[clean][1] < score_by_text[junk][1]
    assert Counter(actual) == Counter(
        (doc_id, score_by_text[text]) for doc_id, text in baseline + edge_cases
    )


def test_held_out_scoring_excludes_text_and_its_duplicates_from_training(spark):
    docs = make_documents(spark, [(1, "any text"), (2, "any text")])
    actual = compute_held_out_likelihoods(docs, trusted=docs).collect()
    assert [row.log_likelihood for row in actual] == pytest.approx(
        [3 * math.log(1 / IDS)] * 2
    )


def test_empty_input_returns_no_rows(spark, model):
    empty_df = make_documents(spark, [])
    assert (
        evaluate_quality(empty_df, compute_log_likelihoods(empty_df, model)).collect()
        == []
    )
