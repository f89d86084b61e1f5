"""Tests for the toxicity classifier: held-out accuracy and finite-difference gradient checks."""

from dataclasses import astuple
from random import Random

import numpy as np
import pytest

from emberline.llm.convnet import ConvNet, Examples, hash_to_slots, train
from emberline.llm.tables import SCHEMAS
from emberline.llm.text import Words, letters_and_digits
from emberline.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    make_edge_case_rows,
    prose,
    table,
)

# Invented insults for each synthetic language.
INSULTS = {
    "xa": ["grok", "zhul", "vrax"],
    "xb": ["knörz", "pfrümp"],
    "xc": ["zoubli", "gnaçe"],
}


def make_examples(texts: list[str], labels: list[int]) -> Examples:
    words = Words.of(texts, letters_and_digits)
    return Examples(
        np.split(hash_to_slots(words), words.bounds[1:-1]), np.array(labels)
    )


def test_gradients_match_finite_differences():
    rng = Random(0)
    examples = make_examples([prose(rng, 12) for _ in range(8)], [0, 1] * 4)
    batch_indices = np.arange(8)
    net = ConvNet(
        *(values.astype(float) for values in astuple(train(examples, batch_indices)))
    )
    dense_grads, slots, slot_grads = examples.run(net, batch_indices).backward(
        np.ones(8, np.float32)
    )
    embedding_grads = np.zeros_like(net.embeddings)
    np.add.at(embedding_grads, slots, slot_grads)

    parameters = (net.filters, net.biases, net.output, net.embeddings)
    for values, gradient in zip(
        parameters, [*dense_grads, embedding_grads], strict=True
    ):
        index, totals = np.abs(gradient).argmax(), []
        for step in (1e-7, -2e-7, 1e-7):
            values.flat[index] += step
            totals.append(examples.run(net, batch_indices).logits.sum())
        assert (totals[0] - totals[1]) / 2e-7 == pytest.approx(
            gradient.flat[index], rel=1e-4
        )


def test_wide_filters_learn_word_order():
    rng, labels = Random(1), [0, 1] * 1100
    phrases = ["rotten not you", "you rotten not"]
    texts = [f"{prose(rng, 5)} {phrases[label]} {prose(rng, 5)}" for label in labels]
    net = train(make_examples(texts[:2000], labels[:2000]), np.arange(2000))
    predicted = net.logits(Words.of(texts[2000:], letters_and_digits)) > 0
    assert np.mean(predicted == labels[2000:]) > 0.95


def test_held_out_accuracy_and_edge_case_rows(spark):
    rng, rows, label_rows = Random(2), [], []
    for doc_id in range(800):
        lang, toxic = rng.choice(list(INSULTS)), int(rng.random() < 0.2)
        words = prose(rng, rng.randint(10, 200), lang).split()
        for _ in range(2 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS[lang]))
        rows.append((doc_id, " ".join(words), lang))
        label_rows.append((doc_id, 1, toxic))
    edge_case_labels = [
        label_rows[0],
        (None, 1, 1),
        (900, 1, 1),
        (901, 1, 0),
        (905, 1, None),
        (906, 1, 0),
    ]
    labels = table(spark, SCHEMAS["labels"], label_rows[:600] + edge_case_labels)
    rows += [*make_edge_case_rows(), (899, f"{prose(rng, 60_000)} GROK! zhul", None)]
    docs = make_documents(spark, rows)

    model = fit_toxicity(docs, labels, max_examples=700, max_chars=300_000)
    result = score_toxicity(docs, model).collect()
    by_id = {row.doc_id: row for row in result}
    assert len(result) == len(rows)
    assert (
        np.mean(
            [by_id[doc_id].predicted == toxic for doc_id, _, toxic in label_rows[600:]]
        )
        > 0.98
    )
    assert set(model.thresholds) == set(INSULTS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in result
    )
    assert by_id[900].score == by_id[901].score < 0.5
    assert (by_id[899].predicted, by_id[899].lang_pred, by_id[904].predicted) == (
        1,
        "xa",
        0,
    )


def test_learns_and_calibrates_language_missing_from_training_sample(spark):
    rng = Random(3)
    rows = [(n, prose(rng, 30) + " grok zhul" * (n % 2), "xa") for n in range(2000)]
    label_rows = [(n, 1, n % 2) for n in range(2000)]
    # Each of these exceeds the sample's max_chars limit, so the network is not trained on them.
    rows += [(n, f"{prose(rng, 3000, 'xb')} knörz", "xb") for n in range(2000, 2020)]
    label_rows += [(n, 1, 1) for n in range(2000, 2020)]
    docs = make_documents(spark, [*rows, (3000, prose(rng, 200, "xc"), "xc")])
    labels = table(spark, SCHEMAS["labels"], label_rows)

    model = fit_toxicity(docs, labels, max_examples=80, max_chars=18_000)
    assert set(model.thresholds) == {"xa", "xb", "xc"}
    assert model.thresholds["xb"] < model.thresholds["xa"] - 0.5
    assert model.thresholds["xc"] == model.common_threshold


def test_predicts_non_toxic_when_fitted_without_labels(spark):
    empty_df = make_documents(spark, [])
    model = fit_toxicity(empty_df, table(spark, SCHEMAS["labels"], []))
    assert score_toxicity(empty_df, model).collect() == []
    by_id = collect_by_id(
        score_toxicity(make_documents(spark, [(1, "grok"), (2, "")]), model)
    )
    assert by_id[1].score == by_id[2].score < 0.2
