"""Test language identification on held-out texts and on mixtures with known proportions."""

from random import Random

import pytest

from emberline.llm import language
from emberline.llm.language import fit_languages, identify_languages, keep_languages
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    make_documents,
    make_edge_case_rows,
    prose,
)

UNSEEN_SCRIPT = "слова без всякого смысла и порядка " * 5


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    rows = [(0, prose(rng, 100, lang), lang) for lang in SYLLABLES for _ in range(20)]
    ignored_rows = [(0, "12 34", "digits"), (0, "plain words", "und")]
    return fit_languages(
        make_documents(spark, rows + ignored_rows + make_edge_case_rows())
    )


def test_classifies_held_out_monolingual_texts(model):
    rng = Random(1)
    labels = [lang for lang in SYLLABLES for _ in range(50)]
    predictions = model.infer(
        [prose(rng, rng.randint(3, 80), lang).upper() for lang in labels]
    )
    assert model.languages == ("xa", "xb", "xc")
    assert predictions.main.tolist() == labels
    assert predictions.score.tolist() == [1] * len(labels)


def test_detects_foreign_passages_but_ignores_single_foreign_word(model):
    rng = Random(2)
    main_text = prose(rng, 140)
    texts = [
        f"{main_text} {prose(rng, 40, 'xb')} {prose(rng, 20, 'xc')}",
        f"{main_text} {prose(rng, 1, 'xc')}",
    ]
    mixed_shares, single_word_shares = model.infer(texts).shares.tolist()
    assert mixed_shares == pytest.approx([0.7, 0.2, 0.1, 0], abs=0.01)
    assert single_word_shares == [1, 0, 0, 0]
    assert model.infer(texts[:1]).shares.tolist() == [mixed_shares]


def test_handles_edge_case_rows(spark, model):
    rows = [*make_edge_case_rows(), (1, UNSEEN_SCRIPT), (2, "\u0301")]
    result = identify_languages(make_documents(spark, rows), model).collect()
    predictions = {row.doc_id: row[1:] for row in result}
    assert len(result) == len(rows)
    assert [predictions[doc_id] for doc_id in (2, 900, 901, 902, 903)] == [
        ("und", 0, [])
    ] * 5
    assert [predictions[doc_id] for doc_id in (904, 905, 906)] == [
        ("xa", 1, [("xa", 1)])
    ] * 3
    assert predictions[1][0] in model.languages
    assert predictions[1][1:] == (0, [("und", 1)])


def test_filter_keeps_requested_languages_and_preserves_schema(spark, model):
    passages = [prose(Random(3), 30, lang) for lang in SYLLABLES]
    docs = make_documents(
        spark,
        [
            *make_edge_case_rows(),
            *enumerate([UNSEEN_SCRIPT, " ".join(passages), passages[1]]),
        ],
    )
    filtered_docs = keep_languages(docs, model)
    assert filtered_docs.dtypes == docs.dtypes
    assert set(collect_by_id(filtered_docs)) == {2, 904, 905, 906, 907, None}
    assert set(collect_by_id(keep_languages(docs, model, wanted=["xb"]))) == {2}


def test_handles_empty_training_set(spark):
    empty_docs = make_documents(spark, [])
    docs = make_documents(spark, [(1, "kalo"), (2, "?")])
    empty_model = fit_languages(empty_docs)
    assert identify_languages(empty_docs, empty_model).collect() == []
    assert keep_languages(empty_docs, empty_model).collect() == []
    assert collect_by_id(identify_languages(docs, empty_model))[1].lang_pred == "und"
    assert set(collect_by_id(keep_languages(docs, empty_model))) == {1}


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1"):
        fit_languages(make_documents(spark, [(1, "a", "xa"), (2, "b", "xb")]))
