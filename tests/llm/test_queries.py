"""Tests for the built-in text queries, checked against the ground truth in the sample tables."""

import html
import re

import pytest
from pyspark.sql import functions as F

from emberline.llm import queries
from emberline.llm.simhash import fingerprint
from emberline.llm.tables import load


def share(df, condition: str) -> float:
    return df.agg(F.avg(F.expr(condition).cast("int"))).first()[0]


@pytest.fixture
def docs(spark, sample_dir):
    return load(spark, sample_dir, "documents")


def test_language_id_held_out_accuracy(spark, sample_dir, docs):
    result = queries.document_languages(spark, sample_dir).join(docs, "doc_id")
    assert share(result.where("held_out"), "lang = lang_pred") > 0.98


def test_toxicity_held_out_accuracy(spark, sample_dir):
    labels = load(spark, sample_dir, "labels")
    result = queries.toxicity_scores(spark, sample_dir).join(labels, "doc_id")
    assert share(result.where("held_out"), "toxic = predicted") > 0.92


def test_contamination_flags_exactly_the_documents_quoting_benchmark_items(
    spark, sample_dir, docs
):
    items = [
        row.text.casefold() for row in load(spark, sample_dir, "benchmark").collect()
    ]
    result = (
        queries.benchmark_contamination(spark, sample_dir)
        .join(docs, "doc_id")
        .collect()
    )
    expected = {
        row.doc_id
        for row in result
        if any(map(row.text.casefold().__contains__, items))
    }
    assert {row.doc_id for row in result if row.contaminated} == expected != set()


def test_keeps_high_quality_and_drops_most_low_quality_documents(spark, sample_dir):
    labels = load(spark, sample_dir, "labels")
    result = queries.perplexity_quality(spark, sample_dir).join(labels, "doc_id")
    assert share(result.where("quality = 1"), "keep") > 0.97
    assert share(result.where("quality = 0"), "keep") < 0.4


def test_extracts_article_text_from_each_page(spark, sample_dir):
    pages = load(spark, sample_dir, "pages")
    for row in (
        queries.page_texts(spark, sample_dir).join(pages, "page_id", "right").collect()
    ):
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        assert row.text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )


def test_fingerprints_are_unsigned_hex_and_duplicates_share_a_group(
    spark, sample_dir, docs
):
    group_by_text = {}
    for row in (
        queries.simhash_groups(spark, sample_dir)
        .join(docs, "doc_id", "right")
        .collect()
    ):
        assert row.fingerprint == f"{fingerprint(row.text) % 2**64:016x}"
        assert (
            group_by_text.setdefault(row.text, row.component_id)
            == row.component_id
            <= row.doc_id
        )


def test_default_mix_upsamples_corpus_by_50_percent(spark, sample_dir):
    plan = queries.source_mix(spark, sample_dir).collect()
    size = sum(row.size for row in plan)
    assert sum({row.source: row.target for row in plan}.values()) == pytest.approx(
        1.5 * size
    )
    assert sum(row.taken for row in plan) == pytest.approx(1.5 * size, rel=0.02)
    assert all(row.taken <= 2 * row.size for row in plan)
