"""Tests that each corpus pipeline stage is applied to the previous stage's output."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from emberline.llm.tables import SCHEMAS
from emberline.sources.tables import table_path
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents,
    make_edge_case_rows,
    prose,
    table,
)

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    """Write four equal-length documents, a copy of the first, and a non-overlapping benchmark."""
    directory = str(tmp_path_factory.mktemp("corpus"))
    rng = Random(1)
    texts = [prose(rng, 80) for _ in range(4)]
    make_documents(spark, enumerate([*texts, texts[0]])).write.parquet(
        table_path(directory, "documents")
    )
    items = [(1, prose(rng, 25, "xb")), (None, None)]
    table(spark, SCHEMAS["benchmark"], items).write.parquet(
        table_path(directory, "benchmark")
    )
    return directory


def test_removes_injected_defects_and_keeps_clean_documents(spark, tmp_path):
    rng = Random(0)
    passage = prose(rng, 60)
    benchmark_text = prose(rng, 25)
    clean_rows = [(doc_id, prose(rng, 80)) for doc_id in range(10)] + [
        (10, f"first {passage}")
    ]
    unique_text = prose(rng, 200)
    dirty_rows = [
        (20, "404 -- 500"),
        (21, clean_rows[0][1].upper()),
        (22, f"{passage} {unique_text}"),
        (23, f"{prose(rng, 80)} {benchmark_text}"),
    ]
    benchmark = table(spark, SCHEMAS["benchmark"], [(1, benchmark_text)])
    benchmark.write.parquet(table_path(str(tmp_path), "benchmark"))
    docs = make_documents(spark, clean_rows + dirty_rows + make_edge_case_rows())
    docs.write.parquet(table_path(str(tmp_path), "documents"))

    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    rows_with_letters = {
        row[:2] for row in make_edge_case_rows() if any(map(str.isalpha, row[1] or ""))
    }
    expected = [*clean_rows, (22, unique_text), *rows_with_letters]
    first_copies = [(row.doc_id, row.text) for row in mixed if row["copy"] == 1]
    assert sorted(first_copies, key=repr) == sorted(expected, key=repr)
    assert {row["copy"] for row in mixed} == {1, 2}
    assert all(row.n_chars == len(row.text) for row in mixed)


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("language_id", [900, 901, 902, 903, None]),
        ("simhash_near_dedup", [901, 902, 906, None]),
        ("suffix_array_dedup", []),
        ("benchmark_decontamination", []),
    ],
)
def test_filter_preserves_retained_edge_case_rows_and_extra_columns(
    spark, data_dir, name, dropped
):
    docs = make_documents(spark, make_edge_case_rows())
    result = STAGES[name](spark, docs, data_dir)
    input_rows = Counter(docs.collect())
    output_rows = Counter(result.collect())
    assert result.columns == docs.columns
    assert output_rows <= input_rows
    assert Counter(
        row.doc_id for row in (input_rows - output_rows).elements()
    ) == Counter(dropped)


def test_mix_drops_rows_without_words_and_preserves_extra_columns(spark, data_dir):
    mixed = corpus_pipeline.mix(
        spark, make_documents(spark, make_edge_case_rows()), data_dir
    ).collect()
    assert {row.doc_id for row in mixed} == {903, 904, 905, 906, 907, None}
    assert {row[name] for row in mixed for name in CONFLICTING_COLUMNS} == {"extra"}
    assert {row["_copy"] for row in mixed} == {1, 2}


@pytest.mark.parametrize("name", STAGES)
def test_empty_input_returns_no_rows(spark, data_dir, name):
    empty_df = make_documents(spark, [])
    result = STAGES[name](spark, empty_df, data_dir)
    assert result.columns[: len(empty_df.columns)] == empty_df.columns
    assert result.collect() == []


def test_pipeline_runs_end_to_end_on_empty_corpus(spark, tmp_path):
    for name in ("documents", "benchmark"):
        table(spark, SCHEMAS[name], []).write.parquet(table_path(str(tmp_path), name))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_resumes_after_last_completed_stage(
    spark, data_dir, tmp_path, monkeypatch, capsys
):
    def failing_stage(spark, docs, sf_dir):
        return docs.where("raise_error('made-up failure') IS NULL")

    def run_with_failures(*failing_stage_names: str) -> None:
        stages = STAGES | dict.fromkeys(failing_stage_names, failing_stage)
        monkeypatch.setattr(corpus_pipeline, "STAGES", list(stages.items()))
        corpus_pipeline.main(["--data", data_dir, "--output", str(tmp_path)])

    with pytest.raises(Exception, match="made-up failure"):
        run_with_failures("suffix_array_dedup")
    run_with_failures("language_id", "simhash_near_dedup")
    expected = [
        f"{name}: {rows} rows"
        for name, rows in zip(STAGES, (5, 4, 4, 4, 6), strict=True)
    ]
    assert capsys.readouterr().out.splitlines() == expected
