"""Tests for source mixing: hand-computed targets and systematic sampling guarantees."""

from collections import Counter, defaultdict
from random import Random

import pytest

from emberline.llm.mixing import (
    mix_sources,
    named_weights,
    plan_mix,
    cyclic_weights,
    compute_source_targets,
)
from tests.llm.corpus import collect_by_id, make_documents, make_edge_case_rows, table


@pytest.mark.parametrize(
    "share, expected",
    [(0.05, [20, 24, 12, 0]), (1.5, [20, 220, 1440, 0]), (3, [20, 220, 2000, 0])],
)
def test_caps_targets_and_redistributes_excess(spark, share, expected):
    rows = [("a", 10, 5.0), ("b", 110, 2.0), ("c", 1000, 1.0), ("d", 0, 5.0)]
    sources = table(spark, "source STRING, source_size BIGINT, weight DOUBLE", rows)
    targets = collect_by_id(
        compute_source_targets(sources, share, max_repeats=2), "source"
    )
    assert [targets[name].target for name in "abcd"] == pytest.approx(expected)


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    names = ["B", "a", "\uffff", "😀", None]
    sources = table(spark, "source STRING", zip(reversed(names))).select("source")
    weighted = collect_by_id(cyclic_weights([5, 2, 1])(sources), "source")
    assert [weighted[name].weight for name in names] == [5, 2, 1, 5, 2]


def test_each_source_is_within_one_document_of_target_regardless_of_partitioning(spark):
    rng = Random(0)
    rows = [
        (doc_id, "w " * rng.choice([7, rng.randint(1, 300)]), "xa", source)
        for doc_id, source in enumerate(
            rng.choices(["a", "b", "c", None], [1, 2, 6, 2], k=800)
        )
    ]
    docs = make_documents(spark, rows + make_edge_case_rows())
    weight_fn = cyclic_weights([5, 2, 1])
    plan = plan_mix(docs, weight_fn, total_share=1.5, max_repeats=2).collect()
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)

    assert len(plan) == len(rows + make_edge_case_rows())
    for group in by_source.values():
        target, source_size = group[0].target, sum(row.size for row in group)
        assert {row.source_size for row in group} == {source_size}
        assert abs(sum(row.size * row.copies for row in group) - target) < max(
            r.size for r in group
        )
        assert all(
            abs(row.copies - target / source_size) < 1 for row in group if row.size
        )
    assert {row.copies for row in plan if not row.size} == {0}
    repartitioned_plan = plan_mix(
        docs.repartition(5), weight_fn, total_share=1.5, max_repeats=2
    ).collect()
    assert sorted(repartitioned_plan, key=repr) == sorted(plan, key=repr)


def test_emits_one_row_per_copy_and_preserves_columns(spark):
    rows = [
        (doc_id, "one two", "xa", ["a", None, "unwanted"][doc_id % 3])
        for doc_id in range(30)
    ]
    docs = make_documents(spark, rows)
    mixed = mix_sources(
        docs, named_weights({"a": 5, None: 1}), total_share=1, max_repeats=4
    )
    assert mixed.columns == [*docs.columns, "_copy"]
    counts = Counter((row.source, row["_copy"]) for row in mixed.collect())
    assert counts == {("a", 1): 10, ("a", 2): 10, ("a", 3): 5, (None, 1): 5}


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_sources(make_documents(spark, []), cyclic_weights([1]), 1.5, 2).collect()
        == []
    )
