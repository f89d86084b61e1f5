"""Tests for Hilbert curve keys and nearest-neighbour search, checked against brute force."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberline.llm import neighbours
from emberline.llm.hilbert import hilbert_keys
from emberline.llm.neighbours import find_nearest_neighbours
from emberline.llm.tables import SCHEMAS
from tests.llm.corpus import table

NAN, INFINITY = float("nan"), float("inf")


def run_search(spark, rows, **options):
    vectors = table(spark, SCHEMAS["embeddings"], rows)
    return find_nearest_neighbours(
        vectors.where(F.col("vec_id") % 50 == 0), vectors, **options
    )


def compute_recall(search, matrix: np.ndarray) -> float:
    """Assert that ranks and scores are exact, then return recall@5 against brute force."""
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    result = sorted(search.neighbours.collect())
    hits = []
    for query in range(0, len(matrix), 50):
        similarities = (unit_vectors * unit_vectors[query]).sum(axis=1)
        similarities[query] = -2
        _, ranks, ids, scores = zip(
            *(row for row in result if row.query_id == query), strict=True
        )
        assert ranks == (1, 2, 3, 4, 5)
        assert scores == pytest.approx(
            sorted(similarities[list(ids)], reverse=True), abs=1e-12
        )
        hits += [
            true_id in ids for true_id in np.argsort(-similarities, kind="stable")[:5]
        ]
    return np.mean(hits)


@pytest.mark.parametrize("axes, bits", [(2, 4), (3, 3), (8, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    points = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(points.T, bits)
    assert np.sort(keys).tolist() == list(range(len(points)))
    assert (np.abs(np.diff(points[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_narrow_windows_suffice_for_clustered_vectors_with_many_duplicates(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(60, 32))[rng.integers(60, size=3000)]
    matrix += 0.2 * rng.normal(size=matrix.shape)
    matrix[::3] = matrix[0]
    search = run_search(spark, enumerate(matrix.tolist()))
    assert compute_recall(search, matrix) == pytest.approx(search.measured_recall)
    assert search.measured_recall >= 0.95
    assert search.window_share < 0.1


def test_windows_widen_for_unclustered_vectors_with_tiled_queries(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_QUERIES", 1)
    matrix = np.random.default_rng(1).normal(size=(2000, 64))
    search = run_search(spark, enumerate(matrix.tolist()), range_rows=20)
    assert compute_recall(search, matrix) >= 0.95
    assert 0.02 < search.window_share < 0.5


def test_handles_edge_case_vectors_and_ties(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, NAN], [1.0, INFINITY]]
    rows = [(50 * i, vector) for i, vector in enumerate(invalid_vectors, start=1)]
    rows += [
        (0, [1.0, 0.0]),
        (2, [1e200, 0.0]),
        (1, [1e-200]),
        (3, [-3.0, 4.0]),
        (3, [-3.0, 4.0]),
    ]
    actual = run_search(spark, [*rows, (None, [1.0, 0.0])]).neighbours.collect()
    assert sorted(actual) == [
        (0, 1, 1, 1),
        (0, 2, 2, 1),
        (0, 3, 3, pytest.approx(-0.6)),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_without_candidates(spark, rows):
    assert run_search(spark, rows).neighbours.collect() == []
