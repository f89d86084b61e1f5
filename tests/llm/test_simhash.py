"""Tests for SimHash near-duplicate grouping, checked against an all-pairs comparison."""

import re
from collections.abc import Iterable
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64

from emberline.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from tests.llm.corpus import make_documents, make_edge_case_rows, prose, table

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxh64(" ".join(shingle).encode(), seed=42).intdigest() for shingle in shingles
    ]
    bit_counts = [
        column.count("1") for column in zip(*(f"{h:064b}" for h in hashes), strict=True)
    ]
    return sum(
        1 << 63 - index
        for index, ones in enumerate(bit_counts)
        if 2 * ones > len(hashes)
    )


def groups(nodes: set[int], edges: Iterable[tuple[int, int]]) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_distance(
    values: set[int], max_distance: int = 3
) -> list[tuple[int, int]]:
    pairs = combinations(values, 2)
    return [
        (a, b) for a, b in pairs if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    "text", [None, "", "One", "a B", "a\vb\fC\rd a b c", "É\xa0x y\x1cz É"]
)
def test_fingerprint_matches_reference(text):
    assert fingerprint(text) & UINT64_MASK == reference_fingerprint(text)


def test_groups_match_all_pairs_comparison(spark):
    rng, texts = Random(0), []
    for _ in range(6):
        words = prose(rng, 400).split()
        for _ in range(10):
            texts += [" ".join(words)] * rng.randint(1, 2)
            words[rng.randrange(400)] = "edited"
    rows = [
        *zip(rng.sample(range(500), len(texts)), texts, strict=True),
        *make_edge_case_rows(),
    ]
    fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    values = {value for _, value in fingerprints}
    components = groups(values, find_pairs_within_distance(values))
    assert max(map(len, components.values())) > 2

    def get_min_doc_id(value: int) -> int | None:
        ids = [doc_id for doc_id, other in fingerprints if other in components[value]]
        return min(set(ids) - {None}, default=None)

    result = find_near_duplicate_groups(make_documents(spark, rows)).collect()
    actual = [
        (row.doc_id, row.fingerprint & UINT64_MASK, row.component_id) for row in result
    ]
    expected = [
        (doc_id, value, get_min_doc_id(value)) for doc_id, value in fingerprints
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("distance", [1, 3])
def test_splitting_oversized_buckets_preserves_connected_components(spark, distance):
    rng = Random(1)
    free_bits = sum(1 << bit for bit in rng.sample(range(63), 6 + 5 * distance))
    values = {-(2**63) | rng.getrandbits(63) & free_bits for _ in range(600)}
    df = table(spark, "fingerprint BIGINT", zip(values))
    actual = groups(
        values, find_near_duplicate_edges(df, distance, bucket_limit=16).collect()
    )
    assert actual == groups(values, find_pairs_within_distance(values, distance))
    assert 1 < len(set(actual.values())) < len(values)


def test_keeps_one_row_per_near_duplicate_group(spark):
    text = prose(Random(2), 50)
    docs = make_documents(
        spark, [(7, text), (3, text.upper()), (None, text), *make_edge_case_rows()]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    ids = sorted((row.doc_id for row in deduplicated.collect()), key=str)
    assert ids == [3, 900, 903, 904, 905, 906, 907, 907, None]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []
