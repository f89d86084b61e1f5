"""Find groups of near-duplicate documents by their 64-bit SimHash fingerprints.

Fingerprints are split into blocks. Two that differ in at most k bits differ in at most k blocks, so
they share a bucket when joined on every combination of all but k blocks (Manku, Jain and Das Sarma,
"Detecting Near-Duplicates for Web Crawling", 2007). The Hamming distance is verified per bucket.

Fingerprints are deduplicated before the join. A bucket that is still too large is split by applying
the same technique to the bits that vary within it, so no edge is lost. Each bucket emits a spanning
forest instead of all its matching pairs.
"""

from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from emberline.llm.arrays import sizes_to_offsets
from emberline.llm.frames import (
    IDENTITY,
    IDENTITY_SCHEMA,
    Batches,
    join_as_struct,
    slice_batches,
    with_join_hint,
    stored,
    select_texts,
    make_unique_column_name,
)
from emberline.llm.text import chunk_batches
from emberline.operators.graphs import connected_components
from emberline.operators.joins import lookup_join
from emberline.workspace import release

BITS = 64
HASH_SEED = 42
# Near-duplicate fingerprints share this many blocks. At distance 3 this gives 20 keys of ~32 bits.
SHARED_BLOCKS = 3
# Buckets with more distinct fingerprints than this are split before they are verified.
BUCKET_LIMIT = 2048

_BUCKET_COLUMNS = ("mask", "key")


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Return the SimHash of a text as a signed integer.

    A bit is set if it is set in more than half of the shingle hashes. Words are split on ASCII
    whitespace, and only A to Z are lowercased. A text with fewer than `shingle_words` words is
    treated as one shingle. A text with no words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    shifted_words = [words[shift:] for shift in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return int.from_bytes(
        np.packbits(majority, bitorder="little"), "little", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the identity columns, `fingerprint`, `component_id` and `is_first` for each row.

    Two documents share an edge if their fingerprints differ in at most `max_distance` bits.
    `component_id` is the smallest `doc_id` in the connected component, or null if all its ids are
    null. `is_first` marks the document with that id, with ties broken by text hash.

    Text is never truncated. Null and empty texts have fingerprint 0 and are matched like any other.
    Duplicate rows get the same result. Other columns are ignored, and an empty input returns no
    rows.
    """

    def compute_fingerprints(batches: Batches) -> Batches:
        for chunk in chunk_batches(batches):
            fingerprints = [
                fingerprint(text, shingle_words) for text in chunk["text"].to_pylist()
            ]
            yield chunk.select(IDENTITY).append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    doc_fingerprints = stored(
        select_texts(docs).mapInArrow(
            compute_fingerprints, f"{IDENTITY_SCHEMA}, fingerprint BIGINT"
        )
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *IDENTITY)
    unique_fingerprints = stored(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges = find_near_duplicate_edges(unique_fingerprints, max_distance)
    components = connected_components(
        unique_fingerprints.withColumn("node", F.col("fingerprint")), edges
    )
    release(edges)

    canonical_docs = components.groupBy("component").agg(F.min("first").alias("first"))
    canonical_lookup = lookup_join(
        components.select("fingerprint", "component"), canonical_docs, ["component"]
    )
    return doc_fingerprints.join(canonical_lookup, "fingerprint").select(
        *IDENTITY,
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (sort_key == F.col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the first document of each group from `find_near_duplicate_groups`.

    Columns are unchanged. If that document has duplicate rows, only one is kept.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_counts = stored(groups.where("is_first").groupBy(*IDENTITY).count())
    temp_col = make_unique_column_name(docs, "kept")
    canonical_docs = join_as_struct(
        docs, with_join_hint(canonical_counts, row_bytes=96), temp_col, "inner"
    )
    if canonical_counts.where("count > 1").isEmpty():
        return canonical_docs.drop(temp_col)
    dedup_window = Window.partitionBy(temp_col).orderBy(F.to_json(F.struct("*")))
    return (
        canonical_docs.withColumn(temp_col, F.row_number().over(dedup_window))
        .where(F.col(temp_col) == 1)
        .drop(temp_col)
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return materialized edges (`src`, `dst`) that connect near-duplicate fingerprints.

    The edges form the same connected components as the set of all pairs within `max_distance`.
    `fingerprints` must have one row per distinct `fingerprint`.
    """
    if bucket_limit < 2 ** (max_distance + 1):
        raise ValueError("bucket_limit is too small to split buckets at this distance")
    fingerprint_col = F.col("fingerprint")
    blocks = _split_mask(F.lit(-1).cast("long"), max_distance + SHARED_BLOCKS)
    block_masks = fingerprints.sparkSession.range(1).select(*blocks).first()
    key_masks = [
        F.lit(sum(subset)).cast("long")
        for subset in combinations(block_masks, SHARED_BLOCKS)
    ]
    entries = fingerprints.select(
        fingerprint_col, F.explode(F.array(*key_masks)).alias("mask")
    )

    small_bucket_dfs, temp_dfs = [], []
    while True:
        entries = entries.withColumn("key", fingerprint_col.bitwiseAND(F.col("mask")))
        varying_bits = (
            F.bit_or(fingerprint_col)
            .bitwiseXOR(F.bit_and(fingerprint_col))
            .alias("varying")
        )
        bucket_stats = entries.groupBy(*_BUCKET_COLUMNS).agg(
            F.count("*").alias("size"), varying_bits
        )
        temp_dfs.append(
            oversized_buckets := stored(
                bucket_stats.where(F.col("size") > bucket_limit)
            )
        )
        if oversized_buckets.isEmpty():
            break
        small_bucket_dfs.append(
            entries.join(oversized_buckets, list(_BUCKET_COLUMNS), "left_anti")
        )
        fixed_bits = F.bitwise_not("varying")
        refined_masks = [
            fixed_bits.bitwiseOR(block)
            for block in _split_mask(F.col("varying"), max_distance + 1)
        ]
        bucket_splits = oversized_buckets.select(
            *_BUCKET_COLUMNS, F.array(*refined_masks).alias("finer")
        )
        rebucketed = entries.join(bucket_splits, list(_BUCKET_COLUMNS)).select(
            fingerprint_col, F.explode("finer").alias("mask")
        )
        temp_dfs.append(entries := stored(rebucketed.distinct()))

    def build_spanning_edges(batches: Batches) -> Batches:
        for batch in slice_batches(batches, 256):
            members = batch["members"]
            values = members.flatten().to_numpy()
            roots = values[
                _find_component_roots(
                    values, members.value_lengths().to_numpy(), max_distance
                )
            ]
            yield pa.record_batch({"src": values, "dst": roots}).filter(values != roots)

    buckets = (
        reduce(DataFrame.unionByName, small_bucket_dfs, entries)
        .repartition(*_BUCKET_COLUMNS)
        .groupBy(*_BUCKET_COLUMNS)
        .agg(F.collect_list(fingerprint_col).alias("members"))
        .where(F.size("members") > 1)
        .select(F.sort_array("members").alias("members"))
    )
    edges = stored(buckets.mapInArrow(build_spanning_edges, "src BIGINT, dst BIGINT"))
    release(*temp_dfs)
    return edges


def _split_mask(mask: Column, block_count: int) -> list[Column]:
    """Distribute the set bits of `mask` round-robin across `block_count` disjoint masks."""
    single_bit_masks = F.array(
        *[F.shiftleft(F.lit(1).cast("long"), position) for position in range(BITS)]
    )
    set_bits = F.filter(single_bit_masks, lambda bit: bit.bitwiseAND(mask) != 0)

    def build_block_mask(block_idx: int) -> Column:
        block_bits = F.filter(set_bits, lambda _, i: i % block_count == block_idx)
        return F.aggregate(
            block_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return [build_block_mask(block_idx) for block_idx in range(block_count)]


def _find_component_roots(
    values: np.ndarray, bucket_sizes: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the smallest index in each fingerprint's connected component, using union-find.

    `values` holds consecutive buckets of `bucket_sizes`. Each iteration compares every fingerprint
    with the one `offset` positions later in the same bucket.
    """
    values = values.view(np.uint64)
    bucket_ends = np.repeat(sizes_to_offsets(bucket_sizes)[1:], bucket_sizes)
    roots = np.arange(len(values))
    left = np.arange(len(values))
    for offset in range(1, bucket_sizes.max()):
        left = left[left + offset < bucket_ends[left]]
        matches = left[
            np.bitwise_count(values[left] ^ values[left + offset]) <= max_distance
        ]
        while len(matches := matches[roots[matches] != roots[matches + offset]]):
            root_pairs = np.sort([roots[matches], roots[matches + offset]], axis=0)
            np.minimum.at(roots, root_pairs[1], root_pairs[0])
            while (roots != (grandparents := roots[roots])).any():
                roots = grandparents
    return roots
