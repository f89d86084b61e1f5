"""Approximate nearest neighbour search by cosine similarity, using shifted Hilbert curves.

Every vector gets a key on each curve. A distributed sort ranks the keys and splits each curve into
equal-sized ranges, regardless of table size or duplicate keys. Each query searches a window of
ranges around its own key on every curve. The candidates are then ranked by exact cosine similarity
and merged.

The window width is calibrated on the data: a sample of queries is answered by brute force, and the
windows are made just wide enough to reach the target recall. They stay narrow for clustered
vectors. For unstructured vectors they must cover much of the table, as with any index.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.llm.arrays import to_list_array, is_run_start, concat_ranges
from emberline.llm.frames import Batches, get_shuffle_partitions, slice_batches, stored
from emberline.llm.hilbert import Curves
from emberline.operators.folds import count_fold
from emberline.operators.timeline import Timeline
from emberline.workspace import empty_dataframe, release

CURVES = 16
RANGE_ROWS = 1024
# Minimum range size. Small tables use smaller ranges so that they still have about LEAST_RANGES.
LEAST_RANGE_ROWS = 64
LEAST_RANGES = 32
# Maximum number of vectors sampled to centre and scale the curves.
SAMPLE_ROWS = 2048
# Maximum number of queries answered by brute force to measure recall.
PROBE_QUERIES = 400
# Approximate upper bound on the number of queries a task compares with one range.
TILE_QUERIES = 4096

_BATCH_ROWS = 2048
_MEMBER, _QUERY = range(2)
_KEYED_SCHEMA = "vec_id BIGINT, is_member BOOLEAN, keys ARRAY<BIGINT>"
_FOUND_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE"
_RESULT_SCHEMA = "query_id BIGINT, rank INT, vec_id BIGINT, score DOUBLE"


@dataclass(frozen=True)
class RangeLayout:
    """Curves over `width`-dimensional vectors, each split into `count` ranges of `rows` vectors.

    The last range also holds the remainder.
    """

    width: int
    curves: Curves
    rows: int
    count: int


@dataclass(frozen=True)
class SearchResult:
    """The `neighbours` found, the fraction of each curve a window covered, and the recall."""

    neighbours: DataFrame
    window_share: float
    measured_recall: float


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    count: int = 5,
    target_recall: float = 0.95,
    range_rows: int = RANGE_ROWS,
    seed: int = 0,
) -> SearchResult:
    """Find each query's `count` approximate nearest neighbours in `vectors`, excluding its own id.

    Both inputs have `vec_id` and `embedding` columns. Neighbour rows have `query_id`, a 1-based
    `rank`, `vec_id` and `score` (double-precision cosine similarity). Ties go to the smaller id.

    Rows with a null id are dropped, as are vectors that are null, empty or all zero, or contain a
    null or non-finite value. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping
    the minimum vector. Other columns are ignored, and an empty input returns no rows.
    """
    queries, vectors = stored(_clean_vectors(queries)), stored(_clean_vectors(vectors))
    shape_aggs = [F.count("*"), F.max(F.size("embedding"))]
    (query_count, query_width), (vector_count, width) = (
        df.agg(*shape_aggs).first() for df in (queries, vectors)
    )
    if not query_count or not vector_count:
        release(queries, vectors)
        return SearchResult(
            empty_dataframe(vectors.sparkSession, _RESULT_SCHEMA), 1.0, 1.0
        )

    width = max(width, query_width)
    sample = _sample(vectors, vector_count, SAMPLE_ROWS)["embedding"].combine_chunks()
    curves = Curves.fit(_to_unit_vectors(sample, width), CURVES, seed)
    range_rows = max(
        min(range_rows, max(vector_count // LEAST_RANGES, LEAST_RANGE_ROWS)), 4 * count
    )
    layout = RangeLayout(width, curves, range_rows, max(vector_count // range_rows, 1))
    assigned_queries, index = _assign_ranges(queries, vectors, layout)
    release(queries, vectors)

    probes = _sample(assigned_queries, query_count, PROBE_QUERIES)
    gaps = _compute_true_neighbour_gaps(probes, index, layout, count)
    radius = int(np.quantile(gaps, target_recall, method="higher")) if len(gaps) else 0
    window_share = min((2 * radius + 1) / layout.count, 1.0)

    block_count = int(query_count * window_share) // TILE_QUERIES + 1
    candidates = _search_windows(
        assigned_queries, index, layout, radius, block_count, count
    )
    recall = float(np.mean(gaps <= radius)) if len(gaps) else 1.0
    return SearchResult(_merge_top_k(candidates, count), window_share, recall)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    embedding = F.col("embedding").cast("array<double>")
    is_finite = F.forall(embedding, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(embedding, lambda v: v != 0)
    )
    grouped_by_id = vectors.where(is_valid).groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    )
    return grouped_by_id.agg(F.min(embedding).alias("embedding"))


def _sample(vectors: DataFrame, rows: int, size: int) -> pa.Table:
    """Sample at most `size` vectors by id hash. `rows` is the total row count."""
    hash_bucket = F.pmod(F.xxhash64("vec_id"), F.lit(rows))
    return (
        vectors.where(hash_bucket < 2 * size)
        .orderBy(hash_bucket, "vec_id")
        .limit(size)
        .toArrow()
    )


def _assign_ranges(
    queries: DataFrame, vectors: DataFrame, layout: RangeLayout
) -> tuple[DataFrame, DataFrame]:
    """Materialize both inputs with a `ranges` column holding each row's range on every curve.

    When keys tie, a query is assigned to the range with the smallest ids.
    """

    def compute_curve_keys(batches: Batches) -> Batches:
        for batch in slice_batches(batches, _BATCH_ROWS):
            keys = layout.curves.keys(
                _to_unit_vectors(batch["embedding"], layout.width)
            )
            keys_by_vector = to_list_array(
                np.full(len(batch), len(keys)), keys.T.ravel()
            )
            yield batch.drop_columns("embedding").append_column("keys", keys_by_vector)

    is_member = F.col("is_member")
    combined = queries.withColumn("is_member", F.lit(False)).union(
        vectors.select("*", F.lit(True))
    )
    keyed = stored(combined.mapInArrow(compute_curve_keys, _KEYED_SCHEMA))
    points = keyed.select(
        "vec_id", is_member, F.posexplode("keys").alias("curve", "key")
    )
    range_id = F.least(
        F.floor(F.zeroifnull("passed") / layout.rows), F.lit(layout.count - 1)
    )
    ranges_by_curve = F.sort_array(
        F.collect_list(F.struct("curve", range_id.cast("int").alias("range")))
    )
    assignments = (
        Timeline.of(points, ["curve"], ["key", "is_member", "vec_id"])
        .before(passed=count_fold(is_member))
        .frame()
        .groupBy("vec_id", is_member)
        .agg(ranges_by_curve["range"].alias("ranges"))
    )
    assigned = stored(combined.join(assignments, ["vec_id", "is_member"]))
    release(keyed)
    return assigned.where(~is_member).drop(is_member), assigned.where(is_member).drop(
        is_member
    )


def _compute_true_neighbour_gaps(
    probes: pa.Table, index: DataFrame, layout: RangeLayout, count: int
) -> np.ndarray:
    """Return each exact neighbour's distance in ranges from its probe, minimized over curves."""

    def search_brute_force(batches: Batches) -> Batches:
        for batch in slice_batches(batches, _BATCH_ROWS):
            candidates = pa.Table.from_batches([batch])
            matches, probe_idx, candidate_idx = _find_nearest_candidates(
                probes, candidates, layout.width, count
            )
            range_ids = [
                table["ranges"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(table), -1)
                for table in (probes, candidates)
            ]
            yield matches.append_column(
                "gap",
                np.abs(range_ids[0][probe_idx] - range_ids[1][candidate_idx]).min(
                    axis=1
                ),
            )

    ground_truth = _merge_top_k(
        index.mapInArrow(search_brute_force, f"{_FOUND_SCHEMA}, gap INT"), count
    )
    return ground_truth.select("gap").toArrow()["gap"].to_numpy()


def _search_windows(
    queries: DataFrame,
    index: DataFrame,
    layout: RangeLayout,
    radius: int,
    block_count: int,
    count: int,
) -> DataFrame:
    """Find each query's top candidates in every range within `radius` of its own.

    Queries are hashed into `block_count` blocks. A tile pairs a range with one block of the
    queries that search it.
    """

    def explode_ranges(vectors: DataFrame) -> DataFrame:
        return vectors.select(
            "vec_id", "embedding", F.posexplode("ranges").alias("curve", "range")
        )

    def search_tiles(batches: Batches) -> Batches:
        """Buffer each tile's index members, which sort first, then stream its queries."""
        current_tile, member_buffer = None, []
        for batch in slice_batches(batches, _BATCH_ROWS):
            tiles = batch["tile"].to_numpy()
            sides = batch["side"].to_numpy()
            for start, end in pairwise(
                [*np.flatnonzero(is_run_start(tiles, sides)), len(batch)]
            ):
                rows = pa.table(batch.slice(start, end - start))
                if tiles[start] != current_tile:
                    current_tile, member_buffer = tiles[start], []
                if sides[start] == _MEMBER:
                    member_buffer.append(rows)
                elif member_buffer:
                    yield _find_nearest_candidates(
                        rows, pa.concat_tables(member_buffer), layout.width, count
                    )[0]

    range_id = F.col("range")
    window = F.sequence(
        F.greatest(range_id - radius, F.lit(0)),
        F.least(range_id + radius, F.lit(layout.count - 1)),
    )
    query_ranges = explode_ranges(queries).withColumn("range", F.explode(window))
    query_ranges = query_ranges.withColumn(
        "block", F.pmod(F.hash("vec_id"), F.lit(block_count))
    )
    members = explode_ranges(index).withColumn(
        "block", F.explode(F.lit(list(range(block_count))))
    )
    # Tiles are numbered in curve order, and each partition gets a contiguous run of them.
    global_range_id = F.col("curve").cast("long") * layout.count + range_id
    tile = (global_range_id * block_count + F.col("block")).alias("tile")
    tile_count = CURVES * layout.count * block_count
    partition_count = get_shuffle_partitions(index)
    return (
        members.select(tile, F.lit(_MEMBER).alias("side"), "vec_id", "embedding")
        .union(query_ranges.select(tile, F.lit(_QUERY), "vec_id", "embedding"))
        .repartitionById(
            partition_count, (F.col("tile") / tile_count * partition_count).cast("int")
        )
        .sortWithinPartitions("tile", "side")
        .mapInArrow(search_tiles, _FOUND_SCHEMA)
    )


def _find_nearest_candidates(
    queries: pa.Table, candidates: pa.Table, width: int, count: int
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Return each query's `count` nearest candidates and the pairs' row indices in both tables."""
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    query_vectors, candidate_vectors = (
        _to_unit_vectors(table["embedding"].combine_chunks(), width)
        for table in (queries, candidates)
    )
    id_order = np.argsort(candidate_ids)
    # Round off floating-point noise: a matrix product can differ in the last bits for equal vectors.
    cosines = (query_vectors @ candidate_vectors[id_order].T).round(13)
    cosines[query_ids[:, None] == candidate_ids[id_order]] = -np.inf
    rows, pairs = np.arange(len(query_vectors)), []
    for _ in range(count):
        best = cosines.argmax(axis=1)
        pairs.append(
            np.stack([rows, id_order[best]])[:, np.isfinite(cosines[rows, best])]
        )
        cosines[rows, best] = -np.inf
    query_idx, candidate_idx = np.hstack(pairs)
    scores = (query_vectors[query_idx] * candidate_vectors[candidate_idx]).sum(axis=1)
    matches = pa.record_batch(
        {
            "query_id": query_ids[query_idx],
            "vec_id": candidate_ids[candidate_idx],
            "score": scores,
        }
    )
    return matches, query_idx, candidate_idx


def _merge_top_k(candidates: DataFrame, count: int) -> DataFrame:
    """Merge candidates into the top `count` per query. Tasks prune locally before the shuffle."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), *candidates.columns[1:])
    return ranked.where(F.col("rank") <= count).distinct()


def _to_unit_vectors(column: pa.ListArray, width: int) -> np.ndarray:
    sizes = column.value_lengths().to_numpy()
    matrix = np.zeros((len(column), width))
    matrix.ravel()[
        concat_ranges(np.arange(len(column)) * width, sizes)
    ] = column.flatten().to_numpy()
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
