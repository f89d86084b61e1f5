"""A sharded trigram language model with interpolated modified Kneser-Ney smoothing.

The formulas follow Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling" (1998). No n-grams are pruned.

Apart from the unigram count of w, every count needed for P(w | u, v) involves the middle word v.
N-grams are therefore sharded by v, and scoring joins each trigram of a document to a single shard.
To limit skew, a frequent v is salted by u across several shards, with its bigrams replicated to
each. N-grams and partial sums are shuffled in compressed packets, at about five bytes per entry.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.arrays import sizes_to_offsets, is_run_start, concat_ranges, mix64
from emberline.llm.frames import (
    IDENTITY,
    Batches,
    get_shuffle_partitions,
    with_join_hint,
    stored,
    sum_partition_arrays,
    select_texts,
)
from emberline.llm.text import chunk_batches, tokenize_chunks, verbatim
from emberline.workspace import release

# Three word ids fit in one integer. Half of the ids are reserved for the most frequent words, and
# other words are hashed into the rest. This bounds the size of the broadcast vocabulary and unigrams.
ID_BITS = 21
IDS = 1 << ID_BITS
BEGIN, END, FIRST_WORD = 0, 1, 2

SHARD_TOKENS = 1_000_000
# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_PACKET_SCHEMA = "shard INT, kind INT, packet BINARY"
_BIGRAMS, _TRIGRAMS, _REQUESTS, _SUMS = range(4)
_COLUMN_COUNTS = {_BIGRAMS: 3, _TRIGRAMS: 4, _REQUESTS: 4, _SUMS: 3}
_PACKED_TEXT_BYTES = 1 << 22
# Log-probabilities are summed in fixed point so that the result is independent of summation order.
_FIXED_POINT_SCALE = 1_000_000


@dataclass(frozen=True)
class ShardLayout:
    """Maps n-grams to shards, using frequency-ranked word hashes and a salt factor per word id."""

    vocabulary: Broadcast
    spreads: np.ndarray
    shards: int

    def trigrams(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, list]]:
        """Yield each chunk, its token count per text (including END) and its trigram ids u, v, w."""
        vocab_index = pd.Index(self.vocabulary.value)
        for chunk in chunk_batches(batches, _PACKED_TEXT_BYTES):
            parts = [words for _, words in tokenize_chunks([chunk], verbatim)]
            hashes = np.concatenate([words.hashes() for words in parts])
            sizes = np.concatenate([words.sizes for words in parts])
            ranks = vocab_index.get_indexer(hashes)
            oov_ids = (hashes >> (65 - ID_BITS)).view(np.int64) + IDS // 2
            offsets = sizes_to_offsets(sizes + 3)
            ids = np.full(offsets[-1], BEGIN)
            ids[concat_ranges(offsets[:-1] + 2, sizes)] = np.where(
                ranks < 0, oov_ids, ranks + FIRST_WORD
            )
            ids[offsets[1:] - 1] = END
            token_counts = sizes + (sizes > 0)
            positions = concat_ranges(offsets[:-1], token_counts)
            yield chunk, token_counts, [ids[positions + shift] for shift in range(3)]

    def spread_of(self, middle: np.ndarray) -> np.ndarray:
        return self.spreads.take(middle, mode="clip")

    def home_of(self, middle: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
        return (_hash_values(middle) + salt) % self.shards

    def shard_of(self, first: np.ndarray, middle: np.ndarray) -> np.ndarray:
        return self.home_of(middle, _hash_values(first) % self.spread_of(middle))


@dataclass(frozen=True)
class TrigramModel:
    """Materialized n-gram count packets, training tokens per shard, unigrams and discounts."""

    layout: ShardLayout
    bigrams: DataFrame
    trigrams: DataFrame
    loads: np.ndarray
    unigrams: Broadcast
    discounts: dict[int, np.ndarray]

    def discard(self) -> None:
        """Release the model's disk and memory. Previously computed likelihoods remain valid."""
        release(self.bigrams, self.trigrams)
        self.unigrams.destroy()
        self.layout.vocabulary.destroy()


def train_model(
    training_docs: DataFrame, shard_tokens: int = SHARD_TOKENS
) -> TrigramModel:
    """Train a model on all trigrams in `text`, splitting on ASCII whitespace and preserving case.

    Texts without words are ignored. If the corpus has no words, all word ids are equally likely.
    """
    texts = training_docs.select("text")
    layout = _plan_layout(texts, shard_tokens)

    def count_trigrams(batches: Batches) -> Batches:
        for _, _, (first, middle, last) in layout.trigrams(batches):
            keys, counts = np.unique(
                _encode_key(middle, first, last), return_counts=True
            )
            middle, first, last = _decode_keys(keys, 3)
            shard_ids = layout.shard_of(first, middle)
            yield _pack(_TRIGRAMS, shard_ids, [middle, first, last, counts])

    def merge_trigrams(batches: Batches) -> Batches:
        keys, counts = _merge_packet_counts(
            columns for _, _, columns in _unpack(batches)
        )
        middle, first, last = _decode_keys(keys, 3)
        yield _pack(
            _TRIGRAMS, layout.shard_of(first, middle), [middle, first, last, counts]
        )

    def count_continuations(batches: Batches) -> Batches:
        for _, _, (middle, _, last, _) in _unpack(batches):
            keys, counts = np.unique(_encode_key(middle, last), return_counts=True)
            middle, last = _decode_keys(keys, 2)
            yield _pack(_BIGRAMS, layout.home_of(middle), [middle, last, counts])

    def merge_bigrams(batches: Batches) -> Batches:
        keys, counts = _merge_packet_counts(
            columns for _, _, columns in _unpack(batches)
        )
        columns = np.stack([*_decode_keys(keys, 2), counts])
        for salt in range(layout.spread_of(columns[0]).max(initial=0)):
            columns = columns[:, layout.spread_of(columns[0]) > salt]
            yield _pack(_BIGRAMS, layout.home_of(columns[0], salt), list(columns))

    def repartition_by_shard(packets: DataFrame) -> DataFrame:
        return packets.repartitionById(layout.shards, "shard")

    partial_counts = texts.mapInArrow(count_trigrams, _PACKET_SCHEMA)
    trigrams = stored(
        repartition_by_shard(partial_counts).mapInArrow(merge_trigrams, _PACKET_SCHEMA)
    )
    partial_counts = trigrams.mapInArrow(count_continuations, _PACKET_SCHEMA)
    bigrams = stored(
        repartition_by_shard(partial_counts).mapInArrow(merge_bigrams, _PACKET_SCHEMA)
    )
    return _build_model(layout, bigrams, trigrams)


def compute_log_likelihoods(
    docs: DataFrame, model: TrigramModel, passes: int = 2
) -> DataFrame:
    """Return the identity columns, `log_likelihood` and `tokens` for each document that has words.

    `tokens` includes the END token. Rows with the same id and text count as one document. Each of
    the `passes` scans all texts and joins them to a subset of the shards. More passes take longer
    but use less scratch disk; the result is the same.
    """
    duplicate_counts = stored(
        select_texts(docs).groupBy(*IDENTITY).agg(F.count("*").alias("repeats"))
    )
    id_flags = duplicate_counts.groupBy("doc_id").agg(
        (F.count("*") > 1).alias("is_shared")
    )
    shared_ids = with_join_hint(stored(id_flags.where("is_shared")), row_bytes=32)
    texts = _add_doc_numbers(select_texts(docs), shared_ids).select("number", "text")
    # Replicate a shard if it is heavily loaded, or if the session has spare shuffle partitions.
    num_partitions = get_shuffle_partitions(docs)
    parallelism = max(num_partitions, model.layout.shards)
    replica_counts = np.maximum(
        model.loads * parallelism // max(model.loads.sum(), 1), 1
    ).astype(np.int64)
    pass_ids = np.arange(len(replica_counts)) % passes
    replicas_by_pass = [
        replica_counts * (pass_ids == pass_id) for pass_id in np.unique(pass_ids)
    ]
    partial_sums = [
        stored(_score(texts, model, replicas, num_partitions))
        for replicas in replicas_by_pass
    ]
    return (
        reduce(DataFrame.union, partial_sums)
        .groupBy("number")
        .agg(F.sum("units").alias("units"), F.sum("tokens").alias("tokens"))
        .join(_add_doc_numbers(duplicate_counts, shared_ids), "number")
        .select(
            *IDENTITY,
            (F.expr("units div repeats") / _FIXED_POINT_SCALE).alias("log_likelihood"),
            F.expr("tokens div repeats").alias("tokens"),
        )
    )


def modified_discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from how many n-grams occur 1 to 4 times."""
    counts = np.arange(1, 4)
    if count_of_counts.all():
        n1, n2 = count_of_counts[:2]
        ratios = count_of_counts[1:] / count_of_counts[:-1]
        discounts = counts - (counts + 1) * n1 / (n1 + 2 * n2) * ratios
        if (discounts > 0).all():
            return np.array([0, *discounts])
    return np.array([0, *FALLBACK_DISCOUNTS])


class _NgramTable:
    """Lookup table for one shard's n-grams of one order, keyed by context followed by word id."""

    def __init__(
        self, keys: np.ndarray, counts: np.ndarray, discounts: np.ndarray
    ) -> None:
        context_ids, contexts = pd.factorize(keys >> ID_BITS)
        ngram_discounts = discounts[np.minimum(counts, 3)]
        totals = np.bincount(context_ids, counts)
        self._ngrams = pd.Index(keys)
        self._contexts = pd.Index(contexts)
        # The appended entries are the defaults for unseen n-grams and contexts (index -1).
        self._shares = np.append((counts - ngram_discounts) / totals[context_ids], 0.0)
        self._leftovers = np.append(
            np.bincount(context_ids, ngram_discounts) / totals, 1.0
        )

    def interpolate(
        self, keys: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        """Return the probabilities of `keys`, interpolated with those of the next lower order."""
        backoff_weights = self._leftovers[self._contexts.get_indexer(keys >> ID_BITS)]
        return (
            self._shares[self._ngrams.get_indexer(keys)]
            + backoff_weights * lower_order_probs
        )


def _plan_layout(texts: DataFrame, shard_tokens: int) -> ShardLayout:
    """Rank words by frequency and salt those that would fill more than a quarter of a shard."""

    def count_words(batches: Batches) -> Batches:
        for chunk in chunk_batches(batches, 4 * _PACKED_TEXT_BYTES):
            hashes = [words.hashes() for _, words in tokenize_chunks([chunk], verbatim)]
            unique_hashes, counts = np.unique(
                np.concatenate(hashes), return_counts=True
            )
            yield pa.record_batch(
                {"word": unique_hashes.view(np.int64), "tokens": counts}
            )

    partial_counts = texts.mapInArrow(count_words, "word BIGINT, tokens BIGINT")
    word_counts = stored(
        partial_counts.groupBy("word").agg(F.sum("tokens").alias("tokens"))
    )
    # Safe to collect: there are at most about sqrt(total tokens) distinct frequencies.
    histogram = (
        word_counts.groupBy("tokens")
        .count()
        .toArrow()
        .sort_by([("tokens", "descending")])
    )
    frequencies, num_words = (column.to_numpy() for column in histogram.columns)
    frequency_cutoff = frequencies[np.cumsum(num_words) > IDS // 2 - FIRST_WORD].max(
        initial=0
    )
    vocab = word_counts.where(F.col("tokens") > int(frequency_cutoff)).toArrow()
    vocab = vocab.sort_by([("tokens", "descending"), ("word", "ascending")])
    release(word_counts)

    sc = texts.sparkSession.sparkContext
    total_tokens = max(int(frequencies @ num_words), 1)
    num_shards = max(-(-total_tokens // shard_tokens), sc.defaultParallelism)
    salt_factors = np.minimum(
        4 * num_shards * (vocab["tokens"].to_numpy() / total_tokens) + 1, num_shards
    )
    salt_factors = np.array([1, 1, *salt_factors[salt_factors >= 2], 1], np.int64)
    return ShardLayout(
        sc.broadcast(vocab["word"].to_numpy().view(np.uint64)), salt_factors, num_shards
    )


def _build_model(
    layout: ShardLayout, bigrams: DataFrame, trigrams: DataFrame
) -> TrigramModel:
    """Build the model by aggregating its global statistics: discounts, unigrams and shard loads."""
    offsets = sizes_to_offsets(np.array([IDS, layout.shards, 4, 4]))

    def compute_partition_stats(batches: Batches) -> np.ndarray:
        stats = np.zeros(offsets[-1])
        continuations, loads, *count_of_counts = np.split(stats, offsets[1:-1])
        for shard, kind, columns in _unpack(batches):
            if kind == _BIGRAMS:
                columns = columns[:, layout.home_of(columns[0]) == shard]
                np.add.at(continuations, columns[1], 1.0)
            else:
                loads[shard] += columns[-1].sum()
            count_of_counts[kind] += _count_of_counts(columns[-1])
        return stats

    stats = sum_partition_arrays(
        bigrams.union(trigrams), compute_partition_stats, (offsets[-1],)
    ).astype(np.int64)
    continuations, loads, *count_of_counts = np.split(stats, offsets[1:-1])
    seen_ids = np.flatnonzero(continuations)
    unigram_table = _NgramTable(
        seen_ids,
        continuations[seen_ids],
        modified_discounts(_count_of_counts(continuations)),
    )
    unigrams = unigram_table.interpolate(np.arange(IDS), 1 / IDS).astype(np.float32)
    discounts = dict(enumerate(map(modified_discounts, count_of_counts)))
    broadcast_unigrams = bigrams.sparkSession.sparkContext.broadcast(unigrams)
    return TrigramModel(layout, bigrams, trigrams, loads, broadcast_unigrams, discounts)


def _add_doc_numbers(rows: DataFrame, shared_ids: DataFrame) -> DataFrame:
    """Add the `number` column, which identifies a document within packets.

    Use `doc_id`, which compresses well, or `doc_key` if the id is null or shared by different texts.
    """
    unique_id = F.when(F.col("is_shared").isNull(), F.col("doc_id"))
    return rows.join(shared_ids, "doc_id", "left").withColumn(
        "number", F.nvl(unique_id, "doc_key")
    )


def _score(
    texts: DataFrame,
    model: TrigramModel,
    replica_counts: np.ndarray,
    num_partitions: int,
) -> DataFrame:
    """Sum each document's trigram log-probabilities over the shards with a nonzero replica count."""
    layout = model.layout
    unigrams = model.unigrams
    discounts = model.discounts
    replica_offsets = sizes_to_offsets(replica_counts)

    def build_requests(batches: Batches) -> Batches:
        for chunk, token_counts, (first, middle, last) in layout.trigrams(batches):
            shard_ids = layout.shard_of(first, middle)
            active = np.flatnonzero(replica_counts[shard_ids])
            doc_numbers = np.repeat(chunk["number"].to_numpy(), token_counts)[active]
            shard_ids = shard_ids[active]
            replica_ids = (
                replica_offsets[shard_ids]
                + _hash_values(doc_numbers) % replica_counts[shard_ids]
            )
            yield _pack(
                _REQUESTS,
                replica_ids,
                [doc_numbers, first[active], middle[active], last[active]],
            )

    def compute_partial_sums(batches: Batches) -> Iterator[np.ndarray]:
        counts, tables = {_BIGRAMS: [], _TRIGRAMS: []}, []
        for _, kind, columns in _unpack(batches):
            if kind != _REQUESTS:
                counts[kind].append(columns)
                continue
            if not tables:
                tables = [
                    _NgramTable(*_merge_packet_counts(counts.pop(k)), discounts[k])
                    for k in discounts
                ]
            doc_numbers, first, middle, last = columns
            bigram_probs = tables[_BIGRAMS].interpolate(
                _encode_key(middle, last), unigrams.value[last]
            )
            probs = tables[_TRIGRAMS].interpolate(
                _encode_key(middle, first, last), bigram_probs
            )
            run_starts = np.flatnonzero(is_run_start(doc_numbers))
            scaled_sums = np.add.reduceat(
                np.rint(np.log(probs) * _FIXED_POINT_SCALE).astype(np.int64), run_starts
            )
            yield np.stack(
                [
                    doc_numbers[run_starts],
                    scaled_sums,
                    np.diff(run_starts, append=len(doc_numbers)),
                ]
            )

    def score_requests(batches: Batches) -> Batches:
        for sums in map(_sum_by_key, _batch_parts(compute_partial_sums(batches))):
            yield _pack(_SUMS, _hash_values(sums[0]) % num_partitions, list(sums))

    def merge_partial_sums(batches: Batches) -> Batches:
        totals = _sum_by_key_incrementally(
            (columns for _, _, columns in _unpack(batches)), _COLUMN_COUNTS[_SUMS]
        )
        yield pa.record_batch(list(totals), ["number", "units", "tokens"])

    replica_to_shard = np.repeat(
        np.arange(len(replica_counts), dtype=np.int32), replica_counts
    )
    routing_table = texts.sparkSession.createDataFrame(
        pa.table(
            {
                "shard": replica_to_shard,
                "lane": np.arange(len(replica_to_shard), dtype=np.int32),
            }
        )
    )
    replicas = model.bigrams.union(model.trigrams).join(
        with_join_hint(routing_table, row_bytes=32), "shard"
    )
    return (
        texts.mapInArrow(build_requests, _PACKET_SCHEMA)
        .union(replicas.select("lane", "kind", "packet"))
        .repartitionById(len(replica_to_shard), "shard")
        .sortWithinPartitions("kind")
        .mapInArrow(score_requests, _PACKET_SCHEMA)
        .repartitionById(num_partitions, "shard")
        .mapInArrow(merge_partial_sums, "number BIGINT, units BIGINT, tokens BIGINT")
    )


def _hash_values(values: np.ndarray) -> np.ndarray:
    return (mix64(values) >> 33).view(np.int64)


def _encode_key(*ids: np.ndarray) -> np.ndarray:
    return reduce(lambda high, low: high << ID_BITS | low, ids)


def _decode_keys(keys: np.ndarray, num_ids: int) -> list[np.ndarray]:
    return [
        keys >> ID_BITS * position & IDS - 1 for position in reversed(range(num_ids))
    ]


def _count_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def _batch_parts(parts: Iterable[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """Group `parts` into batches of roughly `SHARD_TOKENS` entries."""
    batch, num_entries = [], 0
    for part in parts:
        batch.append(part)
        num_entries += part.shape[1]
        if num_entries > SHARD_TOKENS:
            yield batch
            batch, num_entries = [], 0
    if batch:
        yield batch


def _sum_by_key(parts: list[np.ndarray]) -> np.ndarray:
    """Group `parts` by the keys in their first row and sum the other rows, sorting by key."""
    entries = np.concatenate(parts, axis=1)
    entries = entries.take(np.argsort(entries[0]), axis=1)
    run_starts = np.flatnonzero(is_run_start(entries[0]))
    return np.vstack(
        [entries[0, run_starts], np.add.reduceat(entries[1:], run_starts, axis=1)]
    )


def _sum_by_key_incrementally(parts: Iterable[np.ndarray], rows: int) -> np.ndarray:
    """Apply `_sum_by_key` in batches, so memory scales with distinct keys rather than input size."""
    totals = np.zeros((rows, 0), np.int64)
    for batch in _batch_parts(parts):
        totals = _sum_by_key([totals, *batch])
    return totals


def _merge_packet_counts(packets: Iterable[np.ndarray]) -> np.ndarray:
    """Merge packets of word ids and counts into sorted distinct keys and their total counts."""
    return _sum_by_key_incrementally(
        (np.stack([_encode_key(*ids), counts]) for *ids, counts in packets), rows=2
    )


def _pack(
    kind: int, shard_ids: np.ndarray, columns: list[np.ndarray]
) -> pa.RecordBatch:
    """Serialize `columns` into one compressed packet per shard, preserving row order within each.

    The first column is delta-encoded, and bytes are grouped by significance before compression.
    """
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    run_starts = np.flatnonzero(is_run_start(shard_ids[order]))
    packets = []
    for rows in np.split(order, run_starts)[1:]:
        values = [
            np.diff(columns[0][rows], prepend=0),
            *(column[rows] for column in columns[1:]),
        ]
        byte_planes = b"".join(
            column.view(np.uint8).reshape(-1, 8).T.tobytes() for column in values
        )
        packets.append(zstandard.compress(byte_planes, 1))
    return pa.record_batch(
        {
            "shard": shard_ids[order[run_starts]].astype(np.int32),
            "kind": np.full(len(run_starts), kind, np.int32),
            "packet": pa.array(packets, pa.binary()),
        }
    )


def _unpack(batches: Batches) -> Iterator[tuple[int, int, np.ndarray]]:
    """Deserialize each packet into its shard, kind and columns."""
    for batch in batches:
        for shard, kind, packet in zip(*batch.columns, strict=True):
            num_columns = _COLUMN_COUNTS[kind.as_py()]
            byte_planes = np.frombuffer(
                zstandard.decompress(packet.as_buffer()), np.uint8
            )
            columns = (
                byte_planes.reshape(num_columns, 8, -1)
                .transpose(0, 2, 1)
                .copy()
                .view(np.int64)[..., 0]
            )
            np.cumsum(columns[0], out=columns[0])
            yield shard.as_py(), kind.as_py(), columns
