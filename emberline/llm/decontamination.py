"""Detect documents that leak benchmark items, either verbatim or paraphrased.

Candidates come from latent semantic retrieval and from an exact n-gram index, which finds every
quote long enough to count as a leak. Each candidate is verified by computing its word-level longest
common subsequence (LCS) with the item and searching for the item's answer nearby. Case and
punctuation are ignored.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.frames import (
    IDENTITY,
    IDENTITY_SCHEMA,
    Batches,
    join_as_struct,
    with_join_hint,
    stored,
    select_texts,
    make_unique_column_name,
)
from emberline.llm.latent import PASSAGE_WORDS, Passages, build_index
from emberline.llm.quotes import QuoteIndex
from emberline.llm.text import Words, letters_and_digits, tokenize_chunks
from emberline.workspace import empty_dataframe

# The benchmark is split into chunks of about this many characters to limit the data sent to each
# task. Each chunk has its own latent space and its own passes over the corpus.
CHUNK_CHARS = 2_000_000

_EVIDENCE_SCHEMA = pa.schema(
    {
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        "overlap": pa.float64(),
        "has_answer": pa.bool_(),
    }
)
_LEAK_SCHEMA = f"{IDENTITY_SCHEMA}, item_id BIGINT, cosine DOUBLE, overlap DOUBLE, has_answer BOOLEAN"


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for deciding whether a document leaks a benchmark item.

    A passage is a candidate if its cosine similarity in a `rank`-dimensional space reaches
    `least_cosine` and it covers `least_share` of an item passage's term weight. Overlap is the
    fraction of the item's words that occur in order within a window about 1.5 times its length. A
    leak requires `least_overlap`, or `least_overlap_with_answer` if the answer appears nearby. At
    least `least_words` words must match, so shorter items are never reported.

    A verbatim quote long enough to count as a leak is always a candidate, regardless of similarity.
    """

    rank: int = 128
    least_cosine: float = 0.45
    least_share: float = 0.25
    least_overlap: float = 0.6
    least_overlap_with_answer: float = 0.45
    least_words: int = 6


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    part_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Return one row for each pair of a row in `docs` and a benchmark item it leaks.

    The output has the identity columns, `item_id`, `cosine`, `overlap` and `has_answer`.

    `benchmark` has `item_id`, `text` and optionally `answer`. An item without an answer is treated
    as a completion task, whose answer is the last fifth of its words. Texts are not truncated, and
    null or empty texts never match. Items are deduplicated, and duplicate documents get identical
    results. IDs may be null, other columns are ignored, and an empty input produces no rows.
    """
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = benchmark.select(
        F.col("item_id").cast("long"), "text", answer.cast("string").alias("answer")
    ).distinct()
    (total_chars,) = items.agg(
        F.sum(F.length(F.concat_ws(" ", "text", "answer")))
    ).first()
    num_chunks = (total_chars or 0) // part_chars + 1
    chunk_id = F.pmod(F.xxhash64("text"), F.lit(num_chunks))
    chunk_leaks = [
        _find_leaks_in_chunk(
            select_texts(docs), items.where(chunk_id == i).toArrow(), rules
        )
        for i in range(num_chunks)
    ]
    return reduce(DataFrame.union, chunk_leaks)


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, leaked `item_ids` and maximum `overlap` per row of `docs`.

    Clean documents have empty `item_ids` and an overlap of 0. See `find_leaks`.
    """
    leaks = find_leaks(docs, benchmark, rules).groupBy(*IDENTITY)
    per_doc = leaks.agg(
        F.collect_set("item_id").alias("ids"), F.max("overlap").alias("overlap")
    )
    return (
        select_texts(docs)
        .select(F.struct(*IDENTITY).alias("doc"))
        .join(
            per_doc.select(F.struct(*IDENTITY).alias("doc"), "ids", "overlap"),
            "doc",
            "left",
        )
        .select(
            "doc.doc_id",
            F.col("overlap").isNotNull().alias("contaminated"),
            F.coalesce(F.sort_array("ids"), F.array()).alias("item_ids"),
            F.zeroifnull("overlap").alias("overlap"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows of `docs` flagged by `find_leaks`, leaving the rest unchanged."""
    leaks = with_join_hint(
        find_leaks(docs, benchmark, rules).select(*IDENTITY), row_bytes=96
    )
    return join_as_struct(
        docs, leaks, make_unique_column_name(docs, "leak"), "left_anti"
    )


def lcs_length(first: Sequence[int], second: Sequence[int]) -> int:
    """Return the longest common subsequence length, using the Allison-Dix bit-vector algorithm."""
    match_masks: dict[int, int] = defaultdict(int)
    for i, term in enumerate(first):
        match_masks[term] |= 1 << i
    row = 0
    for term in second:
        if term in match_masks:
            combined = row | match_masks[term]
            row = combined & ~(combined - (row << 1 | 1))
    return row.bit_count()


def _find_leaks_in_chunk(
    texts: DataFrame, items: pa.Table, rules: LeakRules
) -> DataFrame:
    items = items.sort_by("text")
    item_words = Words.of(items["text"].to_pylist(), letters_and_digits)
    if not len(item_words.starts):
        return empty_dataframe(texts.sparkSession, _LEAK_SCHEMA)
    index = build_index(texts.select("text"), item_words, rules.rank)
    min_quote_overlap = min(rules.least_overlap, rules.least_overlap_with_answer)
    quote_index = QuoteIndex.of(
        item_words, max(rules.least_words, 1), min_quote_overlap
    )
    item_ids = items["item_id"].to_pylist()
    questions = _hashes_by_text(item_words)
    provided_answers = _hashes_by_text(
        Words.of(items["answer"].to_pylist(), letters_and_digits)
    )
    answers = [
        answer if len(answer) else question[-max(len(question) // 5, 1) :]
        for question, answer in zip(questions, provided_answers, strict=True)
    ]

    def iter_leaks(words: Words) -> Iterator[tuple[int, dict]]:
        passages = Passages.of(words, index.vocabulary)
        terms = np.split(passages.hashes, words.bounds[1:-1])
        # Maps (document, item) to {estimated start offset of the item: cosine similarity}.
        candidates: dict[tuple[int, int], dict[int, float]] = defaultdict(dict)
        for hit, query, cosines in index.search(
            passages, rules.least_cosine, rules.least_share
        ):
            pairs = zip(passages.owners[hit], index.queries.owners[query], strict=True)
            starts = passages.starts[hit] - index.queries.starts[query]
            for pair, start, cosine in zip(
                pairs, starts, cosines.tolist(), strict=True
            ):
                candidates[pair][start] = max(cosine, candidates[pair].get(start, 0))
        for doc, position, item, offset in quote_index.search(
            passages.hashes, words.bounds
        ):
            if position - offset not in candidates[doc, item]:
                hit = passages.holding(doc, position)
                query = index.queries.holding(item, offset)
                candidates[doc, item][position - offset] = index.cosine(
                    passages, hit, query
                )
        for (doc, item), scores in candidates.items():
            leak = _verify_candidate(
                terms[doc], list(scores), questions[item], answers[item], rules
            )
            if leak:
                yield doc, {
                    "item_id": item_ids[item],
                    "cosine": max(scores.values()),
                    **leak,
                }

    def search_partition(batches: Batches) -> Batches:
        for chunk, words in tokenize_chunks(batches, letters_and_digits):
            if leaks := list(iter_leaks(words)):
                identities = chunk.select(IDENTITY).take([doc for doc, _ in leaks])
                evidence = pa.RecordBatch.from_pylist(
                    [row for _, row in leaks], _EVIDENCE_SCHEMA
                )
                names = [*IDENTITY, *_EVIDENCE_SCHEMA.names]
                yield pa.record_batch([*identities.columns, *evidence.columns], names)

    return stored(texts.mapInArrow(search_partition, _LEAK_SCHEMA))


def _hashes_by_text(words: Words) -> list[np.ndarray]:
    return np.split(words.hashes(), words.bounds[1:-1])


def _verify_candidate(
    text: np.ndarray,
    starts: list[int],
    question: np.ndarray,
    answer: np.ndarray,
    rules: LeakRules,
) -> dict | None:
    """Return `overlap` and `has_answer` for the best window near `starts`, or None if no leak."""
    size = len(question)
    stride = max(size // 8, 1)
    radius = PASSAGE_WORDS + size // 2
    window_size = size + size // 2 + stride
    steps = {
        step
        for start in starts
        for step in range(
            max(start - radius, 0) // stride, max(start + radius, 0) // stride + 1
        )
    }
    offsets = np.array(sorted(steps)) * stride
    # The number of item words in a window is an upper bound on the LCS length.
    hits = (
        np.flatnonzero(np.isin(text[offsets[0] : offsets[-1] + window_size], question))
        + offsets[0]
    )
    upper_bounds = np.searchsorted(hits, offsets + window_size) - np.searchsorted(
        hits, offsets
    )

    leak, terms = None, question.tolist()
    min_lcs = max(rules.least_words, rules.least_overlap_with_answer * size)
    for i in np.argsort(-upper_bounds, kind="stable"):
        if min(upper_bounds[i], size) < min_lcs:
            break
        tail = text[offsets[i] :]
        lcs = lcs_length(terms, tail[:window_size].tolist())
        has_answer = (
            answer.tobytes()
            in tail[: window_size + PASSAGE_WORDS + len(answer)].tobytes()
        )
        if lcs >= min_lcs and (has_answer or lcs >= rules.least_overlap * size):
            leak = {"overlap": lcs / size, "has_answer": has_answer}
            min_lcs = lcs + 1
    return leak
