"""Remove duplicate text spans using a sparse suffix array.

A window is a sequence of `min_words` words. Its anchor is its minimiser: the shorter n-gram inside
it with the smallest hash. Identical windows have the same anchor at the same offset, so only
suffixes that start at an anchor need indexing, about one in sixteen. A suffix's context is the text
its windows cover on both sides of the anchor.

1. Range-partition and sort the suffixes by anchor, context and position.
2. Match adjacent suffixes with the same anchor. If their contexts are also equal, the match covers
   the whole context and the later suffix is a duplicate.
3. The remaining matches end inside the context. Extend them in both directions one word at a time
   by comparing each window around the anchor with the windows of all matching suffixes.

The result is equivalent to comparing all windows, barring 64-bit hash collisions. A heavily
duplicated passage is spread across partitions, and duplicate pairs are never materialised.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberline.llm.arrays import (
    SpanHasher,
    to_list_array,
    is_run_start,
    sizes_to_run_ids,
    concat_ranges,
)
from emberline.llm.frames import (
    IDENTITY,
    IDENTITY_SCHEMA,
    Batches,
    join_as_struct,
    stored,
    select_texts,
    make_unique_column_name,
)
from emberline.llm.text import Words, tokenize_chunks, verbatim
from emberline.workspace import release

MIN_WORDS = 50
ANCHOR_WORDS = 20

# Runs of consecutive windows in a document: the first window's word offset and the window count.
_WINDOWS_SCHEMA = f"{IDENTITY_SCHEMA}, start INT, count INT"
_REPORT_SCHEMA = "n_words BIGINT, removed_words BIGINT, removed_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"


def remove_duplicate_spans(
    docs: DataFrame, min_words: int = MIN_WORDS, anchor_words: int = ANCHOR_WORDS
) -> DataFrame:
    """Return `doc_id`, deduplicated `text`, `n_words`, `removed_words` and `removed_spans` per row.

    A word is removed if it is part of `min_words` consecutive words that also occur earlier, either
    in the same document or in one with a smaller id (nulls first, ties broken by text hash). Words
    are split on ASCII whitespace and compared exactly. Spans are zero-based, end-exclusive code
    point offsets into the original text. Whitespace following a span is removed with it.

    Texts are processed in full. Null, empty and short texts are unchanged. Rows with the same id
    and text are treated as one document and get the same result. Other columns are ignored, and
    empty input produces empty output.
    """
    deduped_df, report_col = _deduplicate_with_report(
        docs.select("doc_id", "text"), min_words, anchor_words
    )
    return deduped_df.select("doc_id", "text", f"{report_col}.*")


def drop_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, anchor_words: int = ANCHOR_WORDS
) -> DataFrame:
    """Deduplicate text as in `remove_duplicate_spans` and drop documents that lose every word.

    If present, `n_chars` is recomputed for modified texts. Other columns are unchanged.
    """
    deduped_df, report_col = _deduplicate_with_report(docs, min_words, anchor_words)
    removed_words = F.col(report_col)["removed_words"]
    is_unchanged = F.col(report_col)["removed_words"] == 0
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduped_df = deduped_df.withColumn(
            "n_chars", F.when(is_unchanged, F.col("n_chars")).otherwise(length)
        )
    return deduped_df.where(
        is_unchanged | (removed_words < F.col(report_col)["n_words"])
    ).drop(report_col)


def _deduplicate_with_report(
    docs: DataFrame, min_words: int, anchor_words: int
) -> tuple[DataFrame, str]:
    """Return `docs` with deduplicated text and a removal report column, plus that column's name."""
    if not 0 < anchor_words <= min_words:
        raise ValueError("anchor_words must be from 1 to min_words")
    texts = select_texts(docs)
    suffixes = stored(_build_sparse_suffixes(texts, min_words, anchor_words))
    matches = stored(_match_adjacent_suffixes(suffixes))
    release(suffixes)
    extended_matches = stored(_extend_matches(texts, matches, min_words))
    release(matches)
    report_col = make_unique_column_name(docs, "repeats")

    def remove_spans(batches: Batches) -> Batches:
        for chunk, words in tokenize_chunks(batches, verbatim):
            *_, matched, first_occurrences = chunk[report_col].flatten()
            is_duplicate = np.zeros(len(words.starts), bool)
            is_duplicate[_expand_window_runs(matched, words)[0]] = True
            is_duplicate[
                first_occurrences.flatten().to_numpy()
                + words.bounds[_get_parent_indices(first_occurrences)]
            ] = False
            deduped_texts, report = _remove_windows(
                chunk["text"], words, np.flatnonzero(is_duplicate), min_words
            )
            columns = dict(zip(chunk.column_names, chunk.columns, strict=True))
            yield pa.record_batch(columns | {"text": deduped_texts, report_col: report})

    schema = StructType(list(docs.schema.fields)).add(
        report_col, StructType.fromDDL(_REPORT_SCHEMA)
    )
    return (
        join_as_struct(
            docs, extended_matches.hint("shuffle_hash"), report_col
        ).mapInArrow(remove_spans, schema),
        report_col,
    )


def _build_sparse_suffixes(
    texts: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Return one row per anchor with its `anchor` and `context` hashes and its run of windows."""
    candidates_per_window = min_words - anchor_words + 1

    def select_anchors(batches: Batches) -> Batches:
        for chunk, words in tokenize_chunks(batches, verbatim):
            window_counts = np.maximum(words.sizes - min_words + 1, 0)
            windows = concat_ranges(words.bounds[:-1], window_counts)
            if not len(windows):
                continue
            hasher = SpanHasher(words.hashes())
            positions = np.arange(len(words.starts) - anchor_words + 1)
            ngram_hashes = hasher(positions, positions + anchor_words)
            anchor_positions = _sliding_argmin(ngram_hashes, candidates_per_window)[
                windows
            ]
            run_starts = np.flatnonzero(is_run_start(anchor_positions))
            starts = windows[run_starts]
            counts = np.diff(run_starts, append=len(windows))
            row_indices = sizes_to_run_ids(window_counts)[run_starts]
            yield pa.record_batch(
                {
                    **{name: chunk[name].take(row_indices) for name in IDENTITY},
                    "start": (starts - words.bounds[row_indices]).astype(np.int32),
                    "count": counts.astype(np.int32),
                    "anchor": ngram_hashes[anchor_positions[run_starts]].view(np.int64),
                    "context": hasher(starts, starts + counts - 1 + min_words).view(
                        np.int64
                    ),
                }
            )

    return texts.mapInArrow(
        select_anchors, f"{_WINDOWS_SCHEMA}, anchor BIGINT, context BIGINT"
    )


def _match_adjacent_suffixes(suffixes: DataFrame) -> DataFrame:
    """Return each document's `matched` window runs and the unresolved subset of them, `open`.

    A suffix is unresolved if it is the first with its context and may share its anchor with other
    contexts. A batch cannot see adjacent batches, so the leading suffixes of its first and last
    context groups are always unresolved.
    """

    def compare_adjacent(batches: Batches) -> Batches:
        for batch in batches:
            anchor, context, doc_key, start = (
                batch[name].to_numpy()
                for name in ("anchor", "context", "doc_key", "start")
            )
            is_group_start = is_run_start(anchor, context)
            is_duplicate = ~is_group_start & is_run_start(doc_key, start)
            group_starts = np.flatnonzero(is_group_start)
            shares_anchor = np.concatenate(
                [[True], ~is_run_start(anchor[group_starts])[1:], [True]]
            )
            is_unresolved = np.zeros(len(batch), bool)
            is_unresolved[group_starts] = shares_anchor[:-1] | shares_anchor[1:]
            flagged = batch.drop_columns(["anchor", "context"]).append_column(
                "is_open", is_unresolved
            )
            yield flagged.filter(is_duplicate | is_unresolved)

    sort_cols = ("anchor", "context", *IDENTITY, "start")
    window_run = F.struct("start", "count")
    return (
        suffixes.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(compare_adjacent, f"{_WINDOWS_SCHEMA}, is_open BOOLEAN")
        .repartition(*IDENTITY)
        .groupBy(*IDENTITY)
        .agg(
            F.collect_list(window_run).alias("matched"),
            F.collect_list(F.when(F.col("is_open"), window_run)).alias("open"),
        )
    )


def _extend_matches(texts: DataFrame, matches: DataFrame, min_words: int) -> DataFrame:
    """Return each document's `matched` window runs and the first occurrences to keep, `firsts`."""

    def hash_windows(batches: Batches) -> Batches:
        for chunk, words in tokenize_chunks(batches, verbatim):
            windows, row_indices = _expand_window_runs(chunk["open"], words)
            hashes = SpanHasher(words.hashes())(windows, windows + min_words)
            yield pa.record_batch(
                {
                    **{name: chunk[name].take(row_indices) for name in IDENTITY},
                    "start": (windows - words.bounds[row_indices]).astype(np.int32),
                    "window": hashes.view(np.int64),
                }
            )

    unresolved_df = (
        matches.where(F.size("open") > 0).drop("matched").hint("shuffle_hash")
    )
    first_occurrences = (
        join_as_struct(texts, unresolved_df, "match", "inner")
        .select(*IDENTITY, "text", "match.open")
        .mapInArrow(hash_windows, f"{IDENTITY_SCHEMA}, start INT, window BIGINT")
        .groupBy("window")
        .agg(F.min(F.struct(*IDENTITY, "start")).alias("first"))
        .select("first.*")
        .groupBy(*IDENTITY)
        .agg(F.collect_list("start").alias("firsts"))
    )
    combined_df = matches.drop("open").unionByName(
        first_occurrences, allowMissingColumns=True
    )
    return combined_df.groupBy(*IDENTITY).agg(
        *[F.first(name, ignorenulls=True).alias(name) for name in ("matched", "firsts")]
    )


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each window of `width` values, using doubling."""
    indices = np.arange(len(values), dtype=np.int32)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        is_lower = values[step:] < values[:-step]
        indices = indices[:-step] + is_lower * (indices[step:] - indices[:-step])
        values = np.minimum(values[step:], values[:-step])
        current_width += step
    return indices


def _get_parent_indices(column: pa.ListArray) -> np.ndarray:
    return sizes_to_run_ids(column.value_lengths().fill_null(0).to_numpy())


def _expand_window_runs(
    runs: pa.ListArray, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index in `words` and the row index of every window in `runs`."""
    row_indices = _get_parent_indices(runs)
    starts, counts = (field.to_numpy() for field in runs.flatten().flatten())
    return concat_ranges(words.bounds[row_indices] + starts, counts), np.repeat(
        row_indices, counts
    )


def _remove_windows(
    column: pa.Array, words: Words, windows: np.ndarray, min_words: int
) -> tuple[pa.Array, pa.StructArray]:
    """Remove the words in the sorted `windows` and return the texts with a report for each."""
    row_indices = np.searchsorted(words.bounds, windows, side="right") - 1
    is_span_start = is_run_start(row_indices) | (
        np.diff(windows, prepend=0) > min_words
    )
    start_words = windows[is_span_start]
    end_words = windows[np.roll(is_span_start, -1)] + min_words
    row_indices = row_indices[is_span_start]
    spans = [
        boundary - words.offsets[row_indices]
        for boundary in (words.starts[start_words], words.ends[end_words - 1])
    ]
    next_word_offsets = (
        np.append(words.starts, len(words.points))[end_words]
        - words.offsets[row_indices]
    )

    texts = column.to_pylist()
    span_counts = np.bincount(row_indices, minlength=len(texts))
    for span_index in np.flatnonzero(is_run_start(row_indices)):
        row_index = row_indices[span_index]
        row_spans = slice(span_index, span_index + span_counts[row_index])
        retained_ranges = zip(
            [0, *next_word_offsets[row_spans]],
            [*spans[0][row_spans], None],
            strict=True,
        )
        texts[row_index] = "".join(
            texts[row_index][start:stop] for start, stop in retained_ranges
        )

    report = [
        words.sizes,
        np.bincount(row_indices, end_words - start_words, len(texts)).astype(np.int64),
        to_list_array(span_counts, pa.StructArray.from_arrays(spans, ["start", "end"])),
    ]
    field_names = ["n_words", "removed_words", "removed_spans"]
    return pa.array(texts, column.type), pa.StructArray.from_arrays(report, field_names)
