"""Substring deduplication: remove every passage of a given length that occurs more than once in the corpus.

Shuffling every word window would move several times the corpus size, so three Spark passes are used instead:

1. Recompress texts map-side. Consecutive windows with the same anchor symbol form a *segment*, and only
   segments are shuffled, keyed by anchor. If a segment's anchor is unique, none of its windows is duplicated.
   If another segment also has the same content hash, all of them are. This resolves the interior of long repeats.
2. Compare individual windows where segments share an anchor but differ, such as at the boundaries of repeats.
3. Join the duplicate ranges back to their documents and remove them from the text.

Before each shuffle, a task resolves its local duplicates and sends only one representative under the shared
key, so a very common passage does not create a hot key. Content is compared by pairs of 64-bit hashes.
Every pass reads the documents, so the input should be a materialized table.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lag,
    shiftleft,
    size,
    when,
)

from earworm.kernels.arrays import list_lengths, to_lists
from earworm.llm.documents import (
    ROW_KEY,
    TEXT,
    with_row_key,
    iter_text_batches,
    texts_of,
    restore_extra_columns,
)
from earworm.llm.recompression import anchors
from earworm.llm.words import (
    Words,
    copies,
    coverage_mask,
    from_utf8_bytes,
    hash_pairs,
    segment_sums,
    hash_windows,
)
from earworm.operators.skew import skew_join
from earworm.sources.scratch import materialize, release

# Each row represents the windows of a document that start at word offsets in [first, first + count).
_LOCATION_SCHEMA = f"{ROW_KEY[0]} long, {ROW_KEY[1]} long, first int, count int"
_ROWS_PER_RESOLVE_BATCH = 500_000


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove from `text` every run of `window` words that also occurs elsewhere, in the same row or another.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected on the original input and
    all occurrences are removed, so a duplicated row loses all its words unless it has fewer than `window`.
    A removed span includes its trailing whitespace, or its leading whitespace at the end of a text. Other text
    is unchanged, and null stays null. Adds `n_words`, `n_removed` and `removed`, which lists the `start` and
    exclusive `end` of each removed span as word offsets into the input.
    """
    if window < 1:
        raise ValueError("The window must have at least one word")
    keyed_df = with_row_key(docs)
    texts_df = keyed_df.select(*ROW_KEY, TEXT)
    keys_df = keyed_df.select(ROW_KEY[0])
    classified_df = materialize(_classify_segments(texts_df, window))
    candidates_df = classified_df.filter(size("doubtful") > 0).select(
        *ROW_KEY, col("doubtful").alias("ranges")
    )
    duplicates_df = _find_duplicate_windows(
        skew_join(texts_df, candidates_df, ROW_KEY, profile=keys_df), window
    )
    duplicates_df = duplicates_df.unionByName(
        classified_df.select(*ROW_KEY, explode("repeated").alias("range"))
    )
    ranges_df = materialize(
        duplicates_df.groupBy(*ROW_KEY).agg(collect_set("range").alias("ranges"))
    )
    release(classified_df)

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _remove_duplicate_spans(batch, window)
            for batch in iter_text_batches(batches)
        )

    joined_df = skew_join(keyed_df, ranges_df, ROW_KEY, "left", profile=keys_df).drop(
        *ROW_KEY
    )
    added_schema = (
        "n_words long, n_removed long, removed array<struct<start: long, end: long>>"
    )
    return restore_extra_columns(
        joined_df.mapInArrow(
            remove_spans,
            f"{joined_df.drop('ranges').schema.toNullable().toDDL()}, {added_schema}",
        ),
        docs,
    )


def _classify_segments(texts_df: DataFrame, window: int) -> DataFrame:
    """Return confirmed (`repeated`) and candidate (`doubtful`) duplicate window ranges for documents that have any."""
    schema = f"{_LOCATION_SCHEMA}, anchor long, name long, has_twin boolean, has_rival boolean"
    segments_df = _extract_and_resolve(
        texts_df, partial(_extract_segments, window=window), _resolve_segments, schema
    )
    anchor_spec = Window.partitionBy("anchor").orderBy("name")
    full_frame = anchor_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    matches_prev, matches_next = (
        lag("name", offset).over(anchor_spec).eqNullSafe(col("name"))
        for offset in (1, -1)
    )
    has_conflict = F.max("has_rival").over(full_frame) | (
        F.first("name").over(full_frame) != F.last("name").over(full_frame)
    )
    flags = {
        "repeated": col("has_twin") | matches_prev | matches_next,
        "doubtful": has_conflict & ~matches_prev,
    }
    flagged_df = segments_df.withColumns(flags).filter(
        col("repeated") | col("doubtful")
    )
    return flagged_df.groupBy(*ROW_KEY).agg(
        *(collect_set(when(col(flag), _encode_range())).alias(flag) for flag in flags)
    )


def _find_duplicate_windows(candidates_df: DataFrame, window: int) -> DataFrame:
    """Return one row for each duplicated window in the candidate `ranges`."""
    schema = f"{_LOCATION_SCHEMA}, name long, check long, has_twin boolean"
    windows_df = _extract_and_resolve(
        candidates_df,
        partial(_extract_windows, window=window),
        _resolve_windows,
        schema,
    )
    counted_df = windows_df.withColumn(
        "copies", count("*").over(Window.partitionBy("name", "check"))
    )
    return counted_df.filter(col("has_twin") | (col("copies") > 1)).select(
        *ROW_KEY, _encode_range().alias("range")
    )


def _encode_range() -> Column:
    return shiftleft(col("first").cast("long"), 32) + col("count")


def _mask_words_in_ranges(
    rows: pa.RecordBatch, words: Words, end_padding: int
) -> np.ndarray:
    """Return a mask of the words in each row's `ranges`, with every range extended by `end_padding` words."""
    packed = pc.list_flatten(rows["ranges"]).to_numpy()
    starts = np.repeat(words.first[:-1], list_lengths(rows["ranges"])) + (packed >> 32)
    return coverage_mask(
        starts, starts + (packed & 0xFFFFFFFF) + end_padding, len(words)
    )


def _places(
    rows: pa.RecordBatch, words: Words, starts: np.ndarray, counts: np.ndarray
) -> dict[str, np.ndarray]:
    text_ids = words.text_of[starts]
    keys = {name: rows[name].to_numpy()[text_ids] for name in ROW_KEY}
    return {
        **keys,
        "first": (starts - words.first[text_ids]).astype(np.int32),
        "count": counts.astype(np.int32),
    }


def _extract_segments(rows: pa.RecordBatch, window: int) -> dict[str, np.ndarray]:
    """Extract the segments of a batch of texts.

    Segments without an anchor, such as in a long run of one word, always need window-level comparison.
    """
    words = Words(texts_of(rows))
    symbols, anchor_indices = anchors(words.names, window)
    starts = words.window_starts(window)
    bounds = np.flatnonzero(
        np.diff(anchor_indices[starts], prepend=-2)
        | np.diff(words.text_of[starts], prepend=-1)
    )
    first = starts[bounds]
    counts = np.diff(bounds, append=len(starts))
    is_anchored = anchor_indices[first] >= 0
    selected = symbols.take(anchor_indices[first[is_anchored]])
    window_hashes = hash_windows(words.names, window)
    # The words adjacent to a symbol are part of its context; including them greatly reduces chance matches.
    anchor_keys = hash_pairs(window_hashes[first], counts)
    anchor_keys[is_anchored] = hash_pairs(
        hash_pairs(words.names[selected.starts - 1], selected.names),
        words.names[selected.ends],
    )
    # Every window in a segment contains the anchor, so the first and last windows cover the whole segment.
    segment_hashes = hash_pairs(
        hash_pairs(window_hashes[first], counts), window_hashes[first + counts - 1]
    )
    return {
        **_places(rows, words, first, counts),
        "anchor": anchor_keys,
        "name": segment_hashes,
        "is_anchored": is_anchored,
    }


def _extract_windows(rows: pa.RecordBatch, window: int) -> dict[str, np.ndarray]:
    words = Words(texts_of(rows))
    starts = np.flatnonzero(_mask_words_in_ranges(rows, words, 0))
    prefix_sums = np.append(np.uint64(0), np.cumsum(words.names))
    hashes = {
        "name": hash_windows(words.names, window)[starts],
        "check": prefix_sums[starts + window] - prefix_sums[starts],
    }
    return {**_places(rows, words, starts, np.ones_like(starts)), **hashes}


def _resolve_segments(found: dict[str, np.ndarray]) -> None:
    is_anchored = found.pop("is_anchored")
    has_duplicate, is_representative = copies(
        hash_pairs(found["anchor"], found["name"])
    )
    representatives = np.flatnonzero(is_representative & is_anchored)
    found["has_twin"], found["has_rival"] = has_duplicate & is_anchored, ~is_anchored
    found["has_rival"][representatives], is_anchor_representative = copies(
        found["anchor"][representatives]
    )
    _salt_resolved_keys(representatives[is_anchor_representative], found, "anchor")


def _resolve_windows(found: dict[str, np.ndarray]) -> None:
    found["has_twin"], is_representative = copies(
        hash_pairs(found["name"], found["check"])
    )
    _salt_resolved_keys(is_representative, found, "name")


def _salt_resolved_keys(
    representatives: np.ndarray, found: dict[str, np.ndarray], key: str
) -> None:
    """Salt `key` for all rows except `representatives`, so resolved rows match no other row in the shuffle."""
    salted_keys = hash_pairs(
        hash_pairs(*(found[name] for name in ROW_KEY)), np.arange(len(found[key]))
    )
    salted_keys[representatives] = found[key][representatives]
    found[key] = salted_keys


def _extract_and_resolve(
    texts_df: DataFrame, extract: Callable, resolve: Callable, schema: str
) -> DataFrame:
    """Apply `extract` to the texts, then `resolve` to its output in batches sized to fit in task memory.

    Partitions are sorted first for determinism: a retried task must pick the same representatives, or rows
    could be lost when downstream tasks read shuffle output from different attempts.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = map(extract, iter_text_batches(batches))
        for chunk in chunks:
            buffer = [chunk]
            while sum(
                len(item["first"]) for item in buffer
            ) < _ROWS_PER_RESOLVE_BATCH and (chunk := next(chunks, None)):
                buffer.append(chunk)
            merged = {
                name: np.concatenate([item.pop(name) for item in buffer])
                for name in list(buffer[0])
            }
            resolve(merged)
            columns = {
                name: array.view(np.int64) if array.dtype == np.uint64 else array
                for name, array in merged.items()
            }
            yield from pa.table(columns).to_batches(max_chunksize=1 << 16)

    return texts_df.sortWithinPartitions(*ROW_KEY).mapInArrow(process_partition, schema)


def _remove_duplicate_spans(rows: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = Words(texts_of(rows))
    is_removed = _mask_words_in_ranges(rows, words, window - 1)
    continues_span = (
        is_removed & np.roll(is_removed, 1) & (np.diff(words.text_of, prepend=-1) == 0)
    )
    first = np.flatnonzero(is_removed & ~continues_span)
    last = np.flatnonzero(is_removed & ~np.roll(continues_span, -1))
    text_ids = words.text_of[first]
    is_prefix = first == words.first[text_ids]
    is_suffix = last + 1 == words.first[text_ids + 1]
    starts = np.where(
        is_suffix,
        np.where(is_prefix, words.offsets[text_ids], words.ends[first - 1]),
        words.starts[first],
    )
    ends = np.where(
        is_suffix, words.offsets[text_ids + 1], words.starts.take(last + 1, mode="clip")
    )

    # Byte ranges alternate between kept and dropped. Also drop the newline that `Words` appends to each text.
    bounds = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(words.data)]]
    )
    keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    keep_mask[words.offsets[1:] - 1] = False
    lengths = np.add.reduceat(keep_mask, words.offsets[:-1], dtype=np.int64)
    texts = from_utf8_bytes(
        words.data[keep_mask], np.append(0, np.cumsum(lengths))
    ).cast(rows[TEXT].type)
    spans = pa.StructArray.from_arrays(
        [first - words.first[text_ids], last + 1 - words.first[text_ids]],
        ["start", "end"],
    )
    columns = {name: rows[name] for name in rows.column_names if name != "ranges"} | {
        TEXT: pc.if_else(rows[TEXT].is_valid(), texts, rows[TEXT]),
        "n_words": words.counts,
        "n_removed": segment_sums(is_removed, words.first),
        "removed": to_lists(spans, np.bincount(text_ids, minlength=len(rows))),
    }
    return pa.record_batch(columns)
