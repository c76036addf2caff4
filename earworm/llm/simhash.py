"""SimHash near-deduplication (Charikar, 2002): group documents by the Hamming distance of their fingerprints.

Only fingerprints are shuffled to find the groups. They are deduplicated first, so any number of exact
duplicates adds a single point to the search, and a group is never expanded into all of its pairs.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from earworm.kernels.arrays import ranges, start_offsets
from earworm.llm.documents import (
    DOC_ID,
    ROW_KEY,
    TEXT,
    annotate,
    with_row_key,
    restore_extra_columns,
)
from earworm.llm.vantage_trees import FINGERPRINT, find_spanning_edges
from earworm.llm.words import Words
from earworm.operators.graphs import COMPONENT, NODE, connected_components
from earworm.operators.skew import skew_join
from earworm.sources.scratch import (
    kept,
    materialize,
    materialize_and_count,
    release,
    temporary_tables,
)

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a 64-bit `fingerprint` in which each bit is set if it is set in more than half of the shingle hashes.

    A shingle is `shingle_words` consecutive words, ASCII-lowercased and joined by spaces, and is hashed
    with XXH64 (seed 42). Repeated shingles count once per occurrence. A shorter text forms a single shingle,
    and a text with no words has fingerprint 0.
    """
    return annotate(
        docs, partial(_compute_fingerprints, width=shingle_words), f"{FINGERPRINT} long"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its group).

    Groups are the connected components formed by linking fingerprints within Hamming distance
    `max_distance`, so all texts with no words share a group. Rows with the same id are grouped
    by their own texts, and `component_id` is null only if every id in the group is null.
    """
    fingerprints_df = _materialize_fingerprints(docs, shingle_words)
    grouped_df = skew_join(
        fingerprints_df.select(DOC_ID, FINGERPRINT),
        _find_representatives(fingerprints_df, max_distance),
        FINGERPRINT,
    )
    return grouped_df.select(
        DOC_ID, FINGERPRINT, col("leader")[DOC_ID].alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row with the smallest id from each of the `near_duplicate_groups`, preserving all columns."""
    fingerprints_df = _materialize_fingerprints(docs, shingle_words)
    representatives_df = (
        _find_representatives(fingerprints_df, max_distance)
        .filter("leads")
        .select(*(f"leader.{name}" for name in ROW_KEY))
    )
    release(fingerprints_df)
    keyed_df = with_row_key(docs)
    retained_df = skew_join(
        keyed_df,
        representatives_df,
        ROW_KEY,
        "left_semi",
        profile=keyed_df.select(ROW_KEY[0]),
    )
    return restore_extra_columns(
        retained_df.dropDuplicates(ROW_KEY).drop(*ROW_KEY), docs
    )


def _materialize_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    return materialize(
        with_fingerprints(with_row_key(docs.select(DOC_ID, TEXT)), shingle_words).drop(
            TEXT
        )
    )


def _find_representatives(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct fingerprint to the id and row key of its group's representative (`leader`).

    `leads` is true for the representative's own fingerprint.
    """
    candidate = struct(col(DOC_ID).isNull().alias("lacks_id"), DOC_ID, *ROW_KEY)
    with temporary_tables():
        distinct_df, n_distinct = materialize_and_count(
            fingerprints_df.groupBy(FINGERPRINT).agg(F.min(candidate).alias("first"))
        )
        components_df = connected_components(
            find_spanning_edges(distinct_df, n_distinct, max_distance), "one", "other"
        )
        members_df = distinct_df.join(
            components_df.withColumnRenamed(NODE, FINGERPRINT), FINGERPRINT, "left"
        )
        members_df = materialize(
            members_df.withColumn(COMPONENT, coalesce(COMPONENT, FINGERPRINT))
        )
        joined_df = skew_join(
            members_df,
            members_df.groupBy(COMPONENT).agg(F.min("first").alias("leader")),
            COMPONENT,
        )
        return kept(
            materialize(
                joined_df.select(
                    FINGERPRINT,
                    "leader",
                    (col("first") == col("leader")).alias("leads"),
                )
            )
        )


def _compute_fingerprints(texts: pa.StringArray, width: int) -> dict:
    words = Words(pc.ascii_lower(texts))
    normalized, offsets = words.single_spaced()
    n_shingles = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = ranges(words.first[:-1], n_shingles)
    ends = starts + np.repeat(np.minimum(words.counts, width), n_shingles)
    shingles = map(
        normalized.tobytes().__getitem__,
        map(slice, offsets[starts].tolist(), (offsets[ends] - 1).tolist()),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(starts)
    )

    nonempty_rows = np.flatnonzero(n_shingles)
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in np.arange(64, dtype=np.uint64):
        bit_counts = np.add.reduceat(
            (hashes >> bit) & np.uint64(1), start_offsets(n_shingles[nonempty_rows])
        )
        fingerprints[nonempty_rows] |= (
            2 * bit_counts > n_shingles[nonempty_rows]
        ).astype(np.uint64) << bit
    return {FINGERPRINT: fingerprints.view(np.int64)}
