"""Best-fit packing: fill training sequences with whole documents, splitting only those that are too long.

A global packing plan is computed from the corpus's length histogram. Spark then indexes the pieces with
a distributed sort and looks up each one's slot, so common lengths do not cause partition skew.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from earworm.kernels.arrays import ranges
from earworm.llm.documents import (
    DOC_ID,
    TEXT,
    broadcast_model,
    nest_extra_columns,
    iter_text_batches,
    texts_of,
    restore_extra_columns,
    sanitize_text,
)
from earworm.llm.packing_plan import Bins, plan_bins
from earworm.llm.tokens import IDS, TextEncoder, pack_ids
from earworm.operators.ranking import with_row_index
from earworm.operators.tiles import get_column_type
from earworm.sources.scratch import materialize, release

LENGTH = "length"
SEQUENCE = "sequence_id"
OFFSET = "offset"


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize and split documents, returning `doc_id`, `piece` (zero-based), `start`, `length` and `ids` per piece.

    Each text is encoded with the JSON tokenizer at `tokenizer_path`, and `eos_id` is appended;
    a null or empty text yields only that token. Documents over `capacity` tokens are split into pieces of that
    length, except that the first may be shorter. `start` is the piece's token offset in its document.
    Duplicate rows produce duplicate pieces, and other columns are dropped.
    """
    encoder = broadcast_model(docs.sparkSession, TextEncoder(tokenizer_path))

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            ids, counts = encoder.value.encode(texts_of(batch))
            n_pieces = counts // capacity + 1
            doc_idx = np.repeat(np.arange(len(batch)), n_pieces)
            piece_idx = ranges(0, n_pieces)
            end = counts[doc_idx] % capacity + 1 + piece_idx * capacity
            length = np.minimum(end, capacity)
            columns = {
                "piece": piece_idx.astype(np.int32),
                "start": end - length,
                LENGTH: length,
            }
            tokens = pack_ids(np.insert(ids, np.cumsum(counts), eos_id), length)
            yield pa.record_batch(
                {DOC_ID: batch[DOC_ID].take(doc_idx), **columns, IDS: tokens}
            )

    schema = f"{DOC_ID} {get_column_type(docs, DOC_ID)}, piece int, start long, {LENGTH} long, {IDS} binary"
    return docs.select(DOC_ID, sanitize_text().alias(TEXT)).mapInArrow(
        tokenize_and_split, schema
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    keys: Sequence[str] = (DOC_ID, "piece"),
    n_groups: int = 128,
    small_item_ratio: float = 1 / 16,
) -> DataFrame:
    """Bin-pack pieces into sequences of at most `capacity` tokens, adding `sequence_id` and `offset` columns.

    Every `length` must be between 1 and `capacity`. Sequences are numbered from 0 and filled contiguously.
    Pieces of equal length are ordered by a hash of their `keys`, which mixes the corpus deterministically;
    duplicate rows get separate slots. See `plan_bins` for the other parameters.
    """
    materialized_df = materialize(nest_extra_columns(pieces, *keys, LENGTH))
    valid_length = when(col(LENGTH).between(1, capacity), col(LENGTH))
    histogram = dict(materialized_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    slots_df = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_bins(histogram, capacity, n_groups, small_item_ratio))
    )
    indexed_df = with_row_index(
        materialized_df, [LENGTH, xxhash64(*keys), *keys], "number"
    )
    release(materialized_df)

    slot_idx = col("number") - col("first_number")
    join_condition = (col(LENGTH) == col("slot_length")) & slot_idx.between(
        0, col("n_pieces") - 1
    )
    sequence_id = col("first_sequence") + call_function(
        "div", slot_idx, col("per_sequence")
    )
    offset = col("first_offset") + slot_idx % col("per_sequence") * col(LENGTH)
    joined_df = indexed_df.join(broadcast(slots_df), join_condition)
    return restore_extra_columns(
        joined_df.select(
            *materialized_df.columns, sequence_id.alias(SEQUENCE), offset.alias(OFFSET)
        ),
        pieces,
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids`, plus its pieces' `doc_ids` and `offsets` for attention masking."""
    grouped_df = packed_df.groupBy(SEQUENCE).agg(
        sort_array(collect_list(struct(OFFSET, DOC_ID, IDS))).alias("pieces")
    )
    pieces = col("pieces")
    ids = aggregate(
        pieces[IDS], lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return grouped_df.select(
        SEQUENCE,
        ids.alias(IDS),
        pieces[DOC_ID].alias("doc_ids"),
        pieces[OFFSET].alias("offsets"),
    )


def _build_slot_table(plan: Sequence[Bins]) -> pa.Table:
    """Build the slot lookup table for pieces indexed in length order, with one row per bin configuration and length."""
    slots_by_length = defaultdict(list)
    first_sequence = 0
    for bins in plan:
        offset = 0
        for length, items_per_bin in bins.contents:
            slots_by_length[length].append(
                (
                    length,
                    items_per_bin * bins.count,
                    items_per_bin,
                    first_sequence,
                    offset,
                )
            )
            offset += length * items_per_bin
        first_sequence += bins.count
    rows = np.array(
        [
            slot
            for length in sorted(slots_by_length)
            for slot in slots_by_length[length]
        ],
        np.int64,
    ).reshape(-1, 5)
    column_names = (
        "slot_length",
        "n_pieces",
        "per_sequence",
        "first_sequence",
        "first_offset",
    )
    return pa.table(
        {
            **dict(zip(column_names, rows.T)),
            "first_number": np.cumsum(rows[:, 1]) - rows[:, 1],
        }
    )
