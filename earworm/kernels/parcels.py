"""Shuffle batching: pack all rows that a task sends to one tile into a block, a single row of list columns.

Spark sorts, serializes and converts row by row, which for small rows costs more than the computation
itself. Packing incurs that overhead once per block.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from earworm.kernels.arrays import list_lengths, to_lists, to_matrix


class ReceivedVectors(NamedTuple):
    """The keys, vectors and summed Gram matrix that one tile receives from `send_vectors`."""

    keys: pa.ChunkedArray
    vectors: np.ndarray
    gram: np.ndarray


def pack(
    rows: pa.Table | pa.RecordBatch, row_idx: np.ndarray, tiles: np.ndarray
) -> pa.Table:
    """Pack rows into one block per `tile`, routing row `row_idx[i]` to `tiles[i]`."""
    order = np.argsort(tiles, kind="stable")
    distinct_tiles, sizes = np.unique(tiles, return_counts=True)
    sorted_rows = pa.table(rows).take(row_idx[order])
    lists = {
        name: to_lists(sorted_rows[name].combine_chunks(), sizes)
        for name in sorted_rows.column_names
    }
    return pa.table({"tile": distinct_tiles.astype(np.int32), **lists})


def pack_for_groups(
    rows: pa.Table, row_idx: np.ndarray, tiles: np.ndarray, group_size: int
) -> pa.Table:
    """Pack each row once per tile group. `tile` is the group's first tile and `readers` is a bitmask of target tiles."""
    groups, bit_positions = np.divmod(tiles, group_size)
    stride = int(groups.max(initial=0)) + 1
    routing_keys, inverse = np.unique(row_idx * stride + groups, return_inverse=True)
    reader_masks = np.bincount(inverse, 1 << bit_positions).astype(np.int64)
    blocks = pack(
        rows,
        routing_keys // stride,
        (routing_keys % stride << group_size) + reader_masks,
    )
    groups, reader_masks = np.divmod(blocks["tile"].to_numpy(), 1 << group_size)
    return blocks.set_column(0, "tile", [groups * group_size]).append_column(
        "readers", [reader_masks]
    )


def unpack(blocks: pa.Table) -> pa.Table:
    return pa.table(
        {
            name: pc.list_flatten(blocks[name])
            for name in blocks.column_names
            if name != "tile"
        }
    )


def send_rows(rows: pa.RecordBatch) -> pa.Table:
    """Pack rows into blocks by their `tile` column."""
    return pack(
        rows.drop_columns("tile"), np.arange(len(rows)), rows["tile"].to_numpy()
    )


def serialize_rows(rows: pa.Table) -> bytes:
    """Serialize rows to a compressed Arrow IPC stream that Spark shuffles as opaque bytes."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as stream:
        stream.write_table(rows)
    return sink.getvalue().to_pybytes()


def unseal(sealed: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(
        sealed.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def send_vectors(
    lots: Iterable[pa.Table | pa.RecordBatch], gram_tiles: int, group_size: int
) -> Iterator[pa.Table]:
    """Yield blocks that route each `key` and its `features`, serialized as `values`, to all of its `tiles`.

    The first `gram_tiles` tiles also receive the Gram matrix of all input vectors, under a null key.
    """
    gram, rows = 0.0, None
    for batch in lots:
        matrix = to_matrix(batch["features"])
        buffers = [None, pa.py_buffer(matrix.astype(np.float32))]
        values = pa.Array.from_buffers(
            _vector_binary_type(matrix.shape[1]), len(matrix), buffers
        )
        rows = pa.table({"key": batch["key"], "values": values.cast(pa.binary())})
        row_idx = np.repeat(np.arange(len(rows)), list_lengths(batch["tiles"]))
        yield pack_for_groups(
            rows, row_idx, pc.list_flatten(batch["tiles"]).to_numpy(), group_size
        )
        if gram_tiles:
            gram += matrix.T @ matrix
    if gram_tiles and rows is not None:
        partial_gram = pa.table([[None], [gram.tobytes()]], schema=rows.schema)
        yield pack_for_groups(
            partial_gram, np.zeros(gram_tiles, int), np.arange(gram_tiles), group_size
        )


def receive_vectors(
    lots: Iterable[pa.Table], n_vectors: int, rank: int
) -> ReceivedVectors:
    """Collect a tile's `n_vectors` vectors batch by batch, summing partial Gram matrices in a deterministic order."""
    keys = []
    vectors = np.empty((n_vectors, rank), np.float32)
    partial_grams = []
    offset = 0
    for batch in lots:
        for block in batch.select(["key", "values"]).to_batches(max_chunksize=1):
            block_keys = block["key"].flatten()
            values = pc.binary_join(block["values"], b"")[0]
            if block_keys.null_count:
                partial_grams.append(values.as_py())
                continue
            vectors[offset : offset + len(block_keys)] = np.frombuffer(
                values.as_buffer(), np.float32
            ).reshape(-1, rank)
            offset += len(block_keys)
            # Copy the keys, since a slice would keep the whole batch in memory.
            keys.append(block_keys.take(np.arange(len(block_keys))))
    gram = (
        np.frombuffer(b"".join(sorted(partial_grams)))
        .reshape(-1, rank, rank)
        .sum(axis=0)
    )
    return ReceivedVectors(pa.chunked_array(keys), vectors, gram)


def _vector_binary_type(rank: int) -> pa.DataType:
    return pa.binary(rank * np.dtype(np.float32).itemsize)
