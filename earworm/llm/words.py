"""Tokenization of text batches into flat arrays, with 64-bit hashes of words and n-grams.

Hashes depend only on content, so tasks produce the same hash for the same content without coordination.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from earworm.kernels.arrays import ranges, start_offsets

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their start offsets, followed by the final end offset."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets; the inverse of `utf8_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean `values` between consecutive `offsets`."""
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[offsets])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each position, where consecutive `offsets` delimit the segments."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def hash_pairs(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Hash each ordered pair of hashes or integers."""
    hashes = left.astype(np.uint64, copy=False) * np.uint64(_GOLDEN)
    hashes += np.asarray(right).astype(np.uint64, copy=False)
    for shift, multiplier in ((30, _FIRST_MULTIPLIER), (27, _SECOND_MULTIPLIER)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    return hashes ^ (hashes >> np.uint64(31))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` elements by recursively combining the hashes of its two halves."""
    if width == 1:
        return hashes
    half_hashes = hash_windows(hashes, (width + 1) // 2)
    step = width // 2
    return hash_pairs(half_hashes[:-step], half_hashes[step:])


def copies(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of all duplicated hashes, and a mask selecting one representative per distinct hash."""
    order = np.argsort(hashes)
    sorted_hashes = hashes[order]
    is_boundary = np.ones(len(hashes) + 1, bool)
    is_boundary[1:-1] = sorted_hashes[1:] != sorted_hashes[:-1]
    is_duplicate, is_representative = np.empty((2, len(hashes)), bool)
    is_duplicate[order], is_representative[order] = (
        ~(is_boundary[:-1] & is_boundary[1:]),
        is_boundary[:-1],
    )
    return is_duplicate, is_representative


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by any half-open range [start, end)."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


class Words:
    """A batch of texts tokenized on ASCII whitespace.

    `data` holds the newline-terminated texts, which start at `offsets`. Word i is
    `data[starts[i]:ends[i]]`, and text j contains words `first[j]` to `first[j + 1]` (exclusive).
    """

    def __init__(self, texts: pa.StringArray):
        self.data, self.offsets = utf8_bytes(
            pc.binary_join_element_wise(texts, "", "\n")
        )
        boundaries = np.flatnonzero(np.diff(is_space(self.data), prepend=True))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        return segment_ids(self.first)

    @cached_property
    def names(self) -> np.ndarray:
        """Hash of each word: the sum over its 8-byte chunks, each hashed with the remaining byte count."""
        lengths = self.ends - self.starts
        n_chunks = (lengths + 7) >> 3
        chunk_offsets = ranges(0, n_chunks) << 3
        remaining_bytes = np.repeat(lengths, n_chunks) - chunk_offsets
        padded = np.append(self.data, np.zeros(8, np.uint8))
        chunks = np.ndarray(len(self.data), "<u8", padded, strides=1)[
            np.repeat(self.starts, n_chunks) + chunk_offsets
        ]
        chunks <<= (64 - 8 * np.minimum(remaining_bytes, 8)).astype(np.uint64)
        return np.add.reduceat(
            hash_pairs(remaining_bytes, chunks), start_offsets(n_chunks)
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of `width` words that fits within a single text."""
        return ranges(self.first[:-1], np.maximum(self.counts - width + 1, 0))

    def single_spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes of all words, each followed by one space, and the word offsets into those bytes."""
        space_mask = is_space(self.data)
        keep_mask = ~space_mask
        keep_mask[self.ends] = True
        data = np.where(space_mask, np.uint8(0x20), self.data)[keep_mask]
        return data, np.append(0, np.cumsum(self.ends - self.starts + 1))
