"""Recompression (Jeż, 2015) of a word sequence, and selection of an anchor symbol for each sliding window.

Each phase replaces every run of one symbol with a new symbol, then does the same for every *left*-*right*
symbol pair. Symbol ids and sides come from content hashes, so all tasks build the same grammar without
a shared dictionary.

Identical passages therefore compress identically except near their boundaries. To bound that effect, each
symbol tracks its *context*: the words examined to form it. Wherever those words recur, so does the symbol.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from earworm.llm.words import hash_pairs

# Each phase uses a different hash bit to partition symbols into left and right.
_MAX_PHASES = 64
# Symbols below the minimum length match by chance too often. At the upper threshold they are selective
# enough that a narrow context matters more than extra length.
_FEWEST_ANCHOR_WORDS, _AMPLE_ANCHOR_WORDS = 3, 5


class Symbols(NamedTuple):
    """Parallel arrays of each symbol's hash (`names`), word span and context span. Ends are exclusive."""

    names: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    context_starts: np.ndarray
    context_ends: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(column[indices] for column in self))


def iter_grammar_symbols(
    word_hashes: np.ndarray, max_context_width: int
) -> Iterator[Symbols]:
    """Yield the new symbols from each compression step whose contexts span at most `max_context_width` words."""
    # A sentinel at each end represents unknown text; contexts that include one fall outside every window.
    padded = np.pad(word_hashes, 1)
    positions = np.arange(-1, len(word_hashes) + 1, dtype=np.int32)
    level = Symbols(padded, positions, positions + 1, positions, positions + 1)

    def filter_by_context_width(indices: np.ndarray) -> Symbols:
        return level.take(
            indices[
                level.context_ends[indices] - level.context_starts[indices]
                <= max_context_width
            ]
        )

    for bit in range(_MAX_PHASES):
        level, runs = _compress_runs(level, padded)
        yield filter_by_context_width(runs)
        level, pairs = _compress_pairs(level, bit)
        yield filter_by_context_width(pairs)
        if (level.context_ends - level.context_starts).min() > max_context_width or len(
            level.names
        ) == 1:
            return


def anchors(word_hashes: np.ndarray, width: int) -> tuple[Symbols, np.ndarray]:
    """Return the candidate symbols and the anchor index (or -1) of the `width`-word window at each position.

    The anchor is the highest-scoring symbol whose context lies inside the window. Selection depends only on
    the window's words, so identical windows have identical anchors and adjacent windows usually share one.
    """
    symbols = Symbols(
        *map(np.concatenate, zip(*iter_grammar_symbols(word_hashes, width)))
    )
    in_bounds = (symbols.context_starts >= 0) & (
        symbols.context_ends <= len(word_hashes)
    )
    symbols = symbols.take(
        np.flatnonzero(
            in_bounds & (symbols.ends - symbols.starts >= _FEWEST_ANCHOR_WORDS)
        )
    )
    capped_lengths = np.minimum(
        symbols.ends - symbols.starts, _AMPLE_ANCHOR_WORDS
    ).astype(np.int64)
    scores = capped_lengths * width - (symbols.context_ends - symbols.context_starts)
    packed_scores = scores << 32 | np.arange(1, len(scores) + 1)
    best = _max_over_covering_ranges(
        np.maximum(symbols.context_ends - width, 0),
        symbols.context_starts + 1,
        packed_scores,
        len(word_hashes),
    )
    return symbols, (best & 0xFFFFFFFF) - 1


def _compress_runs(
    level: Symbols, padded_words: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    """Collapse each run into one symbol, returning the next level and the indices of the new symbols.

    A run ends at a different symbol. The adjacent word is usually enough to establish that boundary;
    otherwise the context is extended to include the adjacent symbol's context.
    """
    first = np.append(0, np.flatnonzero(level.names[1:] != level.names[:-1]) + 1)
    last = np.append(first[1:], len(level.names)) - 1
    hashes = level.names[first]
    starts = level.starts[first]
    ends = level.ends[last]
    runs = np.flatnonzero(last > first)
    hashes[runs] = hash_pairs(hashes[runs], last[runs] - first[runs])

    context_starts = np.minimum(level.context_starts[first], starts - 1)
    context_ends = np.maximum(level.context_ends[last], ends + 1)
    same_end_as_previous = np.flatnonzero(np.diff(padded_words[ends]) == 0) + 1
    same_start_as_next = np.flatnonzero(np.diff(padded_words[starts + 1]) == 0)
    context_starts[same_end_as_previous] = level.context_starts[
        first[same_end_as_previous] - 1
    ]
    context_ends[same_start_as_next] = level.context_ends[last[same_start_as_next] + 1]
    return Symbols(hashes, starts, ends, context_starts, context_ends), runs


def _compress_pairs(level: Symbols, bit: int) -> tuple[Symbols, np.ndarray]:
    """Merge adjacent left-right pairs, returning the next level and the indices of the new symbols.

    Paired or not, a left symbol's context includes the next symbol's, and a right symbol's the previous one's.
    """
    is_left = level.names & np.uint64(1 << bit) != 0
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    first = np.flatnonzero(~np.roll(is_pair_start, 1))
    is_pair = is_pair_start[first]
    has_lookahead = is_left[first]
    hashes = level.names[first]
    pairs = np.flatnonzero(is_pair)
    hashes[pairs] = hash_pairs(hashes[pairs], level.names[first[pairs] + 1])
    context_starts = level.context_starts.take(first - ~has_lookahead, mode="clip")
    context_ends = level.context_ends.take(first + has_lookahead, mode="clip")
    return (
        Symbols(
            hashes,
            level.starts[first],
            level.ends[first + is_pair],
            context_starts,
            context_ends,
        ),
        pairs,
    )


def _max_over_covering_ranges(
    starts: np.ndarray, ends: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """Return the maximum value among the ranges covering each position, or 0 if there are none.

    Each range is decomposed into two power-of-two blocks, as in a sparse table.
    """
    powers = np.log2(ends - starts).astype(int)
    maxima = np.zeros(size, np.int64)
    for power in reversed(range(powers.max(initial=0) + 1)):
        block_size = 1 << power
        indices = np.flatnonzero(powers == power)
        maxima[block_size:] = np.maximum(maxima[block_size:], maxima[:-block_size])
        np.maximum.at(maxima, starts[indices], values[indices])
        np.maximum.at(maxima, ends[indices] - block_size, values[indices])
    return maxima
