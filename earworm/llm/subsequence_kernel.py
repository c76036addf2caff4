"""Gap-weighted subsequence kernel (Lodhi et al., 2002) between sentences and a few short landmark strings.

A string has one feature per five-symbol subsequence with at most two skipped symbols. Its value is the decay
raised to the minimum number of skips, and the kernel is the dot product of these feature vectors.
Only the landmarks' subsequences contribute, so they are stored in a trie that is traversed from every position.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ORDER, _MAX_SKIPPED = 5, 2
_SPACE = ord(" ")
# Longer sentences are split so that weak matches cannot accumulate without bound.
_MAX_SENTENCE_WORDS = 16


class Sentences(NamedTuple):
    """Code points of lowercased, space-prefixed words, with the sentence index of each code point.

    `text_of` maps each sentence to the index of its source text.
    """

    codes: np.ndarray
    sentence_of: np.ndarray
    text_of: np.ndarray

    def strings(self) -> list[str]:
        joined = self.codes.tobytes().decode("utf-32-le")
        offsets = np.searchsorted(
            self.sentence_of, np.arange(len(self.text_of) + 1)
        ).tolist()
        return [joined[start + 1 : end] for start, end in zip(offsets, offsets[1:])]

    def lots(self, size: int) -> Iterator["Sentences"]:
        """Yield batches of whole sentences, about `size` code points per batch, preserving sentence indices."""
        offsets = np.unique(
            np.searchsorted(self.sentence_of, self.sentence_of[::size])
        )[1:]
        for codes, sentence_ids in zip(
            np.split(self.codes, offsets), np.split(self.sentence_of, offsets)
        ):
            yield Sentences(codes, sentence_ids, self.text_of)


def split_sentences(texts: pa.StringArray) -> Sentences:
    """Split texts at newlines and at whitespace after a full stop, question mark or exclamation mark.

    Non-letters are stripped from words, and three or more consecutive single letters are merged into one word.
    """
    lowered = pc.binary_join_element_wise(pc.utf8_lower(texts), "", "\n")
    codes = np.frombuffer("".join(lowered.to_pylist()).encode("utf-32-le"), "<u4")
    characters = np.arange(codes.max(initial=0) + 1, dtype="<u4").view("<U1")
    letters = np.flatnonzero(np.strings.isalpha(characters)[codes])
    spaces = np.flatnonzero(np.strings.isspace(characters)[codes])
    sentence_ends = spaces[
        (codes[spaces] == ord("\n")) | np.isin(codes[spaces - 1], list(b".?!"))
    ]

    bounds = np.append(0, np.searchsorted(letters, spaces))
    lengths = np.diff(bounds)
    word_starts = bounds[:-1][lengths > 0]
    is_single_letter = lengths[lengths > 0] == 1
    is_first_word = (
        np.diff(np.searchsorted(sentence_ends, letters[word_starts]), prepend=-1) > 0
    )
    continues_letter_run = (
        is_single_letter & np.roll(is_single_letter, 1) & ~is_first_word
    )
    is_merged = continues_letter_run & (
        np.roll(continues_letter_run, 1) | np.roll(continues_letter_run, -1)
    )
    word_starts = word_starts[~is_merged]
    is_first_word = is_first_word[~is_merged]
    word_indices = np.arange(len(word_starts))
    is_first_word = (
        word_indices - np.maximum.accumulate(word_indices * is_first_word)
    ) % _MAX_SENTENCE_WORDS == 0

    text_ids = np.searchsorted(
        np.cumsum(pc.utf8_length(lowered).to_numpy()),
        letters[word_starts[is_first_word]],
        side="right",
    )
    sentence_ids = np.repeat(
        np.cumsum(is_first_word, dtype=np.int32) - 1,
        np.diff(word_starts, append=len(letters)) + 1,
    )
    return Sentences(
        np.insert(codes[letters], word_starts, _SPACE), sentence_ids, text_ids
    )


def subsequence_features(string: str, decay: float) -> dict[str, float]:
    """Return the gap-weighted subsequence features of a string.

    A sentence is represented as its space-separated words with a leading and a trailing space.
    """
    features = {}
    for start in range(len(string)):
        for positions in combinations(
            range(start + 1, min(start + _ORDER + _MAX_SKIPPED, len(string))),
            _ORDER - 1,
        ):
            sequence = string[start] + "".join(
                string[position] for position in positions
            )
            features[sequence] = max(
                features.get(sequence, 0), decay ** (positions[-1] - start + 1 - _ORDER)
            )
    return features


class Landmarks:
    """Landmark strings and a trie of their subsequences. Node 0 is the dead state and node 1 is the root."""

    def __init__(self, strings: Sequence[str], decay: float):
        self.strings, self.decay = list(strings), decay
        self.sequences = sorted(
            {
                sequence
                for string in strings
                for sequence in subsequence_features(string, decay)
            }
        )
        alphabet = sorted({_SPACE, *map(ord, "".join(strings))})
        self.symbols = np.zeros(alphabet[-1] + 2, np.int32)
        self.n_symbols = len(alphabet) + 1
        self.symbols[alphabet] = np.arange(1, self.n_symbols)
        prefixes = sorted(
            {
                "",
                *(
                    sequence[:end]
                    for sequence in self.sequences
                    for end in range(_ORDER)
                ),
            }
        )
        nodes = {
            prefix: node
            for node, prefix in enumerate([*prefixes, *self.sequences], start=1)
        }
        self.first_leaf = len(prefixes) + 1
        self.children = np.zeros(self.first_leaf * self.n_symbols, np.int32)
        for prefix, node in list(nodes.items())[1:]:
            self.children[
                nodes[prefix[:-1]] * self.n_symbols + self.symbols[ord(prefix[-1])]
            ] = node

    def nystroem_map(self) -> np.ndarray:
        """Return the Nystroem projection matrix.

        It maps a sentence's `features` to its kernel values against the landmarks, whitened by their Gram matrix.
        """
        feature_indices = {
            sequence: index for index, sequence in enumerate(self.sequences)
        }
        vectors = np.zeros((len(feature_indices), len(self.strings)), np.float32)
        for column, string in enumerate(self.strings):
            for sequence, value in subsequence_features(string, self.decay).items():
                vectors[feature_indices[sequence], column] = value
        eigenvalues, eigenvectors = np.linalg.eigh(vectors.T @ vectors)
        whitening = eigenvectors / np.sqrt(
            np.where(eigenvalues > 1e-3, eigenvalues, np.inf)
        )
        for rows in np.array_split(vectors, 16):
            rows @= whitening
        return vectors

    def features(
        self, sentences: Sentences
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse features as (sentence index, index into `sequences`, value) arrays, sorted by sentence."""
        symbols = np.pad(
            self.symbols.take(np.append(sentences.codes, _SPACE), mode="clip"),
            (0, _ORDER + _MAX_SKIPPED),
        )
        sentence_ids = np.append(sentences.sentence_of, -1).astype(np.int64)

        def traverse_trie(
            starts: np.ndarray, nodes: np.ndarray, depth: int, n_skipped: int
        ) -> Iterator[np.ndarray]:
            active = np.flatnonzero(nodes)
            starts = starts.take(active)
            nodes = nodes.take(active)
            if depth == _ORDER:
                # A match may end on the next sentence's leading space, but must not extend past it.
                in_sentence = (
                    sentence_ids[starts] == sentence_ids[starts + depth + n_skipped - 2]
                )
                yield (
                    sentence_ids[starts] << 32
                    | (nodes - self.first_leaf) << 2
                    | n_skipped
                )[in_sentence]
                return
            row_offsets = nodes * self.n_symbols
            for total_skipped in range(n_skipped, _MAX_SKIPPED + 1):
                next_nodes = self.children.take(
                    row_offsets + symbols[depth + total_skipped :].take(starts)
                )
                yield from traverse_trie(starts, next_nodes, depth + 1, total_skipped)

        initial_nodes = self.children[self.n_symbols + symbols]
        matches = np.sort(
            np.concatenate(
                list(traverse_trie(np.arange(len(symbols)), initial_nodes, 1, 0))
            )
        )
        best_matches = matches[np.diff(matches >> 2, prepend=-1) != 0]
        return (
            best_matches >> 32,
            (best_matches & 0xFFFFFFFF) >> 2,
            (self.decay ** np.arange(4))[best_matches & 3],
        )
