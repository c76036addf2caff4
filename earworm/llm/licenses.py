"""License detection: find short license notices, tolerating typos and OCR errors.

A notice that allows k edits is split into k + 1 seeds. By the pigeonhole principle, every match contains at
least one seed unchanged. A single Aho-Corasick pass finds all seeds, and only the few characters around
them are verified by fuzzy matching with a bounded edit distance. The scan needs no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from earworm.llm.documents import annotate
from earworm.llm.words import Words, from_utf8_bytes, utf8_bytes

MATCHED_NOTICES = "notices"

# Byte translation table that lower-cases ASCII letters and maps non-alphanumeric ASCII to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


class Notice(NamedTuple):
    """A phrase that identifies the license `label`, and the maximum Levenshtein distance allowed in a match."""

    label: str
    phrase: str
    max_edits: int = 0


# These names are too short, or too similar to other words, for fuzzy matching.
LICENSE_NAMES = (
    Notice("gpl", "gnu general public license"),
    Notice("apache", "apache license"),
    Notice("cc-by", "cc by"),
    Notice("mit", "mit license"),
)
NOTICES = (
    *LICENSE_NAMES,
    Notice("gpl", "the gnu general public license", 3),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("agpl", "gnu affero general public license", 3),
    Notice("gfdl", "gnu free documentation license", 3),
    Notice("apache", "under the apache license", 2),
    Notice("apache", "apache license version 2 0", 3),
    Notice("mit", "under the mit license", 2),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("mpl", "mozilla public license", 2),
    Notice("epl", "eclipse public license", 2),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by", "licensed under cc by", 1),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nc", "attribution noncommercial", 2),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-sa", "attribution sharealike", 2),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc0", "cc0 1 0 universal", 1),
    Notice(
        "unlicense", "free and unencumbered software released into the public domain", 5
    ),
    Notice("proprietary", "all rights reserved", 2),
)


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Add a `notices` column with every match of the given `notices`, ordered by start offset and then by phrase.

    Texts are normalized to words joined by single spaces. A word is a run of ASCII letters, ASCII digits
    and non-ASCII characters, and A to Z are lower-cased. Matches start and end on word boundaries.

    Each match has the `label` and `phrase` of the notice, the 0-based index of its first `word`, its
    `start` and exclusive `end` in code points of the original text, its number of `edits`, and a `score` of
    1 - edits / phrase length. Where matches of the same notice overlap, all exact matches are kept, or
    failing that the one with the fewest edits. `n_words` is also added. Null or empty text has no matches.
    """
    match_fields = "label: string, phrase: string, word: long, start: long, end: long, edits: int, score: double"
    return annotate(
        docs,
        _LicenseScanner(notices).scan,
        f"n_words long, {MATCHED_NOTICES} array<struct<{match_fields}>>",
    )


class _LicenseScanner:
    def __init__(self, notices: Sequence[Notice]):
        phrases = (
            b" ".join(
                notice.phrase.encode().translate(_NORMALIZATION_TABLE).split()
            ).decode()
            for notice in notices
        )
        self.notices = [
            notice._replace(phrase=phrase) for notice, phrase in zip(notices, phrases)
        ]
        if not notices or any(
            len(phrase) <= 2 * max_edits for _, phrase, max_edits in self.notices
        ):
            raise ValueError(
                "There must be notices, each more than twice as long as its allowed edits"
            )
        self.patterns = [
            (
                regex.compile(
                    rf"(?:{regex.escape(phrase)}){{e<={max_edits}}}", regex.BESTMATCH
                )
                if max_edits
                else None
            )
            for _, phrase, max_edits in self.notices
        ]
        seed_index = defaultdict(list)
        for notice_index, (_, phrase, max_edits) in enumerate(self.notices):
            bounds = [len(phrase) * i // (max_edits + 1) for i in range(max_edits + 2)]
            for start, end in zip(bounds, bounds[1:]):
                seed_index[phrase[start:end]].append((notice_index, end - 1))
        self.seeds = ahocorasick.Automaton()
        for seed, occurrences in seed_index.items():
            self.seeds.add_word(seed, occurrences)
        self.seeds.make_automaton()

    def scan(self, texts: pa.StringArray) -> dict:
        data, offsets = utf8_bytes(texts)
        words = Words(
            from_utf8_bytes(
                np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8),
                offsets,
            )
        )
        normalized, word_offsets = words.single_spaced()
        matches_by_row = [
            sorted(self._matches(text))
            for text in from_utf8_bytes(
                normalized, word_offsets[words.first]
            ).to_pylist()
        ]
        spans = [
            self._places(matches, words, row) if matches else []
            for row, matches in enumerate(matches_by_row)
        ]
        return {"n_words": words.counts, MATCHED_NOTICES: spans}

    def _matches(self, text: str) -> Iterator[tuple[int, str, int, int, str]]:
        """Yield (start, phrase, end, edits, label) for each match. Every word in `text` must be followed by a space."""
        candidate_starts = defaultdict(set)
        for text_offset, occurrences in self.seeds.iter(text):
            for notice_index, phrase_offset in occurrences:
                candidate_starts[notice_index].add(text_offset - phrase_offset)
        for notice_index, starts in candidate_starts.items():
            (label, phrase, _), covered_offsets = self.notices[notice_index], set()
            for edits, start, end in sorted(self._verified(text, notice_index, starts)):
                if edits == 0 or covered_offsets.isdisjoint(range(start, end)):
                    covered_offsets.update(range(start, end))
                    yield start, phrase, end, edits, label

    def _verified(
        self, text: str, notice_index: int, candidate_starts: set[int]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (edits, start, end) for each word-aligned span near `candidate_starts` that matches the notice."""
        (_, phrase, max_edits), pattern = (
            self.notices[notice_index],
            self.patterns[notice_index],
        )
        shifts = range(-max_edits, max_edits + 1)
        for start in {
            candidate + shift for candidate in candidate_starts for shift in shifts
        }:
            if start < 0 or start > 0 and not text.startswith(" ", start - 1):
                continue
            for end in (start + len(phrase) + shift for shift in shifts):
                if not text.startswith(" ", end):
                    continue
                if text[start:end] == phrase:
                    yield 0, start, end
                elif pattern and (match := pattern.fullmatch(text[start:end])):
                    yield sum(match.fuzzy_counts), start, end

    @staticmethod
    def _places(
        matches: list[tuple[int, str, int, int, str]], words: Words, row: int
    ) -> list[tuple]:
        """Map the offsets of `matches` from the normalized text back to the original text."""
        word_slice = slice(*words.first[row : row + 2])
        row_offset = words.offsets[row]
        continuation_offsets = np.flatnonzero(
            words.data[row_offset : words.offsets[row + 1]] >> 6 == 0b10
        )
        byte_bounds = (
            np.array([words.starts[word_slice], words.ends[word_slice]]) - row_offset
        )
        starts, ends = byte_bounds - np.searchsorted(continuation_offsets, byte_bounds)
        space_offsets = np.cumsum(ends - starts + 1) - 1
        spans = []
        for start, phrase, end, edits, label in matches:
            first_word, last_word = np.searchsorted(space_offsets, [start, end])
            spans.append(
                (
                    label,
                    phrase,
                    first_word,
                    starts[first_word],
                    ends[last_word],
                    edits,
                    1 - edits / len(phrase),
                )
            )
        return spans
