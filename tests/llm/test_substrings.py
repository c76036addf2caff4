"""Test substring deduplication against a brute-force count of every sliding window."""

import random
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from earworm.llm import queries
from earworm.llm.queries_sql import SUBSTRING_DEDUP
from earworm.llm.recompression import anchors
from earworm.llm.substrings import remove_repeated_passages
from earworm.llm.words import hash_pairs
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    words_of,
)
from tests.support import create_df, rows_of


def reference_deduplicate_words(texts, window):
    tokenized_texts = list(map(words_of, texts))
    ngrams_by_doc = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in tokenized_texts
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for words, ngrams in zip(tokenized_texts, ngrams_by_doc):
        duplicate_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(window)
        }
        yield [
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        ]


def generate_repetitive_text(rng, vocab_size, min_length):
    """Generate random word IDs mixed with runs, periodic patterns and copies of earlier passages."""
    words = [0]
    while len(words) < min_length:
        start = rng.randrange(len(words))
        random_words = rng.choices(range(vocab_size), k=rng.randint(1, 60))
        copied_words = words[start : start + rng.randint(1, 80)]
        pattern = random_words[: rng.randint(1, 4)]
        words += rng.choice([random_words, random_words, copied_words, pattern * 20])
    return words


@pytest.mark.parametrize("vocabulary", [2, 3, 10, 1000])
@pytest.mark.parametrize("window", [12, 35])
def test_identical_windows_have_same_anchor_and_offset(vocabulary, window):
    words = generate_repetitive_text(random.Random(vocabulary), vocabulary, 30_000)
    symbols, anchor_indices = anchors(hash_pairs(np.array(words), 1), window)
    anchors_by_window = defaultdict(set)
    for start, index in enumerate(anchor_indices[: len(words) - window + 1]):
        anchors_by_window[tuple(words[start : start + window])].add(
            index >= 0 and (symbols.names[index], symbols.starts[index] - start)
        )
    assert {len(window_anchors) for window_anchors in anchors_by_window.values()} == {1}


def test_non_repetitive_text_has_far_fewer_anchors_than_windows():
    _, anchor_indices = anchors(
        np.random.default_rng(0).integers(0, 2**64, 50_000, np.uint64), 35
    )
    assert len(set(anchor_indices)) < 50_000 / 10
    assert np.mean(anchor_indices < 0) < 0.01


@pytest.mark.parametrize(
    ("vocabulary", "window"), [(2, 35), (500, 35), (5, 8), (3000, 1)]
)
def test_removes_exactly_the_duplicate_windows(cramped, vocabulary, window):
    rng = random.Random(window)
    words = generate_repetitive_text(rng, vocabulary, 150_000)
    boundaries = [0, *sorted(rng.choices(range(20_000), k=200)), len(words)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(f"wörd{word}" for word in words[start:end])
            for start, end in zip(boundaries, boundaries[1:])
        ),
    ]
    rows = collect_sorted_by_id(
        remove_repeated_passages(documents(cramped, texts), window)
    )
    for row, text, expected_words in zip(
        rows, texts, reference_deduplicate_words(texts, window), strict=True
    ):
        assert words_of(row["text"]) == expected_words
        assert (
            row["n_words"]
            == len(words_of(text))
            == len(expected_words) + row["n_removed"]
        )
        assert row["n_removed"] == sum(
            span["end"] - span["start"] for span in row["removed"]
        )


def test_preserves_whitespace_in_remaining_text(spark):
    texts = [
        "1\n\na b c\t2  3",
        " a b  c 4\n",
        "5 6\na b c \n",
        " a b c ",
        "a b\n",
        None,
    ]
    deduplicated_texts = [
        row["text"]
        for row in collect_sorted_by_id(
            remove_repeated_passages(documents(spark, texts), 3)
        )
    ]
    assert deduplicated_texts == ["1\n\n2  3", " 4\n", "5 6", "", "a b\n", None]


def test_handles_duplicate_rows_and_duplicate_or_null_ids(cramped):
    rows = [
        *[(1, "a b c")] * 200,
        (1, "d e f"),
        (None, "g h i j"),
        (None, "k h i j"),
        (2, "l m"),
        (2, "l m"),
    ]
    expected = [
        *[(1, "")] * 200,
        (1, "d e f"),
        (None, "g"),
        (None, "k"),
        (2, "l m"),
        (2, "l m"),
    ]
    deduplicated_df = remove_repeated_passages(
        create_df(cramped, rows, DOCUMENT_SCHEMA), 3
    )
    assert rows_of(deduplicated_df.select("doc_id", "text")) == rows_of(expected)


def test_sample_output_matches_reference_sql(spark, sample_folder):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_folder}/documents.parquet'"
        )
        expected = connection.sql(SUBSTRING_DEDUP).fetchall()
    assert rows_of(queries.substring_dedup(spark, str(sample_folder))) == rows_of(
        expected
    )
