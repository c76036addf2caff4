"""The counts of the quality rules against plain Python, and the random field against enumeration."""

from collections import Counter
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from earworm.llm import queries
from earworm.llm.line_labels import (
    LineModel,
    apply_quality_rules,
    negative_log_likelihood,
    viterbi,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    read_sample_texts,
    words_of,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def plain_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def path_score(labels, emissions, transitions):
    return np.dot(labels, emissions) + sum(
        transitions[int(a), int(b)] for a, b in zip(labels, labels[1:])
    )


def test_counts_match_reference_on_edge_cases_and_long_texts(spark):
    threshold_text = "a b c d e " + generate_text(1, 40) + " a b c d e"
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a a",
        "x\n\nx\n \nx \nx\r\nx",
        threshold_text,
        generate_text(3, 10),
        generate_text(2, 200_000),
    ]
    rows = collect_sorted_by_id(apply_quality_rules(documents(spark, texts)))
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in rows] == list(
        map(plain_counts, texts)
    )
    assert not any(row["kept"] for row in rows if row["base_failed"])
    assert [row["kept"] for row in rows[-3:]] == [True] * 3


def test_content_share_distinguishes_articles_from_teasers(spark):
    menu = "\n".join(f"Home | Shop {n} | Cart | LOGIN |" for n in range(12))
    texts = [f"{menu}\n\n{generate_text(1, 200)}", f"{menu}\n{generate_text(2, 15)}"]
    article, teaser = collect_sorted_by_id(apply_quality_rules(documents(spark, texts)))
    assert (
        article["boilerplate_lines"] == teaser["boilerplate_lines"] == list(range(12))
    )
    assert article["content_share"] > 0.5 > teaser["content_share"]


def test_ambiguous_line_gets_label_of_adjacent_lines(spark):
    texts = [
        f"{generate_text(1, 30)}\nRead more\n{generate_text(2, 30)}",
        "A | B |\nRead more\nC | D |",
    ]
    assert [
        row["boilerplate_lines"]
        for row in collect_sorted_by_id(apply_quality_rules(documents(spark, texts)))
    ] == [[], [0, 1, 2]]


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_finds_highest_scoring_path(seed):
    rng = np.random.default_rng(seed)
    emissions = rng.normal(size=1 + seed % 8)
    transitions = rng.normal(size=(2, 2))
    best_path = max(
        product([False, True], repeat=len(emissions)),
        key=lambda path: path_score(path, emissions, transitions),
    )
    assert viterbi(emissions.tolist(), transitions) == list(best_path)


def test_viterbi_prefers_content_label_on_ties():
    assert viterbi([0.0, 0.0], np.zeros((2, 2))) == [True, True]


def test_likelihood_and_gradient_match_brute_force():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(8, 3))
    doc_offsets = np.array([0, 4, 4, 5, 8])
    labels = rng.integers(0, 2, 8)

    def compute_reference_loss(parameters):
        loss = 0.0
        for start, end in zip(doc_offsets, doc_offsets[1:]):
            log_potentials = features[start:end] @ parameters[:3], parameters[
                3:
            ].reshape(2, 2)
            scores = [
                path_score(path, *log_potentials)
                for path in product([0, 1], repeat=end - start)
            ]
            loss += np.logaddexp.reduce(scores) - path_score(
                labels[start:end], *log_potentials
            )
        return loss

    weights = rng.normal(size=7)
    loss, gradient = negative_log_likelihood(
        LineModel(weights[:3], weights[3:].reshape(2, 2)), features, doc_offsets, labels
    )
    assert loss == pytest.approx(compute_reference_loss(weights))
    assert gradient == pytest.approx(
        [
            (compute_reference_loss(weights + step) - loss) / 1e-6
            for step in 1e-6 * np.eye(7)
        ],
        abs=1e-4,
    )


def test_fitted_rules_match_quality_labels_on_sample_data(spark, sample_folder):
    rows = collect_sorted_by_id(queries.quality_rules(spark, str(sample_folder)))
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in rows] == list(
        map(plain_counts, read_sample_texts(sample_folder))
    )
    labels = pq.read_table(sample_folder / "labels.parquet").to_pylist()
    labelled_rows = [(rows[label["doc_id"]], label["quality"]) for label in labels]
    assert (
        np.mean(
            [
                row["kept"] == quality
                for row, quality in labelled_rows
                if not row["base_failed"]
            ]
        )
        > 0.99
    )
