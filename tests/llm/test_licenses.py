"""Test seeded license notice search against brute force over all word spans. The corrupted notices are synthetic."""

import random
import re

import pytest

from earworm.llm import queries
from earworm.llm.licenses import LICENSE_NAMES, Notice, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    lower_ascii,
    generate_text,
    read_sample_texts,
)


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for source_char in source:
        previous_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    previous_row[i] + (target_char != source_char),
                    previous_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_finds_all_notices_within_max_edit_distance(spark):
    rng = random.Random(0)
    notice = Notice("mpl", "mozilla public license", 3)
    texts = []
    for _ in range(400):
        characters = list(notice.phrase)
        for _ in range(rng.randint(0, 5)):
            position = rng.randrange(len(characters))
            characters[position : position + rng.randint(0, 1)] = rng.choice(
                ["", "x", "é", " ", "l"]
            )
        texts.append(
            f"{rng.choice(['', 'a ', 'see the '])}{''.join(characters)}{rng.choice(['', '.', ' 2 0'])}"
        )
    for text, row in zip(
        texts, collect_sorted_by_id(scan_licenses(documents(spark, texts), [notice]))
    ):
        words = tokenize_words(text)
        candidates = (
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        )
        min_distance = min(
            edit_distance(notice.phrase, candidate) for candidate in candidates
        )
        assert [match["edits"] for match in row["notices"]] == [min_distance] * (
            min_distance <= 3
        ), text


def test_span_offsets_refer_to_original_text(spark):
    text = (
        f"😀é {generate_text(0, 100_000)} Under  the\nMIT-Licence; ALL RIGHTS_RESERVED"
    )
    (row,) = collect_sorted_by_id(scan_licenses(documents(spark, [text])))
    matches = [
        (
            match["label"],
            match["word"],
            text[match["start"] : match["end"]],
            match["edits"],
        )
        for match in row["notices"]
    ]
    assert matches == [
        ("mit", 100_001, "Under  the\nMIT-Licence", 1),
        ("proprietary", 100_005, "ALL RIGHTS_RESERVED", 0),
    ]


def test_edge_case_texts_and_partial_words_do_not_match(spark):
    texts = [*EDGE_CASE_TEXTS, "submit license", "acc by", "cc byé", "mit licenses"]
    rows = collect_sorted_by_id(scan_licenses(documents(spark, texts)))
    assert [(row["n_words"], row["notices"]) for row in rows] == [
        (len(tokenize_words(text)), []) for text in texts
    ]


def test_rejects_notice_too_short_for_max_edit_distance(spark):
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), [Notice("any", "mit", 2)])


def test_finds_exact_license_names_in_sample_data(spark, sample_folder):
    rows = collect_sorted_by_id(queries.license_scan(spark, str(sample_folder)))
    for row, text in zip(rows, read_sample_texts(sample_folder), strict=True):
        words = tokenize_words(text)
        names = [(label, phrase.split()) for label, phrase, _ in LICENSE_NAMES]
        labels_by_position = {
            i: label
            for i in range(len(words))
            for label, name in names
            if words[i : i + len(name)] == name
        }
        assert (row["n_words"], row["n_base"]) == (len(words), len(labels_by_position))
        assert (row["first_word"], row["last_word"]) == (
            min(labels_by_position, default=None),
            max(labels_by_position, default=None),
        )
        assert row["base_labels"] == ",".join(sorted(set(labels_by_position.values())))
        assert set(labels_by_position.values()) <= set(row["labels"].split(","))
        assert (row["score"] > 0) == bool(row["labels"])
