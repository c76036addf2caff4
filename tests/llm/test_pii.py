"""Spans of personal data against plain regular expressions. All addresses, numbers and keys are made up."""

import hashlib
import random
import re

import pytest

from earworm.llm import queries
from earworm.llm.pii import find_pii, redact_pii
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    read_sample_texts,
)
from tests.support import get_physical_plan


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def luhn_checksum(digits):
    return (
        sum(
            digit if i % 2 == 0 else sum(divmod(2 * digit, 10))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 14 <= len(extract_digits(match)) <= 19
        and luhn_checksum(extract_digits(match)) == 0,
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def plain_spans(text):
    matches = (
        (kind, match)
        for kind, (pattern, _) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
    )
    valid_matches = (
        (kind, match)
        for kind, match in matches
        if REFERENCE_DETECTORS[kind][1](match[0])
    )
    return sorted(
        ((kind, *match.span()) for kind, match in valid_matches),
        key=lambda span: span[1],
    )


def collect_pii_spans(spark, texts):
    rows = collect_sorted_by_id(find_pii(documents(spark, texts)))
    return [
        [(span["kind"], span["start"], span["end"]) for span in row["pii"]]
        for row in rows
    ]


def test_spans_match_reference_on_random_fragments(spark):
    fragments = ["a@b.c", "_d@e.f", "@", ".", "-", " ", "é😀", "1.2.3.4", "256", "0"]
    fragments += ["4111 1111 1111 1111", "+1 (555) 010-9999"]
    fragments += ["version ", "+", "\n", "00000000000000000001"]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=12)) for _ in range(1500)),
    ]
    actual = [
        [span for span in spans if span[0] in REFERENCE_DETECTORS]
        for spans in collect_pii_spans(spark, texts)
    ]
    assert actual == list(map(plain_spans, texts))


def test_other_pii_kinds_are_validated_by_checksum_and_context(spark):
    expected = {
        "pay to GB82 WEST 1234 5698 7654 32 now": ["iban"],
        "pay to GB83 WEST 1234 5698 7654 32 now": [],
        "routing 011000015": ["routing_number"],
        "routing 011000016": [],
        "about 011000015": [],
        "it is 219-09-9999": ["ssn"],
        "invoice 219-09-9999": [],
        "SSN on the invoice: 219-09-9999": ["ssn"],
        "Call (555) 010-9999": ["local_phone"],
        "row (555) 010-9999": [],
        'password="0a1b2c3d4e5f6a7b"': ["secret"],
        "colour 0a1b2c3d4e5f6a7b": [],
        "AKIA" + "MADEUP" * 2 + "TEST": ["access_key"],
    }
    assert [
        [span[0] for span in spans] for spans in collect_pii_spans(spark, expected)
    ] == list(expected.values())


def test_context_raises_or_lowers_score(spark):
    rows = collect_sorted_by_id(
        find_pii(
            documents(spark, ["version 1.2.3.4", "at 1.2.3.4", "1.2.3.4 is my host"])
        )
    )
    assert [row["pii"][0]["score"] for row in rows] == pytest.approx([0.55, 0.85, 1.0])


def test_redaction_handles_long_runs_and_many_spans(spark):
    texts = [
        "1" * 300_000,
        "a" * 300_000 + " @",
        "1 " * 150_000,
        "a@b" + ".c" * 100_000,
        "é 10.0.0.1; " * 20_000,
    ]
    rows = collect_sorted_by_id(redact_pii(documents(spark, texts)))
    assert [row["text"] for row in rows] == [*texts[:3], "[EMAIL]", "é [IP]; " * 20_000]


def test_redaction_merges_overlaps_and_preserves_text_without_pii(spark):
    texts = ["😀 to root@10.0.0.1.example, or 10.0.0.2", "a@b.c", *EDGE_CASE_TEXTS]
    redacted = [
        row["text"] for row in collect_sorted_by_id(redact_pii(documents(spark, texts)))
    ]
    assert redacted == ["😀 to [EMAIL], or [IP]", "[EMAIL]", *EDGE_CASE_TEXTS]


def test_scans_sample_data_without_python_udfs_or_shuffle(spark, sample_folder):
    result_df = queries.personal_data(spark, str(sample_folder))
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
    for row, spans in zip(
        collect_sorted_by_id(result_df),
        map(plain_spans, read_sample_texts(sample_folder)),
        strict=True,
    ):
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in REFERENCE_DETECTORS] == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]
        assert set(formatted_spans) <= set(row["spans"].split(","))
