"""Test chunking against the tokenizers library, and bin packing against its invariants and lower bound."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from earworm.llm import queries
from earworm.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from earworm.llm.packing_plan import plan_bins
from earworm.llm.tokens import TextEncoder, get_tokenizer_path
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    read_sample_texts,
)
from tests.support import create_df


def reference_chunks(docs, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(0, end - capacity)
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def validate_packed_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sum(
            previous_row["length"] for previous_row in sequences[row["sequence_id"]]
        )
        assert row["offset"] + row["length"] <= capacity
        sequences[row["sequence_id"]].append(row)
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


def validate_and_count_bins(histogram, capacity, n_groups, small_fraction):
    plan = plan_bins(histogram, capacity, n_groups, small_fraction)
    packed_counts = Counter()
    for bins in plan:
        assert (
            bins.count > 0
            and 0
            < sum(length * n_items for length, n_items in bins.contents)
            <= capacity
        )
        for length, n_items in bins.contents:
            packed_counts[length] += n_items * bins.count
    assert packed_counts == histogram
    return sum(bins.count for bins in plan)


@settings(deadline=None, max_examples=150)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 9) | st.integers(1, 10**11)),
    st.integers(1, 30),
)
def test_plan_assigns_every_item_exactly_once(histogram, n_groups):
    validate_and_count_bins(histogram, 40, n_groups, 0.1)


def test_plan_outperforms_greedy_packing_on_its_worst_case():
    # Best-fit decreasing needs 11,000 bins for this input.
    assert (
        validate_and_count_bins({51: 6000, 27: 6000, 26: 6000, 23: 12000}, 100, 5, 0.1)
        == 9000
    )


def test_plan_for_billions_of_items_is_near_lower_bound():
    histogram = {
        length: int(1e9 * math.exp(-(((length - 300) / 400) ** 2)))
        for length in range(1, 1025)
    }
    assert (
        validate_and_count_bins(histogram, 1024, 128, 1 / 16)
        < 1.005 * sum(map(math.prod, histogram.items())) / 1024
    )


def test_fast_encoder_matches_tokenizers_on_unicode_characters_and_long_runs():
    path = get_tokenizer_path("byte_bpe_50k.json")
    characters = [
        chr(code_point)
        for code_point in range(0x33500)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "'s ".join(characters[start : start + 500])
        for start in range(0, len(characters), 500)
    ]
    texts += ["ab" * 20_000, " \u00a0" * 20_000 + "x"]
    ids, counts = TextEncoder(path).encode(pa.array(texts))
    expected = [
        encoding.ids
        for encoding in Tokenizer.from_file(path).encode_batch_fast(
            texts, add_special_tokens=False
        )
    ]
    assert counts.tolist() == list(map(len, expected)) and np.array_equal(
        ids, np.concatenate(expected)
    )


def test_encoder_falls_back_to_tokenizers_for_other_vocabularies():
    path = get_tokenizer_path("word_bpe_49k.json")
    text = generate_text(0, 30)
    assert (
        TextEncoder(path).encode(pa.array([text]))[0].tolist()
        == Tokenizer.from_file(path).encode(text).ids
    )


def test_edge_case_and_duplicate_rows_are_chunked_packed_and_assembled(spark):
    rng = random.Random(0)
    characters = "".join(filter(None, EDGE_CASE_TEXTS))
    texts = [*EDGE_CASE_TEXTS, " a" * 15, " a" * 16, generate_text(0, 3000)]
    texts += ["".join(rng.choices(characters, k=30)) for _ in range(300)]
    docs = [*enumerate(texts), (1, "same id"), (None, "no id"), (None, "no id")]
    packed_df = pack_pieces(
        split_into_pieces(
            create_df(spark, docs, DOCUMENT_SCHEMA),
            get_tokenizer_path("byte_bpe_50k.json"),
            16,
            2,
        ),
        16,
    )
    rows = packed_df.toArrow().to_pylist()
    chunk_counts = Counter(
        tuple(row[name] for name in ("doc_id", "piece", "start", "length", "ids"))
        for row in rows
    )
    assert chunk_counts == Counter(reference_chunks(docs, 16))
    expected = {
        sequence_id: b"".join(row["ids"] for row in chunks)
        for sequence_id, chunks in validate_packed_sequences(rows, 16).items()
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == expected


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError):
        pack_pieces(
            create_df(spark, [(0, 0, 17)], "doc_id long, piece int, length long"), 16
        )


def test_sample_data_packs_within_one_percent_of_lower_bound(spark, sample_folder):
    rows = queries.sequence_packing(spark, str(sample_folder)).toArrow().to_pylist()
    chunks = reference_chunks(enumerate(read_sample_texts(sample_folder)), 1024)
    expected = [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks]
    assert sorted(tuple(row.values())[:5] for row in rows) == expected
    assert (
        len(validate_packed_sequences(rows, 1024))
        < 1.01 * sum(row["length"] for row in rows) / 1024
    )
