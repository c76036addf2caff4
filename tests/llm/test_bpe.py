"""Test the BPE merge automaton against sequentially applied merges and the tokenizers library."""

import hashlib
import random
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from earworm.llm import queries
from earworm.llm.bpe import decode_ids, encode_texts
from earworm.llm.bpe_automaton import MergeAutomaton
from earworm.llm.tokens import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    read_sample_texts,
)
from tests.support import create_df


def token_ids_to_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def apply_reference_merges(word, merges):
    for left, right, merged in merges:
        word, input_tokens = [], list(word)
        for token in input_tokens:
            word[-1:] = (
                [merged]
                if word[-1:] == [left] and token == right
                else [*word[-1:], token]
            )
    return word


@pytest.mark.parametrize("seed", range(30))
def test_random_merges_match_reference_on_all_short_words(seed):
    rng = random.Random(seed)
    vocab = [(0,), (1,)]
    merges = []
    while len(merges) < 14:
        left, right = (int(len(vocab) * rng.random() ** 2) for _ in range(2))
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    words = [word for length in range(1, 10) for word in product([0, 1], repeat=length)]
    automaton = MergeAutomaton([0, 1], merges, len(vocab))
    tokens, counts = automaton.encode(
        np.concatenate(words), np.array(list(map(len, words)))
    )
    encoded = [
        word_tokens.tolist() for word_tokens in np.split(tokens, np.cumsum(counts)[:-1])
    ]
    assert encoded == [apply_reference_merges(word, merges) for word in words]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_round_trip_matches_tokenizers_on_edge_cases(spark, name):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    characters = "".join(filter(None, EDGE_CASE_TEXTS))
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 5001,
        generate_text(0, 50_000),
        *("".join(rng.choices(characters, k=40)) for _ in range(500)),
    ]
    for text, row in zip(
        texts,
        collect_sorted_by_id(
            encode_texts(
                documents(spark, texts), get_tokenizer_path(name), round_trip=True
            )
        ),
    ):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert (row["ids"], row["n_tokens"]) == (
            token_ids_to_bytes(ids),
            len(ids),
        ), text
        assert row["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)


def test_decoding_skips_unknown_ids(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    ids = Tokenizer.from_file(path).encode("Grüße 😀").ids
    encoded_df = create_df(
        spark,
        enumerate([token_ids_to_bytes([*ids, 4_000_000_000]), None, b""]),
        "doc_id long, ids binary",
    )
    assert [
        row["decoded"] for row in collect_sorted_by_id(decode_ids(encoded_df, path))
    ] == ["Grüße 😀", "", ""]


def test_digests_match_tokenizers_on_sample_data(spark, sample_folder):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    encodings = tokenizer.encode_batch(
        read_sample_texts(sample_folder), add_special_tokens=False
    )
    for row, encoding in zip(
        collect_sorted_by_id(queries.bpe_round_trip(spark, str(sample_folder))),
        encodings,
        strict=True,
    ):
        assert row["n_tokens"] == len(encoding.ids)
        assert (
            row["ids_sha256"]
            == hashlib.sha256(token_ids_to_bytes(encoding.ids)).hexdigest()
        )
        assert (
            row["decoded_sha256"]
            == hashlib.sha256(
                tokenizer.decode(encoding.ids, False).encode()
            ).hexdigest()
        )
