"""Byte-pair encoding and decoding using an automaton compiled from a tokenizer's merges.

The tokenizer file is read and compiled once on the driver. The lookup tables, whose size depends only
on the vocabulary, are broadcast, so encoding and decoding are each a scan without a shuffle.
"""

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from earworm.kernels.arrays import to_lists
from earworm.llm.bpe_automaton import MergeAutomaton
from earworm.llm.documents import annotate, broadcast_model
from earworm.llm.tokens import (
    IDS,
    ENCODE_BATCH_BYTES,
    WordCache,
    is_plain_bpe,
    pack_ids,
    unpack_ids,
)
from earworm.llm.words import segment_sums

DECODED = "decoded"


def encode_texts(
    docs: DataFrame, tokenizer_path: str, round_trip: bool = False
) -> DataFrame:
    """Encode each text with the byte-level BPE tokenizer in the JSON file, adding `ids` and `n_tokens`.

    No special tokens are inserted and nothing is padded or truncated. A special token in the text maps to its own id.
    Null or empty text produces no ids. With `round_trip`, the result of `decode_ids` is added in the same pass.
    """
    codec = broadcast_model(docs.sparkSession, _BpeCodec(tokenizer_path))
    cache = WordCache(lambda chunks: codec.value.encode(chunks))

    def encode_batch(texts: pa.StringArray) -> dict:
        ids, counts = cache.encode(texts)
        return {
            IDS: pack_ids(ids, counts),
            "n_tokens": counts,
            DECODED: round_trip and codec.value.decode(ids, counts),
        }

    added_schema = f"{IDS} binary, n_tokens long" + (
        f", {DECODED} string" if round_trip else ""
    )
    return annotate(docs, encode_batch, added_schema, ENCODE_BATCH_BYTES)


def decode_ids(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `decoded`: the tokens for `ids`, joined by the tokenizer's decoder, or by spaces if it has none.

    Special tokens are kept, unknown ids are skipped, and null decodes to the empty string.
    """
    codec = broadcast_model(df.sparkSession, _BpeCodec(tokenizer_path))

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield codec.value.decode(*unpack_ids(batch))

    return df.withColumn(DECODED, decode_batches(IDS))


class _BpeCodec:
    """A compiled tokenizer. Its normalizer and pre-tokenizer split text into words, which the automaton encodes."""

    def __init__(self, path: str):
        raw_json = Path(path).read_text(encoding="utf-8")
        if not is_plain_bpe(config := json.loads(raw_json)):
            raise ValueError(f"{path} does not describe plain byte-pair encoding")
        model = config["model"]
        added_tokens = config["added_tokens"]
        tokenizer = Tokenizer.from_str(raw_json)
        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer
        self.decoder = tokenizer.decoder
        self.special = {token["content"]: token["id"] for token in added_tokens}
        alternatives = "|".join(
            map(re.escape, sorted(self.special, key=len, reverse=True))
        )
        self.special_pattern = re.compile(f"({alternatives or '(?!)'})")

        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        id_to_token = {
            token_id: token for token, token_id in (vocabulary | self.special).items()
        }
        self.labels = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 2)],
            pa.string(),
        )
        # Map code points to word-internal and word-final symbol ids. Each special token gets a placeholder code point.
        alphabet = {ord(token): token for token in vocabulary if len(token) == 1}
        self.stand_ins = {
            token: chr(max(alphabet) + offset)
            for offset, token in enumerate(self.special, start=1)
        }
        self.symbols = np.full((2, max(alphabet) + len(self.special) + 2), -1)
        for code_point, token in alphabet.items():
            self.symbols[:, code_point] = vocabulary[token], vocabulary[token + suffix]
        for token, placeholder in self.stand_ins.items():
            self.symbols[:, ord(placeholder)] = self.special[token]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self.automaton = MergeAutomaton(
            np.unique(self.symbols[self.symbols >= 0]).tolist(),
            merges,
            max(id_to_token) + 1,
        )

    def encode(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words, chunk_offsets = [], [0]
        for chunk in chunks:
            for part in self.special_pattern.split(chunk):
                if part in self.special:
                    words.append(self.stand_ins[part])
                else:
                    part = (
                        self.normalizer.normalize_str(part) if self.normalizer else part
                    )
                    words += [
                        word for word, _ in self.splitter.pre_tokenize_str(part) if word
                    ]
            chunk_offsets.append(len(words))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        is_word_end = np.zeros(len(code_points), int)
        is_word_end[np.cumsum(lengths) - 1] = 1
        symbols = self.symbols[
            is_word_end, np.minimum(code_points, self.symbols.shape[1] - 1)
        ]
        if (symbols < 0).any():
            raise ValueError(
                "The vocabulary lacks a character of the text, so it is not a byte-level one"
            )
        ids, counts = self.automaton.encode(symbols, lengths)
        return ids, segment_sums(counts, np.array(chunk_offsets))

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        tokens = self.labels.take(np.minimum(ids, len(self.labels) - 1))
        if tokens.null_count:
            tokens, counts = tokens.drop_null(), segment_sums(
                np.asarray(tokens.is_valid()), np.append(0, np.cumsum(counts))
            )
        sequences = to_lists(tokens, counts)
        if self.decoder is None:
            return pc.binary_join(sequences, " ")
        return pa.array(
            [self.decoder.decode(sequence.as_py()) for sequence in sequences],
            pa.string(),
        )
