"""Binary token id serialization, and two encoders faster than calling the tokenizers library on every text."""

import json
import os
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from earworm.errors import SettingsError
from earworm.kernels.arrays import ranges, start_offsets
from earworm.llm.words import from_utf8_bytes, is_space, segment_sums, utf8_bytes

# Column of token ids stored as little-endian uint32 values, the format that a training loop memory-maps.
IDS = "ids"
ID_TYPE = np.dtype("<u4")

# Larger batches have a smaller proportion of previously unseen words.
ENCODE_BATCH_BYTES = 8 << 20

# Maps strings to their concatenated token ids and the token count of each string.
Encoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]

# The byte-level pre-tokenization regex, and the bytes that byte-level vocabularies map to themselves.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# tiktoken's runtime can be quadratic in word length, and its stack can grow with the length of a whitespace run.
_MAX_FAST_PATH_RUN = 10_000


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise SettingsError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def pack_ids(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack token ids into a binary `IDS` column with `counts[i]` ids in row i."""
    return from_utf8_bytes(
        ids.astype(ID_TYPE),
        ID_TYPE.itemsize * np.append(0, np.cumsum(counts)),
        pa.binary(),
    )


def unpack_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a `pack_ids` column into token ids and per-row counts, treating null as empty."""
    data, offsets = utf8_bytes(column.cast(pa.binary()).fill_null(b""))
    return data.view(ID_TYPE), np.diff(offsets) // ID_TYPE.itemsize


class TextEncoder:
    """Encodes texts using a tokenizers-library JSON file, without adding special tokens, padding or truncating.

    Plain byte-level vocabularies use tiktoken as a fast path, which produces the same ids.
    """

    def __init__(self, path: str):
        self.source = Path(path).read_text(encoding="utf-8")

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        encoded = [
            (
                self._quick.encode_to_numpy(text, allowed_special="all")
                if self._quick and not _has_long_run(text)
                else np.array(
                    self._library.encode(text, add_special_tokens=False).ids, np.uint32
                )
            )
            for text in texts.to_pylist()
        ]
        return np.concatenate(encoded), np.fromiter(map(len, encoded), np.int64)

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.source)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _quick(self) -> tiktoken.Encoding | None:
        if not _is_plain_byte_level(config := json.loads(self.source)):
            return None
        non_printable_bytes = (
            byte for byte in range(0x100) if byte not in _PRINTABLE_BYTES
        )
        byte_decoder = dict(enumerate(non_printable_bytes, start=0x100))
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in config["model"]["vocab"].items()
        }
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        return tiktoken.Encoding(
            "byte-level",
            pat_str=_BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )


class WordCache:
    """Encodes texts in chunks, caching the token ids of up to about `capacity` recent chunks.

    Texts are split before each space that follows a non-whitespace character. Tokens must not span
    these boundaries, which holds for byte-level pre-tokenizers and for those that drop whitespace.
    """

    def __init__(self, encode: Encoder, capacity: int = 500_000):
        self.encode_chunks = encode
        self.capacity = capacity
        self._forget()

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        if len(self.chunks) > self.capacity or len(self.ids) > 8 * self.capacity:
            self._forget()
        data, offsets = utf8_bytes(texts)
        chunk_offsets = _chunk_offsets(data, offsets)
        dict_encoded = pa.concat_arrays(
            [self.chunks, from_utf8_bytes(data, chunk_offsets)]
        ).dictionary_encode()
        n_cached, self.chunks = len(self.chunks), dict_encoded.dictionary
        batches = (
            self.chunks[start : start + 20_000].to_pylist()
            for start in range(n_cached, len(self.chunks), 20_000)
        )
        self.ids, self.counts = map(
            np.concatenate,
            zip((self.ids, self.counts), *map(self.encode_chunks, batches)),
        )
        indices = dict_encoded.indices.to_numpy()[n_cached:]
        counts = self.counts[indices]
        return self.ids[
            ranges(start_offsets(self.counts)[indices], counts)
        ], segment_sums(counts, np.searchsorted(chunk_offsets, offsets))

    def _forget(self) -> None:
        self.chunks, self.ids, self.counts = (
            pa.array([], pa.string()),
            np.empty(0, np.int32),
            np.empty(0, np.int64),
        )


def is_plain_bpe(config: dict) -> bool:
    """Return whether a tokenizer config describes BPE with no options that alter merging or matching."""
    options = [
        config["model"].get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    options += [
        token[name]
        for token in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip", "normalized")
    ]
    return config["model"]["type"] == "BPE" and not any(options)


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether a config is plain BPE that splits raw text by `_BYTE_LEVEL_PATTERN`, with ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        not is_plain_bpe(config)
        or config["normalizer"]
        or model.get("end_of_word_suffix")
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    split_options = [
        pre_tokenizer.get(name) for name in ("type", "use_regex", "add_prefix_space")
    ]
    return split_options == ["ByteLevel", True, False] and merged_ids == sorted(
        set(merged_ids)
    )


def _has_long_run(text: str) -> bool:
    """Return whether the text has a long run with no ASCII whitespace, or with no non-whitespace ASCII character."""
    if len(text) <= _MAX_FAST_PATH_RUN:
        return False
    data = np.frombuffer(text.encode(), np.uint8)
    breaks = np.flatnonzero(is_space(data)), np.flatnonzero(
        ~is_space(data) & (data < 0x80)
    )
    return any(
        np.diff(positions, prepend=0, append=len(data)).max() > _MAX_FAST_PATH_RUN
        for positions in breaks
    )


def _chunk_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1, E2 or E3.
    may_follow_space = (
        is_space(data[2:-1]) | (data[1:-2] == 0xC2) | (data[:-3] - np.uint8(0xE1) < 3)
    )
    is_boundary[3:-1] = (data[3:] == 0x20) & ~may_follow_space
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
