"""A quality classifier of naive Bayes support vectors (Wang and Manning, 2012).

A document is the set of its n-grams. Each is scaled by the log of how much more often good documents
hold it than bad ones, and a linear support vector machine is fitted on top. The n-grams are those of
words and of word shapes, so that what is learnt about the look of junk carries over to unseen words.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from earworm.llm.documents import annotate, broadcast_model, iter_text_batches, texts_of
from earworm.llm.examples import LABEL, join_labels, sample_examples
from earworm.llm.svm import fit_linear_svm, margins_to_predictions
from earworm.llm.words import Words, hash_pairs, hash_windows

_WORD_ORDERS, _SHAPE_ORDERS = (1, 2), (1, 2, 3)
# Number of hash buckets for n-gram features, which bounds the model size regardless of the corpus.
_WORD_FEATURES, _SHAPE_FEATURES = 1 << 20, 1 << 16
_N_FEATURES = _WORD_FEATURES + _SHAPE_FEATURES
_COUNTS_PER_ROW = 1 << 15

# A word's shape is the set of character classes it contains. Each punctuation mark is its own class.
_CHAR_CLASSES = [
    bytes([*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
]
_CHAR_CLASSES += [bytes([mark]) for mark in rb"""!"#$%&'()*+,-./:;<=>?@[\]^_`{|}~"""]
_CHAR_CLASS_BITS = np.array(
    [
        sum(1 << bit for bit, chars in enumerate(_CHAR_CLASSES) if byte in chars)
        for byte in range(256)
    ]
)


class QualityModel(NamedTuple):
    """NBSVM parameters: a log-count ratio and an SVM weight for each hashed n-gram, plus the bias."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_bytes: int = 64 << 20,
    cost: float = 10.0,
) -> QualityModel:
    """Fit the classifier on documents labelled 1 (good) or 0 (bad), as resolved by `clean_labels`.

    The log-count ratios use counts aggregated in Spark over all labelled documents. The SVM is fitted on a
    sample capped by `max_examples` and `max_bytes`. With no examples every score is 0.5, and with
    examples of only one class that class is always predicted.
    """
    sample = sample_examples(docs, labels, max_examples, max_bytes)
    targets = sample[LABEL].to_numpy()
    ratios = np.zeros(_N_FEATURES, np.float32)
    if len(set(targets)) == 2:
        ratios = _log_count_ratios(_count_features_by_class(join_labels(docs, labels)))
    examples = []
    for batch in iter_text_batches(sample.to_batches()):
        doc_idx, features, values = _extract_scaled_indicators(texts_of(batch), ratios)
        split_points = np.searchsorted(doc_idx, np.arange(1, len(batch)))
        examples += zip(
            np.split(features, split_points), np.split(values, split_points)
        )
    weights, bias = fit_linear_svm(examples, targets, _N_FEATURES, cost)
    return QualityModel(ratios, weights.astype(np.float32), bias)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score` (0 to 1, higher is better) and `predicted` (1 if the score is at least 0.5).

    A text with no words is scored from the bias alone. Runs as one scan with no shuffle.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def score_batch(texts: pa.StringArray) -> dict:
        ratios, weights, bias = model_broadcast.value
        doc_idx, features, values = _extract_scaled_indicators(texts, ratios)
        return margins_to_predictions(
            np.bincount(doc_idx, values * weights[features], len(texts)) + bias
        )

    return annotate(docs, score_batch, "score double, predicted int")


def _extract_indicators(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature index) pairs as two arrays, sorted by text."""
    words = Words(texts)
    shapes = np.bitwise_or.reduceat(_CHAR_CLASS_BITS[words.data], words.starts)
    # A word that repeats the previous word gets a sentinel shape.
    shapes[1:][(np.diff(words.names) == 0) & (np.diff(words.text_of) == 0)] = -1
    feature_groups = (words.names, _WORD_ORDERS, 0, _WORD_FEATURES), (
        shapes,
        _SHAPE_ORDERS,
        _WORD_FEATURES,
        _SHAPE_FEATURES,
    )
    pairs = []
    for tokens, orders, feature_offset, n_features in feature_groups:
        for order in orders:
            starts = words.window_starts(order)
            features = hash_windows(hash_pairs(tokens, order), order)[starts].view(
                np.int64
            ) & (n_features - 1)
            pairs.append(words.text_of[starts] << 32 | feature_offset + features)
    pairs = np.sort(np.concatenate(pairs))
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs.astype(np.int32)


def _extract_scaled_indicators(
    texts: pa.StringArray, ratios: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indicators and their log-count ratios, L2-normalised per text to remove the effect of length."""
    doc_idx, features = _extract_indicators(texts)
    values = ratios[features]
    norms = np.sqrt(np.bincount(doc_idx, values**2, len(texts))).clip(1e-9)
    return doc_idx, features, (values / norms[doc_idx]).astype(np.float32)


def _count_features_by_class(labelled_df: DataFrame) -> np.ndarray:
    """Compute each feature's document frequency per class. Each task emits its partial counts once, in blocks."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * _N_FEATURES, np.int32)
        for batch in iter_text_batches(batches):
            doc_idx, features = _extract_indicators(texts_of(batch))
            np.add.at(
                counts,
                batch[LABEL].to_numpy()[doc_idx] * _N_FEATURES + features,
                np.int32(1),
            )
        for block, block_counts in enumerate(counts.reshape(-1, _COUNTS_PER_ROW)):
            if block_counts.any():
                yield pa.record_batch(
                    {"block": [block], "counts": [block_counts.tobytes()]}
                )

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_COUNTS_PER_ROW, np.int64)
        for batch in batches:
            for partial_counts in batch["counts"]:
                total += np.frombuffer(partial_counts.as_buffer(), np.int32)
        yield pa.record_batch(
            {"block": [key[0].as_py()], "counts": [total.astype(np.float32).tobytes()]}
        )

    schema = "block long, counts binary"
    counts = np.zeros((2 * _N_FEATURES // _COUNTS_PER_ROW, _COUNTS_PER_ROW), np.float32)
    for block, block_counts in (
        labelled_df.mapInArrow(count_partition, schema)
        .groupBy("block")
        .applyInArrow(merge_counts, schema)
        .collect()
    ):
        counts[block] = np.frombuffer(block_counts, np.float32)
    return counts.reshape(2, _N_FEATURES)


def _log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Return log-count ratios. Smoothing is add-one for the smaller class, scaled for the other, so unseen n-grams get 0."""
    totals = counts.sum(axis=1, keepdims=True).clip(1)
    negative_freq, positive_freq = counts / totals + 1 / totals.min()
    return np.log(positive_freq / negative_freq)
