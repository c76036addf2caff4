"""Quality rules: keep the documents whose lines are mostly content rather than boilerplate.

A linear-chain conditional random field (CRF) scores each line from its surface features, along with the
transitions between adjacent labels. Viterbi decoding labels a whole document jointly, so a heading is
content when surrounded by prose but boilerplate when surrounded by menus. Inference is one scan with no shuffle.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from earworm.kernels.arrays import to_lists
from earworm.llm.documents import annotate, iter_text_batches, texts_of
from earworm.llm.examples import LABEL, sample_examples
from earworm.llm.words import (
    Words,
    copies,
    coverage_mask,
    from_utf8_bytes,
    segment_ids,
    hash_pairs,
    segment_sums,
    hash_windows,
)

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW, _MAX_REPEATED_PERCENT = 5, 20
_LINES_PER_RUN, _LINES_PER_PAGE = 3, 24
_SENTENCE_END = r"""[.!?…。！？।؟]["'”’»)]*\s*$"""

# Line features and their prior weights: each one's contribution to the log-odds of content before training.
_PRIOR_WEIGHTS = {
    "constant": -1.0,
    "log_length": 0.9,
    "ends_like_a_sentence": 2.0,
    "symbols_per_word": -14.0,
    "exclamations_per_word": -6.0,
    "capital_share": -6.0,
    "digit_share": -4.0,
    "stutter_share": -12.0,
    "repeated_share": -1.0,
    "repeats_a_line": -6.0,
}


class LineModel(NamedTuple):
    """CRF parameters: feature weights for the content label (1) and a matrix of label transition scores."""

    weights: np.ndarray = np.array(list(_PRIOR_WEIGHTS.values()))
    transitions: np.ndarray = np.eye(2)


def apply_quality_rules(
    docs: DataFrame,
    model: LineModel = LineModel(),
    min_content_share: float = 0.5,
    min_words: int = 10,
    max_repeated_percent: int = _MAX_REPEATED_PERCENT,
) -> DataFrame:
    """Add text statistics, line labels and a `kept` flag to each document.

    - `n_words`, `word_chars`: the number of words, split on ASCII whitespace, and their total code points.
    - `n_symbols`: the number of characters from ``#*$%&|<>``.
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: the number of words covered by 5-grams that occur more than once in the text.
    - `boilerplate_lines`: the zero-based indices of lines labelled boilerplate. Blank lines are not labelled.
    - `content_share`: the fraction of `word_chars` in content lines, or 0 if there are no words.
    - `base_failed`: fewer than `min_words` words, or over `max_repeated_percent` of them repeated.
    - `kept`: not `base_failed`, and at least `min_content_share` content. Null and empty texts are not kept.

    Ties between labellings are broken in favour of content.
    """
    stats_schema = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "boilerplate_lines array<int>, content_share double"
    )
    stats_df = annotate(docs, partial(_compute_text_stats, model=model), stats_schema)
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeated_percent * n_words
    )
    passes_rules = ~base_failed & (col("content_share") >= min_content_share)
    return stats_df.withColumns({"base_failed": base_failed, "kept": passes_rules})


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 2000,
    max_bytes: int = 32 << 20,
    prior_precision: float = 30.0,
) -> LineModel:
    """Fit the CRF on a sample of good (1) and bad (0) documents, capped by `max_examples` and `max_bytes`.

    A line is labelled content if it appears in a good document and is not a duplicate within its own document.
    Documents that fail the repetition rule are excluded, because their individual lines may look fine. These
    labels rarely change within a document, so the lines are split into short runs and shuffled into
    synthetic pages. Training maximises the conditional likelihood of those pages under a Gaussian prior with
    `prior_precision`, centred on the default model. Returns the default model if either class has no examples.
    """
    sample = sample_examples(docs, labels, max_examples, max_bytes)
    if len(pc.unique(sample[LABEL])) < 2:
        return LineModel()
    line_batches = [
        _Lines(texts_of(batch)) for batch in iter_text_batches(sample.to_batches())
    ]
    features = np.vstack([lines.features() for lines in line_batches])
    doc_offsets = np.append(
        0, np.cumsum(np.concatenate([np.diff(lines.first) for lines in line_batches]))
    )
    texts = pa.concat_arrays([lines.texts for lines in line_batches])
    in_good_doc = np.asarray(
        pc.is_in(
            texts, texts.filter(sample[LABEL].to_numpy()[segment_ids(doc_offsets)] == 1)
        )
    )
    targets = (
        in_good_doc & ~np.concatenate([lines.is_duplicate for lines in line_batches])
    ).astype(int)
    rng = np.random.default_rng(0)
    run_ids = np.cumsum(rng.random(len(targets)) < 1 / _LINES_PER_RUN)
    order = np.argsort(rng.random(len(targets) + 1)[run_ids], kind="stable")
    order = order[
        ~np.concatenate([lines.in_repetitive_text() for lines in line_batches])[order]
    ]
    pages = (
        features[order],
        np.append(np.arange(0, len(order), _LINES_PER_PAGE), len(order)),
        targets[order],
    )
    prior = np.append(*LineModel())

    def unpack_model(parameters: np.ndarray) -> LineModel:
        return LineModel(parameters[:-4], parameters[-4:].reshape(2, 2))

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = negative_log_likelihood(unpack_model(parameters), *pages)
        penalty_gradient = prior_precision * (parameters - prior)
        return (
            loss + penalty_gradient @ (parameters - prior) / 2,
            gradient + penalty_gradient,
        )

    return unpack_model(_minimise(objective, prior))


def viterbi(emissions: list[float], transitions: np.ndarray) -> list[bool]:
    """Return the most likely line labels for one document, given each line's emission score for content."""
    (stay_boilerplate, to_content), (to_boilerplate, stay_content) = (
        transitions.tolist()
    )
    if not emissions:
        return []
    boilerplate_score = 0.0
    content_score = emissions[0]
    backpointers = []
    for emission in emissions[1:]:
        score_00 = boilerplate_score + stay_boilerplate
        score_10 = content_score + to_boilerplate
        score_01 = boilerplate_score + to_content
        score_11 = content_score + stay_content
        backpointers.append((score_10 >= score_00, score_11 >= score_01))
        boilerplate_score = max(score_00, score_10)
        content_score = max(score_01, score_11) + emission
    labels = [content_score >= boilerplate_score]
    for backpointer in reversed(backpointers):
        labels.append(backpointer[labels[-1]])
    return labels[::-1]


def negative_log_likelihood(
    model: LineModel, features: np.ndarray, doc_offsets: np.ndarray, targets: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood of `targets` and its gradient, using forward-backward batched over documents."""
    scores = np.outer(features @ model.weights, [0, 1])
    lengths = np.diff(doc_offsets)
    steps = [
        doc_offsets[:-1][lengths > position] + position
        for position in range(1, lengths.max(initial=0))
    ]
    forward = scores.copy()
    backward = np.zeros_like(scores)
    for lines in steps:
        forward[lines] += np.logaddexp.reduce(
            forward[lines - 1, :, None] + model.transitions, axis=1
        )
    for lines in reversed(steps):
        suffix_scores = scores[lines] + backward[lines]
        backward[lines - 1] = np.logaddexp.reduce(
            model.transitions + suffix_scores[:, None, :], axis=2
        )
    log_z = np.logaddexp.reduce(forward + backward, axis=1, keepdims=True)
    next_idx = np.concatenate([np.empty(0, int), *steps])
    pair_marginals = np.exp(
        forward[next_idx - 1, :, None]
        + model.transitions
        + (scores + backward - log_z)[next_idx, None, :]
    )
    observed = np.append(
        targets @ features,
        np.bincount(2 * targets[next_idx - 1] + targets[next_idx], minlength=4),
    )
    expected = np.append(
        np.exp(forward + backward - log_z)[:, 1] @ features, pair_marginals.sum(axis=0)
    )
    return (
        log_z[doc_offsets[:-1][lengths > 0]].sum() - observed @ np.append(*model),
        expected - observed,
    )


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex `objective`, which returns (value, gradient), using BFGS with backtracking line search."""
    value, gradient = objective(point)
    identity = inverse_hessian = np.eye(len(point))
    for _ in range(100):
        step = -inverse_hessian @ gradient
        if -step @ gradient < 1e-4:
            break
        while (trial := objective(point + step))[0] > value + 1e-4 * step @ gradient:
            step /= 4
        grad_delta = trial[1] - gradient
        projection = identity - np.outer(step, grad_delta) / (step @ grad_delta)
        inverse_hessian = projection @ inverse_hessian @ projection.T + np.outer(
            step, step
        ) / (step @ grad_delta)
        point, (value, gradient) = point + step, trial
    return point


class _Lines:
    """The non-blank lines in a batch of texts. Text j covers the line range `first[j]:first[j + 1]`."""

    def __init__(self, texts: pa.StringArray):
        self.words = words = Words(texts)
        bounds = np.append(0, np.flatnonzero(words.data == 0x0A) + 1)
        first_words = np.searchsorted(words.starts, bounds)
        first_lines = np.searchsorted(bounds, words.offsets)
        non_blank = np.flatnonzero(np.diff(first_words))
        self.texts = from_utf8_bytes(words.data, bounds).take(non_blank)
        self.offsets = np.append(bounds[non_blank], bounds[-1])
        self.first_word = np.append(first_words[non_blank], len(words))
        self.first = np.searchsorted(non_blank, first_lines)
        self.numbers = non_blank - first_lines[segment_ids(self.first)]

        dedup_keys = self.texts.dictionary_encode().indices.to_numpy() + segment_ids(
            self.first
        ) * len(non_blank)
        self.is_duplicate = np.ones(len(non_blank), bool)
        self.is_duplicate[np.unique(dedup_keys, return_index=True)[1]] = False

        starts = words.window_starts(_REPEAT_WINDOW)
        starts = starts[
            copies(
                hash_pairs(
                    words.text_of[starts],
                    hash_windows(words.names, _REPEAT_WINDOW)[starts],
                )
            )[0]
        ]
        self.n_repeated = segment_sums(
            coverage_mask(starts, starts + _REPEAT_WINDOW, len(words)), self.first_word
        )
        self.n_chars = segment_sums(
            words.ends - words.starts, self.first_word
        ) - self._count(words.data >> 6 == 0b10)
        self.n_symbols = self._count(
            np.logical_or.reduce([words.data == symbol for symbol in _SYMBOLS])
        )

    def features(self) -> np.ndarray:
        data = self.words.data
        word_hashes = self.words.names
        n_words = np.diff(self.first_word)
        repeats_previous = word_hashes == np.roll(word_hashes, 1)
        repeats_previous[self.first_word[:-1]] = False
        columns = {
            "constant": np.ones(len(n_words)),
            "log_length": np.log1p(np.minimum(self.n_chars, 500) / 5),
            "ends_like_a_sentence": np.asarray(
                pc.match_substring_regex(self.texts, _SENTENCE_END)
            ),
            "symbols_per_word": np.minimum(self.n_symbols / n_words, 1),
            "exclamations_per_word": np.minimum(
                self._count(data == ord("!")) / n_words, 1
            ),
            "capital_share": self._count(data - np.uint8(ord("A")) < 26) / self.n_chars,
            "digit_share": self._count(data - np.uint8(ord("0")) < 10) / self.n_chars,
            "stutter_share": segment_sums(repeats_previous, self.first_word) / n_words,
            "repeated_share": self.n_repeated / n_words,
            "repeats_a_line": self.is_duplicate,
        }
        return np.column_stack([columns[name] for name in _PRIOR_WEIGHTS])

    def in_repetitive_text(self) -> np.ndarray:
        return (
            100 * segment_sums(self.n_repeated, self.first)
            > _MAX_REPEATED_PERCENT * self.words.counts
        )[segment_ids(self.first)]

    def _count(self, byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), self.offsets))


def _compute_text_stats(texts: pa.StringArray, model: LineModel) -> dict:
    lines = _Lines(texts)
    emissions = (lines.features() * model.weights).sum(axis=1).tolist()
    doc_offsets = lines.first.tolist()
    labels_per_doc = (
        viterbi(emissions[start:end], model.transitions)
        for start, end in zip(doc_offsets, doc_offsets[1:])
    )
    is_content = np.array(
        [label for labels in labels_per_doc for label in labels], bool
    )
    word_chars = segment_sums(lines.n_chars, lines.first)
    return {
        "n_words": lines.words.counts,
        "word_chars": word_chars,
        "n_symbols": segment_sums(lines.n_symbols, lines.first),
        "n_dup_lines": segment_sums(lines.is_duplicate, lines.first),
        "n_repeat_words": segment_sums(lines.n_repeated, lines.first),
        "boilerplate_lines": to_lists(
            lines.numbers[~is_content].astype(np.int32),
            segment_sums(~is_content, lines.first),
        ),
        "content_share": segment_sums(lines.n_chars * is_content, lines.first)
        / np.maximum(word_chars, 1),
    }
