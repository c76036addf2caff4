"""Toxicity classification with a sentence-level SVM and a string kernel that is robust to obfuscation.

The subsequence kernel matches "idiot" in "idxiot"; stray punctuation and spacing are removed beforehand.
The kernel uses a Nystroem approximation with a few hundred landmarks: the stems and words that indicate toxic
examples, and the most similar clean words. The fitted SVM reduces to one weight per landmark subsequence,
so scoring is a scan without a shuffle. A document's score is the maximum of its sentence scores.
"""

import random
from collections import Counter
from collections.abc import Iterable, Iterator
from string import ascii_lowercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from earworm.llm.documents import (
    TEXT,
    annotate,
    broadcast_model,
    iter_text_batches,
    texts_of,
)
from earworm.llm.examples import LABEL, sample_examples
from earworm.llm.subsequence_kernel import Landmarks, split_sentences
from earworm.llm.svm import fit_linear_svm, margins_to_predictions

_STEM_LENGTHS = (4, 5, 6, 7)
# A candidate stem must be at least this many times as frequent in toxic texts as in clean ones.
_MIN_TOXIC_ODDS = 10
# Several subsequences can start at each letter, so matches need on the order of 100x the memory of the text.
_TEXT_BYTES_PER_BATCH = 1 << 16


class ToxicityModel(NamedTuple):
    """Linear model with one weight per landmark subsequence."""

    landmarks: Landmarks
    weights: np.ndarray
    bias: float

    def margins(self, texts: pa.StringArray) -> np.ndarray:
        """Return the maximum sentence margin of each text, with the bias as a lower bound."""
        sentences = split_sentences(texts)
        sentence_scores = np.zeros(len(sentences.text_of))
        max_scores = np.zeros(len(texts))
        for sentence_ids, feature_ids, values in map(
            self.landmarks.features, sentences.lots(_TEXT_BYTES_PER_BATCH)
        ):
            np.add.at(sentence_scores, sentence_ids, values * self.weights[feature_ids])
        np.maximum.at(max_scores, sentences.text_of, sentence_scores)
        return max_scores + self.bias


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 6000,
    max_bytes: int = 32 << 20,
    max_sentences: int = 24_000,
    n_landmarks: int = 768,
    decay: float = 0.5,
    cost: float = 0.5,
) -> ToxicityModel:
    """Fit on a sample of texts labelled toxic (1) or clean (0), limited by `max_examples` and `max_bytes`.

    Texts may have one or more sentences. All sentences of a clean text are labelled clean, while those of
    a toxic text are labelled toxic if they contain a word that its label is attributed to. Training uses at
    most `max_sentences`: the toxic sentences, augmented copies of some with a letter inserted into each toxic
    word, and the most similar clean sentences. The bias is then tuned on whole texts. With no examples every
    score is 0.5, and if no feature separates the classes, the model always predicts the majority class.

    Every toxic word is covered by a landmark. These use up to two thirds of `n_landmarks`; if there are
    more words than that, several share a landmark and therefore its weight.
    """
    sample = sample_examples(docs, labels, max_examples, max_bytes)
    is_toxic = sample[LABEL].to_numpy() == 1
    positives, negatives, toxic_landmarks = _build_training_sentences(
        sample, max_sentences, n_landmarks, decay
    )
    if not positives:
        return ToxicityModel(
            Landmarks([], decay),
            np.empty(0),
            float(np.sign(2 * is_toxic.sum() - len(sample))),
        )
    clean_words = _most_similar(
        toxic_landmarks,
        _flatten_distinct(sentence.split() for sentence in negatives),
        n_landmarks - len(toxic_landmarks),
        decay,
    )
    model = _fit_svm(
        Landmarks(
            _flatten_distinct([toxic_landmarks, map(" {} ".format, clean_words)]), decay
        ),
        positives,
        negatives,
        cost,
    )
    margins = np.concatenate(
        [model.margins(texts) for texts in _iter_text_arrays(sample)]
    )
    return model._replace(bias=model.bias - _best_threshold(margins, is_toxic))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the maximum sentence score in [0, 1], and `predicted`, which is 1 when `score` >= 0.5.

    A text without letters is scored on the bias alone, which gives the lowest possible score.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    prediction_schema = "score double, predicted int"
    return annotate(
        docs,
        lambda texts: margins_to_predictions(model_broadcast.value.margins(texts)),
        prediction_schema,
        _TEXT_BYTES_PER_BATCH,
    )


def _build_training_sentences(
    sample: pa.Table, max_sentences: int, n_landmarks: int, decay: float
) -> tuple[list[str], list[str], list[str]]:
    """Return the toxic training sentences, the clean training sentences and the toxic landmarks."""
    toxic_texts, clean_texts = (
        list(_sentences_by_text(sample.filter(sample[LABEL].to_numpy() == label)))
        for label in (1, 0)
    )
    toxic_stems = dict.fromkeys(
        _rank_toxic_stems(toxic_texts, clean_texts)
        if toxic_texts and clean_texts
        else ()
    )
    words = _flatten_distinct(
        sentence.split() for text in toxic_texts for sentence in text
    )
    toxic_words = dict.fromkeys(
        word for word in words if not toxic_stems.keys().isdisjoint(_stems(word))
    )
    positives = [
        candidate
        for candidate in _flatten_distinct(toxic_texts)
        if not toxic_words.keys().isdisjoint(candidate.split())
    ][: max_sentences // 3]
    rng = random.Random(0)
    for sentence in positives[::4]:
        positives.append(
            " ".join(
                _obfuscate_word(word, rng) if word in toxic_words else word
                for word in sentence.split()
            )
        )
    toxic_landmarks = _select_landmarks(
        list(toxic_stems), list(toxic_words), 2 * n_landmarks // 3
    )
    return (
        positives,
        _most_similar(
            toxic_landmarks,
            _flatten_distinct(clean_texts),
            max_sentences - len(positives),
            decay,
        ),
        toxic_landmarks,
    )


def _select_landmarks(stems: list[str], toxic_words: list[str], n: int) -> list[str]:
    """Select at most `n` landmarks that together cover all `toxic_words`.

    A word contains every subsequence of its stems, so stems only fill the slots that words leave unused.
    Words that must share a landmark are grouped alphabetically, which tends to keep inflected forms together.
    """
    if len(toxic_words) > n:
        toxic_words = [
            " ".join(group)
            for group in np.array_split(np.array(sorted(toxic_words), object), n)
        ]
    word_landmarks = dict.fromkeys(map(" {} ".format, toxic_words))
    excess_stems = set(
        [stem for stem in stems if stem not in word_landmarks][
            n - len(word_landmarks) :
        ]
    )
    return [
        landmark
        for landmark in _flatten_distinct([stems, word_landmarks])
        if landmark not in excess_stems
    ]


def _fit_svm(
    landmarks: Landmarks, positives: list[str], negatives: list[str], cost: float
) -> ToxicityModel:
    projection = landmarks.nystroem_map()
    examples = [
        (slice(None), values @ projection[feature_ids])
        for feature_ids, values in _extract_features(landmarks, positives + negatives)
    ]
    weights, bias = fit_linear_svm(
        examples,
        np.repeat([1, 0], [len(positives), len(negatives)]),
        projection.shape[1],
        cost,
    )
    return ToxicityModel(landmarks, projection @ weights.astype(projection.dtype), bias)


def _iter_text_arrays(table: pa.Table) -> Iterator[pa.StringArray]:
    return map(texts_of, iter_text_batches(table.to_batches(), _TEXT_BYTES_PER_BATCH))


def _sentences_by_text(sample: pa.Table) -> Iterator[list[str]]:
    for texts in _iter_text_arrays(sample):
        sentences = split_sentences(texts)
        strings, offsets = sentences.strings(), np.searchsorted(
            sentences.text_of, np.arange(len(texts) + 1)
        )
        yield from (strings[start:end] for start, end in zip(offsets, offsets[1:]))


def _flatten_distinct(groups: Iterable[Iterable[str]]) -> list[str]:
    return list(dict.fromkeys(string for group in groups for string in group))


def _stems(word: str) -> list[str]:
    """Return prefixes of the space-padded word, followed by the full padded word."""
    return [*(f" {word} "[: length + 1] for length in _STEM_LENGTHS), f" {word} "]


def _rank_toxic_stems(
    toxic_texts: list[list[str]], clean_texts: list[list[str]]
) -> list[str]:
    """Return the stems and words that explain the toxic labels, in descending order of attribution.

    Candidates are far more frequent in toxic texts than in clean ones. Each toxic text distributes one unit of
    attribution among its candidates, in proportion to their previous attribution and their precision.
    Words that merely co-occur with toxic words, as in a heavily duplicated text, end up with almost none.
    """

    def extract_stems(text: list[str]) -> set[str]:
        return {stem for word in set(" ".join(text).split()) for stem in _stems(word)}

    toxic_counts = Counter(stem for text in toxic_texts for stem in extract_stems(text))
    clean_counts = Counter(
        stem
        for text in clean_texts
        for stem in extract_stems(text)
        if toxic_counts[stem] > 1
    )
    max_clean_ratio = len(clean_texts) / len(toxic_texts) / _MIN_TOXIC_ODDS
    candidates = sorted(
        stem
        for stem, n_texts in toxic_counts.items()
        if n_texts > 1 and clean_counts[stem] <= n_texts * max_clean_ratio
    )
    stem_to_id = {stem: stem_id for stem_id, stem in enumerate(candidates)}
    pairs = sorted(
        (text_id, stem_to_id[stem])
        for text_id, text in enumerate(toxic_texts)
        for stem in stem_to_id.keys() & extract_stems(text)
    )
    text_ids, stem_ids = np.array(pairs, int).reshape(-1, 2).T
    attribution = precision = np.array(
        [
            toxic_counts[stem] / (toxic_counts[stem] + clean_counts[stem])
            for stem in candidates
        ]
    )
    for _ in range(3):
        weights = (attribution * precision)[stem_ids]
        attribution = np.bincount(
            stem_ids,
            weights / np.bincount(text_ids, weights)[text_ids],
            len(candidates),
        )
    min_attribution = 0.4 * min(1.0, attribution.max(initial=0))
    return [
        candidates[stem_id]
        for stem_id in np.argsort(-attribution, kind="stable")
        if attribution[stem_id] >= min_attribution
    ]


def _obfuscate_word(word: str, rng: random.Random) -> str:
    position = rng.randrange(len(word)) + 1
    return (
        word[:position]
        + rng.choice([word[position - 1], rng.choice(ascii_lowercase)])
        + word[position:]
    )


def _most_similar(
    landmarks: list[str], strings: list[str], n: int, decay: float
) -> list[str]:
    similarity = np.array(
        [
            values @ values
            for _, values in _extract_features(Landmarks(landmarks, decay), strings)
        ]
    )
    return [strings[index] for index in np.argsort(-similarity, kind="stable")[:n]]


def _extract_features(
    landmarks: Landmarks, strings: list[str]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices and values of the landmark subsequences in each string (a single sentence or word)."""
    for texts in _iter_text_arrays(pa.table({TEXT: pa.array(strings, pa.string())})):
        sentences = split_sentences(texts)
        sentence_ids, feature_ids, values = landmarks.features(sentences)
        offsets = np.searchsorted(
            sentences.text_of[sentence_ids], np.arange(len(texts) + 1)
        ).tolist()
        values = values.astype(np.float32)
        yield from (
            (feature_ids[start:end], values[start:end])
            for start, end in zip(offsets, offsets[1:])
        )


def _best_threshold(margins: np.ndarray, is_toxic: np.ndarray) -> float:
    """Return the threshold that misclassifies the fewest texts, breaking ties by closeness to 0.

    Texts with many sentences are more prone to false positives.
    """
    thresholds = np.array(sorted(np.linspace(-1, 2, 61), key=abs))
    return float(
        thresholds[((margins >= thresholds[:, None]) != is_toxic).sum(axis=1).argmin()]
    )
