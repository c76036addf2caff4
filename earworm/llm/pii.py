"""Detect and redact PII with built-in Spark functions, in one scan with no shuffle or Python UDFs.

A regular expression finds candidate spans, a checksum or range check validates them, and context words raise
or lower their score. Every step is roughly linear in the text length: the patterns are possessive
to avoid backtracking and recursion, and offsets come from prefix sums instead of searches.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    floor,
    forall,
    greatest,
    least,
    left,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from earworm.llm.documents import TEXT

SPANS = "pii"

_CHARS_BEFORE, _CHARS_AFTER = 40, 20
_CONTEXT_BONUS, _DOUBT_PENALTY = 0.35, 0.3
# Words that suggest a nearby number is not PII.
_NEGATIVE_CONTEXT_WORDS = (
    "version|serial|order|invoice|isbn|sku|checksum|commit|sha256|md5|dummy"
)
_SCAN_BLOCK, _TEXT_BLOCK = 256, 1024


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once however often lambdas in the body reference it."""
    return transform(F.array(value), body)[0]


def _spans_or_empty(condition: Column, spans: Column) -> Column:
    return when(condition, spans).otherwise(F.array())


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _digit_sum(digits: Column, term_fn: Callable[[Column, Column], Column]) -> Column:
    terms = transform(
        split(digits, ""), lambda digit, idx: term_fn(F.ascii(digit) - ord("0"), idx)
    )
    return aggregate(terms, lit(0), lambda acc, term: acc + term)


def _passes_luhn(match: Column) -> Column:
    def luhn_term(digit: Column, idx: Column) -> Column:
        return (
            when(idx % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return F.length(_extract_digits(match)).between(14, 19) & (
        _digit_sum(reverse(_extract_digits(match)), luhn_term) % 10 == 0
    )


def _passes_routing_checksum(match: Column) -> Column:
    return (
        _digit_sum(match, lambda digit, idx: digit * lit([3, 7, 1])[idx % 3]) % 10 == 0
    )


def _passes_mod_97(match: Column) -> Column:
    """Validate an IBAN (ISO 7064): move the first four characters to the end, map letters to 10-35, check mod 97 is 1."""
    rotated = regexp_replace(replace(match, lit(" ")), "^(.{4})(.*)", "$2$1")
    values = transform(
        split(rotated, ""), lambda character: conv(character, 36, 10).cast("int")
    )
    remainder = aggregate(
        values,
        lit(0),
        lambda acc, value: (acc * when(value > 9, 100).otherwise(10) + value) % 97,
    )
    return F.length(rotated).between(15, 34) & (remainder == 1)


def _has_valid_octets(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


class Recognizer(NamedTuple):
    """One kind of personal data.

    Matches of the Java `pattern` that `confirm` accepts start at `score`. It rises where one of the
    `context` words is near. Only texts that hold the string `marker`, by default a digit, are searched.
    """

    kind: str
    pattern: str
    score: float
    context: str
    confirm: Callable[[Column], Column] = lambda match: lit(True)
    marker: str | None = None


_PHONE_CONTEXT_WORDS = (
    "phone|tel|telephone|mobile|cell|fax|call|telefon|téléphone|teléfono"
)

# The first four pass the default threshold even with negative context. Those scoring below 0.5 need a context word.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.85,
        "e-?mail|mailto|contact|courriel|correo",
        marker="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.85,
        "ip|address|host|server|client",
        _has_valid_octets,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.9,
        "card|visa|mastercard|amex|karte|carte|tarjeta",
        _passes_luhn,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.85,
        _PHONE_CONTEXT_WORDS,
        lambda match: F.length(_extract_digits(match)).between(10, 15),
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        0.75,
        "iban|account|bank|konto|compte|cuenta",
        _passes_mod_97,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.55,
        "ssn|social security",
        lambda match: ~match.rlike("^(000|666|9)|-00-|-0000"),
    ),
    Recognizer(
        "routing_number",
        r"\b[0-9]{9}\b",
        0.25,
        "routing|aba|transit",
        _passes_routing_checksum,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+])(?<![0-9] )\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}\b",
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "access_key",
        r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b",
        0.75,
        "key|access|credentials?",
        marker="IA",
    ),
    Recognizer(
        "secret",
        r"(?<![\w/+-])[\w/+-]{12,}+",
        0.25,
        "password|passwd|pwd|passwort|secret|token|bearer|api[_ -]?key",
        lambda match: match.rlike("[0-9]") & match.rlike("[A-Za-z]"),
    ),
)


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add a `pii` column with the `kind`, `start`, `end` and `score` of every span scoring at least `min_score`.

    Offsets are zero-based code points, and the end is exclusive. Matches of one kind are leftmost and
    non-overlapping, and a match that fails validation is dropped entirely. Spans of different kinds may overlap;
    they are sorted by start, then by the order of `recognizers`. A null or empty text has no spans.
    """
    text = coalesce(col(TEXT).cast("string"), lit(""))

    def run_recognizers(has_digit: Column) -> Column:
        span_arrays = (
            _spans_or_empty(
                text.contains(recognizer.marker) if recognizer.marker else has_digit,
                _find_spans(text, recognizer, rank),
            )
            for rank, recognizer in enumerate(recognizers)
        )
        return sort_array(
            F.filter(concat(*span_arrays), lambda span: span.score >= min_score)
        )

    return docs.withColumn(
        SPANS,
        transform(
            _let(text.rlike("[0-9]"), run_recognizers), lambda s: s.dropFields("rank")
        ),
    )


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Run `find_pii` and replace each span in `text` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Texts without spans, including nulls, are unchanged.
    """
    spans = col(SPANS)

    def redact_text(blocks: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # substring scans from the start of the string, so narrow it to the relevant blocks first.
            covering_blocks = F.slice(
                blocks,
                _floor_div(start, _TEXT_BLOCK) + 1,
                _floor_div(end - start, _TEXT_BLOCK) + 2,
            )
            return substring(
                array_join(covering_blocks, ""), start % _TEXT_BLOCK + 1, end - start
            )

        def redact_segment(span: Column, idx: Column) -> Column:
            placeholder = concat(lit("["), upper(span.kind), lit("]"))
            return when(
                span.start >= max_ends[idx],
                concat(slice_text(max_ends[idx], span.start), placeholder),
            )

        return concat(
            array_join(transform(spans, redact_segment), ""),
            slice_text(max_ends[size(spans)], F.length(TEXT)),
        )

    redacted_text = _let(
        regexp_extract_all(TEXT, lit(f"(?s).{{1,{_TEXT_BLOCK}}}"), 0),
        lambda blocks: _let(
            _prefix_sums(spans["end"], greatest),
            lambda max_ends: redact_text(blocks, max_ends),
        ),
    )
    annotated_df = find_pii(docs, recognizers, min_score)
    return annotated_df.withColumn(
        TEXT, when(size(spans) > 0, redacted_text).otherwise(col(TEXT))
    )


def _find_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return one recognizer's validated spans. Offsets are the cumulative lengths of alternating gaps and matches."""

    def build_spans(matches: Column, valid_indices: Column, gaps: Column) -> Column:
        def build_span(idx: Column, ends: Column) -> Column:
            before = right(gaps[idx], lit(_CHARS_BEFORE))
            after = left(gaps[idx + 1], lit(_CHARS_AFTER))
            return struct(
                (ends[idx + 1] - F.length(matches[idx])).alias("start"),
                lit(rank).alias("rank"),
                ends[idx + 1].alias("end"),
                lit(recognizer.kind).alias("kind"),
                _score_match(recognizer, concat_ws(" ", before, after)).alias("score"),
            )

        segment_lengths = transform(
            matches, lambda match, idx: F.length(gaps[idx]) + F.length(match)
        )
        ends = _prefix_sums(segment_lengths, lambda acc, length: acc + length)
        return _let(
            ends,
            lambda ends: transform(valid_indices, lambda idx: build_span(idx, ends)),
        )

    def extract_valid_spans(matches: Column) -> Column:
        def build_spans_if_any(valid_indices: Column) -> Column:
            spans = _let(
                split(text, recognizer.pattern),
                lambda gaps: build_spans(matches, valid_indices, gaps),
            )
            return _spans_or_empty(size(valid_indices) > 0, spans)

        indices = transform(
            matches, lambda match, idx: when(recognizer.confirm(match), idx)
        )
        return _let(F.filter(indices, lambda idx: idx.isNotNull()), build_spans_if_any)

    return _let(
        regexp_extract_all(text, lit(recognizer.pattern), 0), extract_valid_spans
    )


def _score_match(recognizer: Recognizer, context_text: Column) -> Column:
    def contains_any(words: str) -> Column:
        return context_text.rlike(rf"(?iu)(?<!\p{{L}})(?:{words})(?!\p{{L}})").cast(
            "int"
        )

    score = (
        recognizer.score
        + _CONTEXT_BONUS * contains_any(recognizer.context)
        - _DOUBT_PENALTY * contains_any(_NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(least(score, lit(1.0)), 2)


def _prefix_sums(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return 0 followed by the running aggregates of non-empty `values`. Uses blocks, as each append copies the array."""

    def scan(block: Column, initial: Column) -> Column:
        def append_total(totals: Column, value: Column) -> Column:
            return array_append(totals, combine(element_at(totals, -1), value))

        return aggregate(block, F.array(initial).cast("array<int>"), append_total)

    def scan_in_blocks(array: Column) -> Column:
        def append_block(totals: Column, block_start: Column) -> Column:
            block_totals = scan(
                F.slice(array, block_start, _SCAN_BLOCK), element_at(totals, -1)
            )
            return concat(totals, F.slice(block_totals, 2, _SCAN_BLOCK))

        block_starts = sequence(lit(1), size(array), lit(_SCAN_BLOCK))
        return aggregate(block_starts, lit([0]).cast("array<int>"), append_block)

    return _let(values, scan_in_blocks)


def _floor_div(number: Column, divisor: int) -> Column:
    return floor(number / divisor).cast("int")
