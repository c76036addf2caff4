"""Arithmetic on scores and factor vectors."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    forall,
    lit,
    rint,
    size,
    sqrt,
    try_divide,
    zip_with,
)

# Compare scores at nine decimal places so floating-point summation order does not affect ranking.
TIE_TOLERANCE = 1e-9


def quantize_score(score: Column | str) -> Column:
    """Return `score` in whole units of `TIE_TOLERANCE`, for use as a sort key."""
    return rint(
        (col(score) if isinstance(score, str) else score) * round(1 / TIE_TOLERANCE)
    )


def is_finite(number: Column) -> Column:
    """Return false for null, NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return coalesce(F.abs(number) < float("inf"), lit(False))


def ratio_or_zero(part: Column, whole: Column) -> Column:
    return coalesce(try_divide(part, whole), lit(0.0))


def min_max_scale(value: Column, low: Column, high: Column) -> Column:
    """Scale `value` from [`low`, `high`] to [0, 1], or return 1 if the bounds are equal."""
    return coalesce(try_divide(value - low, high - low), lit(1.0))


def is_valid_vector(vector: str, dim: int) -> Column:
    """Check that `vector` has exactly `dim` elements, all finite."""
    return (size(vector) == dim) & forall(vector, is_finite)


def vector_norm(vector: str) -> Column:
    """Return the L2 norm in double precision."""
    return sqrt(
        aggregate(
            col(vector).cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
        )
    )


def unit_vector(vector: str) -> Column:
    """L2-normalize `vector` in double precision. Zero vectors are unchanged."""
    # Repeat the norm in an array because Spark would re-evaluate it for every element inside a lambda.
    norms = array_repeat(vector_norm(vector), size(vector))
    return zip_with(col(vector).cast("array<double>"), norms, ratio_or_zero)
