"""Column expressions for track entity resolution."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, nullif, pandas_udf

from earworm.columns import CANONICAL, RECORDING


def track_key() -> Column:
    """Return a catalogue row's canonical id, falling back to its recording id if unresolved."""
    return coalesce(CANONICAL, RECORDING)


def linking_id() -> Column:
    """Return the canonical id for record linkage. Empty ids become null so they never match."""
    return nullif(col(CANONICAL), lit("")).alias(CANONICAL)


def normalize_name(name: Column | str) -> Column:
    """Apply NFKC normalization, lowercase, and trim and collapse whitespace. Blank names become null.

    Uses a pandas UDF because Spark has no built-in Unicode normalization.
    """

    @pandas_udf("string")
    def normalise(names: pd.Series) -> pd.Series:
        return names.map(
            lambda text: " ".join(unicodedata.normalize("NFKC", text).lower().split())
            or None,
            na_action="ignore",
        )

    return normalise(name)
