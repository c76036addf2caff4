"""Time-decay weights that favour recent listens."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit

from earworm.columns import PLAYED_AT


def latest_listen_date(listens: DataFrame) -> Column:
    """Return the date of the latest listen as a scalar subquery."""
    return listens.select(F.max(PLAYED_AT).cast("date")).scalar()


def recency_weight(reference_date: Column, half_life_days: float) -> Column:
    """Return a weight that is 1 on `reference_date` and halves every `half_life_days` of age, or 0 for null dates."""
    age_days = datediff(reference_date, col(PLAYED_AT).cast("date"))
    return coalesce(F.pow(2.0, -age_days / float(half_life_days)), lit(0.0))
