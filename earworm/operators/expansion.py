"""Replicate rows once per cut-off, weight or model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, sequence

from earworm.operators.ranking import with_row_index
from earworm.operators.skew import skew_join

MAX_INLINE_VALUES = 1000


def explode_values(
    df: DataFrame, column: str, values: Sequence, data_type: str
) -> DataFrame:
    """Replicate every row for each item in a short list of `values`, storing the item in `column`."""
    return df.withColumn(column, explode(lit(list(values)).cast(f"array<{data_type}>")))


def explode_distinct_values(
    df: DataFrame, source: DataFrame, column: str, max_inline: int = MAX_INLINE_VALUES
) -> DataFrame:
    """Replicate every row for each distinct value of `column` in `source`.

    Up to `max_inline` values are inlined as an array literal. Larger sets are indexed and joined on that index.
    """
    values = source.select(column).distinct()
    first_rows = values.orderBy(column).take(max_inline + 1)
    if len(first_rows) <= max_inline:
        return explode_values(
            df,
            column,
            [row[0] for row in first_rows],
            values.schema[column].dataType.simpleString(),
        )
    indexed_values = with_row_index(values, [column], "_number")
    exploded = df.withColumn(
        "_number",
        explode(sequence(lit(0).cast("bigint"), lit(indexed_values.count() - 1))),
    )
    return skew_join(exploded, indexed_values, "_number").drop("_number")
