"""Helpers for applying a vectorised function to a DataFrame's text column in size-bounded batches."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOC_ID = "doc_id"
TEXT = "text"
PASSTHROUGH = "_carried"
# Non-null numeric composite key. Rows share it only if they have the same id and the same text.
ROW_KEY = ["_id", "_text_hash"]

# Sized so that the arrays derived from one batch roughly fit in the CPU cache.
_TEXT_BYTES_PER_BATCH = 1 << 19


def nest_extra_columns(df: DataFrame, *required_columns: str) -> DataFrame:
    """Select `required_columns` and nest the rest in a struct to avoid name collisions with intermediate columns."""
    extra_columns = [
        f"`{name.replace('`', '``')}`"
        for name in df.columns
        if name.lower() not in required_columns
    ]
    return df.select(
        *required_columns,
        *([struct(*extra_columns).alias(PASSTHROUGH)] if extra_columns else []),
    )


def restore_extra_columns(df: DataFrame, original_df: DataFrame) -> DataFrame:
    """Undo `nest_extra_columns` in the column order of `original_df`. Top-level columns win name collisions."""
    nested_names = (
        df.schema[PASSTHROUGH].dataType.names if PASSTHROUGH in df.columns else []
    )
    columns = {
        name.lower(): col(PASSTHROUGH)[name].alias(name) for name in nested_names
    }
    columns |= {name.lower(): col(name) for name in df.columns if name != PASSTHROUGH}
    order = dict.fromkeys([*map(str.lower, original_df.columns), *columns])
    return df.select(*(columns[name] for name in order if name in columns))


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add the `ROW_KEY` used to join results back, and nest all input columns except `doc_id` and `text`."""
    key_exprs = coalesce(col(DOC_ID).try_cast("long"), lit(0)), xxhash64(TEXT)
    return (
        nest_extra_columns(docs, DOC_ID, TEXT)
        .withColumn(TEXT, sanitize_text())
        .withColumns(dict(zip(ROW_KEY, key_exprs)))
    )


def sanitize_text() -> Column:
    """Return the text column with invalid UTF-8 replaced by the Unicode replacement character."""
    return make_valid_utf8(col(TEXT).cast("string"))


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], size: int = _TEXT_BYTES_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most `size` bytes of text, not counting the first row of each slice."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(
            pc.binary_length(batch[TEXT]).fill_null(0).to_numpy(), dtype=np.int64
        )
        bounds = [0, *(np.flatnonzero(np.diff(end_offsets // size)) + 1), len(batch)]
        yield from (
            batch.slice(start, end - start) for start, end in zip(bounds, bounds[1:])
        )


def texts_of(rows: pa.RecordBatch) -> pa.StringArray:
    return rows[TEXT].cast(pa.string()).fill_null("")


def annotate(
    docs: DataFrame,
    compute: Callable[[pa.StringArray], Mapping],
    added_schema: str,
    size: int = _TEXT_BYTES_PER_BATCH,
) -> DataFrame:
    """Add the columns in `added_schema` by applying `compute` to the texts, without a shuffle."""
    added_struct = StructType.fromDDL(added_schema)
    arrow_schema = to_arrow_schema(added_struct)

    def annotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches, size):
            values = compute(texts_of(batch))
            for field in arrow_schema:
                batch = batch.append_column(
                    field, pa.array(values[field.name], field.type)
                )
            yield batch

    df = nest_extra_columns(docs, TEXT).withColumn(TEXT, sanitize_text())
    return restore_extra_columns(
        df.mapInArrow(
            annotate_batches,
            StructType(df.schema.fields + added_struct.fields).toNullable(),
        ),
        docs,
    )


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size along with its class definitions, which a plain broadcast omits."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())
