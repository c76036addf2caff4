"""Labelled training examples, as a full DataFrame or a bounded in-memory sample."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
)

from earworm.llm.documents import DOC_ID, TEXT, sanitize_text
from earworm.operators.skew import skew_join
from earworm.sources.scratch import materialize, temporary_tables

LABEL = "label"

# Maximum number of 64-bit words, one per row, in the Bloom filter that drops unlabelled texts before a join.
_BLOOM_FILTER_WORDS = 1 << 16


def assign_fold(n_folds: int) -> Column:
    """Return a document's 0-based fold: the CRC-32 of its id as a string, modulo `n_folds`. A null id gives null."""
    return crc32(col(DOC_ID).cast("string").cast("binary")) % n_folds


def clean_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one `label` per `doc_id`, dropping null ids, values other than 0 and 1, and ids with conflicting labels."""
    valid_labels = (
        labels.select(DOC_ID, col(label_column).cast("int").alias(LABEL))
        .dropna()
        .filter(col(LABEL).isin(0, 1))
    )
    label_bounds = valid_labels.groupBy(DOC_ID).agg(
        F.min(LABEL).alias(LABEL), F.max(LABEL).alias("highest")
    )
    return label_bounds.filter(col(LABEL) == col("highest")).drop("highest")


def join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return `text` and `label` for each row of `docs` with a match in `labels`, the output of `clean_labels`.

    A fixed-size Bloom filter drops most unlabelled texts before the join shuffles them.
    """
    word_index = pmod(
        shiftright(xxhash64(col(DOC_ID).cast("string")), 6), lit(_BLOOM_FILTER_WORDS)
    )
    bit_mask = expr(f"shiftleft(1L, int(xxhash64(string({DOC_ID})) & 63))")
    bloom_filter = labels.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    might_contain = (word_index == col("word")) & (
        bit_mask.bitwiseAND(col("bits")) != 0
    )
    candidates = docs.select(DOC_ID, TEXT).join(
        broadcast(bloom_filter), might_contain, "left_semi"
    )
    return skew_join(candidates, labels, DOC_ID, profile=docs.select(DOC_ID)).select(
        TEXT, LABEL
    )


def sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> pa.Table:
    """Sample `text` and `label` for up to `max_examples` documents, half per class, totalling at most `max_bytes`.

    Sampling is deterministic, based on a hash of the id. Duplicate ids keep the lexicographically smallest text.
    """
    hashed_labels = labels.withColumn("draw", xxhash64(DOC_ID))
    positives, negatives = (
        hashed_labels.filter(col(LABEL) == label)
        .orderBy("draw")
        .limit(max_examples // 2)
        for label in (1, 0)
    )
    sampled_docs = docs.select(DOC_ID, TEXT).join(
        broadcast(positives.union(negatives)), DOC_ID
    )
    text = coalesce(sanitize_text(), lit(""))
    with temporary_tables():
        sample = materialize(
            sampled_docs.groupBy("draw", LABEL).agg(F.min(text).alias(TEXT))
        )
        sample = sample.filter(octet_length(TEXT) <= max_bytes)
        sizes = sorted(sample.select("draw", octet_length(TEXT)).collect())
        n_within_budget = np.searchsorted(
            np.cumsum([size for _, size in sizes]), max_bytes, side="right"
        )
        if n_within_budget < len(sizes):
            sample = sample.filter(col("draw") < sizes[n_within_budget].draw)
        return sample.orderBy("draw").select(TEXT, LABEL).toArrow()
