"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the input table directory.
All but the last preserve the input columns and keep `n_chars` up to date.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from earworm.llm.documents import (
    DOC_ID,
    TEXT,
    nest_extra_columns,
    restore_extra_columns,
)
from earworm.llm.line_labels import apply_quality_rules
from earworm.llm.pii import redact_pii
from earworm.llm.queries import get_line_model, build_packing_manifest, read_documents
from earworm.llm.simhash import drop_near_duplicates
from earworm.llm.substrings import remove_repeated_passages
from earworm.sources.scratch import kept, materialize, release, temporary_tables


def keep_content(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are null, empty, too short, too repetitive or mostly boilerplate."""
    nested_df = nest_extra_columns(docs, DOC_ID, TEXT)
    return restore_extra_columns(
        apply_quality_rules(nested_df, get_line_model(spark, sf_dir))
        .filter("kept")
        .select(*nested_df.columns),
        docs,
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated 35-word passages and drop documents left empty. Already blank documents are kept."""
    nested_df = nest_extra_columns(docs, DOC_ID, TEXT)
    is_emptied = (col("n_removed") > 0) & (col("n_removed") == col("n_words"))
    return _update_n_chars(
        remove_repeated_passages(nested_df)
        .filter(~is_emptied)
        .select(*nested_df.columns),
        docs,
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data and credentials by placeholders. Every row stays, and a null text stays null."""
    nested_df = nest_extra_columns(docs, DOC_ID, TEXT)
    return _update_n_chars(redact_pii(nested_df).select(*nested_df.columns), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and assign its chunks to positions in 1,024-token sequences.

    Chunks include their token `ids`, so `packing.assemble_sequences` needs no other input.
    """
    return build_packing_manifest(docs, with_ids=True)


STAGES = [
    ("quality_rules", keep_content),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        with temporary_tables():
            previous_docs, docs = docs, kept(materialize(stage(spark, docs, sf_dir)))
        release(previous_docs)
    return docs


def _update_n_chars(nested_df: DataFrame, original_df: DataFrame) -> DataFrame:
    docs = restore_extra_columns(nested_df, original_df)
    if "n_chars" not in docs.columns:
        return docs
    length = coalesce(
        F.length(TEXT).cast(docs.schema["n_chars"].dataType), col("n_chars")
    )
    return docs.withColumn("n_chars", length)
