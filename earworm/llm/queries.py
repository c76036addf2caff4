"""Queries that run each operator with its production parameters on the full tables in a folder.

The folder contains the Parquet tables `documents` (doc_id, text), `labels` (doc_id, quality, toxic) and
`embeddings` (vec_id, embedding). Large outputs are reported as digests so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from earworm.llm import (
    bpe,
    curve_search,
    licenses,
    line_labels,
    packing,
    pii,
    quality_classifier,
    simhash,
    substrings,
    toxicity,
)
from earworm.llm.documents import DOC_ID, TEXT
from earworm.llm.examples import assign_fold, clean_labels
from earworm.llm.tokens import IDS, get_tokenizer_path
from earworm.sources import files
from earworm.sources.tables import require_columns

SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2
BASE_PII_KINDS = ("email", "ip", "card", "phone")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, base-rule failure flag and keep decision."""
    evaluated_df = line_labels.apply_quality_rules(
        _read_texts(spark, folder), get_line_model(spark, folder)
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated_df.select(
        DOC_ID, *count_columns, "base_failed", "kept", "content_share"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a digest of each document's email, IP, card and phone spans, plus all of its PII spans."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter(pii.SPANS, lambda span: span.kind.isin(*kinds))

    return pii.find_pii(_read_texts(spark, folder)).select(
        DOC_ID,
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        sha2(serialize_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col(pii.SPANS)).alias("spans"),
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's exact matches of common license names, all notice labels and the top score."""
    matches = col(licenses.MATCHED_NOTICES)
    base_matches = F.filter(
        matches,
        lambda m: m.phrase.isin([notice.phrase for notice in licenses.LICENSE_NAMES]),
    )

    def format_labels(notices: Column) -> Column:
        return array_join(sort_array(array_distinct(notices["label"])), ",")

    return licenses.scan_licenses(_read_texts(spark, folder)).select(
        DOC_ID,
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["word"]).alias("first_word"),
        array_max(base_matches["word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's span, token id checksum and position in a 1,024-token sequence."""
    return build_packing_manifest(_read_texts(spark, folder))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 4)."""
    groups_df = simhash.near_duplicate_groups(_read_texts(spark, folder))
    return groups_df.withColumn(
        simhash.FINGERPRINT, lower(lpad(F.hex(simhash.FINGERPRINT), 16, "0"))
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    encoded_df = bpe.encode_texts(
        _read_texts(spark, folder),
        get_tokenizer_path("word_bpe_49k.json"),
        round_trip=True,
    )
    digests = (
        sha2(column, 256).alias(f"{column}_sha256") for column in (IDS, bpe.DECODED)
    )
    return encoded_df.select(DOC_ID, "n_tokens", *digests)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether it is in the held-out fold (one of five)."""
    docs = _read_texts(spark, folder)
    model = toxicity.fit_toxicity_model(
        docs, _read_training_labels(spark, folder, "toxic")
    )
    return _select_predictions(toxicity.score_toxicity(docs, model), "toxic")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours by inner product of each embedding whose id is divisible by 20."""
    embeddings_df = _read_table(spark, folder, "embeddings", "vec_id", "embedding")
    return curve_search.nearest_neighbours(embeddings_df, col("vec_id") % 20 == 0, k=20)


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word count, number of words in duplicate 35-word passages, and a digest of the rest."""
    single_spaced = trim(
        regexp_replace(coalesce(TEXT, lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    deduplicated_df = substrings.remove_repeated_passages(_read_texts(spark, folder))
    return deduplicated_df.select(
        DOC_ID, "n_words", "n_removed", sha2(single_spaced, 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether it is in the held-out fold (one of three)."""
    docs = _read_texts(spark, folder)
    model = quality_classifier.fit_quality_model(
        docs, _read_training_labels(spark, folder, "quality")
    )
    return _select_predictions(quality_classifier.score_quality(docs, model), "quality")


QUERIES = (
    quality_rules,
    personal_data,
    license_scan,
    sequence_packing,
    simhash_groups,
    bpe_round_trip,
    toxicity_scores,
    embedding_neighbours,
    substring_dedup,
    quality_scores,
)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return _read_table(spark, folder, "documents", DOC_ID, TEXT)


def get_line_model(spark: SparkSession, folder: str) -> line_labels.LineModel:
    """Fit the line model on the folder's quality training labels, or return the default model if it has no labels."""
    if not files.exists(spark, f"{folder}/labels.parquet"):
        return line_labels.LineModel()
    return line_labels.fit_line_model(
        _read_texts(spark, folder), _read_training_labels(spark, folder, "quality")
    )


def build_packing_manifest(docs: DataFrame, with_ids: bool = False) -> DataFrame:
    """Return the packed position and token id CRC-32 of each piece of `docs`, followed by `ids` if `with_ids`."""
    pieces_df = packing.split_into_pieces(
        docs, get_tokenizer_path("byte_bpe_50k.json"), SEQUENCE_LENGTH, END_OF_DOCUMENT
    )
    base_columns = [DOC_ID, "piece", "start", packing.LENGTH, "ids_crc32"]
    extra_columns = [IDS] if with_ids else []
    pieces_df = pieces_df.withColumn("ids_crc32", crc32(IDS)).select(
        *base_columns, *extra_columns
    )
    return packing.pack_pieces(pieces_df, SEQUENCE_LENGTH).select(
        *base_columns, packing.SEQUENCE, packing.OFFSET, *extra_columns
    )


def _is_held_out(label: str) -> Column:
    n_folds, held_out_fold = {"quality": (3, 1), "toxic": (5, 0)}[label]
    return assign_fold(n_folds).eqNullSafe(held_out_fold)


def _read_training_labels(spark: SparkSession, folder: str, label: str) -> DataFrame:
    return clean_labels(
        _read_table(spark, folder, "labels", DOC_ID, label).filter(
            ~_is_held_out(label)
        ),
        label,
    )


def _select_predictions(scored_df: DataFrame, label: str) -> DataFrame:
    return scored_df.select(
        DOC_ID, _is_held_out(label).alias("held_out"), "score", "predicted"
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_documents(spark, folder).select(DOC_ID, TEXT)


def _read_table(
    spark: SparkSession, folder: str, name: str, *columns: str
) -> DataFrame:
    return require_columns(
        spark.read.parquet(f"{folder}/{name}.parquet"),
        columns,
        f"Table {name} in {folder}",
    )
