"""Test every operator with nulls, duplicate rows, column name collisions and empty tables."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, create_map, lit

from earworm.llm import (
    bpe,
    licenses,
    line_labels,
    pii,
    quality_classifier,
    simhash,
    substrings,
    toxicity,
)
from earworm.llm.__main__ import main
from earworm.llm.queries import QUERIES, embedding_neighbours
from earworm.llm.tokens import get_tokenizer_path
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tests.support import create_arrow_table, create_df

ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(20, generate_text(0, 50))] * 3,
    (20, generate_text(1, 50)),
    (None, generate_text(2, 50)),
    (None, None),
]
PASSTHROUGH_COLUMNS = [
    "a.b `c`",
    "_carried",
    "_id",
    "_text_hash",
    "_salt",
    "ranges",
    "first",
    "label",
    "word",
    "Count",
]
OUTPUT_COLUMNS = [
    "n_words",
    "KEPT",
    "score",
    "pii",
    "notices",
    "ids",
    "fingerprint",
    "removed",
]


def make_fit_score_operator(fit, score):
    return lambda docs_df: score(
        docs_df,
        fit(
            docs_df,
            create_df(
                docs_df.sparkSession, [(20, 1), (9, 0)], "doc_id long, label int"
            ),
        ),
    )


OPERATORS = {
    "quality rules": line_labels.apply_quality_rules,
    "personal data": pii.redact_pii,
    "licenses": licenses.scan_licenses,
    "fingerprints": simhash.with_fingerprints,
    "byte pairs": lambda docs_df: bpe.encode_texts(
        docs_df, get_tokenizer_path("word_bpe_49k.json")
    ),
    "toxicity": make_fit_score_operator(
        toxicity.fit_toxicity_model, toxicity.score_toxicity
    ),
    "substrings": partial(substrings.remove_repeated_passages, window=35),
    "quality classifier": make_fit_score_operator(
        quality_classifier.fit_quality_model, quality_classifier.score_quality
    ),
}


@pytest.fixture(scope="module")
def annotated(spark):
    extra_columns = {
        name: create_map(lit(name), "doc_id")
        for name in PASSTHROUGH_COLUMNS + OUTPUT_COLUMNS
    }
    docs_df = create_df(spark, ROWS, DOCUMENT_SCHEMA).withColumns(extra_columns)
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(lambda op: op(docs_df).toArrow(), operator)
            for name, operator in OPERATORS.items()
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_rows_and_passthrough_columns_and_overwrites_output_columns(
    annotated, name
):
    result = annotated[name].result()
    result_columns = [column.lower() for column in result.column_names]
    input_columns = [
        column.lower()
        for column in ["doc_id", "text", *PASSTHROUGH_COLUMNS, *OUTPUT_COLUMNS]
    ]
    assert result_columns[: len(input_columns)] == input_columns and len(
        set(result_columns)
    ) == len(result_columns)
    rows = result.to_pylist()
    assert Counter(row["doc_id"] for row in rows) == Counter(
        doc_id for doc_id, _ in ROWS
    )
    assert all(
        row[column] == [(column, row["doc_id"])]
        for row in rows
        for column in PASSTHROUGH_COLUMNS
    )
    assert any(
        rows[0].get(column) != [(column, rows[0]["doc_id"])]
        for column in OUTPUT_COLUMNS
    )


def test_empty_tables_produce_empty_results(spark, sample_folder, tmp_path):
    for filename in ("documents.parquet", "labels.parquet", "embeddings.parquet"):
        pq.write_table(
            pq.read_schema(sample_folder / filename).empty_table(), tmp_path / filename
        )
    with ThreadPoolExecutor(4) as pool:
        assert list(
            pool.map(lambda query: query(spark, str(tmp_path)).collect(), QUERIES)
        ) == [[]] * len(QUERIES)


def test_queries_treat_null_text_as_empty_string(spark, tmp_path):
    pq.write_table(
        create_arrow_table([(0, None), (1, "")], DOCUMENT_SCHEMA),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        create_arrow_table([(None,) * 3], "doc_id long, quality int, toxic int"),
        tmp_path / "labels.parquet",
    )

    def count_distinct_rows(query) -> int:
        return len(
            set(
                query(spark, str(tmp_path))
                .drop("doc_id", "held_out", "offset")
                .collect()
            )
        )

    with ThreadPoolExecutor(4) as pool:
        assert set(
            pool.map(count_distinct_rows, set(QUERIES) - {embedding_neighbours})
        ) == {1}


def test_cli_handles_invalid_utf8(spark, tmp_path):
    # The invalid UTF-8 byte is synthetic test data.
    docs_df = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"\xff MIT License").cast("string").alias("text")
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    main(
        ["license_scan", "--data", str(tmp_path), "--result", str(tmp_path / "result")]
    )
    (row,) = pq.read_table(tmp_path / "result").to_pylist()
    assert (row["first_word"], row["labels"]) == (1, "mit")
