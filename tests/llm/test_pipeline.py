"""Test the pipeline stages on synthetic documents. The email address and card number are fake."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from earworm.llm.packing import assemble_sequences
from earworm.llm.queries import END_OF_DOCUMENT
from earworm.llm.tokens import ID_TYPE, get_tokenizer_path
from earworm.sources.scratch import materialize
from tests.llm.corpus import generate_text
from tests.support import create_arrow_table, create_df, losing_shuffle_outputs, rows_of

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = generate_text(100, 60)
LONG = generate_text(101, 3000)
TEXTS = {
    0: generate_text(0, 80),
    1: None,
    2: "",
    3: " | ".join(generate_text(3, 80).split()),
    4: LONG,
    5: f"{LONG} Postscript.",
    6: f"{generate_text(6, 50)}\n{PASSAGE}",
    7: f"{PASSAGE}\n{generate_text(7, 300)}",
    8: f"{generate_text(8, 50)}\nWrite to jo@mail.example or pay with 4111 1111 1111 1111 today.",
    9: PASSAGE,
    None: generate_text(10, 80),
}
ROWS = [
    (doc_id, text, None, "web", text and len(text) or None)
    for doc_id, text in [*TEXTS.items(), (0, TEXTS[0])]
]


@pytest.fixture(scope="module")
def corpus_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    pq.write_table(create_arrow_table(ROWS, SCHEMA), folder / "documents.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def outputs(cramped, corpus_folder):
    """Return each stage's output for an input with extra columns that collide with operator output columns."""
    colliding_columns = dict.fromkeys(["kept", "n_words", "pii"], lit("own"))
    docs_df = create_df(cramped, ROWS, SCHEMA).withColumns(colliding_columns)
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = results[name] = materialize(stage(cramped, docs_df, corpus_folder))
    return results


def test_each_stage_filters_expected_rows_and_preserves_columns(outputs):
    expected_ids_by_stage = {
        "quality_rules": [None, 0, 0, 4, 5, 6, 7, 8, 9],
        "simhash_near_dedup": [None, 0, 4, 6, 7, 8, 9],
        "substring_dedup": [None, 0, 4, 6, 7, 8],
        "pii": [None, 0, 4, 6, 7, 8],
    }
    for name, ids in expected_ids_by_stage.items():
        rows = rows_of(outputs[name])
        assert [row[0] for row in rows] == ids
        assert all(
            row[2:] == (None, "web", len(row[1]), "own", "own", "own") for row in rows
        )


def test_removes_duplicate_passages_and_pii_and_preserves_clean_texts(outputs):
    redacted = f"{generate_text(8, 50)}\nWrite to [EMAIL] or pay with [CARD] today."
    expected = {
        None: TEXTS[None],
        0: TEXTS[0],
        4: LONG,
        6: generate_text(6, 50),
        7: generate_text(7, 300),
        8: redacted,
    }
    assert dict(rows_of(outputs["pii"].select("doc_id", "text"))) == expected


def test_packing_is_unchanged_by_shuffle_output_loss(cramped, corpus_folder, outputs):
    with losing_shuffle_outputs(cramped):
        assert rows_of(corpus_pipeline.run(cramped, corpus_folder)) == rows_of(
            outputs["best_fit_packing"]
        )


def test_sequences_assembled_from_output_contain_every_cleaned_text(outputs):
    packed_df = outputs["best_fit_packing"]
    tokens_by_doc = {}
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, ID_TYPE)
        for row in assemble_sequences(packed_df).collect()
    }
    for row in packed_df.orderBy("piece").collect():
        tokens_by_doc.setdefault(row.doc_id, []).extend(
            sequences[row.sequence_id][row.offset : row.offset + row.length]
        )
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, END_OF_DOCUMENT]
        for doc_id, text in rows_of(outputs["pii"].select("doc_id", "text"))
    }


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_empty_input(spark, corpus_folder, stage):
    assert stage(spark, create_df(spark, [], SCHEMA), corpus_folder).collect() == []


def test_stages_handle_all_null_rows(spark, corpus_folder):
    nulls_df = create_df(spark, [(None,) * 5] * 2, SCHEMA)
    assert [
        stage(spark, nulls_df, corpus_folder).count()
        for _, stage in corpus_pipeline.STAGES
    ] == [0, 1, 2, 2, 2]
