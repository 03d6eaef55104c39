"""Test the corpus pipeline with synthetic documents that each target one stage. The email address is fictitious."""

import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from offerlake.llm.pieces import MODEL_FILE
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    generate_text,
    get_tokenizer_path,
)

BENCHMARK_ITEM = generate_text(99, 20).rstrip(".")
SEEDED_DOCUMENTS = {
    1: generate_text(1, 900),
    2: generate_text(1, 900),
    3: generate_text(1, 900) + " more",
    4: "spam and eggs " * 50,
    5: f"{generate_text(5, 30)} {BENCHMARK_ITEM}",
    6: f"{generate_text(6, 900)} {BENCHMARK_ITEM} end",
    7: f"{generate_text(7, 40)} mail a.b@example.org now",
}


def write_tables(spark, data_dir, texts, doc_ids):
    metadata_columns = {
        "lang": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("long"),
    }
    conflicting_columns = dict.fromkeys(
        ["kept", "spans", "contaminated", "sanitized", "fingerprint", "a.b"],
        F.lit("own"),
    )
    corpus(spark, texts, doc_ids).withColumns(
        metadata_columns | conflicting_columns
    ).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(0, BENCHMARK_ITEM), (None, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = [
        *SEEDED_DOCUMENTS.values(),
        SEEDED_DOCUMENTS[7],
        generate_text(8, 40),
        *EDGE_CASE_TEXTS[:4],
    ]
    doc_ids = [*SEEDED_DOCUMENTS, 7, None, 20, 21, 22, 23]
    docs = write_tables(spark, tmp_path, texts, doc_ids)
    input_dtypes, ids_by_stage = docs.dtypes, []
    for stage_index, (_, stage) in enumerate(corpus_pipeline.STAGES):
        assert docs.dtypes == input_dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{stage_index}")
        docs = spark.read.parquet(f"{tmp_path}/{stage_index}")
        ids_by_stage.append(sorted(row["doc_id"] or 0 for row in docs.collect()))
    assert ids_by_stage == [
        [0, 1, 2, 3, 5, 6, 7, 7],
        [0, 1, 5, 6, 7],
        *[[0, 1, 6, 7]] * 3,
    ]

    rows_by_id = collect_by_id(docs)
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(MODEL_FILE)
    )
    assert [rows_by_id[doc_id]["text"] for doc_id in (1, 6, 7)] == [
        *(
            SEEDED_DOCUMENTS[1],
            f"{generate_text(6, 900)} \n end",
            f"{generate_text(7, 40)} mail [EMAIL] now",
        )
    ]
    for row in rows_by_id.values():
        assert row["n_chars"] == len(row["text"]) and row[
            "piece_ids"
        ] == tokenizer.encode(row["text"])
        assert row["round_trips"] and row["kept"] == row["spans"] == row["a.b"] == "own"


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_null_empty_and_very_long_texts(
    spark, tmp_path, name, stage
):
    texts = {1: generate_text(1, 200_000), 2: None, 3: ""}
    rows_by_id = collect_by_id(
        stage(
            spark,
            write_tables(spark, tmp_path, list(texts.values()), list(texts)),
            str(tmp_path),
        )
    )
    expected_ids = {"quality_rules": [1], "simhash_near_dedup": [1, 2]}.get(name, texts)
    assert {doc_id: row["text"] for doc_id, row in rows_by_id.items()} == {
        doc_id: texts[doc_id] for doc_id in expected_ids
    }
