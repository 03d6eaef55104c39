"""Prepare a corpus for training: filter, deduplicate, decontaminate, sanitise and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the
last preserve the input columns, regardless of their names, and update ``n_chars`` when the text changes.
Every stage accepts nulls in any column, texts of any length and empty input. The first stage drops null
and empty texts, and the second removes duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.llm import compression, decontamination, personal_data, pieces, simhash
from offerlake.llm.queries import read_corpus_table
from offerlake.llm.texts import temp_column_name
from offerlake.scratch import MaterializedTable, materialize_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are too short, too repetitive or incompressible."""
    packed_df, struct_col = _pack_columns(docs)
    return _unpack_columns(
        compression.judge_quality(packed_df).filter("kept"), struct_col, docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each connected component of SimHash matches (Hamming distance <= 4)."""
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap, and remove overlapping spans from the rest."""
    packed_df, struct_col = _pack_columns(docs)
    contamination_df = decontamination.find_contamination(
        packed_df, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _unpack_columns(
        contamination_df.filter(~F.col("contaminated")),
        struct_col,
        docs,
        decontamination.remove_spans("text"),
    )


def sanitize_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact personal data, and the terms that reveal it, with placeholders such as ``[EMAIL]``."""
    packed_df, struct_col = _pack_columns(docs)
    return _unpack_columns(
        personal_data.sanitize(packed_df), struct_col, docs, F.col("sanitized")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``piece_ids`` and ``round_trips``, overwriting any existing columns with those names."""
    return pieces.encode(docs, verify=True)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("personal_data", sanitize_personal_data),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous: MaterializedTable | None = None
    for _, stage in STAGES:
        materialized = materialize_table(stage(spark, docs, sf_dir))
        if previous is not None:
            previous.discard()
        docs, previous = materialized.rows, materialized
    return docs


def _pack_columns(docs: DataFrame) -> tuple[DataFrame, str]:
    """Pack all columns except ``text`` into a struct so that operator output columns cannot overwrite them."""
    struct_col = temp_column_name()
    return (
        docs.select("text", F.struct("*").dropFields("text").alias(struct_col)),
        struct_col,
    )


def _unpack_columns(
    packed_df: DataFrame,
    struct_col: str,
    original_df: DataFrame,
    new_text: Column | None = None,
) -> DataFrame:
    """Restore the original columns. If given, apply ``new_text`` and update ``n_chars`` for rows with ``spans``."""
    columns = {name: F.col(struct_col)[name] for name in original_df.columns} | {
        "text": F.col("text")
    }
    if new_text is not None:
        packed_df = packed_df.withColumn("text", new_text)
        if "n_chars" in columns:
            length = F.when(
                F.size("spans") > 0,
                F.length("text").cast(original_df.schema["n_chars"].dataType),
            )
            columns["n_chars"] = F.coalesce(length, columns["n_chars"])
    return packed_df.select(*(column.alias(name) for name, column in columns.items()))
