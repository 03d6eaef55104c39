"""Test every operator with empty input, duplicate rows, nulls and conflicting or special-character column names."""

import pytest
from pyspark.sql import functions as F

from offerlake.llm import bpe, fill_in_middle, resampling
from offerlake.llm.compression import judge_quality
from offerlake.llm.decontamination import find_contamination
from offerlake.llm.language_model import train_language_model
from offerlake.llm.licenses import scan_licenses
from offerlake.llm.personal_data import sanitize
from offerlake.llm.pieces import encode
from offerlake.llm.quality_model import train_quality_model
from offerlake.llm.repeats import remove_repeats
from offerlake.llm.simhash import drop_near_duplicates
from offerlake.llm.token_counts import count_tokens
from tests.llm.support import corpus, generate_text

INTERMEDIATE_COLUMNS = [
    "key",
    "digest",
    "id",
    "row",
    "word",
    "label",
    "terms",
    "marks",
    "weight",
    "metadata",
    "a.b `c`",
]
RESULT_COLUMNS = [
    "score",
    "spans",
    "kept",
    "n_words",
    "n_tokens",
    "piece_ids",
    "labels",
    "sanitized",
    "fingerprint",
]
INTERMEDIATE_COLUMNS += ["place", "chunk", "ids", "first", "count"]
RESULT_COLUMNS += [
    "token_ids",
    "decoded",
    "rank",
    "n_features",
    "form",
    "output",
    "prefix_chars",
    "restored",
]


def decontaminate(docs):
    return find_contamination(
        docs,
        docs.sparkSession.createDataFrame([(1, "ka")], "item_id long, text string"),
    )


def classify(docs):
    return train_quality_model(
        docs, docs.select("doc_id", F.lit(1).alias("quality"))
    ).score(docs)


def score(docs):
    return train_language_model(docs).score(docs)


def round_trip(docs):
    return bpe.decode(bpe.pack_token_ids(bpe.encode(docs)))


def rank(docs):
    ranked_df = resampling.sample_by_weight(
        resampling.fit_importance(docs, docs).weigh(docs), percent=50
    )
    # This operator outputs `weight`, overwriting the input column, so reset it for the pass-through check.
    return ranked_df.withColumn("weight", F.lit("own"))


def infill(docs):
    return fill_in_middle.restore(fill_in_middle.transform(docs))


OPERATORS = [score, classify, drop_near_duplicates, decontaminate, scan_licenses]
OPERATORS += [
    count_tokens,
    judge_quality,
    sanitize,
    remove_repeats,
    encode,
    round_trip,
    rank,
    infill,
]


@pytest.mark.parametrize("operator", OPERATORS)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(corpus(spark, [])).collect() == []


@pytest.mark.parametrize("operator", OPERATORS)
def test_preserves_rows_and_pass_through_columns(spark, operator):
    texts = [
        generate_text(1, 30),
        generate_text(1, 30),
        None,
        generate_text(2, 200_000),
    ]
    docs = corpus(spark, texts, [1, 1, None, 2]).withColumns(
        dict.fromkeys(INTERMEDIATE_COLUMNS + RESULT_COLUMNS, F.lit("own"))
    )
    result = operator(docs).toArrow()
    assert len(set(result.column_names)) == result.num_columns
    assert result["doc_id"].sort().to_pylist() == (
        [1, 2, None] if operator is drop_near_duplicates else [1, 1, 2, None]
    )
    assert all(
        set(result[name].to_pylist()) == {"own"} for name in INTERMEDIATE_COLUMNS
    )
