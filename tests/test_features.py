"""Tests for salary CSV files and hashed text features."""

import csv
import math
import random
from collections import Counter

import pytest
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import functions as F

from offerlake.jobs.training import read_band_pairs, read_mean_pairs
from offerlake.models.saved import load_statistics, save_statistics
from offerlake.operators import terms
from offerlake.plans import features
from offerlake.sources.salary_files import SALARY_BANDS, SALARY_MEANS
from offerlake.sources.tables import SCHEMAS
from tests import brute_force
from tests.support import assert_same_rows, make_df, read_table_rows, collect_tuples


@pytest.mark.parametrize("layout", [SALARY_BANDS, SALARY_MEANS], ids=["bands", "means"])
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path, layout):
    rng = random.Random(1)
    fragments = [
        '"',
        '""',
        "\\",
        ",",
        ";",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "a",
        "null",
        "é🚀",
        "\ufeff",
        "'",
        "\0",
    ]
    texts = [
        None,
        "",
        "x" * 200_000,
        *("".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(4_000)),
    ]
    table_name, salary_values = (
        ("salary_ranges", (1.5, None))
        if layout is SALARY_BANDS
        else ("salary_averages", (" 9,5 ",))
    )
    rows = [(line_no, text, *salary_values) for line_no, text in enumerate(texts)]
    layout.write(make_df(spark, SCHEMAS[table_name], rows), str(tmp_path / "file"))
    assert collect_tuples(layout.read(spark, str(tmp_path / "file"))) == rows


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_external_csv_by_header_and_numbers_rows_in_order(
    spark, tmp_path, line_end
):
    def write_csv(filename, delimiter, rows):
        with open(tmp_path / filename, "w", newline="", encoding="utf-8-sig") as file:
            csv.writer(file, delimiter=delimiter, lineterminator=line_end).writerows(
                rows
            )
        return str(tmp_path / filename)

    quoted_text = 'Say "hi", then\nmodel; data'
    header = ["", "avg_salary", "a.b", "Job Description"]
    mean_rows = [
        header,
        [0, 95.5, "x", quoted_text],
        [1, "n/a", "", "no"],
        [2, 12, "", "last"],
    ]
    pairs_df = (
        read_mean_pairs(spark, write_csv("means.csv", ",", mean_rows))
        .orderBy("line_no")
        .select("description", "salary")
    )
    assert [tuple(row) for row in pairs_df.collect()] == [
        (quoted_text, 95_500.0),
        ("last", 40_000.0),
    ]

    band_rows = [
        ["description", "sal_low", "sal_high"],
        [quoted_text, 50_000, 70_001],
        ["open", 1, ""],
        ["", 1, 2],
    ]
    pairs_df = read_band_pairs(spark, write_csv("bands.csv", ";", band_rows))
    assert collect_tuples(pairs_df, "description", "salary") == [
        (quoted_text, 60_000.5)
    ]


def test_rejects_csv_missing_required_column(spark, tmp_path):
    (tmp_path / "file.csv").write_text("description,avg_salary\na,1\n")
    with pytest.raises(ValueError, match="Job Description"):
        read_mean_pairs(spark, str(tmp_path / "file.csv"))


def test_train_test_split_preserves_rows_and_holds_out_about_20_percent(
    spark, sample_dir
):
    rows = collect_tuples(features.split_train_test(spark, sample_dir))
    assert [row[:2] for row in rows] == collect_tuples(
        features.prepare_range_labels(spark, sample_dir), "line_no", "salary"
    )
    for subset in (
        rows,
        rows[: len(rows) // 2],
        sorted(rows, key=lambda row: row[1])[: len(rows) // 2],
    ):
        split_counts = Counter(split for *_, split in subset)
        assert set(split_counts) == {"train", "test"} and abs(
            split_counts["test"] - len(subset) / 5
        ) <= 1 + 2 * math.sqrt(len(subset))


def test_hashed_counts_and_weights_match_brute_force(spark, data_dir):
    assert [brute_force.bucket(token) for token in ("data", "the", "")] == [
        160735,
        95889,
        249180,
    ]
    counts_by_doc = {
        row["line_no"]: brute_force.hashed_counts(row["job_description"])
        for row in read_table_rows(data_dir, "salary_averages")
        if row["job_description"] is not None
    }
    doc_frequencies = Counter(
        bucket for counts in counts_by_doc.values() for bucket in counts
    )
    expected_counts = [
        (line_no, bucket, count)
        for line_no, counts in counts_by_doc.items()
        for bucket, count in counts.items()
    ]
    expected_weights = [
        (
            line_no,
            bucket,
            doc_frequencies[bucket],
            count * math.log((len(counts_by_doc) + 1) / (doc_frequencies[bucket] + 1)),
        )
        for line_no, bucket, count in expected_counts
    ]
    assert collect_tuples(features.hashed_term_counts(spark, data_dir)) == sorted(
        expected_counts
    )
    assert_same_rows(
        collect_tuples(features.tfidf_term_weights(spark, data_dir)), expected_weights
    )


def test_saved_idf_weights_match_spark_ml_on_new_text(spark, tmp_path):
    corpus_df = make_df(spark, "words array<string>", [(["a", "b"],), (["a"],), ([],)])
    new_text_df = make_df(spark, "words array<string>", [(["a", "a", "unseen"],)])
    for train_df in (new_text_df, corpus_df):
        save_statistics(
            terms.learn_bucket_weights(terms.hashed_counts(train_df)), str(tmp_path)
        )
    weighted_df = terms.apply_bucket_weights(
        terms.hashed_counts(new_text_df), load_statistics(spark, str(tmp_path))
    )

    hashing_tf = HashingTF(inputCol="words", outputCol="counts")
    tfidf_df = (
        IDF(inputCol="counts", outputCol="x")
        .fit(hashing_tf.transform(corpus_df))
        .transform(hashing_tf.transform(new_text_df))
    )
    expected = tfidf_df.first()["x"]
    assert_same_rows(
        collect_tuples(weighted_df, "bucket", "weight"),
        list(zip(expected.indices, expected.values)),
    )


@pytest.mark.parametrize("short_vocabulary", [0, 100])
def test_ignores_out_of_vocabulary_terms(spark, monkeypatch, short_vocabulary):
    monkeypatch.setattr(terms, "_SHORT_VOCABULARY", short_vocabulary)
    documents_df = make_df(
        spark,
        "n int, words array<string>",
        [(1, ["b", "a", "c", "a", ""]), (2, ["c", "z"]), (3, ["z"])],
    )
    vocabulary = terms.collect_terms(
        terms.rank_terms(documents_df, stop_words=["z"], size=3)
    )
    assert vocabulary == ["a", "c", ""]
    counts_df = terms.vocabulary_counts(documents_df, vocabulary).select(
        "n", F.col("counts.*")
    )
    assert collect_tuples(counts_df) == [
        (1, [0, 1, 2], [2, 1, 1]),
        (2, [1], [1]),
        (3, [], []),
    ]
