"""Test the factorisation machine against an explicit pairwise sum and check its accuracy on held-out labels."""

import math
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from offerlake.llm import quality_model, queries
from offerlake.llm.quality_model import (
    FactorizationMachine,
    SparseFeatures,
    train_quality_model,
)
from offerlake.llm.texts import to_text_block
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    collect_sorted,
    lowercase_ascii,
    generate_text,
    split_on_whitespace,
    read_table_rows,
)
from tests.llm.test_compression import statistics


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_logits_match_pairwise_sum_and_gradient_matches_finite_differences():
    model = FactorizationMachine()
    rng = np.random.default_rng(0)
    model.parameters[:] = rng.normal(0, 0.5, len(model.parameters))
    features = SparseFeatures(
        np.array([0, 0, 1, 12]), rng.permutation(30)[:12], rng.random(12)
    )
    for logit, start, end in zip(
        model.logits(features)[0], features.offsets, features.offsets[1:]
    ):
        entries = list(zip(features.columns[start:end], features.values[start:end]))
        pairwise_sum = sum(
            model.factors[:, i] @ model.factors[:, j] * x * y
            for (i, x), (j, y) in combinations(entries, 2)
        )
        assert logit == pytest.approx(
            model.parameters[0]
            + sum(model.weights[i] * x for i, x in entries)
            + pairwise_sum
        )

    perturbation = rng.normal(0, 1e-7, len(model.parameters))
    labels = np.array([1, 0, 1])
    expected = model.gradient(features, labels) @ perturbation
    losses = []
    for _ in range(2):
        losses.append(
            np.logaddexp(0, (1 - 2 * labels) * model.logits(features)[0]).mean()
        )
        model.parameters += perturbation
    assert losses[1] - losses[0] == pytest.approx(expected, rel=1e-3)


def test_fit_uses_every_row_of_large_sample_once(monkeypatch):
    model = FactorizationMachine()
    n_rows = 60_000
    seen = []
    monkeypatch.setattr(
        model, "gradient", lambda rows, labels: seen.extend(rows.values.tolist()) or 0.0
    )
    model.fit(
        SparseFeatures(np.arange(n_rows + 1), np.zeros(n_rows, int), np.arange(n_rows)),
        np.zeros(n_rows),
    )
    assert sorted(seen) == list(range(n_rows))


def test_report_is_accurate_on_held_out_labels(spark, sample_dir):
    rows_by_id = collect_by_id(queries.quality_scores(spark, sample_dir))
    assert len(rows_by_id) == len(read_table_rows(sample_dir, "documents"))
    for doc_id, row in rows_by_id.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    held_out_labels = [
        label
        for label in read_table_rows(sample_dir, "labels")
        if rows_by_id[label["doc_id"]]["held_out"]
    ]
    assert (
        np.mean(
            [
                rows_by_id[label["doc_id"]]["predicted"] == label["quality"]
                for label in held_out_labels
            ]
        )
        >= 0.95
    )


def test_learns_word_metadata_interaction(spark):
    texts = [
        f"{generate_text(doc_id, 10)} {'yes ' * 5 if doc_id % 2 else 'no ' * 5}"
        for doc_id in range(1000)
    ]
    docs = corpus(spark, texts).withColumn("shelf", F.col("doc_id") % 4 >= 2)
    labels = [(doc_id, int(doc_id % 4 in (0, 3))) for doc_id in range(1000)]
    model = train_quality_model(
        docs, make_labels_df(spark, labels[:800]), metadata={"shelf": F.col("shelf")}
    )
    rows = collect_sorted(model.score(docs, threshold=0.5))
    assert (
        np.mean([rows[doc_id]["predicted"] == label for doc_id, label in labels[800:]])
        >= 0.95
    )


def test_training_handles_edge_case_labels_and_samples_deterministically(spark):
    docs = corpus(spark, EDGE_CASE_TEXTS * 2, [None, *range(8)] * 2)
    labels_df = make_labels_df(
        spark, [(None, 1), (0, None), (1, 0), (1, 1), (2, 0), (3, 1), (4, 1), (99, 0)]
    )
    model, repartitioned_model = (
        train_quality_model(df, labels_df, training_rows=3)
        for df in (docs, docs.repartition(3))
    )
    assert np.array_equal(
        model.machine.parameters, repartitioned_model.machine.parameters
    )
    assert all(0 <= row["score"] <= 1 for row in model.score(docs).collect())
    assert {
        row["score"]
        for row in train_quality_model(docs, labels_df.limit(0)).score(docs).collect()
    } == {0.5}


def reference_features(text, metadata):
    text_bytes = (text or "").encode()
    words = [word.encode() for word in split_on_whitespace(lowercase_ascii(text))]
    bucket_counts = Counter(
        xxhash.xxh32_intdigest(word) % quality_model.WORD_BUCKETS for word in words
    )
    _, n_chars, n_symbols, repeated_lines, repeated_words, _ = statistics(text)
    n_words = max(1, len(words))
    n_lines = text_bytes.count(b"\n") + 1
    byte_classes = (
        range(65, 91),
        b"0123456789",
        b".,?;:'\"()-",
        b"!#$%&*+/<=>@[\\]^_`{|}~",
        b"|\t",
        range(128, 256),
    )
    structural_features = [
        *(
            math.sqrt(
                sum(byte in byte_class for byte in text_bytes) / max(1, len(text_bytes))
            )
            for byte_class in byte_classes
        ),
        *(
            math.log2(1 + len(words)) / 16,
            n_chars / n_words / 16,
            math.log2(1 + len(words) / n_lines) / 10,
        ),
        *(
            math.sqrt(n_symbols / n_words),
            repeated_lines / n_lines,
            repeated_words / n_words,
        ),
        *(
            len(bucket_counts) / min(n_words, quality_model.WORD_BUCKETS),
            sum(len(word) <= 3 for word in words) / n_words,
        ),
    ]
    return [
        *(
            math.sqrt(bucket_counts[bucket] / n_words)
            for bucket in range(quality_model.WORD_BUCKETS)
        ),
        *(
            float(bucket in metadata)
            for bucket in range(quality_model.METADATA_BUCKETS)
        ),
        *(
            max(0, 1 - abs(10 * min(value, 1) - knot))
            for value in structural_features
            for knot in range(11)
        ),
    ]


def test_features_match_reference():
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 12_000), "A | b | 12 (c)!\n#x\n#x\n"]
    metadata = [[i, 3] for i in range(len(texts))]
    features = quality_model.features_of(
        to_text_block(pa.array(texts), pa.record_batch({"metadata": metadata}))
    )
    for i, text in enumerate(texts):
        sparse_row = features.take(np.array([i]))
        dense_row = np.bincount(
            sparse_row.columns, sparse_row.values, quality_model.NUM_FEATURES
        )
        np.testing.assert_allclose(
            dense_row, reference_features(text, metadata[i]), atol=1e-6
        )
