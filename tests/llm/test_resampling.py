"""Test importance resampling against a reference that builds and hashes each n-gram individually."""

import hashlib
import math
import zlib
from collections import Counter

import numpy as np
import pytest

from offerlake.llm import queries
from offerlake.llm.prefix_crc import PrefixCrcs, CrcShifter
from offerlake.llm.resampling import NGrams, sample_by_weight, fit_importance, resample
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    plain_words,
    generate_text,
    read_table_rows,
)

COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def gumbel_noise(doc_id):
    hash_value = int(
        hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[
            :8
        ],
        16,
    )
    return math.floor(-1000 * math.log(-math.log((hash_value + 0.5) / 2**32)))


def reference_resample(docs, target_texts, ngrams=NGrams(), percent=10):
    def hash_ngrams(text):
        words = plain_words(text)
        lengths = range(ngrams.shortest, ngrams.longest + 1)
        text_ngrams = [
            " ".join(words[pos : pos + n])
            for n in lengths
            for pos in range(len(words) - n + 1)
        ]
        return [zlib.crc32(ngram.encode()) % ngrams.buckets for ngram in text_ngrams]

    source_counts = Counter(bucket for _, text in docs for bucket in hash_ngrams(text))
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text)
    )
    source_total = source_counts.total() + ngrams.buckets
    target_total = target_counts.total() + ngrams.buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    rows, eligible_rows = [], []
    for doc_id, text in docs:
        weight = sum(log_ratios[bucket] for bucket in hash_ngrams(text))
        rows.append(
            [
                doc_id,
                len(hash_ngrams(text)),
                weight,
                weight + gumbel_noise(doc_id),
                None,
            ]
        )
        eligible_rows += rows[-1:] * (len(plain_words(text)) >= 20)
    eligible_rows.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(eligible_rows[: len(eligible_rows) * percent // 100], 1):
        row[4] = rank
    return Counter(map(tuple, rows))


@pytest.mark.parametrize("size", [0, 1, 127, 128, 129, 1_200_000])
def test_substring_crcs_match_zlib(size):
    rng = np.random.default_rng(size)
    data = rng.integers(0, 256, size, np.uint8)
    starts = np.append(rng.integers(0, size + 1, 300), 0)
    ends = np.append(
        np.minimum(starts[:-1] + (2 ** rng.uniform(-1, 21, 300)).astype(int), size),
        size,
    )
    expected = [zlib.crc32(data[start:end]) for start, end in zip(starts, ends)]
    assert PrefixCrcs(data, CrcShifter()).between(starts, ends).tolist() == expected


def test_importance_ranks_report_matches_reference(spark, sample_dir):
    docs = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    result_df = queries.importance_ranks(spark, sample_dir)
    assert result_df.dtypes == [(name, "bigint") for name in COLUMNS]
    target_texts = [row["text"] for row in read_table_rows(sample_dir, "benchmark")]
    assert Counter(map(tuple, result_df.collect())) == reference_resample(
        docs, target_texts
    )


@pytest.mark.parametrize(
    ("ngrams", "percent", "target"),
    [
        (NGrams(1, 3, 97), 50, [generate_text(1, 80), None]),
        (NGrams(2, 2), 100, []),
        (NGrams(), 0, ["ka"]),
    ],
)
def test_handles_custom_ngrams_edge_case_texts_and_duplicate_rows(
    spark, ngrams, percent, target
):
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, *(generate_text(n, 15 + n) for n in range(30))]),
        *[(None, generate_text(1, 40))] * 2,
    ]
    docs += [(77, generate_text(1, 30))] * 20
    source_df = corpus(
        spark, [text for _, text in docs], [doc_id for doc_id, _ in docs]
    )
    result_df = sample_by_weight(
        fit_importance(source_df, corpus(spark, target), ngrams=ngrams).weigh(
            source_df
        ),
        percent=percent,
    )
    assert Counter(
        map(tuple, result_df.select(COLUMNS).collect())
    ) == reference_resample(docs, target, ngrams, percent)


def test_breaks_score_ties_by_doc_id(spark):
    rows = [(doc_id, 20, -gumbel_noise(doc_id)) for doc_id in [None, *range(99, 0, -1)]]
    sampled_df = sample_by_weight(
        spark.createDataFrame(rows, "doc_id long, n_words long, weight long")
    ).filter("rank IS NOT NULL")
    assert sorted(
        map(tuple, sampled_df.select("doc_id", "score", "rank").collect())
    ) == [(n, 0, n) for n in range(1, 11)]


def test_samples_documents_similar_to_target(spark):
    texts = [
        generate_text(n, 60) if n % 5 else generate_text(n, 60).replace("a", "y")
        for n in range(200)
    ]
    target_df = corpus(
        spark, [generate_text(n, 2_000).replace("a", "y") for n in range(500, 505)]
    )
    sampled_rows = resample(corpus(spark, texts), target_df).collect()
    assert len(sampled_rows) == 20 and all(
        row["doc_id"] % 5 == 0 and row["text"] == texts[row["doc_id"]]
        for row in sampled_rows
    )
