"""Test word statistics against reference counts, and compression bands on prose, repetitive text and base64 data."""

import base64
import math
import random
from collections import Counter
from itertools import pairwise

import zstandard

from offerlake.llm import queries
from offerlake.llm.compression import BANDS, Band, judge_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    collect_sorted,
    generate_text,
    split_on_whitespace,
    read_table_rows,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def statistics(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum((text or "").count(symbol) for symbol in "#*$%&|<>")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_report_matches_reference_counts_and_keeps_high_quality_documents(
    spark, sample_dir
):
    results_by_id = collect_by_id(queries.quality_filter_results(spark, sample_dir))
    for row in read_table_rows(sample_dir, "documents"):
        assert tuple(
            results_by_id[row["doc_id"]][name] for name in BASE_COLUMNS
        ) == statistics(row["text"])
    high_quality_rows = [
        results_by_id[row["doc_id"]]
        for row in read_table_rows(sample_dir, "labels")
        if row["quality"]
    ]
    assert all(row["kept"] != row["base_failed"] for row in high_quality_rows)


def test_edge_case_texts_match_reference_and_are_rejected(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n \n \na\na \nA\n<#>",
        "a b c d e f",
        "a b c d e f",
        "p p p p p p q r s t",
    ]
    rows = collect_sorted(judge_quality(corpus(spark, texts)))
    assert [tuple(row[name] for name in BASE_COLUMNS) for row in rows] == list(
        map(statistics, texts)
    )
    assert not any(row["kept"] for row in rows) and rows[0]["compression_ratio"] is None


def test_compression_bands_reject_low_quality_texts_that_pass_word_rules(spark):
    def generate_noise(size):
        return base64.encodebytes(random.Random(size).randbytes(size)).decode()

    def generate_filler(num_words):
        return " ".join(f"{'=' * 60}{i}" for i in range(num_words))

    clean = [
        generate_text(num_words, num_words) for num_words in (12, 40, 200, 3000, 60_000)
    ]
    low_quality = [
        generate_filler(100),
        generate_noise(3000),
        f"{generate_text(1, 2000)} {generate_filler(130)}",
        f"{generate_text(1, 2000)} {generate_noise(6000)}",
    ]
    rows = collect_sorted(judge_quality(corpus(spark, clean + low_quality)))
    assert not any(row["base_failed"] for row in rows)
    expected_reasons = ["repetitive", "incompressible", "bad_chunks", "bad_chunks"]
    assert [row["compression_fault"] for row in rows] == [None] * 5 + expected_reasons
    assert [row["kept"] for row in rows] == [True] * 5 + [False] * 4


def compression_ratio(raw):
    return len(
        zstandard.ZstdCompressor(level=3, write_content_size=False).compress(raw)
    ) / len(raw)


def reference_failure_reason(raw):
    size = min(max(len(raw), BANDS[0].size), BANDS[-1].size)
    lower_band, upper_band = next(
        pair for pair in pairwise(BANDS) if size <= pair[1].size
    )
    weight = math.log(size / lower_band.size, upper_band.size / lower_band.size)
    if compression_ratio(raw) < lower_band.lowest + weight * (
        upper_band.lowest - lower_band.lowest
    ):
        return "repetitive"
    return (
        "incompressible"
        if compression_ratio(raw)
        > lower_band.highest + weight * (upper_band.highest - lower_band.highest)
        else None
    )


def test_ratios_chunk_counts_and_failure_reasons_match_reference(spark):
    rng = random.Random(0)

    def generate_mixed_text(seed):
        sizes = [rng.choice([0, 0, 5, 60, 700]) for _ in range(3)]
        encoded = base64.b64encode(rng.randbytes(4 * sizes[2])).decode()
        return generate_text(seed, 1 + sizes[0]) + "spam " * sizes[1] + encoded

    texts = [*map(generate_mixed_text, range(150)), generate_text(0, 40_000)]
    seen_reasons = set()
    for row, raw in zip(
        collect_sorted(judge_quality(corpus(spark, texts))),
        map(str.encode, texts),
        strict=True,
    ):
        chunk_reasons = [
            reference_failure_reason(raw[start : start + 1024])
            for start in range(0, len(raw) - 1023, 1024)
        ]
        counts = [
            len(chunk_reasons),
            chunk_reasons.count("repetitive"),
            chunk_reasons.count("incompressible"),
        ]
        reason = reference_failure_reason(raw) or (
            "bad_chunks" if sum(counts[1:]) > 0.3 * len(chunk_reasons) else None
        )
        assert [
            row["n_chunks"],
            row["n_repetitive_chunks"],
            row["n_incompressible_chunks"],
        ] == counts
        assert (row["compression_ratio"], row["compression_fault"]) == (
            compression_ratio(raw),
            reason,
        )
        assert row["kept"] == (not reason and not row["base_failed"])
        seen_reasons.add(reason)
    assert seen_reasons == {None, "repetitive", "incompressible", "bad_chunks"}


def test_band_limits_are_inclusive(spark):
    text = generate_text(1, 50)
    limit = compression_ratio(text.encode())
    assert judge_quality(corpus(spark, [text]), bands=[Band(1, limit, limit)]).first()[
        "kept"
    ]
