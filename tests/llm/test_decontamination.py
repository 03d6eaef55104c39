"""Test benchmark contamination detection against a brute-force n-gram search."""

import hashlib
from collections import defaultdict

import pytest

from offerlake.llm import queries
from offerlake.llm.decontamination import find_contamination, remove_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    collect_sorted,
    plain_words,
    generate_text,
    read_table_rows,
)


def reference_overlaps(texts, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = plain_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + 13])].add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for words in map(plain_words, texts):
        matched_positions, matched_ids = set(), set()
        for start, length in (
            (start, length)
            for length in lengths
            for start in range(len(words) - length + 1)
        ):
            if item_ids := item_ids_by_ngram.get(tuple(words[start : start + length])):
                matched_positions.update(range(start, start + length))
                matched_ids |= item_ids
        contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
            words
        )
        yield len(words), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        ), contaminated


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def test_overlap_report_matches_reference(spark, sample_dir):
    items = [
        (row["item_id"], row["text"])
        for row in read_table_rows(sample_dir, "benchmark")
    ]
    texts = [
        row["text"]
        for row in sorted(
            read_table_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    expected = [
        (
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for n_words, n_hit, item_ids, contaminated in reference_overlaps(texts, items)
    ]
    assert [
        tuple(row.values())[1:6]
        for row in collect_sorted(queries.benchmark_overlap(spark, sample_dir))
    ] == expected
    assert any(row[-1] for row in expected)


@pytest.mark.parametrize("benchmark_bytes", [1 << 20, 400])
def test_edge_cases_match_reference_in_single_and_multiple_passes(
    spark, benchmark_bytes
):
    long_text = generate_text(1, 40)
    prefix = " ".join(plain_words(generate_text(1, 40))[:7])
    items = [
        (10, long_text),
        (9, long_text),
        (9, "ab ab"),
        (None, "two words"),
        (2, None),
        (3, "..."),
    ]
    items += [(4, "ONE"), (5, generate_text(2, 13))]
    continuation = " ".join(plain_words(long_text)[7:19])
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(3, 900)} {long_text}, one",
        prefix,
        continuation,
        f"{generate_text(2, 13)}!{long_text}",
        "one" + " zz" * 19,
    ]
    rows = collect_sorted(
        find_contamination(
            corpus(spark, texts),
            make_benchmark_df(spark, items),
            benchmark_bytes=benchmark_bytes,
        )
    )
    assert [
        (r["n_words"], r["n_hit"], r["item_ids"], r["contaminated"]) for r in rows
    ] == list(reference_overlaps(texts, items))


def test_merges_and_removes_contaminated_spans(spark):
    benchmark_df = make_benchmark_df(spark, [(1, "b c"), (2, "c é"), (3, "f")])
    result_df = find_contamination(
        corpus(spark, ["à B, c é! e f", "a", None]), benchmark_df
    )
    rows = collect_sorted(result_df.withColumn("text", remove_spans("text")))
    assert [(span["first_word"], span["n_words"]) for span in rows[0]["spans"]] == [
        (1, 3),
        (5, 1),
    ]
    assert [row["text"] for row in rows] == ["à \n! e \n", "a", None]


def test_empty_benchmark_has_no_matches(spark):
    assert not any(
        row["n_hit"]
        for row in collect_sorted(
            find_contamination(
                corpus(spark, EDGE_CASE_TEXTS), make_benchmark_df(spark, [])
            )
        )
    )
