"""Test substring deduplication against a reference that indexes every byte window in a dictionary."""

import hashlib
import random
import tracemalloc
from itertools import groupby

import pyarrow as pa
import pytest

from offerlake.llm import queries, repeats
from offerlake.llm.repeats import remove_repeats
from offerlake.llm.texts import to_text_block
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    collect_sorted,
    generate_text,
    read_table_rows,
)


def reference_removals(rows, match_bytes=50):
    """Yield the ID, byte count, removed byte count, removed span count and retained bytes for each (doc_id, text)."""
    rows, min_id_by_window = [
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ], {}
    for doc_id, text_bytes in sorted(row for row in rows if row[0] is not None):
        for pos in range(len(text_bytes) - match_bytes + 1):
            min_id_by_window.setdefault(text_bytes[pos : pos + match_bytes], doc_id)
    for doc_id, text_bytes in rows:
        removal_mask = bytearray(len(text_bytes))
        for pos in range(len(text_bytes) - match_bytes + 1):
            if (
                doc_id is not None
                and min_id_by_window[text_bytes[pos : pos + match_bytes]] < doc_id
            ):
                removal_mask[pos : pos + match_bytes] = b"\1" * match_bytes
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text_bytes, removal_mask) if not is_removed
        )
        yield doc_id, len(text_bytes), sum(removal_mask), sum(
            is_removed for is_removed, _ in groupby(removal_mask)
        ), retained_bytes


def assert_matches_reference(spark, rows, match_bytes=50, **options):
    docs = corpus(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    result_rows = (
        remove_repeats(docs, match_bytes=match_bytes, **options).toArrow().to_pylist()
    )
    actual = [
        (
            row["doc_id"],
            row["n_bytes"],
            row["n_removed"],
            len(row["spans"]),
            row["kept"],
        )
        for row in result_rows
    ]
    assert sorted(actual, key=str) == sorted(
        reference_removals(rows, match_bytes), key=str
    )


def test_repeated_substrings_report_matches_reference(spark, sample_dir):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    )
    expected = [
        (*fields, hashlib.sha256(retained_bytes).hexdigest())
        for *fields, retained_bytes in reference_removals(rows)
    ]
    assert [
        tuple(row.values())
        for row in collect_sorted(queries.repeated_substrings(spark, sample_dir))
    ] == expected


def test_handles_match_boundaries_and_edge_case_texts_and_ids(spark):
    text = generate_text(1, 200)
    min_match = "".join(random.Random(0).choices("abcdefgh", k=50))
    rows = [
        (-4, text),
        (-4, text),
        (None, text),
        (-4, text[100:] + "!"),
        (9, text[:300] + "?" + text[301:]),
        (9, text),
    ]
    rows += [
        (1, min_match),
        (2, f"<{min_match}>"),
        (3, min_match[:49]),
        (4, min_match[:25]),
        (5, min_match[25:]),
    ]
    rows += [
        (6, min_match * 2),
        (2**62, min_match),
        (None, generate_text(2, 40)),
        (10, generate_text(2, 40)),
        (11, generate_text(3, 40) * 3),
    ]
    assert_matches_reference(spark, rows + list(enumerate(EDGE_CASE_TEXTS * 2, 100)))


@pytest.mark.parametrize(
    "size, tile", [(50, 1 << 15), (50, 3), (9, 1 << 15), (130, 40)]
)
def test_near_duplicate_passages_match_reference(spark, size, tile):
    rng = random.Random(size)
    base_text = "".join(random.Random(1).choices("ab", k=300))

    def generate_variant():
        chars = list(base_text[rng.randrange(60) :])
        for pos in rng.sample(range(len(chars)), rng.randrange(6)):
            chars[pos] = rng.choice("abcé")
        return "".join(chars)

    assert_matches_reference(
        spark,
        [(rng.randrange(150), generate_variant()) for _ in range(200)],
        size,
        tile_passages=tile,
    )


def test_deduplicating_10_mb_text_uses_bounded_memory():
    text = pa.array([random.Random(0).randbytes(10_000_000)])
    anchoring = repeats._Anchoring(50, 24)
    passages = repeats._split_into_passages(to_text_block(text), anchoring)
    packed_masks = (passages.start << 32) + (1 << passages.windows) - 1
    columns = {
        "key": [1],
        "digest": [1],
        "places": [passages.places()],
        "marks": [packed_masks],
    }
    block = to_text_block(text, pa.record_batch(columns))

    tracemalloc.start()
    n_windows = sum(
        batch["windows"].sum() for batch in repeats._passage_rows(block, anchoring)
    )
    (n_removed,) = repeats._remove_duplicate_spans(block, 50)["n_removed"]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (n_windows, n_removed) == (
        10_000_000 - 49,
        10_000_000,
    ) and peak_bytes < 150e6
