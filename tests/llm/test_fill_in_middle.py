"""Test learned index lookups and compare fill-in-the-middle (FIM) examples with a list-slicing reference."""

import hashlib
import random
import re

import numpy as np
import pytest

from offerlake.llm import queries
from offerlake.llm.fill_in_middle import Sentinels, restore, transform
from offerlake.llm.rank_index import RankIndex
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    collect_sorted,
    generate_text,
    read_table_rows,
)


def reference_fill_in_middle(doc_id, text):
    """Return the expected unit count, FIM format, prefix length, middle length and output text."""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(
        f"1:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    first_draw, second_draw, fim_draw, order_draw = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if not text or re.search("<[PSM]>", text) or fim_draw % 100 >= 90:
        return len(units), "plain", None, None, text
    start, end = sorted(draw % (len(units) + 1) for draw in (first_draw, second_draw))
    prefix, middle, suffix = (
        "".join(part) for part in (units[:start], units[start:end], units[end:])
    )
    if order_draw % 100 < 20:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


@pytest.mark.parametrize("error", [0, 3, 127])
@pytest.mark.parametrize("size", [1, 2, 1_025, 30_000])
def test_rank_index_predictions_are_within_error_bound_and_lookups_are_exact(
    size, error
):
    rng = np.random.default_rng(size)
    values = np.cumsum(
        np.where(rng.random(size) < 0.002, 2_000_000, rng.integers(1, 9, size))
    )
    index = RankIndex(values, error)
    ranks = np.arange(size)
    assert np.abs(index.predict(ranks) - values).max() <= error
    assert index[ranks].tolist() == values.tolist()


def test_rank_index_compresses_prose_unit_offsets():
    offsets = np.array(
        [
            match.start()
            for match in re.finditer("[A-Za-z]+|[^A-Za-z]", generate_text(1, 20_000))
        ]
    )
    index = RankIndex(offsets)
    assert index.segments.nbytes + index.residuals.nbytes < offsets.nbytes / 7


def test_edge_case_texts_match_reference_and_round_trip(spark):
    rng = random.Random(0)
    fragments = [*"<<>>PSM é😀\n\0", "word", "<P", "M>"]
    texts = [*EDGE_CASE_TEXTS * 5, "a<M>b", generate_text(1, 200_000), *["same"] * 2]
    texts += [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3_000)
    ]
    doc_ids = [None, -5, 2**62, *range(len(texts) - 4), 7]
    columns = [
        "doc_id",
        "n_units",
        "form",
        "prefix_chars",
        "middle_chars",
        "output",
        "restored",
    ]
    actual = restore(transform(corpus(spark, texts, doc_ids))).select(columns).collect()
    expected = [
        (doc_id, *reference_fill_in_middle(doc_id, text or ""), text or "")
        for doc_id, text in zip(doc_ids, texts)
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_rates_and_sentinels_are_configurable(spark):
    sentinels = Sentinels("<|pré|>", "<|suf|>", "<|mid|>")
    texts = [f"<P>{generate_text(seed, 9)}" for seed in range(40)]
    examples_df = transform(
        corpus(spark, texts), percent=100, suffix_first_percent=100, sentinels=sentinels
    )
    rows = collect_sorted(restore(examples_df, sentinels))
    assert (
        all(row["output"].startswith("<|suf|>") for row in rows)
        and [row["restored"] for row in rows] == texts
    )
    with pytest.raises(ValueError, match="can overlap"):
        Sentinels("|p|", "|s|", "|m|")


def test_infilling_report_matches_reference(spark, sample_dir):
    expected = []
    for doc in sorted(
        read_table_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        *fields, output = reference_fill_in_middle(doc["doc_id"], doc["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest() for text in (output, doc["text"])
        )
        expected.append((doc["doc_id"], *fields, *digests))
    assert [
        tuple(row.values())
        for row in collect_sorted(queries.infilling_examples(spark, sample_dir))
    ] == expected
