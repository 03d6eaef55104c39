"""Test that operators return the same rows when lookup tables cannot be broadcast. All personal data is synthetic."""

import pytest

from offerlake import scratch
from offerlake.llm.personal_data import sanitize
from offerlake.llm.repeats import remove_repeats
from offerlake.llm.simhash import drop_near_duplicates
from offerlake.operators import lookup
from tests.llm.support import EDGE_CASE_TEXTS, corpus, collect_sorted, generate_text


@pytest.mark.parametrize("operator", [sanitize, remove_repeats, drop_near_duplicates])
def test_shuffle_lookups_match_broadcast_lookups(spark, monkeypatch, operator):
    pii_texts = [
        f"{generate_text(seed, 30)} write to Zorblat at z@example.org {generate_text(-seed, 30)}"
        for seed in range(50, 56)
    ]
    texts = [
        *pii_texts,
        *[pii_texts[0]] * 12,
        "Zorblat was admitted",
        *(generate_text(seed, 200) for seed in range(9)),
        *EDGE_CASE_TEXTS,
    ]
    docs = corpus(spark, texts)
    expected = collect_sorted(operator(docs))

    monkeypatch.setattr(scratch, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "HEAVY_KEYS", 2)
    assert collect_sorted(operator(docs)) == expected
