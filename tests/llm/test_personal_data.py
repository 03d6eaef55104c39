"""Test PII patterns against reference regexes and disclosure detection on seeded terms. All personal data is synthetic."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerlake.llm import queries
from offerlake.llm.personal_data import (
    RedactionPolicy,
    find_pattern_spans,
    find_revealing_terms,
    sanitize,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    collect_sorted,
    lowercase_ascii,
    generate_text,
    read_table_rows,
)


def passes_luhn_check(digits):
    doubled = [
        digit * 2 if pos % 2 else digit for pos, digit in enumerate(reversed(digits))
    ]
    return sum(value - 9 if value > 9 else value for value in doubled) % 10 == 0


def reference_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and passes_luhn_check(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def locate_words(text):
    """Return each word with its start and end offsets and the PII pattern spans it overlaps."""
    spans = reference_spans(text)
    return [
        (
            match[0],
            *match.span(),
            [
                span
                for span in spans
                if span[1] < match.end() and match.start() < span[2]
            ],
        )
        for match in re.finditer(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text)
        )
    ]


def reference_disclosures(texts, policy=RedactionPolicy()):
    """Yield (term, disclosed bits) for each term-entity pair that meets the policy's disclosure thresholds."""
    total_words = 0
    term_counts = Counter()
    cooccurrences = Counter()
    context_sizes = Counter()
    supporting_texts = defaultdict(set)
    for text in texts:
        words, context_positions = locate_words(text), defaultdict(set)
        total_words += len(words)
        for pos, (word, _, _, spans) in enumerate(words):
            term_counts.update(policy.lineage(word))
            for kind, start, end in spans:
                value = (
                    re.sub("[^0-9]", "", text[start:end])
                    if kind in ("card", "phone")
                    else text[start:end].lower()
                )
                context_positions[kind, value].update(
                    range(len(words))[
                        max(0, pos - policy.window) : pos + policy.window + 1
                    ]
                )
        for entity, positions in context_positions.items():
            for word in (words[pos][0] for pos in positions if not words[pos][3]):
                context_sizes[entity] += 1
                for term in policy.lineage(word):
                    cooccurrences[entity, term] += 1
                    supporting_texts[entity, term].add(text)
    for (entity, term), count in cooccurrences.items():
        entity_bits = -math.log2(context_sizes[entity] / total_words)
        disclosed_bits = math.log2(count / term_counts[term]) + entity_bits
        if (
            len(supporting_texts[entity, term]) >= policy.least_texts
            and disclosed_bits >= entity_bits / policy.strictness
        ):
            yield term, round(disclosed_bits, 6)


def reference_term_spans(text, revealing_terms):
    return [
        ("term", start, end)
        for word, start, end, spans in locate_words(text)
        if not spans and revealing_terms.intersection(RedactionPolicy().lineage(word))
    ]


FRAGMENTS = [
    *"a@._ -(0😀٣",
    "b.c",
    "+1",
    "25",
    "256",
    "1.2",
    ".3",
    "4111 1111 1111 1111",
]


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert [span[:3] for span in find_pattern_spans(text)] == reference_spans(text)


def test_long_runs_do_not_backtrack():
    assert (
        find_pattern_spans("a" * 300_000 + "@" + "1" * 300_000 + " 1.1.1." + "9" * 9000)
        == []
    )


def test_report_spans_match_reference(spark, sample_dir):
    rows_by_id = collect_by_id(queries.personal_data_spans(spark, sample_dir))
    docs = read_table_rows(sample_dir, "documents")
    revealing_terms = {
        term for term, _ in reference_disclosures([doc["text"] for doc in docs])
    }
    for doc in docs:
        row, spans = rows_by_id[doc["doc_id"]], reference_spans(doc["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        spans += reference_term_spans(doc["text"], revealing_terms)
        assert row["spans"] == ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert all(
            row[f"n_{kind}"] == serialized_spans.count(kind)
            for kind in ("email", "ip", "card", "phone")
        )


def test_masks_overlapping_spans_once_and_preserves_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "😀 x@10.0.0.1, +4111 1111 1111 1111 or +1 (555) 010-9999.",
        "a@b.c",
    ]
    rows = collect_sorted(sanitize(corpus(spark, texts)))
    assert [row["sanitized"] for row in rows] == [
        *EDGE_CASE_TEXTS,
        "😀 [EMAIL], +[CARD] or [PHONE].",
        "[EMAIL]",
    ]
    assert [(span["kind"], span["start"]) for span in rows[-2]["spans"][:2]] == [
        ("email", 2),
        ("ip", 4),
    ]


@pytest.fixture
def background():
    return [
        f"{generate_text(seed, 300)} write to the ward about a drug"
        for seed in range(40)
    ]


def test_redacts_identifying_term_in_all_documents(spark, background):
    pii_texts = [
        f"{generate_text(seed, 30)} write to Zorblat at z@example.org {generate_text(-seed, 30)}"
        for seed in range(50, 56)
    ]
    pii_texts[0] += " Zorblat"
    duplicates = ["Quimby has q@example.org"] * 9
    docs = corpus(
        spark, pii_texts + duplicates + background + ["Zorblat was admitted yesterday"]
    )

    (disclosure,) = find_revealing_terms(docs).filter("term = 'zorblat'").collect()
    assert disclosure["disclosed_bits"] - disclosure["entity_bits"] == pytest.approx(
        math.log2(6 / 8)
    )
    sanitized_texts = [row["sanitized"] for row in collect_sorted(sanitize(docs))]
    assert all(
        "write to [REDACTED] [REDACTED] [EMAIL]" in text and "Zorblat" not in text
        for text in sanitized_texts[:6]
    )
    assert sanitized_texts[6:] == ["Quimby has [EMAIL]"] * 9 + background + [
        "[REDACTED] was admitted yesterday"
    ]


def test_generalises_terms_until_below_disclosure_threshold(spark, background):
    notes = [
        f"{generate_text(seed, 30)} the ward glumpox zaprex {generate_text(-seed, 30)}"
        for seed in range(50, 56)
    ]
    hypernyms = {"zaprex": "antiglump", "antiglump": "drug", "glumpox": "illness"}
    rows = collect_sorted(
        sanitize(
            corpus(spark, notes + background),
            policy=RedactionPolicy(["glumpox"], hypernyms),
        )
    )
    assert all("the ward illness drug " in row["sanitized"] for row in rows[:6])


def test_default_policy_generalises_terms(spark, background):
    notes = [
        f"{generate_text(seed, 30)} surgeon s@example.org {generate_text(-seed, 30)}"
        for seed in range(50, 56)
    ]
    background_texts = [f"{text} nurse" for text in background]
    rows = collect_sorted(
        sanitize(corpus(spark, ["the Surgeon left", *notes, *background_texts]))
    )
    assert rows[0]["sanitized"] == "the clinician left"
    assert [row["sanitized"] for row in rows[7:]] == background_texts


def test_revealing_terms_and_spans_match_reference(spark):
    rng = random.Random(0)
    entities = [
        "a@example.org",
        "A@Example.org",
        "10.0.0.7",
        "+1 555 010 9999",
        "+1 (555) 010-9999",
        "b@example.org",
    ]
    context_terms = ["Zorblat", "zorblat", "Quimbé", "midwife", "dentist", "insulin"]

    def generate_pii_text(seed):
        index = rng.randrange(len(entities))
        parts = [
            generate_text(seed, 20),
            context_terms[index],
            generate_text(seed + 500, rng.randrange(9)),
            entities[index],
        ]
        return " ".join(part for part in parts if rng.random() < 0.9)

    texts = [
        *map(generate_pii_text, range(150)),
        generate_pii_text(1),
        generate_text(0, 40_000),
        *EDGE_CASE_TEXTS,
    ]
    docs = corpus(spark, texts)
    expected = sorted(reference_disclosures(texts))
    assert len(expected) >= 4
    assert (
        sorted(
            (row["term"], round(row["disclosed_bits"], 6))
            for row in find_revealing_terms(docs).collect()
        )
        == expected
    )
    for row, text in zip(collect_sorted(sanitize(docs)), texts, strict=True):
        spans = reference_spans(text) + reference_term_spans(
            text, {term for term, _ in expected}
        )
        assert [
            (span["kind"], span["start"], span["end"]) for span in row["spans"]
        ] == spans
