"""Information-theoretic PII redaction, based on Sánchez and Batet's C-sanitized model (2016).

Masking an address is not enough if it can be inferred from its context. Every e-mail address, IP address,
card number, phone number and caller-specified protected term is an entity ``c``. Corpus-wide co-occurrence
counts estimate how much a term ``t`` discloses about it, as pointwise mutual information (PMI).
The term is revealing if

    PMI(c; t) = log p(c | t) / p(c)  >=  -log p(c) / strictness,

that is, if it carries nearly all of the entity's information content. ``p(c | t)`` is the fraction of the
term's occurrences within the entity's context window, and ``p(c)`` is that fraction for all words. Every
occurrence of a revealing term is replaced by its nearest non-revealing hypernym, or redacted if there is none.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm.arrays import distinct, run_sums
from offerlake.llm.texts import (
    NON_ALPHANUMERIC,
    UTF8_CONTINUATION,
    TextBlock,
    WordSpans,
    with_block_columns,
    map_text_blocks,
    temp_column_name,
    repartition_small_scan,
    text_bytes,
    word_counts,
)
from offerlake.operators.lookup import Lookup
from offerlake.scratch import materialize

PATTERN_KINDS = ("email", "ip", "card", "phone")
REDACTION_MARKER = "[REDACTED]"

# A small default taxonomy mapping broad English terms to hyponyms that could identify a person.
_HYPONYMS = {
    "illness": "asthma cancer dementia depression diabetes epilepsy infection schizophrenia",
    "infection": "hepatitis hiv malaria tuberculosis",
    "medicine": "antidepressant insulin methadone morphine",
    "professional": "accountant architect clinician engineer judge lawyer pilot teacher",
    "clinician": "dentist doctor midwife nurse psychiatrist surgeon",
    "relative": "brother daughter father husband mother sister wife",
    "believer": "buddhist catholic hindu muslim protestant sikh",
    "institution": "clinic hospice hospital prison school university",
}
HYPERNYMS = {
    term: hypernym for hypernym, terms in _HYPONYMS.items() for term in terms.split()
}

# These patterns avoid catastrophic backtracking. E-mail addresses are matched from the @, then extended left.
_EMAIL_LOCAL = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long, replacement: string>>, sanitized string"


@dataclass(frozen=True)
class RedactionPolicy:
    """Protected terms and disclosure thresholds for redaction.

    ``protected`` lists single lower-case words to treat as entities, such as diagnoses. ``broader`` maps
    a term to its hypernym, which may have one in turn. A ``strictness`` of 1 redacts only terms that
    identify an entity with certainty; larger values redact more. Co-occurrences are counted within
    ``window`` words of a mention and must come from at least ``least_texts`` distinct texts, so exact
    duplicates alone cannot make a term revealing.
    """

    protected: Collection[str] = ()
    broader: Mapping[str, str] = field(default_factory=HYPERNYMS.copy)
    strictness: float = 1.1
    window: int = 8
    least_texts: int = 3

    def lineage(self, term: str) -> list[str]:
        """Return the term followed by its hypernyms, from most to least specific."""
        terms = [term]
        while (
            parent := self.broader.get(terms[-1])
        ) is not None and parent not in terms:
            terms.append(parent)
        return terms


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    replacement: str


def sanitize(
    docs: DataFrame, text: str = "text", policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Add the ``spans`` to redact and the ``sanitized`` text with those spans replaced.

    Span offsets are in code points, end exclusive. Spans are ordered by kind (email, ip, card, phone,
    protected, term), then by start. Overlapping spans are merged and use the first span's replacement.
    Revealing terms are redacted in every text, since they disclose an entity even where it is not mentioned.
    Texts with no entities or revealing terms are unchanged. A null text has no spans and stays null.
    """
    revealing_terms = Lookup(
        find_revealing_terms(docs, text, policy).select("term").distinct(), ["term"]
    )
    digest_col = temp_column_name()
    terms_col = temp_column_name()
    matches = _match_revealing_terms(docs, text, revealing_terms, policy)
    terms_by_digest = matches.groupBy(F.col("digest").alias(digest_col)).agg(
        F.collect_set("term").alias(terms_col)
    )
    hashed_docs = repartition_small_scan(docs).withColumn(
        digest_col, F.xxhash64(text_bytes(text))
    )
    docs_with_terms = Lookup(terms_by_digest, [digest_col]).attach(
        hashed_docs, how="left"
    )

    def redact_blocks(blocks: Iterator[TextBlock]) -> Iterator[dict]:
        for block in blocks:
            spans = [[] for _ in range(len(block))]
            sanitized = [None] * len(block)
            terms_by_row = block.columns["terms"].to_pylist()
            rows_with_terms = {row for row, terms in enumerate(terms_by_row) if terms}
            for row, content, words, mentions in _iter_texts_with_mentions(
                block, policy, rows_with_terms
            ):
                spans[row] = mentions + _term_spans(
                    words, mentions, set(terms_by_row[row] or ()), policy
                )
                sanitized[row] = _replace(content, spans[row])
            yield {"spans": spans, "sanitized": sanitized}

    # Python workers return null for unchanged texts, so keep the original as a fallback.
    original_col = temp_column_name()
    redacted = with_block_columns(
        docs_with_terms.withColumn(original_col, F.col(text)),
        text,
        redact_blocks,
        _SPANS_SCHEMA,
        terms=F.col(terms_col),
    )
    return redacted.withColumn("sanitized", F.coalesce("sanitized", original_col)).drop(
        digest_col, terms_col, original_col
    )


def find_revealing_terms(
    docs: DataFrame, text: str = "text", policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return the pairs of ``entity`` (a hash) and ``term`` that meet the disclosure threshold.

    Each row includes the entity's information content and the pair's PMI, both in bits.
    """
    return _find_disclosures(
        docs, text, materialize(_count_cooccurrences(docs, text, policy)), policy
    )


def find_pattern_spans(content: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each PII pattern that pass its validation."""
    matches, prev_end = [], 0
    for match in _EMAIL_DOMAIN.finditer(content):
        start = prev_end + len(content[prev_end : match.start()].rstrip(_EMAIL_LOCAL))
        if start < match.start():
            matches.append(("email", start, match.end()))
            prev_end = match.end()
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        matches += [
            (kind, *match.span())
            for match in pattern.finditer(content)
            if is_valid(match[0])
        ]
    return [Span(kind, start, end, f"[{kind.upper()}]") for kind, start, end in matches]


def _digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _is_ip(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_phone(value: str) -> bool:
    return 9 <= len(_digits(value)) <= 15


def _is_card(value: str) -> bool:
    digits = _digits(value)[::-1]
    if not 13 <= len(digits) <= 19:
        return False
    return (
        sum(map(int, digits[::2]))
        + sum(sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    ) % 10 == 0


class _TextWords:
    """The lower-cased words of one text, with their spans in code points."""

    def __init__(self, content: str) -> None:
        raw = content.encode()
        block = TextBlock(raw.lower(), np.array([0, len(raw)]))
        words = WordSpans(block, NON_ALPHANUMERIC)
        char_starts = np.flatnonzero(~block.marks(UTF8_CONTINUATION))
        self.starts = np.searchsorted(char_starts, words.starts)
        self.ends = np.searchsorted(char_starts, words.ends)
        self.terms = words.values.cast(pa.large_string())

    def covered_by(self, span: Span) -> range:
        return range(
            np.searchsorted(self.ends, span.start, "right"),
            np.searchsorted(self.starts, span.end),
        )

    def among(self, terms: Collection[str]) -> Iterator[tuple[int, str]]:
        return (
            (index, term)
            for index, term in enumerate(self.terms.to_pylist())
            if term in terms
        )


def _iter_texts_with_mentions(
    block: TextBlock, policy: RedactionPolicy, extra_rows: Collection[int] = ()
) -> Iterator[tuple[int, str, _TextWords, list[Span]]]:
    """Yield (row, content, words, mentions) for each row that mentions an entity or is in ``extra_rows``."""
    protected = set(policy.protected)
    is_candidate = run_sums(block.marks(b"@0123456789"), block.offsets, bool) | bool(
        protected
    )
    is_candidate[list(extra_rows)] = True
    for row in np.flatnonzero(is_candidate).tolist():
        content = block[row].decode(errors="replace")
        mentions = find_pattern_spans(content)
        if mentions or protected or row in extra_rows:
            words = _TextWords(content)
            for index, term in words.among(protected) if protected else ():
                mentions.append(
                    _word_span(
                        "protected", words, index, policy.lineage(term), protected
                    )
                )
            if mentions or row in extra_rows:
                yield row, content, words, mentions


def _word_span(
    kind: str,
    words: _TextWords,
    index: int,
    hypernym_chain: list[str],
    unsafe_terms: Collection[str],
) -> Span:
    replacement = next(
        (term for term in hypernym_chain if term not in unsafe_terms), REDACTION_MARKER
    )
    return Span(kind, int(words.starts[index]), int(words.ends[index]), replacement)


def _count_cooccurrences(
    docs: DataFrame, text: str, policy: RedactionPolicy
) -> DataFrame:
    """Count entity-term co-occurrences per text as ``near``, including each term's hypernyms."""

    def count_context_words(blocks: Iterator[TextBlock]) -> Iterator[dict]:
        for block in blocks:
            digests, rows = block.columns["digest"].to_pylist(), []
            for row, content, words, mentions in _iter_texts_with_mentions(
                block, policy
            ):
                mention_indices = {
                    index for span in mentions for index in words.covered_by(span)
                }
                context_by_entity: dict[str, set[int]] = {}
                for span in mentions:
                    value = content[span.start : span.end].lower()
                    word_range = words.covered_by(span)
                    entity = f"{span.kind}:{_digits(value) if span.kind in ('card', 'phone') else value}"
                    window = range(
                        max(0, word_range.start - policy.window),
                        min(len(words.starts), word_range.stop + policy.window),
                    )
                    context_by_entity.setdefault(entity, set()).update(window)
                for entity, indices in context_by_entity.items():
                    term_counts = Counter(
                        words.terms.take(
                            np.array([*(indices - mention_indices)], np.int64)
                        ).to_pylist()
                    )
                    rows += [
                        (digests[row], entity, term, count)
                        for term, count in term_counts.items()
                    ]
            if rows:
                yield dict(zip(("digest", "entity", "word", "near"), zip(*rows)))

    schema = "digest long, entity string, word string, near long"
    cooccurrences = map_text_blocks(
        docs, text, count_context_words, schema, digest=F.xxhash64(text_bytes(text))
    )
    terms = F.posexplode(_hypernym_chain("word", policy)).alias("level", "term")
    return cooccurrences.select(
        "digest", F.xxhash64("entity").alias("entity"), "near", terms
    )


def _hypernym_chain(word_col: str, policy: RedactionPolicy) -> Column:
    default_chain = F.array(F.col(word_col).cast("string"))
    if not policy.broader:
        return default_chain
    chains_by_term = F.map_from_arrays(
        F.lit(list(policy.broader)),
        F.lit([policy.lineage(term) for term in policy.broader]),
    )
    return F.coalesce(
        F.try_element_at(chains_by_term, F.col(word_col).cast("string")), default_chain
    )


def _find_disclosures(
    docs: DataFrame, text: str, cooccurrences: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    words = materialize(word_counts(docs, text, NON_ALPHANUMERIC).drop("weight"))
    total_words = words.agg(F.sum("occurrences")).first()[0] or 1
    occurrences = words.select(
        F.explode(_hypernym_chain("word", policy)).alias("term"), "occurrences"
    )
    term_counts = occurrences.groupBy("term").agg(
        F.sum("occurrences").alias("occurrences")
    )
    context_sizes = (
        cooccurrences.filter(F.col("level") == 0)
        .groupBy("entity")
        .agg(F.sum("near").alias("all_near"))
    )

    pair_counts = cooccurrences.groupBy("entity", "term").agg(
        F.sum("near").alias("near"), F.count_distinct("digest").alias("n")
    )
    frequent_pairs = materialize(pair_counts.filter(F.col("n") >= policy.least_texts))
    frequent_pairs = Lookup(context_sizes, ["entity"]).attach(
        Lookup(term_counts, ["term"]).attach(frequent_pairs)
    )
    entity_bits = -F.log2(F.col("all_near") / total_words)
    pmi = F.log2(F.col("near") / F.col("occurrences")) + entity_bits
    scored_pairs = frequent_pairs.select(
        "entity", "term", entity_bits.alias("entity_bits"), pmi.alias("disclosed_bits")
    )
    return scored_pairs.filter(
        F.col("disclosed_bits") * policy.strictness >= F.col("entity_bits")
    )


def _match_revealing_terms(
    docs: DataFrame, text: str, revealing_terms: Lookup, policy: RedactionPolicy
) -> DataFrame:
    """Pair each text's ``digest`` with every revealing ``term`` it contains, directly or through a hyponym.

    The join determines the matches. If the terms are small enough to broadcast, tasks pre-filter words before it.
    """
    candidate_words = None
    if revealing_terms.is_small:
        candidate_words = pa.array(
            [*revealing_terms.rows.toArrow()["term"].to_pylist(), *policy.broader],
            pa.large_binary(),
        )

    def extract_words(blocks: Iterator[TextBlock]) -> Iterator[dict]:
        for block in blocks:
            words = WordSpans(block.lower(), NON_ALPHANUMERIC)
            indices = (
                np.arange(len(words))
                if candidate_words is None
                else np.flatnonzero(pc.is_in(words.values, candidate_words))
            )
            vocabulary, word_ids = distinct(words.values.take(indices))
            word_ids, rows = np.divmod(
                np.unique(word_ids * len(block) + words.owners()[indices]), len(block)
            )
            yield {
                "digest": block.columns["digest"].take(rows),
                "word": vocabulary.take(word_ids),
            }

    doc_words = map_text_blocks(
        docs,
        text,
        extract_words,
        "digest long, word binary",
        digest=F.xxhash64(text_bytes(text)),
    )
    return revealing_terms.attach(
        doc_words.select(
            "digest", F.explode(_hypernym_chain("word", policy)).alias("term")
        )
    )


def _term_spans(
    words: _TextWords,
    mentions: list[Span],
    revealing_terms: set[str],
    policy: RedactionPolicy,
) -> list[Span]:
    """Return spans for revealing terms and their hyponyms, excluding words inside a mention."""
    if not revealing_terms:
        return []
    unsafe_terms = revealing_terms | {
        term
        for term in policy.broader
        if revealing_terms.intersection(policy.lineage(term))
    }
    mention_indices = {index for span in mentions for index in words.covered_by(span)}
    to_redact = [
        (index, term)
        for index, term in words.among(unsafe_terms)
        if index not in mention_indices
    ]
    unsafe_terms.update(policy.protected)
    return [
        _word_span("term", words, index, policy.lineage(term), unsafe_terms)
        for index, term in to_redact
    ]


def _replace(content: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [content[cursor : span.start], span.replacement]
        cursor = max(cursor, span.end)
    return "".join(parts) + content[cursor:]
