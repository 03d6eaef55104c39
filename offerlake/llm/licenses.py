"""License detection using a positional inverted index of rare tokens.

Each template's rarest words, by inverse document frequency (IDF) over the corpus, are indexed with their
positions in the template. A document's words are looked up in the index, and each posting yields a
candidate start position. Candidates with enough words matching at the expected relative positions are
verified against the template's required key phrases. Each template indexes one more word than a match
is allowed to omit, so there are no false negatives and corpus statistics affect only performance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.arrays import distinct, list_array, concat_ranges, run_starts
from offerlake.llm.texts import (
    NON_ALPHANUMERIC,
    TextBlock,
    WordSpans,
    with_block_columns,
    map_text_blocks,
    to_text_block,
)


class LicenseTemplate(NamedTuple):
    """A text pattern that identifies a license.

    A match must contain at least the fraction ``coverage`` of the words, each within ``slack`` words of
    its expected position, and every key phrase verbatim. By default all words must match exactly.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()
    coverage: float = 1.0
    slack: int = 0


def build_notice_template(label: str, text: str, *key_phrases: str) -> LicenseTemplate:
    """Build a template for a license sentence that tolerates small edits outside its key phrases."""
    return LicenseTemplate(label, text, key_phrases, coverage=0.8, slack=2)


# The names of the three most common licenses.
NAME_TEMPLATES = (
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("gpl", "General Public License"),
)

# Additional license names, identifiers and distinctive sentences from the public license texts.
TEMPLATES = (
    *NAME_TEMPLATES,
    LicenseTemplate("lgpl", "Lesser General Public License"),
    LicenseTemplate("agpl", "Affero General Public License"),
    LicenseTemplate("mpl", "Mozilla Public License"),
    LicenseTemplate("bsd", "BSD License"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate("apache", "SPDX-License-Identifier: Apache"),
    LicenseTemplate("gpl", "SPDX-License-Identifier: GPL"),
    LicenseTemplate("bsd", "SPDX-License-Identifier: BSD"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("rights-reserved", "All rights reserved"),
    build_notice_template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
        " and associated documentation files",
        "free of charge",
        "obtaining a copy",
    ),
    build_notice_template(
        "apache",
        "Unless required by applicable law or agreed to in writing, software distributed under the License"
        " is distributed on an AS IS BASIS",
        "agreed to in writing",
    ),
    build_notice_template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU GPL",
        "free software",
        "GNU GPL",
    ),
    build_notice_template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted"
        " provided that the following conditions are met",
        "source and binary forms",
    ),
    build_notice_template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
        " is hereby granted",
        "with or without fee",
    ),
    build_notice_template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        "unencumbered software",
        "public domain",
    ),
)

_MATCHES_SCHEMA = "n_words long, matches array<struct<template: int, label: string, first_word: long, coverage: double>>"


def scan_licenses(
    docs: DataFrame,
    text: str = "text",
    templates: Sequence[LicenseTemplate] = TEMPLATES,
) -> DataFrame:
    """Add ``n_words``, the template ``matches``, their sorted distinct ``labels`` and a ``score``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, indexed from 0.
    Matches are sorted by position, then template index, and may overlap. When a template with slack has
    several neighbouring alignments, the best is kept, with ties broken by earliest position. ``score`` is
    the maximum coverage, or zero if nothing matches, including for null and empty texts.
    """
    encoded_templates = _EncodedTemplates(templates)
    index = _RareTokenIndex(
        encoded_templates, _document_frequencies(docs, text, encoded_templates)
    )
    scanned_df = with_block_columns(
        docs, text, lambda blocks: map(index.scan, blocks), _MATCHES_SCHEMA
    )
    return scanned_df.withColumns(
        {
            "labels": F.array_sort(F.array_distinct(F.col("matches.label"))),
            "score": F.coalesce(F.array_max("matches.coverage"), F.lit(0.0)),
        }
    )


class _EncodedTemplates:
    """Templates encoded as symbol arrays over a shared vocabulary. Out-of-vocabulary words map to -1."""

    def __init__(self, templates: Sequence[LicenseTemplate]) -> None:
        self.templates = list(templates)
        words = _words([template.text for template in templates])
        if not templates or not words.counts.all():
            raise ValueError("a scan needs templates, and each of them needs words")
        self.vocabulary, symbols = distinct(words.values)
        self.symbols = np.split(symbols, words.offsets[1:-1])
        self.key_phrases = [
            [
                self._place_of(phrase, template_symbols)
                for phrase in template.key_phrases
            ]
            for template, template_symbols in zip(templates, self.symbols)
        ]

    def encode(self, words: WordSpans) -> np.ndarray:
        return (
            pc.index_in(words.values, self.vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )

    def _place_of(self, phrase: str, template_symbols: np.ndarray) -> range:
        pattern = self.encode(_words([phrase]))
        for start in range(len(template_symbols)):
            if np.array_equal(template_symbols[start : start + len(pattern)], pattern):
                return range(start, start + len(pattern))
        raise ValueError(f"the key phrase {phrase!r} is not part of its template")


def _words(texts: list[str]) -> WordSpans:
    return WordSpans(
        to_text_block(pa.array(texts, pa.string())).lower(), NON_ALPHANUMERIC
    )


def _document_frequencies(
    docs: DataFrame, text: str, encoded_templates: _EncodedTemplates
) -> np.ndarray:
    """Return the document frequency of each word in the template vocabulary."""
    vocab_size = len(encoded_templates.vocabulary)

    def count_docs(blocks: Iterator[TextBlock]) -> Iterator[dict]:
        frequencies = np.zeros(vocab_size, np.int64)
        for block in blocks:
            words = WordSpans(block.lower(), NON_ALPHANUMERIC)
            symbols = encoded_templates.encode(words)
            doc_word_keys = np.unique(
                (words.owners() * vocab_size + symbols)[symbols >= 0]
            )
            frequencies += np.bincount(doc_word_keys % vocab_size, minlength=vocab_size)
        yield {"symbol": np.arange(vocab_size), "documents": frequencies}

    counts = (
        map_text_blocks(docs, text, count_docs, "symbol long, documents long")
        .groupBy("symbol")
        .sum("documents")
    )
    frequencies = np.zeros(vocab_size, np.int64)
    for symbol, n_docs in counts.collect():
        frequencies[symbol] = n_docs
    return frequencies


class _RareTokenIndex:
    def __init__(
        self, encoded_templates: _EncodedTemplates, frequencies: np.ndarray
    ) -> None:
        self._wording = encoded_templates
        self._needed = [
            max(1, math.ceil(round(template.coverage * len(symbols), 9)))
            for template, symbols in zip(
                encoded_templates.templates, encoded_templates.symbols
            )
        ]
        # Index the words with the lowest document frequency (highest IDF).
        postings = sorted(
            (symbols[position], idx, position)
            for idx, symbols in enumerate(encoded_templates.symbols)
            for position in np.argsort(frequencies[symbols], kind="stable")[
                : len(symbols) - self._needed[idx] + 1
            ]
        )
        posting_symbols, self._template, self._position = np.array(postings).T
        self._offsets = np.searchsorted(
            posting_symbols, np.arange(-1, len(encoded_templates.vocabulary) + 1)
        )

    def scan(self, block: TextBlock) -> dict:
        words = WordSpans(block.lower(), NON_ALPHANUMERIC)
        symbols = self._wording.encode(words)
        counts = np.diff(self._offsets)[symbols + 1]
        hits = np.flatnonzero(counts)
        postings = concat_ranges(self._offsets[symbols[hits] + 1], counts[hits])
        positions = np.repeat(hits, counts[hits])
        rows = np.searchsorted(words.offsets, positions, "right") - 1
        template_ids = self._template[postings]
        starts = positions - self._position[postings] - words.offsets[rows]

        verified = [np.zeros((4, 0))]
        for template_id in np.unique(template_ids).tolist():
            mask = template_ids == template_id
            verified.append(
                self._verify(
                    template_id, symbols, words.offsets, rows[mask], starts[mask]
                )
            )
        matches = np.hstack(verified)
        row, first_word, template_id, coverage = matches[:, np.lexsort(matches[2::-1])]
        labels = pa.array([template.label for template in self._wording.templates])
        fields = {
            "template": template_id.astype(np.int32),
            "label": labels.take(template_id.astype(np.int32)),
            "first_word": first_word.astype(np.int64),
            "coverage": coverage,
        }
        offsets = np.searchsorted(row, np.arange(len(block) + 1))
        return {
            "n_words": words.counts,
            "matches": list_array(pa.record_batch(fields).to_struct_array(), offsets),
        }

    def _verify(
        self,
        template_id: int,
        symbols: np.ndarray,
        offsets: np.ndarray,
        rows: np.ndarray,
        starts: np.ndarray,
    ) -> np.ndarray:
        """Verify candidates and return the row, first word, template index and coverage of each match."""
        pattern = self._wording.symbols[template_id]
        slack = self._wording.templates[template_id].slack
        shifts = range(-slack, slack + 1)
        rows, starts = np.unique(
            [np.tile(rows, len(shifts)), np.add.outer(shifts, starts).ravel()], axis=1
        )

        def matches_at_shift(positions: Sequence[int], shift: int) -> np.ndarray:
            is_match = np.ones(len(rows), bool)
            for position in positions:
                word_idx = offsets[rows] + starts + position + shift
                in_bounds = (word_idx >= offsets[rows]) & (word_idx < offsets[rows + 1])
                is_match &= in_bounds & (
                    symbols.take(word_idx, mode="clip") == pattern[position]
                )
            return is_match

        def matches_within_slack(positions: Sequence[int]) -> np.ndarray:
            return np.any(
                [matches_at_shift(positions, shift) for shift in shifts], axis=0
            )

        n_matched = sum(
            matches_within_slack([position]).astype(int)
            for position in range(len(pattern))
        )
        n_exact = sum(
            matches_at_shift([position], 0).astype(int)
            for position in range(len(pattern))
        )
        is_valid = n_matched >= self._needed[template_id]
        for phrase in self._wording.key_phrases[template_id]:
            is_valid &= matches_within_slack(phrase)

        rows, starts, n_matched, n_exact = (
            rows[is_valid],
            starts[is_valid],
            n_matched[is_valid],
            n_exact[is_valid],
        )
        cluster_ids = np.cumsum(run_starts(rows) | (np.diff(starts, prepend=0) > slack))
        ranked = np.lexsort((-n_exact, -n_matched, cluster_ids))
        best = ranked[run_starts(cluster_ids[ranked])]
        return np.stack(
            [
                rows[best],
                starts[best].clip(0),
                np.full(len(best), template_id),
                n_matched[best] / len(pattern),
            ]
        )
