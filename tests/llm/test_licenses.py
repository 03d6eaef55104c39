"""Test license detection against a brute-force word search."""

import random

import pytest

from offerlake.llm import queries
from offerlake.llm.licenses import (
    TEMPLATES,
    LicenseTemplate,
    build_notice_template,
    scan_licenses,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    collect_sorted,
    plain_words,
    generate_text,
    read_table_rows,
)

LICENSE_PHRASES = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}
MIT_GRANT_TEXT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"


def test_report_detects_all_license_names(spark, sample_dir):
    rows_by_id = collect_by_id(queries.license_labels(spark, sample_dir))
    for doc in read_table_rows(sample_dir, "documents"):
        words, row = plain_words(doc["text"]), rows_by_id[doc["doc_id"]]
        matches = [
            (pos, LICENSE_PHRASES[p])
            for pos in range(len(words))
            for p in LICENSE_PHRASES
            if tuple(words[pos : pos + len(p)]) == p
        ]
        starts = [pos for pos, _ in matches]
        labels = {label for _, label in matches}
        assert (row["n_words"], row["n_base"]) == (len(words), len(matches))
        assert (row["first_word"], row["last_word"]) == (
            min(starts, default=None),
            max(starts, default=None),
        )
        assert row["base_labels"] == ",".join(sorted(labels)) and labels <= set(
            row["labels"].split(",")
        )
        assert ("cc-by-nc" in row["labels"]) == ("CC BY-NC" in doc["text"])
        assert row["score"] == bool(row["labels"])


def test_license_names_match_at_every_occurrence_but_not_across_documents(spark):
    texts = [
        "MIT-license; mit_LICENSE",
        "the mit",
        "license mit",
        "license",
        "GNU Lesser General Public\nLicense",
    ]
    rows = collect_sorted(scan_licenses(corpus(spark, texts + EDGE_CASE_TEXTS)))
    assert [
        (match["label"], match["first_word"])
        for row in rows
        for match in row["matches"]
    ] == [*(("mit", 0), ("mit", 2), ("lgpl", 1), ("gpl", 2))]
    assert [row["score"] for row in rows] == [1, 0, 0, 0, 1] + [0] * len(
        EDGE_CASE_TEXTS
    )


def test_notice_matching_tolerates_edits_but_requires_key_phrases(spark):
    notice = f"{MIT_GRANT_TEXT} documentation files"
    edited_notice = notice.replace("hereby", "now and hereby").replace(
        "person", "party"
    )
    texts = [
        f"{generate_text(1, 50)} {notice}",
        edited_notice,
        notice.replace("free of charge", "for a charge"),
        MIT_GRANT_TEXT[:70],
        MIT_GRANT_TEXT[11:],
    ]
    rows = collect_sorted(scan_licenses(corpus(spark, texts)))
    assert [row["score"] for row in rows] == [1, 0.95, 0, 0, 0.85]
    assert [[match["first_word"] for match in row["matches"]] for row in rows] == [
        [50],
        [2],
        [],
        [],
        [0],
    ]


def test_match_does_not_require_rarest_template_words(spark):
    template = build_notice_template("own", "a b c d e f g h rare rarest", "a b")
    rows = collect_sorted(
        scan_licenses(
            corpus(spark, ["a b c d e f g h", "a b c d e f g"]), templates=[template]
        )
    )
    assert [row["labels"] for row in rows] == [["own"], []]


@pytest.mark.parametrize(
    "template",
    [LicenseTemplate("none", "..."), build_notice_template("own", "a b c", "b a")],
)
def test_rejects_invalid_template(spark, template):
    with pytest.raises(ValueError):
        scan_licenses(corpus(spark, []), templates=[template])


def reference_matches(words, template_index):
    """Match a template at every start position and return the best match from each run of nearby matches."""
    template, runs = TEMPLATES[template_index], []
    template_words = plain_words(template.text)

    def matches_within_slack(start, offset, length, slack):
        positions = range(max(0, start + offset - slack), start + offset + slack + 1)
        return any(
            words[pos : pos + length] == template_words[offset : offset + length]
            for pos in positions
        )

    def locate_phrase(phrase):
        return next(
            (pos, len(phrase))
            for pos in range(len(template_words))
            if template_words[pos : pos + len(phrase)] == phrase
        )

    phrase_spans = [
        locate_phrase(plain_words(phrase)) for phrase in template.key_phrases
    ]
    for start in range(
        -len(template_words) - template.slack, len(words) + template.slack
    ):
        n_fuzzy, n_exact = (
            sum(
                matches_within_slack(start, pos, 1, slack)
                for pos in range(len(template_words))
            )
            for slack in (template.slack, 0)
        )
        if n_fuzzy / len(template_words) >= template.coverage and all(
            matches_within_slack(start, *span, template.slack) for span in phrase_spans
        ):
            if not runs or start - runs[-1][-1][2] > template.slack:
                runs.append([])
            runs[-1].append((-n_fuzzy, -n_exact, start))
    return [
        (max(0, start), template_index, -negated_count / len(template_words))
        for negated_count, _, start in map(min, runs)
    ]


def test_edited_notices_match_brute_force_reference(spark):
    rng = random.Random(0)

    def generate_edited_notice(template):
        words = template.text.split()
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(2)] = rng.choices(
                ["zork", "the", "of"], k=rng.randrange(3)
            )
        return " ".join([generate_text(rng.random(), rng.randrange(4)), *words])

    # Build synthetic notices by randomly deleting, inserting and replacing template words.
    texts = [
        " ".join(map(generate_edited_notice, rng.choices(TEMPLATES[-9:], k=2)))
        for _ in range(120)
    ]
    rows = collect_sorted(scan_licenses(corpus(spark, texts)))
    for row, words in zip(rows, map(plain_words, texts), strict=True):
        expected = sorted(
            match
            for template_index in range(len(TEMPLATES))
            for match in reference_matches(words, template_index)
        )
        assert [
            (match["first_word"], match["template"], match["coverage"])
            for match in row["matches"]
        ] == expected
    assert sum(0 < row["score"] < 1 for row in rows) > 10
