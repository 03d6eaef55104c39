"""Column expressions for HTML stripping, salary model tokenization and text normalization."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace: the characters that ``\s`` matches in Spark's regular expressions.
WHITE_SPACE = " \t\n\x0b\f\r"


def strip_html(content: Column) -> Column:
    """Remove each span from ``<`` to the next ``>``, preserving HTML entities and script text.

    The simple pattern scans to the end of the text for every ``<`` after the last ``>``, which is quadratic.
    Such texts use a slower pattern whose second branch captures and preserves the unclosed tail in one match.
    """
    has_unclosed_tail = F.substring_index(content, ">", -1).contains("<")
    stripped_with_tail = F.regexp_replace(content, r"(?s)<[^>]*>|(<.*)", "$1")
    return F.when(has_unclosed_tail, stripped_with_tail).otherwise(
        F.regexp_replace(content, r"<[^>]*>", "")
    )


def is_blank(text: Column) -> Column:
    """Check whether text is empty or only ASCII whitespace; return null for null input."""
    return F.rtrim(text, F.lit(WHITE_SPACE)) == ""


def shows_no_text(content: Column) -> Column:
    """Check whether :func:`strip_html` would return blank text, stopping at the first visible character."""
    return content.rlike(r"^(?:\s++|<[^>]*+>)*+\z")


def model_tokens(text: Column) -> Column:
    """Tokenize text for the salary models by lowercasing it and splitting on each whitespace character.

    Leading and interior empty tokens are kept, trailing ones are dropped, and an empty string yields one
    empty token. Equivalent to ``pyspark.ml.feature.Tokenizer``, except that nulls propagate.
    """
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(is_blank(text), F.array().cast("array<string>"))
        .otherwise(F.split(F.rtrim(F.lower(text), F.lit(WHITE_SPACE)), r"\s"))
    )


def lower_and_split(text: Column) -> Column:
    """Lowercase text and split it on whitespace. The result may contain empty tokens."""
    return F.split(F.lower(text), r"\s")


def word_count(lower_text: Column, word: str) -> Column:
    """Count whole-token occurrences of ``word`` in text that is already lowercased."""
    token_pattern = rf"(?<!\S){literal_pattern(word)}(?!\S)"
    return F.when(
        lower_text.contains(word), F.regexp_count(lower_text, F.lit(token_pattern))
    ).otherwise(0)


def without(
    tokens: Column, stop_words: Collection[str], *, lower_tokens: bool = False
) -> Column:
    """Remove stop words, preserving token order and duplicates. ``stop_words`` must be lowercase."""
    sorted_stop_words = sorted(stop_words)
    return F.filter(
        tokens,
        lambda token: ~(F.lower(token) if lower_tokens else token).isin(
            sorted_stop_words
        ),
    )


def normalize_whitespace(text: Column) -> Column:
    """Collapse consecutive whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def tokenize_with_punctuation(document: Column) -> Column:
    """Split text into alphanumeric tokens, with every other non-space character as a separate token."""
    return F.regexp_extract_all(document, F.lit(r"[\p{L}\p{N}]++|[^ ]"), 0)


def tokenize_alphabetic(document: Column) -> Column:
    """Tokenize like :func:`tokenize_with_punctuation`, stripping non-letters and dropping empty tokens."""
    return F.regexp_extract_all(
        F.regexp_replace(document, r"\p{N}+", ""), F.lit(r"\p{L}+"), 0
    )


def normalize_name(text: Column) -> Column:
    """Trim and lowercase a name for comparison; return null if the result is empty."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def skill_set(tags: Column) -> Column:
    """Normalize tags as in :func:`normalize_name` and deduplicate them; return an empty array if there are none."""
    names = F.transform(tags, lambda tag: F.lower(F.trim(tag)))
    return F.coalesce(
        F.array_distinct(F.filter(names, lambda name: name != "")), F.array()
    )


def literal_pattern(text: str) -> str:
    """Escape ``text`` for literal matching in a regular expression."""
    return "".join(ch if ch.isalnum() or not ch.isascii() else "\\" + ch for ch in text)
