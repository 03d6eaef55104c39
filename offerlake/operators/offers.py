"""Normalize feed records into canonical offers and deduplicate them to the latest version of each."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.feeds import FEEDS, Feed
from offerlake.functions.places import COUNTRY_KEYWORDS, Keywords, country_of
from offerlake.functions.text import strip_html
from offerlake.functions.times import parse_iso_time, to_utc_ntz
from offerlake.operators.ranking import latest

CANONICAL_COLUMNS = [
    "date",
    "name",
    "location",
    "tags",
    "company",
    "content",
    "_id",
    "description",
]

# Sort columns that order offers with the same ID from earliest to latest ingested.
INGESTION_ORDER = ["fetch_day", "feed", "record_id"]


def union_feeds(
    read_feed: Callable[[Feed], DataFrame], feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Union the feeds' records under a common schema, without deduplication.

    ``published`` and ``place`` still hold the feed's raw text.
    """

    def select_common_columns(feed: Feed) -> DataFrame:
        renamed_cols = [column.alias(name) for name, column in feed.project().items()]
        metadata_cols = [
            F.lit(feed.name).alias("feed"),
            "record_id",
            "fetch_day",
            "source_id",
        ]
        return read_feed(feed).select(*metadata_cols, *renamed_cols)

    return reduce(DataFrame.unionByName, map(select_common_columns, feeds))


def normalize(records: DataFrame, keywords: Keywords = COUNTRY_KEYWORDS) -> DataFrame:
    """Add the UTC ``date``, the ``_id``, the country as ``location`` and the plain-text ``description``."""
    with_date = records.withColumn("date", parse_iso_time(F.col("published")))
    return with_date.withColumns(
        {
            "_id": offer_id(F.col("date"), F.col("name")),
            "location": country_of(F.col("place"), keywords),
            "description": strip_html(F.col("content")),
        }
    )


def format_offers(
    read_feed: Callable[[Feed], DataFrame],
    feeds: Sequence[Feed] = FEEDS,
    keywords: Keywords = COUNTRY_KEYWORDS,
) -> DataFrame:
    """Return one canonical offer per record. Requires no shuffle and supports streaming DataFrames."""
    offers = normalize(union_feeds(read_feed, feeds), keywords)
    return offers.select(
        "feed", "record_id", "fetch_day", "source_id", *CANONICAL_COLUMNS
    )


def offer_id(published: Column, title: Column) -> Column:
    """Build an ID from the UTC timestamp's digits and the title's ASCII alphanumerics; null if either is null.

    The ID ignores formatting, case and UTC offset, so it is stable across days and feeds. It excludes
    the company, so different offers can collide.
    """
    text = F.concat(to_utc_ntz(published).cast("string"), title)
    return F.lower(F.regexp_replace(text, r"\P{Alnum}+", ""))


def offer_key() -> Column:
    """Return an offer's unique key in the search table: its ID, falling back to its ingestion metadata."""
    return F.coalesce(F.col("_id"), F.concat_ws("/", *INGESTION_ORDER))


def get_latest_offers(offers: DataFrame) -> DataFrame:
    """Return the most recently ingested offer for each ID, plus all offers without an ID."""
    return latest(offers, [offer_key()], INGESTION_ORDER)
