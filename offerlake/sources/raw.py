"""The raw zone: offers stored as JSON, with all source fields preserved.

Each line that this library lands is ``{"_record_id": ..., "_response_id": ..., "_offer": {...}}``,
where the record id is the offer's position in ingestion order. Files written to a day's partition by
other tools may instead hold offers without this envelope, as one JSON array or as JSON Lines.

Streaming jobs store their data in a table keyed by page instead, so a newer response upserts one page
rather than overwriting the whole day. The readers here load each feed and day from whichever store has it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.feeds import FEEDS, Feed
from offerlake.functions.json_values import (
    UNLIMITED_LENGTH_OPTIONS,
    as_integer,
    as_string,
)
from offerlake.functions.times import day_key
from offerlake.sources.keyed_table import KeyedTable
from offerlake.sources.lake import RAW_OFFERS, Days, Lake, WriteResult
from offerlake.sources.pages import RESPONSE_ORDER, PAGE_KEY, explode_page_offers

_ENVELOPE_FIELDS = {
    "record_id": "_record_id",
    "response_id": "_response_id",
    "offer": "_offer",
}
_PAGE_SCHEMA = "feed string, fetch_day date, page_no int, response_id bigint, fetched_at timestamp, results array<string>"


def streamed_pages_table(lake: Lake) -> KeyedTable:
    """Return the table of each streamed page's latest valid response, with one segment per day and feed."""
    segment = F.concat(day_key(F.col("fetch_day")), "feed")
    return KeyedTable(
        lake.spark,
        f"{lake.root}/raw/job_pages",
        _PAGE_SCHEMA,
        key=F.struct(*PAGE_KEY),
        order=RESPONSE_ORDER,
        segment=segment,
    )


def list_landed_days(lake: Lake) -> list[date]:
    """List the days that have data in the raw zone."""
    return sorted(
        {
            *lake.stored_days(RAW_OFFERS),
            *(day for feed in FEEDS for day in _get_streamed_days(lake, feed)),
        }
    )


def land_offers(
    lake: Lake, offers: DataFrame, days: Days, feeds: Sequence[Feed]
) -> WriteResult:
    """Overwrite the given days in the raw zone with rows of ``feed, fetch_day, record_id, response_id, offer``."""
    if any(_get_streamed_days(lake, feed, days) for feed in feeds):
        raise ValueError(
            f"these days of {lake.root} are kept by a stream; give batch jobs their own lake root"
        )
    return lake.replace(RAW_OFFERS.as_text(), _to_json_lines(offers), days, feeds)


def land_records(lake: Lake, feed: Feed, records: DataFrame) -> WriteResult:
    """Write one feed's numbered records to the raw zone, overwriting the day partitions they cover."""
    offer = F.struct(F.col("source_id").alias("id"), *feed.members)
    lines = records.select(
        F.lit(feed.name).alias("feed"), "fetch_day", "record_id", offer.alias("offer")
    )
    return lake.replace(
        RAW_OFFERS, lines.withColumnsRenamed(_ENVELOPE_FIELDS), None, [feed]
    )


def read_records(
    lake: Lake, feed: Feed, days: Days, *, multi_line: bool = False
) -> DataFrame:
    """Read one feed's raw offers as typed records. Missing fields and fields of the wrong type are null.

    Malformed JSON fails the job rather than dropping offers. Offers without an envelope are numbered in
    read order. ``multi_line`` parses each file as one JSON value, which limits parallelism to one task per file.
    """
    field_names = ["id", *feed.members]
    fields_ddl = ", ".join(f"{name} variant" for name in field_names)
    # With an array schema, a line that holds a single object is parsed as a one-element array.
    schema = (
        f"array<struct<_record_id bigint, _offer struct<{fields_ddl}>, {fields_ddl}>>"
    )
    streamed_days = _get_streamed_days(lake, feed, days)
    raw_json = lake.read(
        RAW_OFFERS.as_text(multi_line), set(days) - streamed_days, [feed]
    )
    if streamed_days:
        raw_json = raw_json.unionByName(
            _to_json_lines(_read_streamed_offers(lake, feed, streamed_days))
        )
    parsed = F.from_json(
        "value", schema, UNLIMITED_LENGTH_OPTIONS | {"mode": "FAILFAST"}
    )
    lines = raw_json.select("fetch_day", F.explode(parsed).alias("line")).filter(
        F.col("line").isNotNull()
    )

    line = F.col("line")
    flattened = lines.select(
        "fetch_day",
        F.coalesce(line["_record_id"], F.monotonically_increasing_id() + 1).alias(
            "record_id"
        ),
        *(
            F.coalesce(line["_offer"][name], line[name]).alias(name)
            for name in field_names
        ),
    )
    return flattened.select(
        "record_id",
        "fetch_day",
        as_integer(F.col("id")).alias("source_id"),
        *(convert(F.col(name)).alias(name) for name, convert in feed.members.items()),
    )


def read_landed_offers(
    lake: Lake, feeds: Sequence[Feed], days: Days | None = None
) -> DataFrame:
    """Read landed offers as JSON text and add a ``title`` column."""
    titles = [
        F.when(
            F.col("feed") == feed.name,
            as_string(
                F.from_json(
                    "offer", f"{feed.title_member} variant", UNLIMITED_LENGTH_OPTIONS
                )[feed.title_member]
            ),
        )
        for feed in feeds
    ]
    offers = lake.read(RAW_OFFERS, days, feeds).withColumnsRenamed(
        {stored_name: name for name, stored_name in _ENVELOPE_FIELDS.items()}
    )
    for feed in feeds:
        if streamed_days := _get_streamed_days(lake, feed, days):
            is_not_streamed = (F.col("feed") != feed.name) | ~F.col("fetch_day").isin(
                list(streamed_days)
            )
            offers = offers.filter(is_not_streamed).unionByName(
                _read_streamed_offers(lake, feed, streamed_days)
            )
    return offers.withColumn("title", F.coalesce(*titles))


def _to_json_lines(offers: DataFrame) -> DataFrame:
    """Build each envelope by string concatenation, so the offer's numbers and escapes are not re-serialized."""
    ids_json = F.to_json(
        F.struct(
            *(
                F.col(name).alias(_ENVELOPE_FIELDS[name])
                for name in ("record_id", "response_id")
            )
        )
    )
    line = F.concat(
        F.rtrim(ids_json, F.lit("}")),
        F.lit(f',"{_ENVELOPE_FIELDS["offer"]}":'),
        "offer",
        F.lit("}"),
    )
    return offers.select(line.alias("value"), "feed", "fetch_day")


def _get_streamed_days(lake: Lake, feed: Feed, days: Days | None = None) -> set[date]:
    streamed_days = {
        date.fromisoformat(name[:8])
        for name in streamed_pages_table(lake).segments()
        if name[8:] == feed.name
    }
    return streamed_days if days is None else streamed_days & set(days)


def _read_streamed_offers(lake: Lake, feed: Feed, days: Days) -> DataFrame:
    return explode_page_offers(
        streamed_pages_table(lake).read({f"{day:%Y%m%d}{feed.name}" for day in days})
    )
