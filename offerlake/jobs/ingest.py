"""Ingest feed pages into the raw zone."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.feeds import FEEDS, Feed
from offerlake.functions.times import utc_day
from offerlake.scratch import materialize
from offerlake.sources.lake import (
    PAGE_LOG,
    REJECTED_RESPONSES,
    Days,
    Lake,
    collect_fetch_days,
)
from offerlake.sources.live import Requester, fetch_pages
from offerlake.sources.pages import (
    PAGE_KEY,
    LoggedPages,
    PageSource,
    get_latest_valid_responses,
    find_missing_pages,
    unpack_record_id,
    explode_page_offers,
    materialize_validated_responses,
    get_rejected_responses,
)
from offerlake.sources.raw import land_offers, read_landed_offers

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    """Counts of ingested offers and rejected responses."""

    offers: int
    rejected_answers: int


def land_pages(
    lake: Lake, source: PageSource, days: Days, feeds: Sequence[Feed] = FEEDS
) -> IngestResult:
    """Overwrite the raw partitions for ``feeds`` and ``days`` with offers from each page's latest valid response.

    Invalid responses do not fail the job. They are written to the rejected responses table with a reason.
    """
    validated = materialize_validated_responses(source.answers(feeds, days))
    landed = land_offers(
        lake, explode_page_offers(get_latest_valid_responses(validated)), days, feeds
    )
    rejected = lake.replace(
        REJECTED_RESPONSES, get_rejected_responses(validated.rows), days, feeds
    )
    validated.discard()
    if rejected.rows:
        log.warning(
            "%d answers were rejected; see %s",
            rejected.rows,
            lake.path(REJECTED_RESPONSES),
        )
    return IngestResult(landed.rows, rejected.rows)


def fetch_missing_pages(
    lake: Lake, client: Requester, responses: DataFrame
) -> DataFrame:
    """Fetch pages with no valid response in ``responses`` and append the results to the page log.

    Returns one row per page with the outcome of its last request. Pages from a feed with no URL have
    zero attempts and are marked ``unreachable``. Re-ingest the affected days to load the recovered
    offers into the raw zone. Feeds serve only current data, so a page fetched after its original fetch
    day is flagged ``recovered_late`` and may list different offers than it did that day.
    """
    missing_pages = find_missing_pages(
        responses.filter(F.col("feed").isin([feed.name for feed in client.feeds]))
    )
    has_url = F.col("feed").isin(list(client.reachable))
    requests = fetch_pages(lake, client, missing_pages.filter(has_url))
    is_late = F.col("problem").isNull() & (
        utc_day(F.col("fetched_at")) > F.col("fetch_day")
    )
    last_attempt = F.max_by(
        F.struct("status", "problem", "results", is_late.alias("recovered_late")),
        "attempt",
    ).alias("last")
    requested_pages = requests.groupBy(*PAGE_KEY).agg(
        F.max("attempt").alias("attempts"), last_attempt
    )
    unreachable_defaults = {
        "attempts": F.lit(0),
        "problem": F.lit("unreachable"),
        "recovered_late": F.lit(False),
    }
    return requested_pages.select(*PAGE_KEY, "attempts", "last.*").unionByName(
        missing_pages.filter(~has_url).withColumns(unreachable_defaults),
        allowMissingColumns=True,
    )


def recover_pages(lake: Lake, client: Requester, days: Days) -> DataFrame:
    """Fetch pages missing from the page log for ``days`` and re-ingest the days with recovered pages.

    Returns the output of :func:`fetch_missing_pages` with an ``offers_landed`` count for each page.
    """
    outcomes = materialize(fetch_missing_pages(lake, client, lake.read(PAGE_LOG, days)))
    recovered_days = collect_fetch_days(outcomes.filter(F.col("problem").isNull()))
    if recovered_days:
        land_pages(
            lake,
            LoggedPages(lake.read(PAGE_LOG, recovered_days)),
            recovered_days,
            client.feeds,
        )
    landed = read_landed_offers(lake, client.feeds, recovered_days).select(
        "feed", "fetch_day", *unpack_record_id(F.col("record_id"))
    )
    counts = landed.groupBy(*PAGE_KEY).agg(F.count("*").alias("offers_landed"))
    return outcomes.join(counts, PAGE_KEY, "left").fillna(0, ["offers_landed"])
