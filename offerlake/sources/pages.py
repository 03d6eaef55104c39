"""Read and validate feed responses, extract their offers, and detect missing pages."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, time, timezone
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.feeds import Feed
from offerlake.functions.page_bodies import limit_body_batch_size, split_body
from offerlake.functions.times import utc_day
from offerlake.operators.pinned import MaterializedRows
from offerlake.scratch import materialize
from offerlake.sources.lake import Days

PAGE_KEY = ["feed", "fetch_day", "page_no"]
RESPONSE_ORDER = ["fetched_at", "response_id"]
HTTP_OK = 200
_POSITION_BITS = 32
_PAGES_PER_BLOCK = 4096


class PageSource(Protocol):
    """Interface for a source of feed responses, with one row per page request."""

    def answers(self, feeds: Sequence[Feed], days: Days) -> DataFrame:
        """Return rows of ``feed, fetch_day, page_no, response_id, fetched_at, status, body``.

        The rows may be read more than once, so they must come from stored data.
        """


@dataclass(frozen=True)
class LoggedPages:
    """A page source that replays logged responses. ``fetch_day`` defaults to the UTC date of ``fetched_at``."""

    log: DataFrame

    def answers(self, feeds: Sequence[Feed], days: Days) -> DataFrame:
        log = self.log.filter(F.col("feed").isin([feed.name for feed in feeds]))
        if days and "fetch_day" not in log.columns:
            # A range filter on the stored column is pushed down to the scan; a filter on the derived day is not.
            start_time = datetime.combine(min(days), time.min, timezone.utc)
            end_time = datetime.combine(max(days), time.max, timezone.utc)
            log = log.filter(F.col("fetched_at").between(start_time, end_time))
        return with_fetch_day(log).filter(F.col("fetch_day").isin(list(days)))


def with_fetch_day(responses: DataFrame) -> DataFrame:
    """Add ``fetch_day`` as the UTC date of ``fetched_at`` unless the column already exists."""
    if "fetch_day" in responses.columns:
        return responses
    return responses.withColumn("fetch_day", utc_day(F.col("fetched_at")))


def check_answers(responses: DataFrame) -> DataFrame:
    """Validate responses, replacing ``body`` with ``results`` (if valid) or ``problem`` (if invalid).

    A response is valid if its status is 200 and its body is a JSON object with a ``results`` array.
    ``results`` holds the raw JSON text of each object, and null for any other element.
    """
    status = F.col("status")
    parsed = responses.withColumn(
        "split", split_body(F.when(status == HTTP_OK, F.coalesce("body", F.lit(""))))
    )
    error_reason = (
        F.when(status.isNull(), "no answer")
        .when(status != HTTP_OK, F.concat(F.lit("HTTP status "), status.cast("string")))
        .otherwise(F.col("split.problem"))
    )
    return parsed.withColumns(
        {"results": F.col("split.results"), "problem": error_reason}
    ).drop("body", "split")


def materialize_validated_responses(responses: DataFrame) -> MaterializedRows:
    """Run :func:`check_answers` once and materialize the result."""
    with limit_body_batch_size(responses.sparkSession):
        return MaterializedRows(check_answers(responses))


def get_rejected_responses(validated: DataFrame) -> DataFrame:
    """Return the distinct invalid responses with their rejection reasons."""
    rejected = validated.filter(F.col("problem").isNotNull())
    return rejected.select(
        *PAGE_KEY, "response_id", "fetched_at", "status", "problem"
    ).distinct()


def get_latest_valid_responses(validated: MaterializedRows) -> DataFrame:
    """Return each page's latest valid response without shuffling its offers. Newer invalid responses are ignored."""
    return validated.latest(PAGE_KEY, RESPONSE_ORDER, among=F.col("problem").isNull())


def explode_page_offers(pages: DataFrame) -> DataFrame:
    """Explode each page's ``results`` into one row per JSON object.

    ``record_id`` packs the page number and position into one integer that preserves their sort order.
    """
    elements = pages.select(
        *PAGE_KEY, "response_id", F.posexplode("results").alias("index", "offer")
    )
    record_id = (
        F.shiftleft(F.col("page_no").cast("bigint"), _POSITION_BITS)
        + F.col("index")
        + 1
    )
    return elements.filter(F.col("offer").isNotNull()).select(
        "feed", "fetch_day", record_id.alias("record_id"), "response_id", "offer"
    )


def unpack_record_id(record_id: Column) -> list[Column]:
    """Unpack the ``record_id`` of an offer landed from a page into ``page_no`` and ``position``."""
    return [
        F.shiftright(record_id, _POSITION_BITS).cast("int").alias("page_no"),
        record_id.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int").alias("position"),
    ]


def count_page_outcomes(responses: DataFrame) -> DataFrame:
    """Count ``http_errors``, ``bad_bodies`` and ``good`` responses per requested page and day."""
    is_http_ok = F.col("is_ok")
    is_valid = F.col("is_good")
    deduplicated = (
        check_answers(with_fetch_day(responses))
        .select(
            *PAGE_KEY,
            "response_id",
            F.col("status").eqNullSafe(HTTP_OK).alias("is_ok"),
            F.col("results").isNotNull().alias("is_good"),
        )
        .distinct()
    )
    outcomes = deduplicated.groupBy(*PAGE_KEY).agg(
        F.count_if(~is_http_ok).alias("http_errors"),
        F.count_if(is_http_ok & ~is_valid).alias("bad_bodies"),
        F.count_if(is_valid).alias("good"),
    )
    with limit_body_batch_size(responses.sparkSession):
        return materialize(outcomes)


def find_missing_pages(responses: DataFrame) -> DataFrame:
    """Return the pages with no valid response for each feed and day, up to the last page requested."""
    outcomes = count_page_outcomes(responses).filter(F.col("page_no") >= 1)
    last_pages = outcomes.groupBy("feed", "fetch_day").agg(
        F.max("page_no").cast("bigint").alias("last")
    )
    # Generate page numbers in blocks so that no task builds a whole day's pages as a single array.
    blocks = last_pages.withColumn(
        "first", F.explode(F.sequence(F.lit(1), "last", F.lit(_PAGES_PER_BLOCK)))
    )
    page_numbers = F.sequence(
        "first", F.least("last", F.col("first") + _PAGES_PER_BLOCK - 1)
    ).cast("array<int>")
    expected = blocks.repartition("feed", "fetch_day", "first").withColumn(
        "page_no", F.explode(page_numbers)
    )
    return expected.select(*PAGE_KEY).join(
        outcomes.filter(F.col("good") > 0), PAGE_KEY, "left_anti"
    )
