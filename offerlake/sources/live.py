"""Fetch feed pages over HTTP on the executors, logging every response before it is processed."""

from __future__ import annotations

import http.client
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.feeds import FEEDS, Feed
from offerlake.files import Manifest
from offerlake.scratch import materialize, materialize_table
from offerlake.sources.feed_source import (
    RESPONSE_SCHEMA,
    FORMAT,
    PAGES_PER_BATCH,
    register_feed_source,
)
from offerlake.sources.lake import PAGE_LOG, Days, Lake
from offerlake.sources.pages import PAGE_KEY, check_answers

Response = tuple[int | None, str | None]
Transport = Callable[[str, Mapping[str, str], float], Response]

# HTTP statuses that feeds return for a page past their last one.
_PAGE_NOT_FOUND_STATUSES = [400, 404, 410]
_MAX_PAGE_NUMBER = 2**31 - 1
_MAX_PAGES_PER_ROUND = 65_536


class Requester(Protocol):
    """Interface for requesting feed pages. Only the ``feeds`` listed in ``reachable`` are requested."""

    feeds: Sequence[Feed]
    reachable: Sequence[str]
    retry_delay: float

    def request(self, pages: DataFrame, attempt: int) -> DataFrame:
        """Add ``fetched_at, status, body`` to each row of ``feed, fetch_day, page_no``."""

    def request_range(
        self, spark: SparkSession, feed: str, day: date, after_page: int, last_page: int
    ) -> DataFrame:
        """Make the first attempt at a range of pages, returning the same columns as :meth:`request`."""

    def known_pages(self, feed: str, day: date) -> int:
        """Return the last page known to exist, regardless of earlier pages' responses, or 0 if unknown."""


def http_get(url: str, headers: Mapping[str, str], timeout: float) -> Response:
    """Send a GET request and return its status and body, or ``(None, None)`` on a timeout or connection error.

    Certificates are verified, and the headers are not forwarded on redirects.
    """
    request = urllib.request.Request(url)
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        try:
            response = urllib.request.urlopen(request, timeout=timeout)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode("utf-8", "replace")
    except (OSError, http.client.HTTPException):
        return None, None


@dataclass(frozen=True)
class FeedClient:
    """HTTP client for the feeds. ``addresses`` maps a feed's name to its URL.

    ``secret`` looks up a token by variable name on the executor at request time, so the token never
    appears in a query plan, closure or log. ``connections`` limits the number of concurrent requests.
    """

    addresses: Mapping[str, str]
    transport: Transport = http_get
    secret: Callable[[str], str | None] = os.getenv
    timeout: float = 30.0
    retry_delay: float = 5.0
    connections: int = 16
    feeds: Sequence[Feed] = FEEDS

    @property
    def reachable(self) -> list[str]:
        return list(self.addresses)

    def request(self, pages: DataFrame, attempt: int) -> DataFrame:
        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, PAGES_PER_BATCH):
                    yield self._answered(batch.slice(start, PAGES_PER_BATCH))

        return pages.repartition(self.connections, *PAGE_KEY).mapInArrow(
            fetch_partition, RESPONSE_SCHEMA
        )

    def request_range(
        self, spark: SparkSession, feed: str, day: date, after_page: int, last_page: int
    ) -> DataFrame:
        self.register(spark)
        return spark.read.format(FORMAT).load(
            feed=feed, day=day, after_page=after_page, last_page=last_page
        )

    def known_pages(self, feed: str, day: date) -> int:
        return 0

    def register(self, spark: SparkSession) -> None:
        """Register these feeds as the ``job_feed`` data source; see :mod:`~offerlake.sources.feed_source`."""
        register_feed_source(spark, self._answered, self.connections)

    def get(self, feed_name: str, page_no: int) -> Response:
        """Fetch a single page from a feed."""
        feed = next(feed for feed in self.feeds if feed.name == feed_name)
        base_url = self.addresses[feed.name]
        query = urllib.parse.urlencode([*feed.query, ("page", page_no)])
        url = f"{base_url}{'&' if '?' in base_url else '?'}{query}"
        if feed.token_variable is None:
            return self.transport(url, {}, self.timeout)
        token = (self.secret(feed.token_variable) or "").strip()
        if not token or not token.isprintable():
            raise RuntimeError(
                f"{feed.token_variable} holds no usable token on this executor"
            )
        status, body = self.transport(
            url, {"Authorization": f"Token {token}"}, self.timeout
        )
        return status, body and body.replace(token, "[token]")

    def _answered(self, pages: pa.RecordBatch) -> pa.RecordBatch:
        responses = [
            (*self.get(page["feed"], page["page_no"]), datetime.now(timezone.utc))
            for page in pages.to_pylist()
        ]
        statuses, bodies, timestamps = zip(*responses)
        return (
            pages.append_column(
                "fetched_at", pa.array(timestamps, pa.timestamp("us", "UTC"))
            )
            .append_column("status", pa.array(statuses, pa.int32()))
            .append_column("body", pa.array(bodies, pa.string()))
        )


def build_feed_client(
    spark: SparkSession, transport: Transport = http_get
) -> FeedClient:
    """Build a client for the feeds whose URL is configured in ``spark.offerlake.address.<feed>``."""
    urls = {
        feed.name: spark.conf.get(f"spark.offerlake.address.{feed.name}", None)
        for feed in FEEDS
    }
    return FeedClient({name: url for name, url in urls.items() if url}, transport)


def fetch_pages(lake: Lake, client: Requester, pages: DataFrame) -> DataFrame:
    """Fetch the given ``feed, fetch_day, page_no`` rows, retrying failed requests once.

    Every response is appended to the lake's page log. The result has one row per request, with its
    ``attempt``, ``fetched_at``, ``status``, ``problem`` (null if valid) and number of ``results``.
    """
    return _fetch_with_retries(lake, client, client.request(pages.select(*PAGE_KEY), 1))


@dataclass(frozen=True)
class LivePages:
    """A page source that crawls the live feeds in rounds of consecutive pages.

    A feed ends at ``last_page``, or when a round has no offers and its last page returns either a valid
    empty response or a "page not found" status. Any other round without offers is treated as an outage and
    fails the job. Within the client's ``known_pages``, however, such a round is only a gap: its responses
    are logged and the crawl continues. A feed that never returns a valid response always fails.
    Feeds only serve current data, so only the latest day is fetched; earlier days come from the page log.

    Rounds start at ``pages_per_wave`` and grow to half the pages read, so a long feed needs few Spark jobs.
    Once a round's responses are logged, its last page is committed to the lake as the feed's offset. An
    interrupted crawl resumes from the offsets; rerunning a completed day starts from the first page.
    """

    lake: Lake
    client: Requester
    pages_per_wave: int = 64
    last_page: int | None = None

    def answers(self, feeds: Sequence[Feed], days: Days) -> DataFrame:
        unreachable = [
            feed.name for feed in feeds if feed.name not in self.client.reachable
        ]
        if unreachable:
            raise ValueError(f"no address was given for the feeds {unreachable}")
        if days:
            offsets = Manifest(
                self.lake.spark, f"{self.lake.root}/state/crawl/{max(days):%Y%m%d}"
            )
            for feed in feeds:
                self._read_feed(feed, max(days), offsets)
            offsets.update({feed.name: 0 for feed in feeds})
        return self.lake.read(PAGE_LOG, days, feeds)

    def _read_feed(self, feed: Feed, day: date, offsets: Manifest) -> None:
        is_end = (F.col("results") == 0) | F.col("status").isin(
            _PAGE_NOT_FOUND_STATUSES
        )
        last_page_is_end = F.max_by(is_end, F.struct("page_no", "attempt"))
        offset = offsets.read().get(feed.name, 0)
        last_known_page = self.client.known_pages(feed.name, day)
        has_valid_response = offset > 0
        for start_offset, end_offset in self._waves(offset):
            requests = self.client.request_range(
                self.lake.spark, feed.name, day, start_offset, end_offset
            )
            outcomes = _fetch_with_retries(self.lake, self.client, requests)
            max_offers, errors, has_ended = outcomes.agg(
                F.max("results"), F.collect_set("problem"), last_page_is_end
            ).first()
            has_valid_response |= max_offers is not None
            should_continue = max_offers or (
                end_offset <= last_known_page and end_offset != self.last_page
            )
            if not should_continue and not (has_ended and has_valid_response):
                reasons = ", ".join(sorted(errors))
                raise RuntimeError(
                    f"the {feed.name} feed failed from page {start_offset + 1} on: {reasons}"
                )
            if has_valid_response:
                offsets.update(
                    {feed.name: end_offset if should_continue else _MAX_PAGE_NUMBER}
                )
            if not should_continue:
                return

    def _waves(self, offset: int) -> Iterator[tuple[int, int]]:
        """Yield the start (exclusive) and end (inclusive) page offsets of each round after ``offset``."""
        max_page = self.last_page or _MAX_PAGE_NUMBER
        while offset < max_page:
            size = min(
                max(self.pages_per_wave, min(offset // 2, _MAX_PAGES_PER_ROUND)),
                max_page - offset,
            )
            yield offset, offset + size
            offset += size


def _fetch_with_retries(
    lake: Lake, client: Requester, requests: DataFrame
) -> DataFrame:
    outcomes = _log_responses(lake, requests, 1)
    failed = outcomes.filter(F.col("problem").isNotNull())
    if failed.isEmpty():
        return outcomes
    time.sleep(client.retry_delay)
    return outcomes.unionByName(
        _log_responses(lake, client.request(failed.select(*PAGE_KEY), 2), 2)
    )


def _log_responses(lake: Lake, requests: DataFrame, attempt: int) -> DataFrame:
    # Materialize immediately: recomputing these rows would resend the requests.
    responses = materialize_table(
        requests.withColumn(
            "response_id", F.xxhash64(*PAGE_KEY, "fetched_at", F.lit(attempt))
        )
    )
    lake.append(PAGE_LOG, responses.rows)
    outcome_cols = [
        "fetched_at",
        "status",
        "problem",
        F.array_size("results").alias("results"),
    ]
    outcomes = materialize(
        check_answers(responses.rows).select(
            *PAGE_KEY, F.lit(attempt).alias("attempt"), *outcome_cols
        )
    )
    responses.discard()
    return outcomes
