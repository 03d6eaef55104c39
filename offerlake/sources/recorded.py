"""Replay recorded page responses to dry-run a fetch or reproduce an incident without calling the feeds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from http import HTTPStatus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.feeds import FEEDS, Feed
from offerlake.operators.ranking import latest
from offerlake.sources.pages import PAGE_KEY

_FEED_DAY_KEYS = ["feed", "fetch_day"]


@dataclass(frozen=True)
class ReplayRequester:
    """A requester that joins requests to ``replies(reply_id, feed, fetch_day, page_no, attempt, status, body)``.

    If a request matches several replies, the one with the highest ``reply_id`` is used. An unmatched request
    gets a null status and body, as after a timeout. The recording is assumed to cover the whole feed, so
    pages past the last one recorded for a feed and day return 404.
    """

    replies: DataFrame
    feeds: Sequence[Feed] = FEEDS
    retry_delay: float = 0.0

    @property
    def reachable(self) -> list[str]:
        return [feed.name for feed in self.feeds]

    def request(self, pages: DataFrame, attempt: int) -> DataFrame:
        # Filter first so that only the responses for the requested pages are ranked.
        matched = self.replies.filter(F.col("attempt") == attempt).join(
            pages, PAGE_KEY, "left_semi"
        )
        # Small enough to broadcast: one row per feed and calendar day.
        last_pages = F.broadcast(
            self.replies.groupBy(*_FEED_DAY_KEYS).agg(
                F.max("page_no").alias("last_page")
            )
        )
        responses = pages.join(
            latest(matched, PAGE_KEY, ["reply_id"]), PAGE_KEY, "left"
        ).join(last_pages, _FEED_DAY_KEYS, "left")
        status = F.when(
            F.col("page_no") > F.col("last_page"), HTTPStatus.NOT_FOUND.value
        ).otherwise(F.col("status"))
        return responses.select(
            *PAGE_KEY,
            F.current_timestamp().alias("fetched_at"),
            status.alias("status"),
            "body",
        )

    def request_range(
        self, spark: SparkSession, feed: str, day: date, after_page: int, last_page: int
    ) -> DataFrame:
        pages = spark.range(after_page + 1, last_page + 1).select(
            F.lit(feed), F.lit(day), F.col("id").cast("int")
        )
        return self.request(pages.toDF(*PAGE_KEY), 1)

    def known_pages(self, feed: str, day: date) -> int:
        recorded = self.replies.filter(
            (F.col("feed") == feed) & (F.col("fetch_day") == day)
        )
        return recorded.agg(F.max("page_no")).first()[0] or 0
