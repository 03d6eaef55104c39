"""Streaming queries that incrementally update the lake zones and the search table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offerlake.feeds import FEEDS
from offerlake.jobs.daily import index_offers
from offerlake.models.saved import load_model, with_predictions
from offerlake.operators.lookup import join_on
from offerlake.session import cached, ensure_parallelism
from offerlake.sources.lake import (
    COMBINED_OFFERS,
    FORMATTED_OFFERS,
    PAGE_LOG,
    REJECTED_RESPONSES,
    Lake,
    collect_fetch_days,
)
from offerlake.sources.pages import (
    check_answers,
    get_rejected_responses,
    with_fetch_day,
)
from offerlake.sources.raw import streamed_pages_table
from offerlake.streaming.runner import StreamRunner


def land_responses(
    lake: Lake, responses: DataFrame, runner: StreamRunner
) -> StreamingQuery:
    """Upsert the latest valid response for each page into the raw zone, regardless of arrival order.

    Each micro-batch is appended to the page log, and only its own responses are parsed. Valid responses
    are upserted by page and rejected ones are appended unless already recorded, so replays are safe.
    """

    def land_batch(batch_df: DataFrame, _batch_id: int) -> None:
        lake.append(PAGE_LOG, batch_df)
        with cached(
            check_answers(ensure_parallelism(batch_df, "response_id"))
        ) as validated:
            streamed_pages_table(lake).merge(
                validated.filter(F.col("problem").isNull())
            )
            rejected = get_rejected_responses(validated)
            existing = lake.read(REJECTED_RESPONSES, collect_fetch_days(rejected))
            lake.append(
                REJECTED_RESPONSES,
                join_on(
                    rejected,
                    existing.select(rejected.columns),
                    rejected.columns,
                    "left_anti",
                ),
            )

    known_feed_responses = with_fetch_day(responses).filter(
        F.col("feed").isin([feed.name for feed in FEEDS])
    )
    return runner.start(known_feed_responses.writeStream.foreachBatch(land_batch))


def append_formatted(
    lake: Lake, offers: DataFrame, runner: StreamRunner
) -> StreamingQuery:
    """Append formatted offers to their feed and day partitions in the formatted zone."""
    return runner.start(lake.append_stream(FORMATTED_OFFERS, offers))


def append_scored(
    lake: Lake, offers: DataFrame, model_path: str, runner: StreamRunner
) -> StreamingQuery:
    """Score offers and append them to the combined zone. The model is loaded once, at startup."""
    scored = with_predictions(load_model(lake.spark, model_path), offers)
    return runner.start(lake.append_stream(COMBINED_OFFERS, scored))


def upsert_offers(
    offers: DataFrame, table_path: str, runner: StreamRunner
) -> StreamingQuery:
    """Upsert each micro-batch into the search table, resolving conflicts by landing order, not arrival order."""

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        index_offers(batch_df, table_path)

    return runner.start(offers.writeStream.foreachBatch(upsert_batch))
