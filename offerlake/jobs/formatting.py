"""Transform raw zone records into the formatted zone, for a single day or a backfill range."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.feeds import FEEDS, Feed
from offerlake.files import VersionedFolder
from offerlake.functions.json_values import allow_duplicate_keys
from offerlake.functions.times import day_key
from offerlake.operators.offers import format_offers
from offerlake.session import local_dataframe
from offerlake.sources.lake import FORMATTED_OFFERS, Days, Lake
from offerlake.sources.raw import list_landed_days, read_records

log = logging.getLogger(__name__)

DAYS_PER_STEP = 28


def format_days(
    lake: Lake, days: Days, feeds: Sequence[Feed] = FEEDS, *, multi_line: bool = False
) -> int:
    """Overwrite the formatted zone partitions for ``feeds`` and ``days``; return the number of offers written."""
    with allow_duplicate_keys(lake.spark):
        offers = format_offers(
            lambda feed: read_records(lake, feed, days, multi_line=multi_line), feeds
        )
        return lake.replace(FORMATTED_OFFERS, offers, days, feeds).rows


def backfill(
    lake: Lake, first: date, last: date, days_per_step: int = DAYS_PER_STEP
) -> list[date]:
    """Rebuild the formatted zone from ``first`` to ``last`` inclusive; return the dates rebuilt by this call.

    Days are processed in batches, with a checkpoint after each batch. An interrupted backfill of the same
    range resumes from its checkpoint; otherwise all partitions in the range are rebuilt, even if they exist.
    """
    checkpoints = VersionedFolder(
        lake.spark, f"{lake.root}/state/backfill/{first:%Y%m%d}-{last:%Y%m%d}"
    )
    latest_checkpoint = checkpoints.current()
    resume_at = latest_checkpoint[1]["resume_at"] if latest_checkpoint else None
    start = date.fromisoformat(resume_at) if resume_at else first
    available_days = {*list_landed_days(lake), *lake.stored_days(FORMATTED_OFFERS)}
    pending_days = sorted(day for day in available_days if start <= day <= last)

    for offset in range(0, max(len(pending_days), 1), days_per_step):
        batch = pending_days[offset : offset + days_per_step]
        remaining = pending_days[offset + days_per_step :]
        with checkpoints.next() as (_, metadata):
            offer_count = format_days(lake, batch)
            metadata["resume_at"] = remaining[0].isoformat() if remaining else None
        log.info(
            "rebuilt %d days with %d offers, %d days to go",
            len(batch),
            offer_count,
            len(remaining),
        )
    return pending_days


def summarize_formatted_zone(
    lake: Lake, days: Days, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Summarize the formatted zone by feed and day, with zero counts for empty or missing partitions."""
    partition_stats = (
        lake.read(FORMATTED_OFFERS, days, feeds)
        .groupBy("feed", "fetch_day")
        .agg(
            F.count("*").alias("offers"),
            F.count("_id").alias("with_id"),
            F.count_distinct("_id").alias("distinct_ids"),
            F.max("date").alias("newest"),
        )
    )
    partition_keys = [
        {"feed": feed.name, "fetch_day": day} for feed in feeds for day in days
    ]
    expected_partitions = local_dataframe(
        lake.spark, partition_keys, "feed string, fetch_day date"
    )
    counts = (
        F.coalesce(name, F.lit(0)).alias(name)
        for name in ("offers", "with_id", "distinct_ids")
    )
    summary = expected_partitions.join(partition_stats, ["feed", "fetch_day"], "left")
    return summary.select(
        "feed", day_key(F.col("fetch_day")).alias("day_key"), *counts, "newest"
    )
