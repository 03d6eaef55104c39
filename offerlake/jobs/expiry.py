"""Search table retention: archive offers that no longer appear in the feeds."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import functions as F

from offerlake.files import Manifest
from offerlake.operators.offers import INGESTION_ORDER, offer_key
from offerlake.session import run_concurrently
from offerlake.sources.lake import ARCHIVED_OFFERS, BULK_DELETES, COMBINED_OFFERS, Lake
from offerlake.sources.search import (
    BulkSender,
    delete_action,
    search_table,
    send_deletes,
)

log = logging.getLogger(__name__)

RETENTION_DAYS = 7


@dataclass(frozen=True)
class ExpiryResult:
    """Daily counts of loaded offers, archived offers and delete actions (one per archived offer with an ID)."""

    loaded: int
    archived: int
    delete_actions: int


def upsert_and_expire_offers(
    lake: Lake,
    day: date,
    table_path: str,
    days_kept: int = RETENTION_DAYS,
    sender: BulkSender | None = None,
) -> ExpiryResult:
    """Upsert one day of combined offers into the search table and expire those past the retention period.

    Offers last fetched more than ``days_kept`` days earlier are archived in full under ``day``. Their delete
    actions go to that day's bulk files and to ``sender``. An expired ID is reinserted if it is fetched again.

    The archive is written first, then the upserts and deletes are committed as a single table version.
    Reruns are therefore always safe, and an interrupted run is completed by the next run for any date.
    """
    if days_kept < 0:
        raise ValueError(f"cannot keep offers for {days_kept} days")
    checkpoint = Manifest(lake.spark, f"{lake.root}/state/expiry")
    if unfinished_run := checkpoint.read().get("unfinished"):
        _run_day(
            lake,
            date.fromisoformat(unfinished_run["day"]),
            table_path,
            unfinished_run["days_kept"],
            sender,
        )
    checkpoint.update({"unfinished": {"day": day.isoformat(), "days_kept": days_kept}})
    result = _run_day(lake, day, table_path, days_kept, sender)
    checkpoint.update({"unfinished": None})
    log.info("%s: %s", day, result)
    return result


def _run_day(
    lake: Lake, day: date, table_path: str, days_kept: int, sender: BulkSender | None
) -> ExpiryResult:
    table = search_table(lake.spark, table_path)
    fetched = lake.read(COMBINED_OFFERS, [day])
    stale = table.read().filter(F.col("fetch_day") < day - timedelta(days=days_kept))
    expired = stale.join(
        fetched.select(F.col("_id").alias("seen")).distinct(),
        offer_key() == F.col("seen"),
        "left_anti",
    )
    if lake.folders(ARCHIVED_OFFERS, [day]):
        already_archived = lake.read(ARCHIVED_OFFERS, [day]).drop("expired_on")
        expired = already_archived.unionByName(
            expired.join(already_archived, INGESTION_ORDER, "left_anti")
        )
    archived_count = lake.replace(
        ARCHIVED_OFFERS, expired.withColumn("expired_on", F.lit(day)), [day]
    ).rows

    archived = lake.read(ARCHIVED_OFFERS, [day])
    archived_with_id = archived.filter(F.col("_id").isNotNull())
    deletes = archived_with_id.select(delete_action().alias("value"), "expired_on")
    writes = [
        lambda: lake.replace(BULK_DELETES, deletes, [day]).rows,
        lambda: table.merge(fetched, deleted=archived),
    ]
    # Both writes depend on the archive but not on each other, so they can run concurrently.
    delete_count, loaded_count = run_concurrently(
        lake.spark, lambda write: write(), writes
    )
    if sender is not None:
        # When rerunning an earlier day, skip IDs that have since been reinserted.
        send_deletes(
            archived_with_id.select("_id").join(
                table.read().select("_id").dropna(), "_id", "left_anti"
            ),
            sender,
        )
    return ExpiryResult(loaded_count, archived_count, delete_count)
