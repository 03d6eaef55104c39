"""Downstream stages and end-to-end orchestration of the daily pipeline."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from offerlake.jobs.formatting import format_days
from offerlake.jobs.ingest import land_pages
from offerlake.models.saved import explain_predictions, load_model, with_predictions
from offerlake.operators.offers import INGESTION_ORDER
from offerlake.session import ensure_parallelism
from offerlake.sources.history import OfferHistory
from offerlake.sources.lake import COMBINED_OFFERS, FORMATTED_OFFERS, Days, Lake
from offerlake.sources.pages import PageSource
from offerlake.sources.search import (
    BulkSender,
    search_table,
    send_bulk,
    write_bulk_files,
)

log = logging.getLogger(__name__)

Result = TypeVar("Result")

RETRY_DELAY_SECONDS = 300.0


@dataclass(frozen=True)
class RunReport:
    """Row counts for each stage of a pipeline run."""

    landed: int
    rejected_answers: int
    formatted: int
    combined: int
    indexed: int
    exported: int


def combine_days(lake: Lake, days: Days, model_path: str) -> int:
    """Union both formatted feeds, predict salaries and overwrite the combined zone partitions for ``days``."""
    scored_offers = with_predictions(
        load_model(lake.spark, model_path), lake.read(FORMATTED_OFFERS, days)
    )
    return lake.replace(COMBINED_OFFERS, scored_offers, days).rows


def index_offers(offers: DataFrame, table_path: str) -> int:
    """Upsert offers from any dates into the search table and return the number loaded."""
    loaded_count = search_table(offers.sparkSession, table_path).merge(offers)
    log.info("%d offers loaded into %s", loaded_count, table_path)
    return loaded_count


def index_days(lake: Lake, days: Days, table_path: str) -> int:
    """Upsert the combined offers for ``days`` into the search table."""
    return index_offers(lake.read(COMBINED_OFFERS, days), table_path)


def index_each_day(lake: Lake, days: Days, table_path: str) -> dict[date, int]:
    """Upsert each day as a separate table version to limit work lost on failure; return offer counts by day."""
    sorted_days = sorted(days)
    counts = search_table(lake.spark, table_path).merge_each(
        lake.read(COMBINED_OFFERS, [day]) for day in sorted_days
    )
    log.info(
        "%d offers of %d days loaded into %s", sum(counts), len(sorted_days), table_path
    )
    return dict(zip(sorted_days, counts))


def explain_offers(spark: SparkSession, table_path: str, model_path: str) -> DataFrame:
    """Return per-word contributions to the saved model's prediction for each indexed offer with a description."""
    offers = ensure_parallelism(
        search_table(spark, table_path)
        .read()
        .select(*INGESTION_ORDER, "_id", "description"),
        *INGESTION_ORDER,
    )
    return explain_predictions(
        load_model(spark, model_path), offers, [*INGESTION_ORDER, "_id"]
    )


def record_history(lake: Lake, days: Days, history_path: str) -> int:
    """Merge the formatted offers for ``days`` into the version history; return the number of offers with an ID."""
    return OfferHistory(lake.spark, history_path).merge(
        lake.read(FORMATTED_OFFERS, days)
    )


def export_offers(
    lake: Lake,
    offers: DataFrame,
    days: Days | None = None,
    sender: BulkSender | None = None,
) -> int:
    """Overwrite the bulk files for ``days`` and, if ``sender`` is given, send the latest document for each ID.

    Returns the number of documents written to the files.
    """
    document_count = write_bulk_files(lake, offers, days).rows
    if sender is not None:
        log.info("%d documents delivered", send_bulk(offers, sender))
    log.info("%d documents exported", document_count)
    return document_count


def export_days(lake: Lake, days: Days, sender: BulkSender | None = None) -> int:
    """Export the combined offers for ``days`` as search documents."""
    return export_offers(lake, lake.read(COMBINED_OFFERS, days), days, sender)


def run_daily(
    lake: Lake,
    source: PageSource,
    days: Days,
    model_path: str,
    table_path: str,
    sender: BulkSender | None = None,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> RunReport:
    """Run the pipeline for one or more days, from feed pages to the search table and bulk files.

    Stages are idempotent: each reads the previous stage's stored output and overwrites its own.
    A failed stage is retried once, and an interrupted run can be recovered by rerunning it.
    """

    def run_with_retry(stage_name: str, stage_fn: Callable[[], Result]) -> Result:
        try:
            return stage_fn()
        except Exception:
            log.exception(
                "the %s stage failed; trying once more in %g seconds",
                stage_name,
                retry_delay,
            )
            time.sleep(retry_delay)
            return stage_fn()

    ingest_result = run_with_retry("ingest", lambda: land_pages(lake, source, days))
    return RunReport(
        landed=ingest_result.offers,
        rejected_answers=ingest_result.rejected_answers,
        formatted=run_with_retry("format", lambda: format_days(lake, days)),
        combined=run_with_retry(
            "combine", lambda: combine_days(lake, days, model_path)
        ),
        indexed=run_with_retry("index", lambda: index_days(lake, days, table_path)),
        exported=run_with_retry("export", lambda: export_days(lake, days, sender)),
    )
