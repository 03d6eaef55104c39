"""Stages of the daily pipeline, each run over all input days on a new lake."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.feeds import FEEDS, FLAT, NESTED, Feed
from offerlake.functions.times import day_key
from offerlake.jobs import daily, expiry, formatting, ingest, refresh, usage
from offerlake.models.saved import load_model, with_predictions
from offerlake.operators.offers import CANONICAL_COLUMNS
from offerlake.plans import inputs
from offerlake.scratch import scratch_path
from offerlake.sources import lake as zones
from offerlake.sources.history import OfferHistory
from offerlake.sources.lake import Days, Lake
from offerlake.sources.live import FeedClient, LivePages, build_feed_client
from offerlake.sources.pages import LoggedPages, unpack_record_id, with_fetch_day
from offerlake.sources.raw import land_records, read_landed_offers
from offerlake.sources.recorded import ReplayRequester
from offerlake.sources.search import delete_action, search_table, with_bulk_lines
from offerlake.sources.tables import read_table

OFFER_COLUMNS = ["feed", "record_id", "fetch_day", *CANONICAL_COLUMNS]

_INCREMENTAL_DAYS = 2


def ingest_nested_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the nested feed's logged pages into the raw zone, one record per offer."""
    return _ingest(spark, data_dir, NESTED)


def ingest_flat_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the flat feed's logged pages into the raw zone, one record per offer."""
    return _ingest(spark, data_dir, FLAT)


def fetch_live_feeds(
    spark: SparkSession, data_dir: str, client: FeedClient | None = None
) -> DataFrame:
    """Fetch every page missing from the page log. Pages of a feed with no configured URL are unreachable."""
    client = client or build_feed_client(spark)
    return ingest.fetch_missing_pages(
        inputs.create_scratch_lake(spark), client, inputs.page_log(spark, data_dir)
    )


def replay_page_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay recorded responses for every page missing from the page log, and count the recovered offers."""
    lake = inputs.create_scratch_lake(spark)
    source, days = _load_logged_pages(spark, data_dir)
    lake.append(zones.PAGE_LOG, source.answers(FEEDS, days))
    outcomes = ingest.recover_pages(
        lake, ReplayRequester(read_table(spark, data_dir, "feed_replies")), days
    )
    recovered = F.col("problem").isNull().alias("recovered")
    return outcomes.select(
        "feed",
        "fetch_day",
        "page_no",
        "attempts",
        "status",
        "problem",
        recovered,
        "offers_landed",
    )


def replay_feed_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a full crawl of the latest recorded day, from first page to last, and ingest its offers."""
    lake = inputs.create_scratch_lake(spark)
    responses = read_table(spark, data_dir, "feed_replies")
    days = zones.collect_fetch_days(responses)[-1:]
    latest_responses = responses.filter(F.col("fetch_day").isin(days))
    feeds = [
        feed
        for feed in FEEDS
        if not latest_responses.filter(F.col("feed") == feed.name).isEmpty()
    ]
    if feeds:
        ingest.land_pages(
            lake, LivePages(lake, ReplayRequester(latest_responses)), days, feeds
        )
    return read_raw_offers(lake).drop("response_id")


def rejected_feed_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both feeds' logged pages and return each rejected response with its rejection reason."""
    lake = inputs.create_scratch_lake(spark)
    ingest.land_pages(lake, *_load_logged_pages(spark, data_dir))
    return lake.read(zones.REJECTED_RESPONSES).select(
        "feed", "fetch_day", "page_no", "response_id", "status", "problem"
    )


def format_nested_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the nested feed's raw JSON to canonical offers, partitioned by day."""
    return _format(spark, data_dir, NESTED)


def format_flat_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the flat feed's raw JSON to canonical offers, partitioned by day."""
    return _format(spark, data_dir, FLAT)


def backfill_offer_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the formatted zone for all days and summarize each daily partition."""
    lake = inputs.create_scratch_lake(spark)
    days = _land_tables(lake, data_dir, FEEDS)
    if days:
        formatting.backfill(lake, min(days), max(days))
    return formatting.summarize_formatted_zone(lake, days)


def combine_and_score_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both formatted feeds and predict each offer's salary with the saved random forest."""
    lake, _ = _build_combined_lake(spark, data_dir)
    return lake.read(zones.COMBINED_OFFERS).select(*OFFER_COLUMNS, "prediction")


def index_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the offers into the search table day by day, keeping the latest offer per ID."""
    (lake, days), table_path = _build_unscored_lake(spark, data_dir), scratch_path(
        spark, "search"
    )
    daily.index_each_day(lake, days, table_path)
    return search_table(spark, table_path).read().select(*OFFER_COLUMNS)


def expire_closed_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each day's offers and archive those unseen for over a week; return both archived and active offers."""
    (lake, days), table_path = _build_unscored_lake(spark, data_dir), scratch_path(
        spark, "search"
    )
    for day in days:
        expiry.upsert_and_expire_offers(lake, day, table_path)
    archived = lake.read(zones.ARCHIVED_OFFERS).withColumn("action", delete_action())
    offers = archived.unionByName(
        search_table(spark, table_path).read(), allowMissingColumns=True
    )
    return offers.select(
        "feed",
        "record_id",
        "fetch_day",
        "_id",
        "name",
        "company",
        "expired_on",
        "action",
    )


def explain_offer_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each description word's contribution to the salary estimate of every current offer."""
    table_path = scratch_path(spark, "search")
    daily.index_offers(inputs.offers(spark, data_dir), table_path)
    return daily.explain_offers(
        spark, table_path, inputs.offer_model(spark, data_dir)
    ).drop("fetch_day")


def offer_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of each offer (SCD Type 2), with each version's validity period."""
    history = OfferHistory(spark, scratch_path(spark, "history"))
    for batch in _daily_batches(spark, data_dir):
        history.merge(batch)
    return history.versions()


def refresh_salary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the random forest with the salary bands added, and rescore the stored offers if it performs better."""
    lake = inputs.create_scratch_lake(spark)
    table_path = scratch_path(spark, "search")
    model_path = inputs.offer_model(spark, data_dir)
    old_model = load_model(spark, model_path)
    scored = with_predictions(
        old_model, inputs.offers(spark, data_dir, text_heavy=True)
    )
    daily.index_days(lake, lake.replace(zones.COMBINED_OFFERS, scored).days, table_path)

    csv_paths = inputs.export_mean_csv(spark, data_dir), inputs.export_band_csv(
        spark, data_dir
    )
    comparison = refresh.refresh_model(lake, *csv_paths, model_path, table_path)
    new_model = load_model(spark, refresh.candidate_path(model_path))
    stored = (
        search_table(spark, table_path).read().withColumnRenamed("prediction", "stored")
    )
    return refresh.with_both_estimates(old_model, new_model, stored).select(
        *(
            "feed",
            "record_id",
            "_id",
            "old_prediction",
            "new_prediction",
            F.col("stored").alias("prediction"),
        ),
        *(
            F.lit(value).cast("double").alias(name)
            for name, value in asdict(comparison).items()
        ),
        F.lit(comparison.promoted).alias("promoted"),
    )


def export_search_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the combined zone to daily bulk files and return each offer's action and document."""
    lake, days = _build_combined_lake(spark, data_dir)
    daily.export_days(lake, days)
    documents = with_bulk_lines(lake.read(zones.COMBINED_OFFERS))
    return documents.select(
        "feed", "record_id", "fetch_day", "_id", "action", "document", "prediction"
    )


def daily_offers_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the logged pages, with the last day as an increment, and return the scored search table."""
    lake = inputs.create_scratch_lake(spark)
    table_path = scratch_path(spark, "search")
    source, days = _load_logged_pages(spark, data_dir)
    model_path = inputs.offer_model(spark, data_dir)
    for batch_days in filter(None, (days[:-1], days[-1:])):
        daily.run_daily(lake, source, batch_days, model_path, table_path, retry_delay=1)
    offers = search_table(spark, table_path).read()
    return offers.select(
        "feed", *_ingestion_position_columns(), *CANONICAL_COLUMNS, "prediction"
    )


def usage_statistics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each day's rating statistics to the usage zone."""
    lake, days = _build_ratings_lake(spark, data_dir)
    usage.write_statistics(lake, days)
    columns = ["fetch_day", "avg_rating", "max_rating", "min_rating", "count_rating"]
    return lake.read(zones.RATING_STATISTICS).select(*columns)


def usage_top10_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each day's 10 top-rated listings that meet the vote threshold to the usage zone."""
    lake, days = _build_ratings_lake(spark, data_dir)
    usage.write_top_rated(lake, days)
    return lake.read(zones.TOP_RATED).select(
        "fetch_day", "rank", "tconst", "average_rating"
    )


def read_raw_offers(lake: Lake, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Read the offers ingested from pages, each with its day, page, position and response ID."""
    return read_landed_offers(lake, feeds).select(
        "feed", *_ingestion_position_columns(), "response_id", "title", "offer"
    )


def _build_combined_lake(spark: SparkSession, data_dir: str) -> tuple[Lake, Days]:
    lake = inputs.create_scratch_lake(spark)
    days = lake.replace(
        zones.FORMATTED_OFFERS, inputs.offers(spark, data_dir, text_heavy=True)
    ).days
    daily.combine_days(lake, days, inputs.offer_model(spark, data_dir))
    return lake, days


def _build_unscored_lake(spark: SparkSession, data_dir: str) -> tuple[Lake, list[date]]:
    """Build a lake whose combined zone contains all offers with null predictions."""
    lake = inputs.create_scratch_lake(spark)
    offers = inputs.offers(spark, data_dir, text_heavy=True)
    return (
        lake,
        lake.replace(
            zones.COMBINED_OFFERS,
            offers.withColumn("prediction", F.lit(None).cast("double")),
        ).days,
    )


def _daily_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Split the formatted offers into a backfill batch followed by one incremental batch per recent day."""
    offers = inputs.offers(spark, data_dir)
    fetch_day = F.col("fetch_day")
    recent_days = zones.collect_fetch_days(offers)[-_INCREMENTAL_DAYS:]
    return (
        [
            offers.filter(fetch_day < recent_days[0]),
            *(offers.filter(fetch_day == day) for day in recent_days),
        ]
        if recent_days
        else []
    )


def _ingestion_position_columns() -> list[Column]:
    return [
        day_key(F.col("fetch_day")).alias("day_key"),
        *unpack_record_id(F.col("record_id")),
    ]


def _load_logged_pages(
    spark: SparkSession, data_dir: str
) -> tuple[LoggedPages, list[date]]:
    days = zones.collect_fetch_days(
        with_fetch_day(read_table(spark, data_dir, "feed_pages"))
    )
    return LoggedPages(inputs.page_log(spark, data_dir)), days


def _ingest(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    lake = inputs.create_scratch_lake(spark)
    ingest.land_pages(lake, *_load_logged_pages(spark, data_dir), [feed])
    return read_raw_offers(lake, [feed]).drop("feed")


def _land_tables(lake: Lake, data_dir: str, feeds: Sequence[Feed]) -> Days:
    days = set()
    for feed in feeds:
        records = inputs.feed_records(lake.spark, data_dir, feed, text_heavy=True)
        days.update(land_records(lake, feed, records).days)
    return days


def _format(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    lake = inputs.create_scratch_lake(spark)
    formatting.format_days(lake, _land_tables(lake, data_dir, [feed]), [feed])
    return lake.read(zones.FORMATTED_OFFERS).select(
        "record_id", "fetch_day", *CANONICAL_COLUMNS
    )


def _build_ratings_lake(spark: SparkSession, data_dir: str) -> tuple[Lake, Days]:
    lake = inputs.create_scratch_lake(spark)
    return (
        lake,
        lake.replace(zones.RATINGS, read_table(spark, data_dir, "offer_ratings")).days,
    )
