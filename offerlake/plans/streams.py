"""Streaming jobs, each run until all available input has been processed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from offerlake.feeds import FEEDS
from offerlake.operators.offers import format_offers
from offerlake.plans import inputs
from offerlake.plans.dataflow import OFFER_COLUMNS, read_raw_offers
from offerlake.scratch import scratch_path
from offerlake.sources.lake import COMBINED_OFFERS, FORMATTED_OFFERS
from offerlake.sources.search import search_table
from offerlake.sources.tables import stream_table
from offerlake.streaming import monitors, zones
from offerlake.streaming.runner import StreamRunner


def stream_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest pages as they arrive; a newer valid response replaces the page's earlier offers."""
    lake = inputs.create_scratch_lake(spark)
    zones.land_responses(
        lake, stream_table(spark, data_dir, "feed_pages"), _create_stream_run(spark)
    ).awaitTermination()
    return read_raw_offers(lake)


def stream_format_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format raw offers as they arrive and append each to the formatted zone exactly once."""
    lake = inputs.create_scratch_lake(spark)
    offers = inputs.offers(spark, data_dir, text_heavy=True, as_stream=True)
    zones.append_formatted(lake, offers, _create_stream_run(spark)).awaitTermination()
    return lake.read(FORMATTED_OFFERS).select(*OFFER_COLUMNS)


def stream_score_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each offer with the salary model as it arrives and append it to the combined zone."""
    lake = inputs.create_scratch_lake(spark)
    offers = inputs.offers(spark, data_dir, text_heavy=True, as_stream=True)
    zones.append_scored(
        lake, offers, inputs.offer_model(spark, data_dir), _create_stream_run(spark)
    ).awaitTermination()
    return lake.read(COMBINED_OFFERS).select(
        "feed", "record_id", "fetch_day", "_id", "description", "prediction"
    )


def stream_upsert_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert both feeds' streams into the search table, running them sequentially so it has a single writer."""
    path = scratch_path(spark, "search")
    for feed in FEEDS:
        offers = format_offers(
            partial(inputs.feed_records, spark, data_dir, as_stream=True), [feed]
        )
        zones.upsert_offers(offers, path, _create_stream_run(spark)).awaitTermination()
    return search_table(spark, path).read().select(*OFFER_COLUMNS)


def stream_offers_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of distinct offers per publication day and country."""
    path = scratch_path(spark, "offer-counts")
    monitors.count_offers(
        inputs.offers(spark, data_dir, as_stream=True), path, _create_stream_run(spark)
    ).awaitTermination()
    return monitors.offer_counts_table(spark, path).read().drop("batch_id")


def stream_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each model's daily error metrics as validation scores arrive."""
    path = scratch_path(spark, "model-errors")
    scores = stream_table(spark, data_dir, "validation_scores")
    monitors.monitor_errors(scores, path, _create_stream_run(spark)).awaitTermination()
    return monitors.model_errors_table(spark, path).read().drop("batch_id")


def _create_stream_run(spark: SparkSession) -> StreamRunner:
    return StreamRunner(
        scratch_path(spark, "stream"),
        state_partitions=spark.sparkContext.defaultParallelism,
    )
