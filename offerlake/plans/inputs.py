"""Inputs shared by multiple queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.feeds import Feed
from offerlake.jobs.training import train
from offerlake.operators.labels import build_band_pairs, build_mean_pairs
from offerlake.operators.offers import union_feeds, get_latest_offers, format_offers
from offerlake.operators.terms import collect_stop_words
from offerlake.scratch import scratch_path
from offerlake.session import ensure_parallelism
from offerlake.sources.lake import Lake
from offerlake.sources.salary_files import SALARY_BANDS, SALARY_MEANS, SalaryFileFormat
from offerlake.sources.tables import read_table, stream_table

# Colocate a day's consecutive records when repartitioning a small table, to limit the output files per day.
_RECORD_RUN_BITS = 12


def feed_records(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    *,
    text_heavy: bool = False,
    as_stream: bool = False,
) -> DataFrame:
    """Read one feed's raw records. Set ``text_heavy`` to ensure enough parallelism for processing descriptions."""
    table_name = f"{feed.name}_offers"
    table = read_table(spark, data_dir, table_name)
    records = stream_table(spark, data_dir, table_name) if as_stream else table
    partition_keys = ["fetch_day", F.shiftright("record_id", _RECORD_RUN_BITS)]
    return (
        ensure_parallelism(records, *partition_keys, sized_like=table)
        if text_heavy
        else records
    )


def read_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both feeds' records with common column names, before normalization."""
    return union_feeds(lambda feed: feed_records(spark, data_dir, feed))


def offers(
    spark: SparkSession,
    data_dir: str,
    *,
    text_heavy: bool = False,
    as_stream: bool = False,
) -> DataFrame:
    """Return both feeds' formatted offers, without deduplication."""
    return format_offers(
        lambda feed: feed_records(
            spark, data_dir, feed, text_heavy=text_heavy, as_stream=as_stream
        )
    )


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest offers, matching the search table's final state. Unused columns are pruned from the scan."""
    return get_latest_offers(offers(spark, data_dir))


def page_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the logged feed responses with enough parallelism for parsing."""
    return ensure_parallelism(read_table(spark, data_dir, "feed_pages"), "response_id")


def export_band_csv(spark: SparkSession, data_dir: str) -> str:
    """Export the salary-band table to CSV and return the path."""
    return _export(read_table(spark, data_dir, "salary_ranges"), SALARY_BANDS)


def export_mean_csv(spark: SparkSession, data_dir: str) -> str:
    """Export the mean-salary table to CSV and return the path."""
    return _export(read_table(spark, data_dir, "salary_averages"), SALARY_MEANS)


def mean_salary_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training pairs from the mean-salary table."""
    return build_mean_pairs(read_table(spark, data_dir, "salary_averages"))


def salary_band_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training pairs from the salary-band table."""
    return build_band_pairs(read_table(spark, data_dir, "salary_ranges"))


def stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the lowercase stop words."""
    return collect_stop_words(read_table(spark, data_dir, "stop_words"))


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the shared checkpoint directory."""
    return Lake(spark, scratch_path(spark, "lake"))


def offer_model(spark: SparkSession, data_dir: str) -> str:
    """Train and save the random forest salary model, and return its path.

    Training is deterministic, so every query that calls this gets the same prediction for an offer.
    """
    path = scratch_path(spark, "model")
    train(mean_salary_pairs(spark, data_dir), path)
    return path


def _export(table: DataFrame, layout: SalaryFileFormat) -> str:
    path = scratch_path(table.sparkSession, "salary-file")
    layout.write(table, path)
    return path
