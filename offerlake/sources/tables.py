"""Schemas and readers for the input tables, each stored as a Parquet file or directory in a data folder."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from offerlake.files import HadoopFileSystem

SCHEMAS = {
    "nested_offers": """
        record_id bigint, fetch_day date, source_id bigint, publication_date string, name string,
        locations array<struct<name string>>, tags array<struct<name string, short_name string>>,
        company struct<name string, short_name string>, contents string""",
    "flat_offers": """
        record_id bigint, fetch_day date, source_id bigint, date_posted string, role string,
        location string, keywords array<string>, company_name string, text string""",
    "feed_pages": """
        response_id bigint, feed string, fetched_at timestamp, page_no int, status int, body string""",
    "feed_replies": """
        reply_id bigint, feed string, fetch_day date, page_no int, attempt int, status int, body string""",
    "salary_ranges": "line_no bigint, description string, sal_low double, sal_high double",
    "salary_averages": "line_no bigint, job_description string, avg_salary string",
    "offer_ratings": "tconst string, fetch_day date, average_rating double, num_votes bigint",
    "validation_scores": """
        case_id bigint, model_name string, scored_at timestamp, salary double, prediction double""",
    "stop_words": "word string",
}

# Limit the micro-batch size when a stream starts with a large backlog.
STREAM_OPTIONS = {"maxBytesPerTrigger": str(256 * 1024**3)}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    options: Mapping[str, str] = STREAM_OPTIONS,
) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` as a streaming file source."""
    path = f"{folder}/{name}.parquet"
    if not HadoopFileSystem(spark).is_folder(path):
        # A streaming file source accepts a directory or a glob pattern, but not the path of a single file.
        path = f"{folder}/{{{name}.parquet}}"
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(path)
