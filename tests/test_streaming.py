"""Tests for streaming queries with out-of-order micro-batches, a restart and a replay of the last batch."""

import random
from datetime import date
from pathlib import Path

import pytest

from offerlake.jobs.formatting import format_days
from offerlake.jobs.ingest import land_pages
from offerlake.models.saved import load_model, with_predictions
from offerlake.operators.offers import format_offers
from offerlake.plans import dataflow, inputs, plain_sql
from offerlake.plans.dataflow import OFFER_COLUMNS, read_raw_offers
from offerlake.session import settings
from offerlake.sources.lake import (
    COMBINED_OFFERS,
    FORMATTED_OFFERS,
    PAGE_LOG,
    REJECTED_RESPONSES,
)
from offerlake.sources.pages import LoggedPages, check_answers
from offerlake.sources.raw import list_landed_days
from offerlake.sources.search import search_table
from offerlake.sources.tables import stream_table
from offerlake.streaming import monitors, zones
from offerlake.streaming.runner import StreamRunner
from tests.brute_force import assert_landed
from tests.support import (
    assert_same_rows,
    collect_dicts,
    run_duckdb,
    read_table_rows,
    collect_tuples,
    write_table,
)

OFFER_TABLES = ["nested_offers", "flat_offers"]


@pytest.fixture
def deliver(spark, awkward_dir, tmp_path):
    """Return a helper that streams randomly ordered rows in three batches, simulating a crash after the second."""
    input_dir = tmp_path / "arrivals"
    runner = StreamRunner(str(tmp_path / "checkpoint"))

    def read_stream(table_name):
        return stream_table(
            spark, str(input_dir), table_name, {"maxFilesPerTrigger": "1"}
        )

    def write_batches(tables, batch_ids):
        for table_name in tables:
            rows = read_table_rows(awkward_dir, table_name)
            random.Random(1).shuffle(rows)
            for batch_id in batch_ids:
                write_table(
                    input_dir / f"{table_name}.parquet" / f"{batch_id}.parquet",
                    table_name,
                    rows[batch_id::3],
                )

    def run_with_restart(tables, start_query):
        def build_source():
            if tables == OFFER_TABLES:
                return format_offers(lambda feed: read_stream(f"{feed.name}_offers"))
            return read_stream(*tables)

        with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            write_batches(tables, [0, 1])
            start_query(build_source(), runner).awaitTermination()
            # Simulate a crash after the second batch reaches the sink but before its checkpoint commit.
            for commit_file in Path(runner.checkpoint, "commits").glob("*1*"):
                commit_file.unlink()
            write_batches(tables, [2])
            start_query(build_source(), runner).awaitTermination()
        assert Path(runner.checkpoint, "commits", "2").exists()

    return run_with_restart


def run_reference_query(awkward_dir, query_name):
    return run_duckdb(awkward_dir, plain_sql.statement(query_name))[1]


def test_raw_zone_keeps_latest_valid_response_per_page(
    spark, lake, awkward_dir, deliver, monkeypatch
):
    parsed_counts = []

    def check_and_count(responses_df):
        parsed_counts.append(responses_df.count())
        return check_answers(responses_df)

    monkeypatch.setattr(zones, "check_answers", check_and_count)
    deliver(
        ["feed_pages"],
        lambda responses_df, runner: zones.land_responses(lake, responses_df, runner),
    )
    page_log = read_table_rows(awkward_dir, "feed_pages")
    raw_offers = collect_dicts(read_raw_offers(lake))
    assert_landed(raw_offers, page_log, ["nested", "flat"])
    # Three micro-batches plus one replay, each parsing only its own third of the input.
    assert len(parsed_counts) == 4 and max(parsed_counts) <= len(page_log) // 3 + 1
    rejected_df = dataflow.rejected_feed_answers(spark, awkward_dir)
    assert collect_tuples(
        lake.read(REJECTED_RESPONSES), *rejected_df.columns
    ) == collect_tuples(rejected_df)

    assert format_days(lake, list_landed_days(lake)) == len(raw_offers)
    with pytest.raises(ValueError, match="kept by a stream"):
        land_pages(lake, LoggedPages(lake.read(PAGE_LOG)), list_landed_days(lake))


def test_each_offer_is_scored_exactly_once(
    spark, lake, awkward_dir, model_path, deliver
):
    deliver(
        OFFER_TABLES,
        lambda offers_df, runner: zones.append_scored(
            lake, offers_df, model_path, runner
        ),
    )
    expected_df = with_predictions(
        load_model(spark, model_path), inputs.offers(spark, awkward_dir)
    )
    assert collect_tuples(
        lake.read(COMBINED_OFFERS), *expected_df.columns
    ) == collect_tuples(expected_df)


def test_upsert_keeps_latest_offer_regardless_of_arrival_order(
    spark, awkward_dir, tmp_path, deliver
):
    table_path = str(tmp_path / "table")
    deliver(
        OFFER_TABLES,
        lambda offers_df, runner: zones.upsert_offers(offers_df, table_path, runner),
    )
    assert_same_rows(
        collect_tuples(search_table(spark, table_path).read(), *OFFER_COLUMNS),
        run_reference_query(awkward_dir, "index_offers"),
    )


def test_duplicate_offers_are_counted_once(spark, awkward_dir, tmp_path, deliver):
    table_path = str(tmp_path / "table")
    deliver(
        OFFER_TABLES,
        lambda offers_df, runner: monitors.count_offers(offers_df, table_path, runner),
    )
    counts_df = monitors.offer_counts_table(spark, table_path).read().drop("batch_id")
    assert_same_rows(
        collect_tuples(counts_df),
        run_reference_query(awkward_dir, "stream_offers_per_day"),
    )


def test_hot_key_is_deduplicated_before_state_store(spark, tmp_path):
    input_dir = str(tmp_path / "arrivals")
    table_path = str(tmp_path / "table")
    id_expr = "IF(id % 3 = 0, CAST(id AS string), IF(id % 3 = 1, 'hot', NULL)) AS _id"
    date_expr = "timestamp'2024-03-04 12:00:00Z' AS date"
    offers_df = spark.range(0, 9_000, 1, 1).selectExpr(
        date_expr, "'US' AS location", id_expr
    )
    offers_df.write.parquet(input_dir)
    runner = StreamRunner(str(tmp_path / "checkpoint"), state_partitions=2)
    query = monitors.count_offers(
        spark.readStream.schema(offers_df.schema).parquet(input_dir), table_path, runner
    )
    query.awaitTermination()
    assert collect_tuples(
        monitors.offer_counts_table(spark, table_path).read().drop("batch_id")
    ) == [(date(2024, 3, 4), "US", 3_001)]
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        == 0
    )


def test_late_scores_are_aggregated_by_event_date(
    spark, awkward_dir, tmp_path, deliver
):
    table_path = str(tmp_path / "table")
    deliver(
        ["validation_scores"],
        lambda scores_df, runner: monitors.monitor_errors(
            scores_df, table_path, runner
        ),
    )
    errors_df = monitors.model_errors_table(spark, table_path).read().drop("batch_id")
    assert_same_rows(
        collect_tuples(errors_df),
        run_reference_query(awkward_dir, "stream_model_error"),
    )
