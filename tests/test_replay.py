"""Tests for replaying recorded responses, checked against a sequential Python reference. Responses are synthetic."""

import json
from datetime import date

import pytest

from offerlake.feeds import FLAT
from offerlake.jobs.ingest import IngestResult, land_pages, recover_pages
from offerlake.plans import dataflow
from offerlake.sources.lake import PAGE_LOG
from offerlake.sources.live import LivePages
from offerlake.sources.recorded import ReplayRequester
from offerlake.sources.tables import SCHEMAS
from tests import brute_force
from tests.support import make_df, read_table_rows, collect_tuples

DAY = date(2024, 4, 15)
ONE_OFFER = '{"results": [{}]}'


def request_page(responses, page_key):
    """Simulate fetching a page and return the attempt count, last status and results (None if no valid response)."""
    day_responses = [
        response
        for response in responses
        if (response["feed"], response["fetch_day"]) == page_key[:2]
    ]
    fallback = {
        "status": (
            404
            if day_responses
            and all(response["page_no"] < page_key[2] for response in day_responses)
            else None
        ),
        "body": None,
    }
    for attempt in (1, 2):
        matching = [
            response
            for response in day_responses
            if (response["page_no"], response["attempt"]) == (page_key[2], attempt)
        ]
        response = max(
            matching, key=lambda response: response["reply_id"], default=fallback
        )
        if (results := brute_force.parse_valid_results(response)) is not None:
            break
    return attempt, response["status"], results


def make_replay_requester(spark, *responses):
    rows = [
        (reply_id, "flat", DAY, *response)
        for reply_id, response in enumerate(responses)
    ]
    return ReplayRequester(make_df(spark, SCHEMAS["feed_replies"], rows))


def test_recovery_requests_missing_pages_at_most_twice_and_ingests_offers(
    spark, data_dir
):
    responses = read_table_rows(data_dir, "feed_replies")
    expected = []
    for page_key in brute_force.find_missing_pages(
        read_table_rows(data_dir, "feed_pages")
    ):
        attempts, status, results = request_page(responses, page_key)
        offer_count = sum(isinstance(element, dict) for element in results or ())
        expected.append((*page_key, attempts, status, results is not None, offer_count))
    actual_df = dataflow.replay_page_recovery(spark, data_dir)
    columns = [
        "feed",
        "fetch_day",
        "page_no",
        "attempts",
        "status",
        "recovered",
        "offers_landed",
    ]
    assert collect_tuples(actual_df, *columns) == expected and any(
        row[-1] for row in expected
    )


def test_crawl_fetches_all_pages_of_latest_recorded_day(spark, data_dir):
    responses = read_table_rows(data_dir, "feed_replies")
    latest_day = max(response["fetch_day"] for response in responses)
    page_keys = sorted(
        {
            (response["feed"], latest_day, response["page_no"])
            for response in responses
            if response["fetch_day"] == latest_day
        }
    )
    expected = [
        (page_key[0], page_key[2], position, element)
        for page_key in page_keys
        for position, element in enumerate(
            request_page(responses, page_key)[2] or (), 1
        )
        if isinstance(element, dict)
    ]
    actual = collect_tuples(
        dataflow.replay_feed_crawl(spark, data_dir),
        "feed",
        "page_no",
        "position",
        "offer",
    )
    assert [
        (*key, json.loads(offer)) for *key, offer in actual
    ] == expected and expected


def test_recovery_rerun_requests_only_pages_still_missing(spark, lake):
    log_rows = [
        (page, "flat", None, page, status, ONE_OFFER, DAY)
        for page, status in [(1, 200), (3, 503)]
    ]
    lake.append(
        PAGE_LOG, make_df(spark, SCHEMAS["feed_pages"] + ", fetch_day date", log_rows)
    )
    requester = make_replay_requester(
        spark, (1, 1, 200, ONE_OFFER), (2, 2, 200, ONE_OFFER), (3, 3, 200, ONE_OFFER)
    )
    columns = ["page_no", "attempts", "problem", "offers_landed"]
    assert collect_tuples(recover_pages(lake, requester, [DAY]), *columns) == [
        (2, 2, None, 1),
        (3, 2, "no answer", 0),
    ]
    assert collect_tuples(recover_pages(lake, requester, [DAY]), *columns) == [
        (3, 2, "no answer", 0)
    ]


def test_request_batches_grow_for_long_feed_without_skipping_pages(spark, lake):
    requester = make_replay_requester(
        spark, *((page, 1, 200, ONE_OFFER) for page in range(1, 25))
    )
    source = LivePages(lake, requester, pages_per_wave=4, last_page=24)
    assert land_pages(lake, source, [DAY], [FLAT]) == IngestResult(
        offers=24, rejected_answers=0
    )
    assert lake.read(PAGE_LOG).select("fetched_at").distinct().count() == 5


def test_ingest_fails_for_unrecorded_day(spark, lake):
    with pytest.raises(RuntimeError, match="from page 1 on: no answer"):
        land_pages(lake, LivePages(lake, make_replay_requester(spark)), [DAY], [FLAT])


@pytest.mark.parametrize(
    "gap",
    [[], [(page, 1, 200, '{"results": []}') for page in (3, 4)]],
    ids=["silent", "empty"],
)
def test_ingest_continues_after_request_batch_without_offers(spark, lake, gap):
    requester = make_replay_requester(
        spark, (1, 1, 200, ONE_OFFER), *gap, (5, 1, 200, ONE_OFFER)
    )
    assert (
        land_pages(
            lake, LivePages(lake, requester, pages_per_wave=2), [DAY], [FLAT]
        ).offers
        == 2
    )


def test_ingest_fails_when_recording_has_no_valid_response(spark, lake):
    with pytest.raises(RuntimeError, match="the flat feed failed"):
        land_pages(
            lake,
            LivePages(
                lake, make_replay_requester(spark, (2, 1, 503, None)), pages_per_wave=2
            ),
            [DAY],
            [FLAT],
        )
