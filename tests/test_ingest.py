"""Tests for ingesting feed pages into the raw zone. The feeds, URLs and token are fake."""

import io
import json
import re
import urllib.error
import uuid
from collections import Counter
from datetime import date, datetime
from pathlib import Path
from urllib.parse import parse_qs, urlsplit

import pytest

from offerlake.feeds import FLAT, NESTED
from offerlake.jobs.formatting import format_days
from offerlake.jobs.ingest import IngestResult, fetch_missing_pages, land_pages
from offerlake.operators.pinned import MaterializedRows
from offerlake.plans import analytics, dataflow, streams
from offerlake.reports.quality import schema_drift
from offerlake.sources import live
from offerlake.sources.lake import (
    FORMATTED_OFFERS,
    PAGE_LOG,
    RAW_OFFERS,
    REJECTED_RESPONSES,
)
from offerlake.sources.live import FeedClient, LivePages
from offerlake.sources.pages import LoggedPages, get_latest_valid_responses
from offerlake.sources.raw import read_landed_offers
from offerlake.sources.tables import SCHEMAS, read_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_df,
    collect_dicts,
    read_table_rows,
    collect_tuples,
)

DAY, EVE = date(2024, 4, 15), date(2024, 4, 14)
TOKEN = "made-up-token-123"
FEED_URLS = {
    "nested": "https://nested.example/jobs",
    "flat": "https://flat.example/jobs?lang=en",
}
JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}


@pytest.mark.parametrize(
    ("query", "feeds"),
    [
        (dataflow.ingest_nested_feed, ["nested"]),
        (dataflow.ingest_flat_feed, ["flat"]),
        (streams.stream_ingest_pages, ["nested", "flat"]),
    ],
)
def test_ingests_latest_valid_response_per_page(spark, data_dir, query, feeds):
    brute_force.assert_landed(
        collect_dicts(query(spark, data_dir)),
        read_table_rows(data_dir, "feed_pages"),
        feeds,
    )


def test_schema_drift_matches_brute_force(spark, data_dir):
    landed_offers = brute_force.expected_landed_offers(
        read_table_rows(data_dir, "feed_pages")
    )
    feed_counts = Counter(feed for feed, *_ in landed_offers)
    days_by_field = {}
    for (feed, day, *_), (_, offer) in landed_offers.items():
        for field, value in offer.items():
            days_by_field.setdefault(
                (feed, field, JSON_TYPES.get(type(value), "null")), []
            ).append(day)
    expected = [
        (*key, len(days), len(days) / feed_counts[key[0]], min(days), max(days))
        for key, days in days_by_field.items()
    ]
    assert_same_rows(
        collect_tuples(analytics.feed_schema_drift(spark, data_dir)), expected
    )


def test_invalid_responses_are_reported_once_with_reason(spark, lake, awkward_dir):
    result = land_pages(
        lake, LoggedPages(read_table(spark, awkward_dir, "feed_pages")), [DAY]
    )
    assert result == IngestResult(offers=6, rejected_answers=14)
    assert Counter(
        problem
        for (problem,) in collect_tuples(lake.read(REJECTED_RESPONSES), "problem")
    ) == {
        "no answer": 1,
        "HTTP status 503": 1,
        "empty body": 2,
        "malformed JSON": 5,
        "body is not an object": 1,
        "results is missing": 1,
        "results is not an array": 3,
    }
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_rerun_overwrites_only_target_partition(spark, lake, awkward_dir):
    log_df = read_table(spark, awkward_dir, "feed_pages")
    land_pages(lake, LoggedPages(log_df), [EVE, DAY])
    land_pages(lake, LoggedPages(log_df.filter("status = 503")), [DAY], [FLAT])
    assert Counter(collect_tuples(lake.read(RAW_OFFERS), "feed", "fetch_day")) == {
        ("nested", DAY): 3,
        ("flat", EVE): 1,
    }


def make_fake_transport(state_dir, pages, beyond):
    """Return a transport serving ``pages`` pages per feed. Page 2 fails once; the flat feed echoes its token."""

    def transport(url, headers, timeout):
        url_parts = urlsplit(url)
        feed = url_parts.hostname.split(".")[0]
        query = parse_qs(url_parts.query)
        page = int(query["page"][0])
        if feed == "flat" and (
            headers != {"Authorization": f"Token {TOKEN}"}
            or query["sort_by"] != ["relevance"]
        ):
            return 401, "{}"
        attempt_marker = Path(state_dir, f"{feed}-{page}")
        if page == 2 and not attempt_marker.exists():
            attempt_marker.touch()
            return None, None
        if page > pages:
            return beyond, "{}"
        return 200, json.dumps(
            {"results": [{"name": feed, "page": page, "echo": headers}]}
        )

    return transport


def client(state_dir, pages, token=TOKEN, beyond=404):
    transport = make_fake_transport(str(state_dir), pages, beyond)
    return FeedClient(
        FEED_URLS, transport, lambda name: token, retry_delay=0, connections=2
    )


def test_live_ingest_fetches_all_pages_without_leaking_token(lake, tmp_path):
    result = land_pages(
        lake,
        LivePages(lake, client(tmp_path, pages=4), pages_per_wave=4),
        [DAY],
        [FLAT],
    )
    offers = [
        json.loads(offer)
        for (offer,) in collect_tuples(read_landed_offers(lake, [FLAT], [DAY]), "offer")
    ]
    assert result.offers == 4
    assert sorted(offer["page"] for offer in offers) == [1, 2, 3, 4]
    assert TOKEN not in repr(collect_dicts(lake.read(PAGE_LOG))) + repr(offers)


def test_live_ingest_stops_at_last_requested_page(lake, tmp_path):
    land_pages(
        lake, LivePages(lake, client(tmp_path, pages=9), last_page=1), [DAY], [NESTED]
    )
    assert collect_tuples(lake.read(PAGE_LOG), "feed", "page_no") == [("nested", 1)]


def test_job_fails_when_feed_has_no_valid_response(lake, tmp_path):
    source = LivePages(lake, client(tmp_path, pages=1, token="wrong"), pages_per_wave=2)
    with pytest.raises(RuntimeError, match="HTTP status 401"):
        land_pages(lake, source, [DAY], [FLAT])


@pytest.mark.parametrize(
    ("status", "problem"), [(503, "HTTP status 503"), (200, "results is missing")]
)
def test_outage_is_not_treated_as_end_of_feed(lake, tmp_path, status, problem):
    source = LivePages(lake, client(tmp_path, pages=1, beyond=status), pages_per_wave=2)
    with pytest.raises(RuntimeError, match=f"from page 3 on: {problem}"):
        land_pages(lake, source, [DAY], [NESTED])


def test_interrupted_crawl_resumes_after_committed_pages(lake, tmp_path):
    outage_marker = tmp_path / "outage"

    def transport(url, headers, timeout):
        page = int(url.rpartition("=")[2])
        (tmp_path / f"asked-{page}-{uuid.uuid4().hex}").touch()
        if page > 2 and outage_marker.exists():
            return 503, None
        return 200, json.dumps({"results": [{}] * (page <= 3)})

    def count_requests(page):
        return len(list(tmp_path.glob(f"asked-{page}-*")))

    def crawl(last_page):
        source = LivePages(
            lake,
            FeedClient(FEED_URLS, transport, retry_delay=0, connections=2),
            2,
            last_page,
        )
        return land_pages(lake, source, [DAY], [NESTED])

    outage_marker.touch()
    with pytest.raises(RuntimeError, match="from page 3 on"):
        crawl(last_page=4)
    outage_marker.unlink()
    assert crawl(last_page=4).offers == 3 and [
        count_requests(page) for page in (1, 2, 3)
    ] == [1, 1, 3]
    assert crawl(last_page=1).offers == 3 and count_requests(1) == 2


def test_feeds_are_readable_as_spark_data_source(spark, tmp_path):
    client(tmp_path, pages=4).register(spark)
    responses_df = spark.read.format("job_feed").load(
        feed="flat", day="2024-04-15", after_page=2, last_page=5
    )
    assert collect_tuples(responses_df, "fetch_day", "page_no", "status") == [
        (DAY, 3, 200),
        (DAY, 4, 200),
        (DAY, 5, 404),
    ]
    assert responses_df.rdd.getNumPartitions() == 2


def test_selecting_latest_responses_does_not_shuffle_or_broadcast_offers(spark):
    columns = [
        "'flat' feed",
        "date'2024-04-15' fetch_day",
        "id % 700 page_no",
        "id div 2 response_id",
    ]
    columns += [
        "timestamp_seconds(0) fetched_at",
        "if(id % 3 = 0, 'bad', null) problem",
        "array(string(id)) results",
    ]
    latest_df = get_latest_valid_responses(
        MaterializedRows(spark.range(0, 2_000, 1, 5).selectExpr(*columns))
    )
    expected = {row_id % 700: [str(row_id)] for row_id in range(2_000) if row_id % 3}
    assert dict(collect_tuples(latest_df, "page_no", "results")) == expected

    plan = spark._jvm.PythonSQLUtils.explainString(
        latest_df._jdf.queryExecution(), "formatted"
    )
    exchange_inputs = re.findall(r"\) \w*Exchange\nInput \[\d+\]: (.*)", plan)
    assert (
        len(exchange_inputs) == 2
        and not any("results" in columns for columns in exchange_inputs)
        and "Broadcast" not in plan
    )


def test_valid_empty_page_ends_pagination(lake):
    def transport(url, headers, timeout):
        return 200, '{"results": [{}]}' if url.endswith("page=1") else '{"results": []}'

    source = LivePages(
        lake, FeedClient(FEED_URLS, transport, connections=1), pages_per_wave=1
    )
    assert land_pages(lake, source, [DAY], [NESTED]) == IngestResult(
        offers=1, rejected_answers=0
    )


def test_missing_token_error_includes_variable_name():
    with pytest.raises(RuntimeError, match=FLAT.token_variable):
        FeedClient(FEED_URLS, secret=lambda name: None).get("flat", 1)


def test_fetches_only_missing_pages_and_retries_failures_once(
    spark, lake, awkward_dir, tmp_path
):
    log_df = read_table(spark, awkward_dir, "feed_pages").filter(
        "NOT (feed = 'flat' AND page_no = 2)"
    )
    assert collect_tuples(
        fetch_missing_pages(lake, client(tmp_path, pages=3), log_df)
    ) == [
        ("flat", DAY, 2, 2, 200, None, 1, True),
        ("flat", DAY, 3, 1, 200, None, 1, True),
        ("nested", DAY, 3, 1, 200, None, 1, True),
        ("nested", DAY, 4, 2, 404, "HTTP status 404", None, False),
    ]
    assert lake.read(PAGE_LOG, [DAY]).count() == 6


def test_only_missing_pages_are_requested_or_reported_unreachable(spark, data_dir):
    missing_pages = brute_force.find_missing_pages(
        read_table_rows(data_dir, "feed_pages")
    )
    unreachable = (0, None, "unreachable", None, False)
    assert collect_tuples(dataflow.fetch_live_feeds(spark, data_dir)) == [
        (*page, *unreachable) for page in missing_pages
    ]

    nested_only_client = FeedClient(
        {"nested": FEED_URLS["nested"]},
        lambda *_: (200, '{"results": [1]}'),
        connections=2,
    )
    assert collect_tuples(
        dataflow.fetch_live_feeds(spark, data_dir, nested_only_client)
    ) == [
        (*page, *((1, 200, None, 1, True) if page[0] == "nested" else unreachable))
        for page in missing_pages
    ]


def make_logged_pages(spark, *bodies):
    rows = [
        (n, "nested", datetime(2024, 4, 15, 12), n, 200, body)
        for n, body in enumerate(bodies, 1)
    ]
    return LoggedPages(make_df(spark, SCHEMAS["feed_pages"], rows))


def test_ingest_preserves_original_offer_json(spark, lake):
    offers = [
        '{"a": 1e400, "b": 0.10000000000000000000001}',
        '{"id": ' + "123456" * 7 + "}",
        '{"name":"\\u00e9"}',
    ]
    oversized_offer = '{"name": "long", "contents": "' + "x" * 20_000_001 + '"}'
    bodies = [
        f'{{"results": [{", ".join(offers)}, "{{}}"]}}',
        f'{{"results": [{oversized_offer}]}}',
        '{"results": [{\r\n}]}',
    ]
    assert land_pages(lake, make_logged_pages(spark, *bodies), [DAY]) == IngestResult(
        offers=5, rejected_answers=0
    )
    landed_offers = collect_tuples(
        read_landed_offers(lake, [NESTED]), "record_id", "title", "offer"
    )
    assert [row[1:] for row in landed_offers] == [
        *zip([None, None, "é"], offers),
        ("long", oversized_offer),
        (None, "{  }"),
    ]
    assert format_days(lake, [DAY]) == 5
    assert collect_tuples(
        lake.read(FORMATTED_OFFERS).selectExpr("max(length(description))")
    ) == [(20_000_001,)]
    assert ("contents", "string") in collect_tuples(
        schema_drift(make_logged_pages(spark, bodies[1]).log), "member", "json_type"
    )


def test_rejects_pages_with_trailing_content_or_invalid_json(spark, lake):
    bodies = [
        '{"results":[{"a":1}]},"end of document"] junk',
        '{"results": [NaN]}',
        '{"results": [{},]}',
    ]
    bodies += [
        '{"results": [{} {}]}',
        '{"results": [{}],}',
        '{1: 2, "results": [{}]}',
        '{"results": [{}]}}',
    ]
    assert land_pages(lake, make_logged_pages(spark, *bodies), [DAY]) == IngestResult(
        offers=0, rejected_answers=len(bodies)
    )
    assert set(collect_tuples(lake.read(REJECTED_RESPONSES), "problem")) == {
        ("malformed JSON",)
    }


def test_http_get_returns_status_on_http_error_and_none_on_timeout(monkeypatch):
    def fake_urlopen(request, timeout):
        assert timeout == 3 and request.unredirected_hdrs == {"Authorization": "x"}
        if "slow" in request.full_url:
            raise TimeoutError
        raise urllib.error.HTTPError(
            request.full_url, 429, "busy", {}, io.BytesIO(b"later")
        )

    monkeypatch.setattr(live.urllib.request, "urlopen", fake_urlopen)
    assert live.http_get("https://busy.example", {"Authorization": "x"}, 3) == (
        429,
        "later",
    )
    assert live.http_get("https://slow.example", {"Authorization": "x"}, 3) == (
        None,
        None,
    )
