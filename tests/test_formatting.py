"""Tests for raw-to-formatted processing and daily partition overwrites in the lake."""

import json
from datetime import date
from pathlib import Path

import pytest

from offerlake.feeds import FLAT, NESTED
from offerlake.jobs import formatting, usage
from offerlake.jobs.formatting import backfill, format_days, summarize_formatted_zone
from offerlake.operators.offers import CANONICAL_COLUMNS
from offerlake.sources.lake import (
    FORMATTED_OFFERS,
    RATING_STATISTICS,
    RATINGS,
    RAW_OFFERS,
    TOP_RATED,
)
from tests import brute_force
from tests.support import make_df, collect_dicts, collect_tuples

DAYS = [date(2024, 3, day) for day in range(1, 6)]
OFFERS = [
    {
        "date_posted": "2024-03-01T11:30:00+02:00",
        "role": "First",
        "keywords": ["a", None],
        "unknown": {"x": [1]},
    },
    {
        "date_posted": 20240301,
        "role": "Second",
        "keywords": "a,b",
        "text": "<b>Two</b>",
        "offer": "5% off",
    },
    {"role": "Third", "location": "Lyon, France", "record_id": "theirs"},
]


def write_raw(lake, feed, day, text):
    partition_dir = Path(lake.path(RAW_OFFERS, feed.name, day))
    partition_dir.mkdir(parents=True, exist_ok=True)
    (partition_dir / "offers.json").write_text(text)


def write_titles(lake, title, days=DAYS):
    for day in days:
        write_raw(lake, FLAT, day, json.dumps({"role": title}))


def read_titles(lake):
    return collect_tuples(lake.read(FORMATTED_OFFERS), "fetch_day", "name")


@pytest.mark.parametrize(
    ("text", "multi_line"),
    [
        (json.dumps([OFFERS[0], None, *OFFERS[1:]]), False),
        ("\n\n".join(map(json.dumps, OFFERS)) + "\n", False),
        (json.dumps(OFFERS, indent=2), True),
    ],
    ids=["array", "lines", "indented"],
)
def test_reads_unwrapped_offers_in_order(lake, text, multi_line):
    write_raw(lake, FLAT, DAYS[0], text)
    assert format_days(lake, DAYS[:1], multi_line=multi_line) == 3
    rows = collect_dicts(
        lake.read(FORMATTED_OFFERS).orderBy("record_id").select(*CANONICAL_COLUMNS)
    )
    assert [tuple(row.values()) for row in rows] == [
        brute_force.normalize_offer("flat", offer) for offer in OFFERS
    ]


def test_malformed_raw_json_fails_job_and_preserves_partition(lake):
    write_titles(lake, "kept", DAYS[:1])
    format_days(lake, DAYS[:1])
    # Simulate a truncated file.
    write_raw(lake, FLAT, DAYS[0], json.dumps(OFFERS)[:-20])
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        format_days(lake, DAYS[:1])
    assert read_titles(lake) == [(DAYS[0], "kept")]


def test_rerun_overwrites_only_target_partitions_even_with_empty_input(lake):
    write_titles(lake, "old", DAYS[:3])
    write_raw(lake, NESTED, DAYS[0], json.dumps({"name": "nested"}))
    format_days(lake, DAYS)
    write_titles(lake, "new", DAYS[1:3])
    write_raw(lake, FLAT, DAYS[0], "[]")
    assert format_days(lake, DAYS[:2], [FLAT]) == 1
    assert read_titles(lake) == [
        (DAYS[0], "nested"),
        (DAYS[1], "new"),
        (DAYS[2], "old"),
    ]


def test_backfill_overwrites_only_partitions_in_date_range(lake):
    write_titles(lake, "stale")
    format_days(lake, DAYS)
    write_titles(lake, "fresh")
    write_raw(lake, FLAT, DAYS[2], "")
    # Simulate partial output from a crashed writer.
    partial_output_dir = Path(lake.path(FORMATTED_OFFERS, "nested", DAYS[1]))
    partial_output_dir.mkdir(parents=True)
    (partial_output_dir / "part-00000.parquet").write_bytes(b"PAR1")

    assert backfill(lake, DAYS[1], DAYS[3]) == DAYS[1:4]
    assert read_titles(lake) == [
        (DAYS[0], "stale"),
        (DAYS[1], "fresh"),
        (DAYS[3], "fresh"),
        (DAYS[4], "stale"),
    ]
    assert collect_tuples(
        summarize_formatted_zone(lake, DAYS[1:3]), "feed", "day_key", "offers"
    ) == [
        ("flat", "20240302", 1),
        ("flat", "20240303", 0),
        ("nested", "20240302", 0),
        ("nested", "20240303", 0),
    ]


def test_backfill_resumes_after_interruption_and_restarts_after_completion(
    lake, monkeypatch
):
    def interrupt_on_third_day(lake, days):
        if DAYS[2] in days:
            raise KeyboardInterrupt
        return format_days(lake, days)

    write_titles(lake, "offer")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(formatting, "format_days", interrupt_on_third_day)
        backfill(lake, DAYS[0], DAYS[-1], days_per_step=2)
    assert backfill(lake, DAYS[0], DAYS[-1]) == DAYS[2:]
    assert read_titles(lake) == [(day, "offer") for day in DAYS]
    assert backfill(lake, DAYS[0], DAYS[-1]) == DAYS


def test_single_day_read_lists_only_matching_partition(lake):
    write_titles(lake, "offer")
    (path,) = lake.read(RAW_OFFERS, DAYS[1:2]).inputFiles()
    assert path.endswith("/raw/job/feed=flat/fetch_day=2024-03-02/offers.json")


def test_usage_reports_overwrite_only_target_partition(spark, lake):
    def write_ratings_and_reports(days, votes):
        lake.replace(
            RATINGS,
            make_df(spark, RATINGS.schema, [("a", 9.0, votes, day) for day in days]),
        )
        usage.write_statistics(lake, days)
        usage.write_top_rated(lake, days)

    write_ratings_and_reports(DAYS[:2], votes=50_001)
    write_ratings_and_reports(DAYS[:1], votes=50_000)
    assert collect_tuples(lake.read(TOP_RATED), "fetch_day", "rank") == [(DAYS[1], 1)]
    assert collect_tuples(
        lake.read(RATING_STATISTICS), "fetch_day", "count_rating"
    ) == [(DAYS[0], 1), (DAYS[1], 1)]
