"""Tests that expired offers are archived exactly once, using synthetic data."""

import json
import uuid
from datetime import date

import pytest

from offerlake.jobs.expiry import ExpiryResult, upsert_and_expire_offers
from offerlake.sources.keyed_table import KeyedTable
from offerlake.sources.lake import ARCHIVED_OFFERS, BULK_DELETES, COMBINED_OFFERS
from offerlake.sources.search import search_table
from tests.support import make_df, collect_tuples

FIRST, SECOND, THIRD = (date(2024, 3, day) for day in (1, 4, 6))
SIGHTINGS = [(FIRST, "back"), (FIRST, "closed"), (FIRST, "renewed"), (FIRST, None)]
SIGHTINGS += [(SECOND, "renewed"), (THIRD, "back")]


def test_interrupted_runs_and_reruns_do_not_lose_or_duplicate_offers(
    spark, lake, tmp_path, monkeypatch
):
    def run_expiry(day, sender=None):
        return upsert_and_expire_offers(
            lake, day, table_path, days_kept=2, sender=sender
        )

    def raise_interrupt(*_, **__):
        raise KeyboardInterrupt

    def fake_send(body):
        (tmp_path / f"sent-{uuid.uuid4().hex}").write_text(body)

    table_path = str(tmp_path / "table")
    base_schema = "fetch_day date, _id string, record_id bigint, content string"
    offers_df = make_df(
        spark,
        f"{base_schema}, feed string",
        [
            (*observation, record_id, "text", "flat")
            for record_id, observation in enumerate(SIGHTINGS)
        ],
    )
    lake.replace(COMBINED_OFFERS, offers_df)
    assert run_expiry(FIRST) == ExpiryResult(loaded=4, archived=0, delete_actions=0)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(KeyedTable, "merge", raise_interrupt)
        run_expiry(SECOND)
    assert run_expiry(THIRD) == ExpiryResult(1, 0, 0)
    assert [run_expiry(FIRST), run_expiry(SECOND, fake_send)] == [
        ExpiryResult(4, 0, 0),
        ExpiryResult(1, 3, 2),
    ]

    archived_rows = collect_tuples(
        lake.read(ARCHIVED_OFFERS), "record_id", "fetch_day", "expired_on", "content"
    )
    assert archived_rows == [
        (record_id, FIRST, SECOND, "text") for record_id in (0, 1, 3)
    ]
    assert collect_tuples(
        search_table(spark, table_path).read(), "_id", "record_id"
    ) == [("back", 5), ("renewed", 4)]
    actions = [json.loads(line) for line, _ in collect_tuples(lake.read(BULK_DELETES))]
    assert actions == [
        {"delete": {"_index": "jobs", "_id": offer_id}}
        for offer_id in ("back", "closed")
    ]
    assert [file.read_text() for file in tmp_path.glob("sent-*")] == [
        '{"delete":{"_index":"jobs","_id":"closed"}}\n'
    ]
