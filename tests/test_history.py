"""Tests for offer version history against a day-by-day reference implementation."""

from datetime import date
from operator import itemgetter

from pyspark.sql import functions as F

from offerlake.plans import dataflow, inputs
from offerlake.sources.history import COMPARED_COLUMNS, OfferHistory
from tests.support import assert_same_rows, make_df, collect_dicts, collect_tuples


def test_version_history_matches_sequential_reference(spark, data_dir):
    daily_offers = {}
    versions = []
    latest_versions = {}
    for offer in sorted(
        collect_dicts(inputs.offers(spark, data_dir)),
        key=itemgetter("fetch_day", "feed", "record_id"),
    ):
        if offer["_id"] is not None:
            daily_offers[offer["_id"], offer["fetch_day"]] = offer
    for (offer_id, day), offer in daily_offers.items():
        tracked_values = [offer[name] for name in COMPARED_COLUMNS]
        previous = latest_versions.get(offer_id)
        if previous and previous[7:] == tracked_values:
            previous[4] = day
            continue
        if previous:
            previous[3] = day
        version = previous[1] + 1 if previous else 1
        latest_versions[offer_id] = [
            offer_id,
            version,
            day,
            None,
            day,
            offer["feed"],
            offer["record_id"],
            *tracked_values,
        ]
        versions.append(latest_versions[offer_id])
    assert_same_rows(
        collect_tuples(dataflow.offer_version_history(spark, data_dir)),
        list(map(tuple, versions)),
    )


def test_late_arriving_data_splits_existing_version(spark, tmp_path):
    days = [date(2024, 3, day) for day in (1, 3, 5, 7)]
    rows = [
        ("x", day, "flat", 1, company)
        for day, company in zip(days, ["A", None, "A", "A"])
    ]
    offers_df = make_df(
        spark,
        "_id string, fetch_day date, feed string, record_id bigint, company string",
        rows,
    )
    history = OfferHistory(spark, str(tmp_path))
    columns = ["version", "valid_from", "valid_to", "last_seen"]
    history.merge(offers_df.filter(F.col("fetch_day") != days[1]))
    assert collect_tuples(history.versions(), *columns) == [(1, days[0], None, days[3])]

    history.merge(offers_df)
    assert collect_tuples(history.versions(), *columns) == [
        *(
            (1, days[0], days[1], days[0]),
            (2, days[1], days[2], days[1]),
            (3, days[2], None, days[3]),
        )
    ]
    as_of_versions = [
        collect_tuples(history.as_of(day), "version")
        for day in (date(2024, 2, 1), days[1], date(2024, 3, 4), days[2])
    ]
    assert as_of_versions == [[], [(2,)], [(2,)], [(3,)]]
