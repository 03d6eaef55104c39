"""Tests for offer scoring, salary prediction reports, and the end-to-end daily pipeline."""

from collections import Counter
from datetime import date
from statistics import fmean

import pytest

from offerlake.feeds import FLAT
from offerlake.jobs import daily
from offerlake.operators.offers import CANONICAL_COLUMNS
from offerlake.plans import analytics, dataflow, inputs, streams
from offerlake.sources.lake import COMBINED_OFFERS, FORMATTED_OFFERS
from offerlake.sources.pages import LoggedPages
from offerlake.sources.search import search_table
from offerlake.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_dicts,
    read_table_rows,
    collect_tuples,
)

DAY, EVE = date(2024, 4, 15), date(2024, 4, 14)


@pytest.fixture(autouse=True)
def trained_once(monkeypatch, model_path):
    """Reuse one saved model for all queries. Training reproducibility is tested elsewhere."""
    monkeypatch.setattr(inputs, "offer_model", lambda spark, data_dir: model_path)


@pytest.fixture(scope="module")
def combined(spark, learnable_dir, model_path):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(inputs, "offer_model", lambda spark, data_dir: model_path)
        return collect_dicts(dataflow.combine_and_score_offers(spark, learnable_dir))


@pytest.fixture(scope="module")
def current(combined):
    sorted_rows = sorted(
        combined, key=lambda row: (row["fetch_day"], row["feed"], row["record_id"])
    )
    return list(
        {
            row["_id"] or (row["feed"], row["record_id"]): row for row in sorted_rows
        }.values()
    )


def group_rows(rows, get_keys):
    groups = {}
    for row in rows:
        for key in get_keys(row):
            groups.setdefault(key, []).append(row)
    return groups


def get_predictions(rows):
    return [row["prediction"] for row in rows if row["prediction"] is not None]


def test_scoring_preserves_all_offers_and_predicts_from_description(
    spark, learnable_dir, combined
):
    offers = collect_tuples(
        inputs.offers(spark, learnable_dir), *dataflow.OFFER_COLUMNS
    )
    assert_same_rows([tuple(row.values())[:-1] for row in combined], offers)
    assert all(
        (row["prediction"] is None) == (row["description"] is None) for row in combined
    )
    assert (
        40_000 <= min(get_predictions(combined))
        and max(get_predictions(combined)) <= 400_000
    )

    rows_by_description = group_rows(
        combined, lambda row: [row["description"] and row["description"].lower()]
    )
    assert all(
        len({row["prediction"] for row in rows}) == 1
        for rows in rows_by_description.values()
    )
    rows_by_token = group_rows(
        combined,
        lambda row: {"senior", "junior"}
        & set(brute_force.tokens(row["description"]) or []),
    )
    assert fmean(get_predictions(rows_by_token["senior"])) > fmean(
        get_predictions(rows_by_token["junior"])
    )


def test_streaming_predictions_match_batch(spark, learnable_dir, combined):
    streamed_df = streams.stream_score_offers(spark, learnable_dir)
    assert_same_rows(
        collect_tuples(streamed_df),
        [tuple(row[column] for column in streamed_df.columns) for row in combined],
    )


def test_estimates_by_country(spark, learnable_dir, current):
    expected = []
    for country, rows in group_rows(current, lambda row: [row["location"]]).items():
        values = get_predictions(rows)
        stats = (
            (fmean(values), min(values), max(values)) if values else (None, None, None)
        )
        expected.append((country, len(rows), len(values), *stats))
    assert_same_rows(
        collect_tuples(analytics.salary_estimates_by_country(spark, learnable_dir)),
        expected,
    )


def test_estimates_by_tag(spark, learnable_dir, current):
    market_mean = fmean(get_predictions(current))
    rows_by_tag = group_rows(
        current,
        lambda row: {tag.strip(" ").lower() for tag in row["tags"] or [] if tag} - {""},
    )
    predictions_by_tag = {
        tag: get_predictions(rows)
        for tag, rows in rows_by_tag.items()
        if get_predictions(rows)
    }
    expected = [
        (tag, len(values), fmean(values), market_mean, fmean(values) / market_mean)
        for tag, values in predictions_by_tag.items()
    ]
    assert_same_rows(
        collect_tuples(analytics.salary_estimates_by_tag(spark, learnable_dir)),
        expected,
    )


def test_best_paid_offers(spark, learnable_dir, current):
    expected = []
    for country, rows in group_rows(
        current, lambda row: [row["location"]] * (row["prediction"] is not None)
    ).items():
        top_offers = sorted(
            rows, key=lambda row: (-row["prediction"], row["feed"], row["record_id"])
        )[:10]
        for rank, row in enumerate(top_offers, 1):
            values = [
                row[column]
                for column in ("feed", "record_id", "name", "company", "prediction")
            ]
            expected.append((country, rank, len(rows), *values))
    assert_same_rows(
        collect_tuples(analytics.best_paid_offers(spark, learnable_dir)), expected
    )


def test_daily_histograms_and_densities_match_predictions(
    spark, learnable_dir, combined
):
    predictions_by_day = {
        day: get_predictions(rows)
        for day, rows in group_rows(combined, lambda row: [row["fetch_day"]]).items()
    }
    bins = collect_tuples(analytics.offer_salary_distribution(spark, learnable_dir))
    assert Counter(day for day, *_ in bins) == dict.fromkeys(predictions_by_day, 20)
    for day, bin_number, scored_count, low, high, count in bins:
        bin_values = [
            value
            for value in predictions_by_day[day]
            if low <= value and (value < high or bin_number == 20)
        ]
        assert (scored_count, count) == (len(predictions_by_day[day]), len(bin_values))

    curves = collect_tuples(analytics.offer_salary_density(spark, learnable_dir))
    brute_force.assert_densities(
        curves, {(day,): values for day, values in predictions_by_day.items()}
    )


def test_daily_run_search_table_matches_brute_force(spark, data_dir):
    rows = collect_tuples(dataflow.daily_offers_run(spark, data_dir))
    assert_same_rows(
        [row[:-1] for row in rows],
        brute_force.expected_search_rows(read_table_rows(data_dir, "feed_pages")),
    )
    assert all(
        (description is None) == (prediction is None)
        for *_, description, prediction in rows
    )


def test_failed_stage_is_retried_and_rerun_is_idempotent(
    spark, lake, awkward_dir, model_path, monkeypatch
):
    def run_pipeline(days):
        source = LoggedPages(read_table(spark, awkward_dir, "feed_pages"))
        return daily.run_daily(
            lake, source, days, model_path, f"{lake.root}/search", retry_delay=0
        )

    def index_then_fail(*args):
        attempts.append(original_index_days(*args))
        raise OSError("lost contact")

    attempts = []
    original_index_days = daily.index_days
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(daily, "index_days", index_then_fail)
        run_pipeline([DAY])
    assert attempts == [6, 6]
    assert run_pipeline([DAY]) == daily.RunReport(6, 14, 6, 6, 6, 6)
    assert run_pipeline([EVE]) == daily.RunReport(1, 0, 1, 1, 1, 1)

    expected = brute_force.expected_search_rows(
        read_table_rows(awkward_dir, "feed_pages")
    )
    search_df = search_table(spark, f"{lake.root}/search").read()
    assert_same_rows(
        collect_tuples(search_df, *CANONICAL_COLUMNS), [row[4:] for row in expected]
    )


def test_combine_days_handles_missing_feeds(spark, lake, awkward_dir, model_path):
    first_day = date(2024, 3, 4)
    second_day = date(2024, 3, 5)
    offers_df = inputs.offers(spark, awkward_dir)
    flat_row_count = lake.replace(
        FORMATTED_OFFERS, offers_df, [first_day, second_day], [FLAT]
    ).rows
    assert (
        daily.combine_days(lake, [first_day, second_day], model_path) == flat_row_count
    )

    lake.replace(FORMATTED_OFFERS, offers_df.limit(0), [first_day])
    assert daily.combine_days(lake, [first_day], model_path) == 0
    assert set(collect_tuples(lake.read(COMBINED_OFFERS), "feed", "fetch_day")) == {
        ("flat", second_day)
    }
