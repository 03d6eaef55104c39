"""Tests that approximate reports stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import numpy as np
from pyspark.sql import functions as F

from offerlake.plans import analytics, inputs, validation
from offerlake.reports import market, wording
from tests import brute_force
from tests.support import collect_dicts, read_table_rows, collect_tuples


def load_valid_pairs(data_dir):
    pairs_by_model = {}
    for row in read_table_rows(data_dir, "validation_scores"):
        if all(
            value is not None and math.isfinite(value)
            for value in (row["salary"], row["prediction"])
        ):
            pairs_by_model.setdefault(row["model_name"], []).append(
                (min(row["salary"], 400_000), row["prediction"])
            )
    return {model: np.array(pairs).T for model, pairs in pairs_by_model.items()}


def test_market_counts(spark, data_dir):
    offers_by_week = {}
    for row in collect_dicts(
        inputs.offers(spark, data_dir).select("fetch_day", "_id", "company")
    ):
        for week in (
            None,
            row["fetch_day"] - timedelta(days=row["fetch_day"].weekday()),
        ):
            offers_by_week.setdefault(week, []).append(row)
    rows = collect_tuples(analytics.approx_market_counts(spark, data_dir))
    assert {week: fetched_count for week, fetched_count, *_ in rows} == {
        week: len(offers) for week, offers in offers_by_week.items()
    }
    for week, _, *estimates in rows:
        for column, estimate in zip(["_id", "company"], estimates):
            exact_count = len(
                {offer[column] for offer in offers_by_week[week]} - {None}
            )
            assert abs(estimate - exact_count) <= 0.03 * exact_count


def test_market_counts_when_cardinality_exceeds_sketch_size(spark):
    day = F.date_add(F.lit("2024-03-04"), (F.col("id") % 14).cast("int"))
    offers_df = spark.range(600_000).select(
        day.alias("fetch_day"), F.col("id").alias("_id"), F.lit("").alias("company")
    )
    for _, fetched_count, id_count, company_count in collect_tuples(
        market.approximate_counts(offers_df)
    ):
        assert (
            abs(id_count - fetched_count) <= 0.03 * fetched_count and company_count == 1
        )


def test_percentiles(spark, data_dir):
    measures = {}
    for model, (salary, prediction) in load_valid_pairs(data_dir).items():
        measures[model, "prediction"] = sorted(prediction)
        measures[model, "abs_error"] = sorted(abs(prediction - salary))
    rows = collect_tuples(validation.approx_prediction_percentiles(spark, data_dir))
    assert [row[:3] for row in rows] == [
        (*key, p) for key in sorted(measures) for p in (5, 25, 50, 75, 95, 99)
    ]
    for model, measure, percentile, pair_count, value in rows:
        values = measures[model, measure]
        min_rank = bisect_left(values, value) + 1
        max_rank = bisect_right(values, value)
        tolerance = 0.001 * pair_count + 1
        assert (
            pair_count == len(values)
            and min_rank <= max_rank
            and min_rank - tolerance
            <= percentile * pair_count / 100
            <= max_rank + tolerance
        )


def test_density_curves(spark, data_dir):
    series = {}
    for model, (salary, prediction) in load_valid_pairs(data_dir).items():
        series[model, "actual"], series[model, "predicted"] = salary, prediction
    brute_force.assert_densities(
        collect_tuples(validation.salary_density_curves(spark, data_dir)), series
    )


def assert_frequent_terms(rows, exact_counts):
    total = exact_counts.total()
    reported_terms = {term for term, *_ in rows}
    assert {
        term for term, count in exact_counts.items() if count >= 0.005 * total
    } <= reported_terms
    for term, occurrences, total_tokens in rows:
        assert total_tokens == total and exact_counts[term] >= 0.004 * total
        assert abs(occurrences - exact_counts[term]) <= 0.0004 * total


def test_frequent_terms(spark, data_dir):
    stop_words = {
        "",
        *(row["word"].lower() for row in read_table_rows(data_dir, "stop_words")),
    }
    texts = [
        text
        for (text,) in collect_tuples(inputs.offers(spark, data_dir), "description")
        if text is not None
    ]
    exact_counts = Counter(
        token
        for text in texts
        for token in brute_force.tokens(text)
        if token not in stop_words
    )
    assert_frequent_terms(
        collect_tuples(analytics.approx_frequent_terms(spark, data_dir)), exact_counts
    )


def test_frequent_terms_when_long_tail_exceeds_sketch_size(spark):
    row_count = 300_000
    text = F.format_string("rare%d common%d", "id", F.floor(F.sqrt("id") / 3))
    exact_counts = Counter(
        word
        for n in range(row_count)
        for word in (f"rare{n}", f"common{int(math.sqrt(n) / 3)}")
    )
    assert_frequent_terms(
        collect_tuples(
            wording.frequent_terms(
                spark.range(row_count).select(text.alias("description")), []
            )
        ),
        exact_counts,
    )
