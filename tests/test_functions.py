"""Tests for column expressions, using explicit cases and property-based checks against brute force."""

import time
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import Tokenizer
from pyspark.sql import functions as F

from offerlake.functions import numbers, places, text, times
from offerlake.operators.offers import offer_id
from offerlake.session import settings as session_settings
from tests import awkward, brute_force
from tests.support import make_df, collect_dicts

few_large_examples = settings(
    max_examples=4, deadline=None, database=None, derandomize=True
)


def texts_strategy(*fragments):
    return st.lists(
        st.lists(st.sampled_from(fragments), max_size=8).map("".join),
        min_size=150,
        max_size=200,
    )


def apply_column_function(spark, function, values, data_type="string"):
    df = make_df(spark, f"n int, value {data_type}", enumerate(values))
    results = collect_dicts(
        df.repartition(1).select("n", function(F.col("value")).alias("result"))
    )
    return [row["result"] for row in sorted(results, key=lambda row: row["n"])]


def assert_cases(spark, function, cases, data_type="string"):
    assert (
        dict(zip(cases, apply_column_function(spark, function, cases, data_type)))
        == cases
    )


def test_country_rules_apply_in_order(spark):
    cases = {
        None: None,
        "": "",
        "New York, NY": "USA",
        "U.S. only": "USA",
        "Ulsan, Korea": "Korea",
        "London, United Kingdom": "UK",
        "Remote, US": "USA",
        "New York, NY, Flexible / Remote": "Remote",
        "Sydney, Australia": "USA",
        "Milwaukee, WI": "UK",
        "Berlin, GERMANY": "USA",
        "boston, ma": "ma",
        "Paris, France, Madrid, Spain": "Spain",
        "Paris,France": "Paris,France",
        "Paris, ": "",
    }
    assert_cases(spark, places.country_of, cases)


def test_country_keywords_can_be_overridden(spark):
    keywords = {"Australia": ("australia",), **places.COUNTRY_KEYWORDS}
    assert_cases(
        spark,
        lambda place: places.country_of(place, keywords),
        {"Sydney, Australia": "Australia", "US": "USA"},
    )


def test_matches_inside_words_are_flagged(spark):
    cases = {
        "Australia": True,
        "GERMANY": True,
        "Remote, US": False,
        "USA": False,
        "Remotely": True,
        "Oslo": False,
    }
    assert_cases(spark, places.matched_inside_word, cases)


@few_large_examples
@given(
    texts_strategy(
        "u",
        "s",
        "U",
        "S",
        "k",
        ".",
        ", ",
        ",",
        " ",
        "N",
        "Y",
        "remote",
        "united ",
        "kingdom",
        "é",
    )
)
def test_country_matches_brute_force(spark, values):
    assert apply_column_function(spark, places.country_of, values) == [
        brute_force.extract_country(value) for value in values
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Apia"])
def test_timestamps_and_ids_are_independent_of_session_time_zone(spark, zone):
    values = [
        *awkward.TIMESTAMPS,
        "2011-12-30T12:00:00",
        " 2024-01-01 ",
        "2024-03-04T24:00:00Z",
        "2024-03-04T10:15",
    ]
    expected = [brute_force.parse_utc_time(value) for value in values]
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        assert apply_column_function(spark, times.parse_iso_time, values) == expected
        ids = apply_column_function(
            spark,
            lambda value: offer_id(times.parse_iso_time(value), F.lit("Q-A é")),
            values,
        )
        days = apply_column_function(
            spark,
            lambda value: times.day_key(times.utc_day(times.parse_iso_time(value))),
            values,
        )
    assert ids == [
        brute_force.build_offer_id(timestamp, "Q-A é") for timestamp in expected
    ]
    assert days == [timestamp and f"{timestamp:%Y%m%d}" for timestamp in expected]
    assert datetime(2024, 3, 10, 2, 30) in expected and "2024031002300012qa" in ids


def test_strip_html_preserves_text_outside_tags(spark):
    cases = {
        "<p>a</p><p>b</p>": "ab",
        "R&amp;D": "R&amp;D",
        "<script>x()</script>y": "x()y",
        "1 < 2 and 3 > 2": "1  2",
        "<i>a</i> <b\n$1 \\": "a <b\n$1 \\",
        None: None,
    }
    assert_cases(spark, text.strip_html, cases)


@few_large_examples
@given(texts_strategy("<", ">", "<p>", "a", " ", "\n", "\u00a0"))
def test_strip_html_matches_brute_force(spark, values):
    stripped = [brute_force.strip_html(value) for value in values]
    assert apply_column_function(spark, text.strip_html, values) == stripped
    assert apply_column_function(spark, text.shows_no_text, values) == [
        not value.strip(text.WHITE_SPACE) for value in stripped
    ]


def test_text_functions_run_in_linear_time_on_pathological_input(spark):
    values = ["<" * 400_000, " " * 400_000 + "a", "<a>" * 150_000]
    start_time = time.monotonic()
    assert apply_column_function(
        spark, lambda value: F.length(text.strip_html(value)), values
    ) == [400_000, 400_001, 0]
    assert apply_column_function(spark, text.shows_no_text, values) == [
        False,
        False,
        True,
    ]
    assert apply_column_function(
        spark, lambda value: F.size(text.model_tokens(value)), values
    ) == [1, 400_001, 1]
    assert time.monotonic() - start_time < 30


@few_large_examples
@given(
    texts_strategy(
        "A",
        "b",
        " ",
        "\t",
        "\n",
        "\x0b",
        "\f",
        "\r",
        "\u00a0",
        "\u2028",
        "\x85",
        "É",
        ",",
    )
)
def test_tokens_match_spark_ml_tokenizer(spark, values):
    tokenizer = Tokenizer(inputCol="value", outputCol="words")
    tokenized_df = tokenizer.transform(
        make_df(spark, "value string", [(value,) for value in values])
    )
    expected = [brute_force.tokens(value) for value in values]
    assert apply_column_function(spark, text.model_tokens, values) == expected
    assert [row["words"] for row in collect_dicts(tokenized_df)] == expected


def test_keywords_match_whole_tokens_literally(spark):
    assert_cases(
        spark,
        lambda value: text.word_count(value, "c++"),
        {"c++ c++\nc++": 3, "c++, cc+ xc++": 0, "": 0},
    )


def test_parse_decimal_accepts_only_finite_decimals(spark):
    cases = {" 95.5 ": 95.5, "+1e2": 100.0, "-.5": -0.5, "7.": 7.0, None: None}
    invalid_cases = dict.fromkeys(
        [
            "",
            "n/a",
            "NaN",
            "Infinity",
            "95k",
            "95d",
            "95,5",
            "$95",
            "0x1p3",
            "1e999",
            "1 2",
        ]
    )
    assert_cases(spark, numbers.parse_decimal, cases | invalid_cases)


def test_clamping_preserves_boundary_values_and_nulls(spark):
    cases = {
        None: None,
        -1.0: 40_000.0,
        40_000.0: 40_000.0,
        400_000.0: 400_000.0,
        400_000.5: 400_000.0,
    }
    assert_cases(spark, numbers.clamped, cases, "double")
