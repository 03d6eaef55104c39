"""Data quality reports for the feeds: failed responses, schema drift and normalization issues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions import places
from offerlake.functions.json_values import (
    as_map,
    parse_object,
    allow_duplicate_keys,
    type_name,
)
from offerlake.functions.text import shows_no_text
from offerlake.functions.times import day_key, utc_day
from offerlake.operators.offers import normalize
from offerlake.scratch import materialize
from offerlake.sources.pages import (
    get_latest_valid_responses,
    explode_page_offers,
    count_page_outcomes,
    materialize_validated_responses,
    with_fetch_day,
)

LATE_AFTER_DAYS = 7


def fetch_health(answers: DataFrame) -> DataFrame:
    """Count responses by outcome, and pages with no valid response, per feed and day."""
    outcomes = ["http_errors", "bad_bodies", "good"]
    return (
        count_page_outcomes(answers)
        .groupBy("feed", F.col("fetch_day").alias("day"))
        .agg(
            F.sum(F.col("http_errors") + F.col("bad_bodies") + F.col("good")).alias(
                "answers"
            ),
            *(F.sum(outcome).alias(outcome) for outcome in outcomes),
            F.count("*").alias("pages"),
            F.count_if(F.col("good") == 0).alias("lost_pages"),
        )
    )


def schema_drift(answers: DataFrame) -> DataFrame:
    """Profile each feed's top-level offer fields: JSON type, frequency, and first and last day seen."""
    with allow_duplicate_keys(answers.sparkSession):
        raw_offers = explode_page_offers(
            get_latest_valid_responses(
                materialize_validated_responses(with_fetch_day(answers))
            )
        )
        offers = raw_offers.withColumn("offer", parse_object(F.col("offer")))
        fields = offers.select(
            "feed",
            "fetch_day",
            F.posexplode_outer(as_map(F.col("offer"))).alias(
                "index", "member", "value"
            ),
        )
        # Each offer has exactly one row with index 0 (null if it has no fields), so those rows give the offer count.
        field_stats = materialize(
            fields.groupBy(
                "feed", "member", type_name(F.col("value")).alias("json_type")
            ).agg(
                F.count("*").alias("offers"),
                F.count_if(F.coalesce("index", F.lit(0)) == 0).alias("firsts"),
                day_key(F.min("fetch_day")).alias("first_day"),
                day_key(F.max("fetch_day")).alias("last_day"),
            )
        )
    feed_totals = field_stats.groupBy("feed").agg(F.sum("firsts").alias("total"))
    share = (F.col("offers") / F.col("total")).alias("share")
    return (
        field_stats.filter(F.col("member").isNotNull())
        .join(F.broadcast(feed_totals), "feed")
        .select("feed", "member", "json_type", "offers", share, "first_day", "last_day")
    )


def offer_quality(
    records: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Count offers per feed and day that lack a date, id, company, location or text, or are late or future-dated.

    ``records`` come from :func:`~offerlake.operators.offers.union_feeds`.
    """

    def is_empty(name: str) -> Column:
        return F.coalesce(name, F.lit("")) == ""

    age_days = F.datediff("fetch_day", utc_day(F.col("date")))
    checks = {
        "missing_date": F.col("published").isNull(),
        "bad_date": F.col("published").isNotNull() & F.col("date").isNull(),
        "no_id": F.col("_id").isNull(),
        "no_company": is_empty("company"),
        "no_location": is_empty("location"),
        "no_text": shows_no_text(F.coalesce("content", F.lit(""))),
        "late": age_days > late_after_days,
        "future": age_days < 0,
    }
    grouped = normalize(records).groupBy("feed", "fetch_day")
    return grouped.agg(
        F.count("*").alias("offers"),
        *(F.count_if(check).alias(name) for name, check in checks.items()),
    )


def place_audit(records: DataFrame) -> DataFrame:
    """List each raw place with its resolved country, the matching rule, and whether the match is suspect."""
    place = F.col("place")
    place_counts = (
        records.groupBy("place")
        .agg(F.count("*").alias("offers"))
        .filter(place.isNotNull())
    )
    return place_counts.select(
        "place",
        places.country_of(place).alias("country"),
        places.country_match_rule(place).alias("rule"),
        places.matched_inside_word(place).alias("suspect"),
        "offers",
    )
