"""Reports on the job market, salary estimates, feed health and offer history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.feeds import FEEDS
from offerlake.models.saved import load_model, with_predictions
from offerlake.operators.offers import get_latest_offers
from offerlake.plans import inputs
from offerlake.reports import adhoc, estimates, history, market, quality, wording
from offerlake.scratch import materialize
from offerlake.session import ensure_parallelism

SEARCH_KEYWORDS = ("statistics", "forecasting", "ml")


def query_offers_with_sql(
    spark: SparkSession, data_dir: str, statement: str = adhoc.OFFERS_PER_LOCATION
) -> DataFrame:
    """Run a SQL statement against the ``job`` view of all formatted offers."""
    return adhoc.run_sql(inputs.offers(spark, data_dir), statement)


def newest_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recently published current offers."""
    return market.newest(inputs.current(spark, data_dir))


def market_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current offers and hiring companies by country and month, with all subtotals."""
    return market.dashboard_totals(inputs.current(spark, data_dir))


def approx_market_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of offers and companies, per fetch week and overall."""
    return market.approximate_counts(inputs.offers(spark, data_dir))


def top_hiring_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 companies with the most current offers in each country."""
    return market.top_companies(inputs.current(spark, data_dir))


def top_tags_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most requested skills in each country."""
    return market.top_skills(inputs.current(spark, data_dir))


def weekly_tag_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-over-week change in demand for each skill, by publication week."""
    return market.weekly_skill_trend(inputs.current(spark, data_dir))


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of skills that co-occur in current offers."""
    return market.skill_pairs(inputs.current(spark, data_dir))


def search_offers(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = SEARCH_KEYWORDS
) -> DataFrame:
    """Return the 100 current offers whose descriptions best match the keywords."""
    offers_with_counts = wording.with_keyword_counts(
        inputs.offers(spark, data_dir, text_heavy=True), keywords
    )
    return wording.rank_keyword_matches(get_latest_offers(offers_with_counts))


def term_salary_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which description terms are associated with higher or lower salaries in the training data."""
    pairs = ensure_parallelism(inputs.mean_salary_pairs(spark, data_dir), "line_no")
    return wording.salary_by_term(pairs, inputs.stop_words(spark, data_dir))


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the offers' out-of-vocabulary statistics against the training data, per feed and day."""
    offers = inputs.offers(spark, data_dir, text_heavy=True)
    return wording.out_of_vocabulary_stats(
        offers, inputs.mean_salary_pairs(spark, data_dir)
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent terms across all offer descriptions, with approximate counts."""
    offers = inputs.offers(spark, data_dir, text_heavy=True)
    return wording.frequent_terms(offers, inputs.stop_words(spark, data_dir))


def salary_estimates_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the estimated salaries of current offers by country."""
    return estimates.by_country(
        _score_offers(inputs.current(spark, data_dir), data_dir)
    )


def salary_estimates_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which skills are associated with higher estimated salaries in current offers."""
    return estimates.by_skill(_score_offers(inputs.current(spark, data_dir), data_dir))


def best_paid_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 current offers with the highest estimated salary in each country."""
    scored = _score_offers(inputs.current(spark, data_dir), data_dir)
    projected = scored.select(
        "location", "feed", "record_id", "name", "company", "prediction"
    )
    return estimates.best_paid(materialize(projected))


def offer_salary_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bin histogram of estimated salaries for each fetch day."""
    return estimates.daily_histogram(_daily_predictions(spark, data_dir))


def offer_salary_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a smoothed density curve of estimated salaries for each fetch day."""
    return estimates.daily_density(_daily_predictions(spark, data_dir))


def feed_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed responses and pages that were never fetched successfully, per feed and day."""
    return quality.fetch_health(inputs.page_log(spark, data_dir))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields of each feed's raw offers, their JSON types and when they were first seen."""
    responses = inputs.page_log(spark, data_dir)
    return quality.schema_drift(
        responses.filter(F.col("feed").isin([feed.name for feed in FEEDS]))
    )


def offer_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incomplete, late and future-dated offers per feed and day."""
    return quality.offer_quality(inputs.read_feed_records(spark, data_dir))


def location_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each location string maps to a country, flagging questionable matches."""
    return quality.place_audit(inputs.read_feed_records(spark, data_dir))


def offer_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ID collisions where one company's offer overwrites another's."""
    return history.id_collisions(inputs.offers(spark, data_dir))


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offers that appear in both feeds, and which feed had them first."""
    return history.feed_overlap(inputs.offers(spark, data_dir))


def daily_index_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changes that each day's upsert makes to the search table."""
    return history.index_changes(inputs.offers(spark, data_dir))


def offer_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long offers stay listed, as runs of consecutive fetch days."""
    return history.listing_spells(inputs.offers(spark, data_dir))


def link_reposted_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the IDs that refer to the same vacancy across edits, reposts and feeds."""
    return history.repost_groups(inputs.offers(spark, data_dir))


def _score_offers(offers: DataFrame, data_dir: str) -> DataFrame:
    spark = offers.sparkSession
    return with_predictions(
        load_model(spark, inputs.offer_model(spark, data_dir)), offers
    )


def _daily_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _score_offers(inputs.offers(spark, data_dir, text_heavy=True), data_dir)
    return materialize(scored.select("fetch_day", "prediction"))
