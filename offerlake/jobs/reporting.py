"""Run the reports on a lake and its search table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from offerlake.operators.offers import union_feeds
from offerlake.reports import estimates, history, market, quality
from offerlake.sources.lake import COMBINED_OFFERS, PAGE_LOG, Days, Lake
from offerlake.sources.raw import list_landed_days, read_records
from offerlake.sources.search import search_table

_CURRENT_OFFER_REPORTS = {
    "newest": market.newest,
    "totals": market.dashboard_totals,
    "top-companies": market.top_companies,
    "top-skills": market.top_skills,
    "skill-trend": market.weekly_skill_trend,
    "skill-pairs": market.skill_pairs,
    "pay-by-country": estimates.by_country,
    "pay-by-skill": estimates.by_skill,
    "best-paid": estimates.best_paid,
}
_COMBINED_OFFER_REPORTS = {
    "weekly-counts": market.approximate_counts,
    "pay-histogram": estimates.daily_histogram,
    "pay-density": estimates.daily_density,
    "id-collisions": history.id_collisions,
    "feed-overlap": history.feed_overlap,
    "index-changes": history.index_changes,
    "listing-spells": history.listing_spells,
    "reposts": history.repost_groups,
}
_RAW_OFFER_REPORTS = {
    "offer-quality": quality.offer_quality,
    "place-audit": quality.place_audit,
}
_PAGE_LOG_REPORTS = {
    "fetch-health": quality.fetch_health,
    "schema-drift": quality.schema_drift,
}

REPORTS = [
    *_CURRENT_OFFER_REPORTS,
    *_COMBINED_OFFER_REPORTS,
    *_RAW_OFFER_REPORTS,
    *_PAGE_LOG_REPORTS,
]


def run_report(
    name: str, lake: Lake, table_path: str | None = None, days: Days | None = None
) -> DataFrame:
    """Run one of ``REPORTS``. Current-offer reports read the search table; the rest read ``days`` from the lake."""
    if name in _CURRENT_OFFER_REPORTS:
        if table_path is None:
            raise ValueError(f"the {name} report reads the search table; give its path")
        return _CURRENT_OFFER_REPORTS[name](search_table(lake.spark, table_path).read())
    if name in _COMBINED_OFFER_REPORTS:
        return _COMBINED_OFFER_REPORTS[name](lake.read(COMBINED_OFFERS, days))
    if name in _RAW_OFFER_REPORTS:
        report_days = list_landed_days(lake) if days is None else days
        return _RAW_OFFER_REPORTS[name](
            union_feeds(lambda feed: read_records(lake, feed, report_days))
        )
    if name in _PAGE_LOG_REPORTS:
        return _PAGE_LOG_REPORTS[name](lake.read(PAGE_LOG, days))
    raise ValueError(f"unknown report {name!r}; choose from {', '.join(REPORTS)}")
