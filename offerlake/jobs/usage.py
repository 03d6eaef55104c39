"""Write two daily rating reports to separate tables in the usage zone."""

from __future__ import annotations

from offerlake.reports.usage import rating_statistics, top_rated
from offerlake.sources.lake import RATING_STATISTICS, RATINGS, TOP_RATED, Days, Lake


def write_statistics(lake: Lake, days: Days) -> int:
    """Overwrite the rating statistics for ``days`` and return the number of rows written."""
    return lake.replace(
        RATING_STATISTICS, rating_statistics(lake.read(RATINGS, days)), days
    ).rows


def write_top_rated(lake: Lake, days: Days) -> int:
    """Overwrite the top-rated listing rankings for ``days`` and return the number of rows written."""
    return lake.replace(TOP_RATED, top_rated(lake.read(RATINGS, days)), days).rows
