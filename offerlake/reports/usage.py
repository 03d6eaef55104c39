"""Daily reports on user ratings of listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.numbers import finite_or_null
from offerlake.operators.ranking import top_per_group

VOTE_THRESHOLD = 50_000


def rating_statistics(ratings: DataFrame) -> DataFrame:
    """Compute the mean, max, min and count of each day's finite ratings."""
    rating = finite_or_null(F.col("average_rating"))
    return ratings.groupBy("fetch_day").agg(
        F.avg(rating).alias("avg_rating"),
        F.max(rating).alias("max_rating"),
        F.min(rating).alias("min_rating"),
        F.count(rating).alias("count_rating"),
    )


def top_rated(
    ratings: DataFrame, count: int = 10, vote_threshold: int = VOTE_THRESHOLD
) -> DataFrame:
    """Return each day's top-rated listings among those with more than ``vote_threshold`` votes."""
    popular = ratings.filter(F.col("num_votes") > vote_threshold).select(
        "fetch_day",
        "tconst",
        finite_or_null(F.col("average_rating")).alias("average_rating"),
    )
    order = [F.desc_nulls_last("average_rating"), F.asc_nulls_last("tconst")]
    top_listings = top_per_group(popular, ["fetch_day"], order, count)
    return top_listings.select("fetch_day", "rank", "tconst", "average_rating")
