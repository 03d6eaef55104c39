"""Reports on offers with a salary estimate in the ``prediction`` column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.text import skill_set
from offerlake.operators.distributions import density_curves, histogram
from offerlake.operators.lookup import join_on
from offerlake.operators.ranking import top_per_group
from offerlake.scratch import materialize


def by_country(offers: DataFrame) -> DataFrame:
    """Compute total and scored offer counts per country, with the mean, min and max estimate."""
    return offers.groupBy(F.col("location").alias("country")).agg(
        F.count("*").alias("offers"),
        F.count("prediction").alias("scored"),
        F.avg("prediction").alias("mean_estimate"),
        F.min("prediction").alias("min_estimate"),
        F.max("prediction").alias("max_estimate"),
    )


def by_skill(offers: DataFrame) -> DataFrame:
    """Compute each tag's mean estimate and its ratio to the mean of all scored offers."""
    # Append an empty sentinel tag (never a real skill) to compute the market mean in the same pass.
    tags = F.array_append(skill_set(F.col("tags")), "")
    means = materialize(
        offers.select(F.explode(tags).alias("tag"), "prediction")
        .groupBy("tag")
        .agg(
            F.count("prediction").alias("offers"),
            F.avg("prediction").alias("mean_estimate"),
        )
        .filter(F.col("offers") > 0)
    )
    market_mean = means.filter(F.col("tag") == "").agg(F.max("mean_estimate")).scalar()
    skills = means.filter(F.col("tag") != "").withColumn("market_mean", market_mean)
    return skills.withColumn("premium", F.try_divide("mean_estimate", "market_mean"))


def best_paid(offers: DataFrame, count: int = 10) -> DataFrame:
    """Return the offers with the highest estimates in each country. Scans ``offers`` twice."""
    columns = ["feed", "record_id", "name", "company", "prediction"]
    scored = _filter_scored(offers).select(F.col("location").alias("country"), *columns)
    candidate_counts = scored.groupBy("country").agg(F.count("*").alias("candidates"))
    top_offers = top_per_group(
        scored, ["country"], [F.desc("prediction"), "feed", "record_id"], count
    )
    return join_on(top_offers, candidate_counts, ["country"]).select(
        "country", "rank", "candidates", *columns
    )


def daily_histogram(offers: DataFrame) -> DataFrame:
    """Count each fetch day's estimates in equal-width bins over that day's range. Scans ``offers`` twice."""
    bins = histogram(
        _filter_scored(offers), ["fetch_day"], "prediction", {"n": "prediction"}
    )
    return bins.select(
        "fetch_day", "bin", F.col("total").alias("scored"), "bin_lo", "bin_hi", "n"
    )


def daily_density(offers: DataFrame) -> DataFrame:
    """Estimate the density curves to overlay on :func:`daily_histogram`. Scans ``offers`` twice."""
    return density_curves(_filter_scored(offers), ["fetch_day"], "prediction")


def _filter_scored(offers: DataFrame) -> DataFrame:
    return offers.filter(F.col("prediction").isNotNull())
