"""Offer version history with validity ranges (SCD Type 2)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlake.sources.keyed_table import KeyedTable

COMPARED_COLUMNS = ["name", "location", "tags", "company", "content"]

_OBSERVATION_SCHEMA = (
    "_id string, fetch_day date, feed string, record_id bigint, digest string"
)
_CONTENT_SCHEMA = """
    _id string, digest string, name string, location string, tags array<string>, company string, content string"""


class OfferHistory:
    """Stores one observation (a content digest) per offer id and day, plus the deduplicated contents.

    Late-arriving data can split a version in two, which cannot be detected from the versions alone. Versions
    are therefore derived from the observations, making merges idempotent and order-independent. Each id has
    at most one narrow row per day, so its window partition is bounded by the number of days.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._sightings = KeyedTable(
            spark,
            f"{path}/sightings",
            _OBSERVATION_SCHEMA,
            key=F.struct("_id", "fetch_day"),
            order=["feed", "record_id"],
            # Partition by fetch month so that merging a new day leaves earlier months untouched.
            segment=F.date_format("fetch_day", "yyyyMM"),
        )
        year = F.substring("_id", 1, 4)
        self._contents = KeyedTable(
            spark,
            f"{path}/contents",
            _CONTENT_SCHEMA,
            key=F.col("digest"),
            order=[],
            segment=year,
        )

    def merge(self, offers_df: DataFrame) -> int:
        """Upsert offers from any days, keeping the last per id and day. Return the number of rows with an id."""
        payload = F.struct(
            "_id", *(name for name in COMPARED_COLUMNS if name in offers_df.columns)
        )
        hashed_df = offers_df.filter(F.col("_id").isNotNull()).withColumn(
            "digest", F.sha2(F.to_json(payload), 256)
        )
        # Write contents first so that an interrupted merge leaves no orphaned observations.
        self._contents.merge(
            hashed_df.join(self._contents.read(), "digest", "left_anti")
        )
        return self._sightings.merge(hashed_df)

    def versions(self) -> DataFrame:
        """Return one row per id and period of unchanged values. Missing days do not end a version."""
        return self._with_contents(self._runs())

    def as_of(self, day: date) -> DataFrame:
        """Return the versions that were current on ``day``."""
        is_current = (F.col("valid_from") <= day) & F.coalesce(
            F.col("valid_to") > day, F.lit(True)
        )
        return self._with_contents(self._runs().filter(is_current))

    def _with_contents(self, versions_df: DataFrame) -> DataFrame:
        # Use the narrow version rows as the hash join's build side, so the text columns are never sorted.
        return (
            versions_df.hint("shuffle_hash")
            .join(self._contents.read().drop("_id"), "digest")
            .drop("digest")
        )

    def _runs(self) -> DataFrame:
        window = Window.partitionBy("_id").orderBy("fetch_day")
        observations_df = self._sightings.read().withColumns(
            {
                "starts": ~F.col("digest").eqNullSafe(F.lag("digest").over(window)),
                "seen_before": F.lag("fetch_day").over(window),
                "final_day": F.max("fetch_day").over(Window.partitionBy("_id")),
            }
        )
        return observations_df.filter("starts").select(
            "_id",
            F.row_number().over(window).alias("version"),
            F.col("fetch_day").alias("valid_from"),
            F.lead("fetch_day").over(window).alias("valid_to"),
            F.coalesce(F.lead("seen_before").over(window), "final_day").alias(
                "last_seen"
            ),
            "feed",
            "record_id",
            "digest",
        )
