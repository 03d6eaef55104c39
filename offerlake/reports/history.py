"""Offer history across days and feeds: id collisions, changes, listing periods and reposts.

These reports read all normalized offers, including duplicates. Each first aggregates to one row per
key and day, so window partition size is bounded by the number of days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake.feeds import FLAT, NESTED
from offerlake.functions.text import normalize_name
from offerlake.operators.components import connected_components
from offerlake.operators.lookup import Lookup
from offerlake.operators.offers import INGESTION_ORDER
from offerlake.scratch import materialize

# A change in any of these columns creates a new version of an offer.
VERSIONED_COLUMNS = ["name", "location", "tags", "company", "content"]


def id_collisions(offers: DataFrame) -> DataFrame:
    """Find ids shared by different companies, where the search table keeps only one company's offer."""
    per_id = (
        offers.withColumn(
            "employer", F.when(_has_id(), normalize_name(F.col("company")))
        )
        .groupBy("_id")
        .agg(
            F.count_distinct("employer").alias("companies"),
            F.count("*").alias("offers"),
            F.size(F.collect_set("feed")).alias("feeds"),
            F.max(F.struct(*INGESTION_ORDER, "company"))["company"].alias(
                "kept_company"
            ),
        )
    )
    return per_id.filter(F.col("companies") > 1)


def feed_overlap(offers: DataFrame) -> DataFrame:
    """Find ids present in both feeds; ``lead_days`` is positive if the nested feed had the id first."""
    days = {
        f.name: F.when(_has_id() & (F.col("feed") == f.name), F.col("fetch_day"))
        for f in (NESTED, FLAT)
    }
    per_id = offers.groupBy("_id").agg(
        *(F.count(day).alias(f"{name}_rows") for name, day in days.items()),
        *(F.min(day).alias(f"{name}_first") for name, day in days.items()),
    )
    overlap = per_id.filter((F.col("nested_rows") > 0) & (F.col("flat_rows") > 0))
    return overlap.withColumn("lead_days", F.datediff("flat_first", "nested_first"))


def index_changes(offers: DataFrame) -> DataFrame:
    """Count inserted, changed and unchanged ids per daily upsert, with the resulting table size.

    Versions are compared by SHA-256 digest to avoid shuffling offer text.
    """
    digest = F.unhex(F.sha2(F.to_json(F.struct(*VERSIONED_COLUMNS)), 256))
    latest_digest = F.max(F.struct("feed", "record_id", "digest"))["digest"]
    versions = (
        offers.select("_id", *INGESTION_ORDER, digest.alias("digest"))
        .groupBy("_id", "fetch_day")
        .agg(latest_digest.alias("digest"), F.count("*").alias("rows"))
    )
    has_id = _has_id()
    current = F.col("digest")
    previous = F.col("before")
    daily_counts = (
        versions.withColumn(
            "before",
            F.lag(current).over(Window.partitionBy("_id").orderBy("fetch_day")),
        )
        .groupBy("fetch_day")
        .agg(
            F.count_if(has_id & previous.isNull()).alias("inserted"),
            F.count_if(has_id & (previous != current)).alias("changed"),
            F.count_if(has_id & (previous == current)).alias("unchanged"),
            F.sum(F.when(has_id, 0).otherwise(F.col("rows"))).alias("without_id"),
        )
    )
    rows_added = F.col("inserted") + F.col("without_id")
    return daily_counts.withColumn(
        "table_size", F.sum(rows_added).over(Window.orderBy("fetch_day"))
    )


def listing_spells(offers: DataFrame) -> DataFrame:
    """Find runs of consecutive fetch days on which a feed listed each ``source_id`` (gaps and islands).

    A day with no data for the entire feed does not count as a gap.
    """
    listing_key = ["feed", "source_id"]
    feed_window = Window.partitionBy("feed")
    calendar = (
        offers.select("feed", "fetch_day")
        .distinct()
        .withColumn("day_no", F.row_number().over(feed_window.orderBy("fetch_day")))
        .withColumn(
            "is_last", F.col("fetch_day") == F.max("fetch_day").over(feed_window)
        )
    )
    listing_days = (
        offers.filter(F.col("source_id").isNotNull())
        .select(*listing_key, "fetch_day")
        .distinct()
    )
    listing_window = Window.partitionBy(*listing_key).orderBy("day_no")
    starts_spell = F.coalesce(
        F.col("day_no") - F.lag("day_no").over(listing_window) > 1, F.lit(True)
    )
    return (
        listing_days.join(F.broadcast(calendar), ["feed", "fetch_day"])
        .withColumn("starts_spell", starts_spell.cast("int"))
        .withColumn("spell", F.sum("starts_spell").over(listing_window).cast("int"))
        .groupBy(*listing_key, "spell")
        .agg(
            F.min("fetch_day").alias("first_day"),
            F.max("fetch_day").alias("last_day"),
            F.count("*").cast("int").alias("days_seen"),
            F.bool_or("is_last").alias("still_listed"),
        )
    )


def repost_groups(offers: DataFrame) -> DataFrame:
    """Group ids of the same vacancy using connected components over shared ``source_id`` values.

    A listing's ids are linked to its minimum id rather than pairwise, so there is at most one
    edge per listing and id. Ids that were never reposted are excluded from the graph.
    """
    listing_key = ["feed", "source_id"]
    listing_ids = offers.groupBy(*listing_key, "_id").agg(
        F.min("fetch_day").alias("first_seen")
    )
    listing_ids = materialize(listing_ids).filter(_has_id())
    listings = listing_ids.filter(F.col("source_id").isNotNull())
    min_ids = listings.groupBy(*listing_key).agg(
        F.min("_id").alias("a"), F.count("*").alias("ids")
    )
    edges = (
        Lookup(min_ids.filter(F.col("ids") > 1), listing_key)
        .attach(listings)
        .select("a", F.col("_id").alias("b"))
    )
    components = connected_components(edges).withColumnRenamed("node", "_id")

    ids = listing_ids.groupBy("_id").agg(F.min("first_seen").alias("first_seen"))
    id_components = materialize(ids.join(components, "_id", "left"))
    linked = id_components.filter(F.col("component").isNotNull())
    groups = linked.groupBy("component").agg(
        F.min("_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.min("first_seen").alias("first_seen"),
    )
    grouped = (
        Lookup(groups, ["component"])
        .attach(linked.drop("first_seen"))
        .drop("component")
    )
    singletons = id_components.filter(F.col("component").isNull()).select(
        "_id",
        F.col("_id").alias("group_id"),
        F.lit(1).cast("bigint").alias("group_size"),
        "first_seen",
    )
    return grouped.unionByName(singletons)


def _has_id() -> Column:
    """Check for a non-null id. Use inside aggregates: filter pushdown would compute every id twice."""
    return F.col("_id").isNotNull()
