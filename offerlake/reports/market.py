"""Job market reports on the current offers, by company, location and skill."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.text import skill_set
from offerlake.functions.times import utc_day, week_start
from offerlake.operators.lookup import Lookup, join_on
from offerlake.operators.ranking import top_overall, top_per_group
from offerlake.scratch import materialize

# Skills are never empty, so the empty string serves as a sentinel for counting all offers in the same pass.
_WILDCARD = ""
_TAG_BLOCK_SIZE = 32
_SKETCH_BITS = 14


def newest(offers: DataFrame, count: int = 50) -> DataFrame:
    """Return the most recently published offers."""
    dated = offers.filter(F.col("date").isNotNull())
    columns = ["feed", "record_id", "date", "name", "company", "location"]
    ranked = top_overall(
        dated.select(*columns), [F.desc("date"), "feed", "record_id"], count
    )
    return ranked.select("rank", *columns)


def dashboard_totals(offers: DataFrame) -> DataFrame:
    """Count offers and distinct companies by country and publication month, with all subtotals."""
    month = F.trunc(utc_day(F.col("date")), "month").alias("month")
    per_company = offers.groupBy(
        F.col("location").alias("country"), month, "company"
    ).count()
    # Add a zero-count row so that the grand total exists even for empty input.
    placeholder_row = offers.sparkSession.range(1).select(F.col("id").alias("count"))
    levels = F.lit(["country_month", "country", "month", "all"])
    return (
        per_company.unionByName(placeholder_row, allowMissingColumns=True)
        .cube("country", "month")
        .agg(
            levels[F.grouping_id().cast("int")].alias("level"),
            F.sum("count").alias("offers"),
            F.count_distinct("company").alias("companies"),
        )
        .filter((F.col("offers") > 0) | (F.col("level") == "all"))
        .select("level", "country", "month", "offers", "companies")
    )


def approximate_counts(offers: DataFrame) -> DataFrame:
    """Count rows, distinct ids and distinct companies per fetch week, plus a total row with a null week.

    Distinct counts are HyperLogLog estimates with about 1% error; the total merges the weekly sketches.
    """

    def build_sketch(name: str) -> Column:
        # Hash first, because the sketch would skip empty strings.
        return F.hll_sketch_agg(
            F.when(F.col(name).isNotNull(), F.xxhash64(name)), _SKETCH_BITS
        )

    weekly = offers.groupBy(week_start(F.col("fetch_day")).alias("week")).agg(
        F.count("*").alias("fetched"),
        build_sketch("_id").alias("ids"),
        build_sketch("company").alias("companies"),
    )
    overall = weekly.agg(
        F.coalesce(F.sum("fetched"), F.lit(0)).alias("fetched"),
        F.hll_union_agg("ids").alias("ids"),
        F.hll_union_agg("companies").alias("companies"),
    )
    return weekly.unionByName(overall, allowMissingColumns=True).select(
        "week",
        "fetched",
        F.hll_sketch_estimate("ids").alias("distinct_offers"),
        F.hll_sketch_estimate("companies").alias("distinct_companies"),
    )


def top_companies(offers: DataFrame, count: int = 10) -> DataFrame:
    """Return the companies with the most offers in each country, with their share of the country total."""
    per_company = materialize(
        offers.filter(F.col("company") != "")
        .groupBy(F.col("location").alias("country"), "company")
        .agg(F.count("*").alias("offers"), F.count_distinct("name").alias("titles"))
    )
    totals = per_company.groupBy("country").agg(F.sum("offers").alias("total"))
    top = top_per_group(per_company, ["country"], [F.desc("offers"), "company"], count)
    return join_on(top, totals, ["country"]).select(
        "country", "rank", "company", "offers", "titles", _share()
    )


def top_skills(offers: DataFrame, count: int = 10) -> DataFrame:
    """Return the most frequent tags in each country, with their share of that country's offers."""
    per_tag, totals = _skill_counts(offers, F.col("location"), "country")
    top = top_per_group(per_tag, ["country"], [F.desc("offers"), "tag"], count)
    return join_on(top, totals, ["country"]).select(
        "country", "rank", "tag", "offers", _share()
    )


def weekly_skill_trend(offers: DataFrame) -> DataFrame:
    """Count offers per tag and publication week, with the weekly share and week-over-week change."""
    dated = offers.filter(F.col("date").isNotNull())
    per_tag, totals = _skill_counts(dated, week_start(utc_day(F.col("date"))), "week")
    # Each tag's window partition and the broadcast totals are small: at most one row per week.
    previous_week_window = (
        Window.partitionBy("tag").orderBy(F.unix_date("week")).rangeBetween(-7, -7)
    )
    previous = F.coalesce(F.sum("offers").over(previous_week_window), F.lit(0))
    trend = per_tag.withColumn("previous_offers", previous).join(
        F.broadcast(totals), "week"
    )
    change = (F.col("offers") - F.col("previous_offers")).alias("change")
    return trend.select("tag", "week", "offers", _share(), "previous_offers", change)


def skill_pairs(offers: DataFrame, min_offers: int = 2) -> DataFrame:
    """Find tag pairs that co-occur in at least ``min_offers`` offers, and compute their lift.

    Identical tag lists are deduplicated and weighted by offer count. Pairs are generated within
    each list; long lists are first pruned of infrequent tags and then split across tasks.
    """
    skills = F.col("skills")
    weight = F.col("weight")
    length = F.size("skills")
    offer_tags = offers.select(F.array_sort(skill_set(F.col("tags"))).alias("skills"))
    tag_lists = materialize(
        offer_tags.groupBy("skills").agg(F.count("*").alias("weight"))
    ).filter(length > 0)
    num_tagged, max_length = tag_lists.agg(F.sum(weight), F.max(length)).first()
    tag_counts = (
        tag_lists.select(F.explode(skills).alias("tag"), weight)
        .groupBy("tag")
        .agg(F.sum(weight).alias("n"))
    )
    frequent_tags = Lookup(tag_counts.filter(F.col("n") >= min_offers), ["tag"])

    blocks = tag_lists.filter(length <= _TAG_BLOCK_SIZE)
    if (max_length or 0) > _TAG_BLOCK_SIZE:
        blocks = blocks.unionByName(
            _split_long_tag_lists(
                tag_lists.filter(length > _TAG_BLOCK_SIZE), frequent_tags
            )
        )
    pairs = (
        blocks.select(
            skills,
            weight,
            F.posexplode(F.slice(skills, 1, _TAG_BLOCK_SIZE)).alias("index", "tag_a"),
        )
        .select(
            "tag_a",
            F.explode(F.slice(skills, F.col("index") + 2, length)).alias("tag_b"),
            weight,
        )
        .groupBy("tag_a", "tag_b")
        .agg(F.sum(weight).alias("offers"))
        .filter(F.col("offers") >= min_offers)
    )
    for side in "ab":
        pairs = frequent_tags.attach(pairs, [f"tag_{side}"]).withColumnRenamed(
            "n", f"offers_{side}"
        )
    lift = (
        F.col("offers").cast("double")
        * (num_tagged or 0)
        / (F.col("offers_a").cast("double") * F.col("offers_b"))
    )
    return pairs.select(
        "tag_a", "tag_b", "offers", "offers_a", "offers_b", lift.alias("lift")
    )


def _split_long_tag_lists(tag_lists: DataFrame, frequent_tags: Lookup) -> DataFrame:
    """Emit a list suffix every ``_TAG_BLOCK_SIZE`` tags; only its first block supplies ``tag_a`` values.

    An infrequent tag cannot be part of a frequent pair, so pruning it first does not change the result.
    """
    indexed = materialize(tag_lists.withColumn("list", F.monotonically_increasing_id()))
    exploded = frequent_tags.attach(
        indexed.select("list", "weight", F.explode("skills").alias("tag"))
    )
    pruned = exploded.groupBy("list", "weight").agg(
        F.array_sort(F.collect_list("tag")).alias("skills")
    )
    block_starts = F.sequence(F.lit(1), F.size("skills"), F.lit(_TAG_BLOCK_SIZE))
    repartitioned = pruned.withColumn("start", F.explode(block_starts)).repartition(
        "list", "start"
    )
    return repartitioned.select(
        F.slice("skills", F.col("start"), F.size("skills")).alias("skills"), "weight"
    )


def _skill_counts(
    offers: DataFrame, group_col: Column, group_name: str
) -> tuple[DataFrame, DataFrame]:
    """Compute offer counts per group and tag, and the ``total`` per group, in a single pass."""
    tags = F.array_append(skill_set(F.col("tags")), _WILDCARD)
    counts = materialize(
        offers.select(group_col.alias(group_name), F.explode(tags).alias("tag"))
        .groupBy(group_name, "tag")
        .agg(F.count("*").alias("offers"))
    )
    totals = counts.filter(F.col("tag") == _WILDCARD).select(
        group_name, F.col("offers").alias("total")
    )
    return counts.filter(F.col("tag") != _WILDCARD), totals


def _share() -> Column:
    return (F.col("offers") / F.col("total")).alias("share")
