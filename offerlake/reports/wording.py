"""Text analysis reports on job descriptions."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.text import lower_and_split, word_count
from offerlake.operators.ranking import top_overall
from offerlake.scratch import materialize

_TRACKED_TERMS = 10_000
_SKETCH_GROUPS = 256


def with_keyword_counts(offers: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Add ``keyword_counts``: whole-token match counts per keyword, or null if the description is null.

    Apply this before deduplicating to the current offers, so their text stays out of that shuffle.
    """
    terms = list(dict.fromkeys(keyword.lower() for keyword in keywords))
    if not terms or not all(terms):
        raise ValueError("give at least one keyword, and no empty one")
    text = F.col("_text")
    counts = F.struct(
        *(
            word_count(text, term).alias(f"count_{index}")
            for index, term in enumerate(terms)
        )
    )
    lowercased = offers.withColumn("_text", F.lower("description"))
    return lowercased.withColumn(
        "keyword_counts", F.when(text.isNotNull(), counts)
    ).drop("_text")


def rank_keyword_matches(offers: DataFrame, count: int = 100) -> DataFrame:
    """Return the top offers from :func:`with_keyword_counts` by TF-IDF, using the input as the corpus."""
    count_cols = offers.schema["keyword_counts"].dataType.names
    with_description = offers.filter(F.col("keyword_counts").isNotNull())
    term_counts = materialize(
        with_description.select("feed", "record_id", "name", "keyword_counts.*")
    )
    idf = term_counts.agg(
        *(
            F.log((F.count("*") + 1) / (F.count_if(F.col(name) > 0) + 1))
            for name in count_cols
        )
    )
    scored = term_counts.withColumns(
        {
            "matched": reduce(
                add, ((F.col(name) > 0).cast("int") for name in count_cols)
            ),
            "score": reduce(
                add,
                (F.col(name) * weight for name, weight in zip(count_cols, idf.first())),
            ),
        }
    )
    # Round to six decimals so that scores differing only by floating-point error tie.
    order = [F.round("score", 6).desc(), "feed", "record_id"]
    top_matches = top_overall(scored.filter(F.col("matched") > 0), order, count)
    return top_matches.select("rank", "feed", "record_id", "name", "matched", "score")


def salary_by_term(pairs: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Compare the mean salary of training pairs with and without each term."""
    # Add an empty sentinel term (never a real word) to every pair to compute the totals in the same pass.
    terms = F.array_union(lower_and_split(F.col("description")), F.lit([""]))
    term = F.col("term")
    term_stats = materialize(
        pairs.select(F.explode(terms).alias("term"), "salary")
        .filter(~term.isin([word for word in stop_words if word]))
        .groupBy("term")
        .agg(F.count("*").alias("pairs"), F.sum("salary").alias("sum"))
    )
    total_pairs, total_salary = (
        term_stats.filter(term == "").agg(F.max("pairs"), F.max("sum")).first()
    )
    mean_with = F.col("sum") / F.col("pairs")
    mean_without = F.try_divide(
        F.lit(total_salary or 0.0) - F.col("sum"),
        F.lit(total_pairs or 0) - F.col("pairs"),
    )
    return term_stats.filter(term != "").select(
        "term",
        "pairs",
        mean_with.alias("mean_salary"),
        mean_without.alias("mean_without"),
        F.try_divide(mean_with, mean_without).alias("ratio"),
    )


def out_of_vocabulary_stats(offers: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count offer tokens that are missing from the training vocabulary, per feed and day.

    Terms are aggregated before the join to avoid skew: each has at most one row per feed and day.
    """
    term, occurrences = F.col("term"), F.col("uses")
    vocabulary = pairs.select(
        F.explode(lower_and_split(F.col("description"))).alias("term")
    ).distinct()
    term_counts = (
        offers.select(
            "feed",
            "fetch_day",
            F.explode_outer(lower_and_split(F.col("description"))).alias("term"),
        )
        .groupBy("feed", "fetch_day", "term")
        .agg(F.count_if(term != "").alias("uses"))
    )
    is_unknown = (occurrences > 0) & F.col("known").isNull()
    return (
        term_counts.join(vocabulary.withColumn("known", F.lit(True)), "term", "left")
        .groupBy("feed", "fetch_day")
        .agg(
            F.sum(occurrences).alias("tokens"),
            F.sum(F.when(is_unknown, occurrences).otherwise(0)).alias("unknown_tokens"),
            F.count_if(is_unknown).alias("unknown_terms"),
        )
        .withColumn("unknown_share", F.try_divide("unknown_tokens", "tokens"))
    )


def frequent_terms(
    offers: DataFrame, stop_words: Collection[str], min_share: float = 0.0045
) -> DataFrame:
    """Find terms that make up at least ``min_share`` of all tokens, with at most 0.04% count error.

    Each task keeps a fixed-size sketch of its frequent terms, so the long tail is never shuffled.
    The sketches are merged in two stages, so no single task has to read them all.
    """
    max_tracked = F.lit(_TRACKED_TERMS)
    terms = offers.select(
        F.explode(lower_and_split(F.col("description"))).alias("term")
    )
    sketches = (
        terms.filter(~F.col("term").isin(["", *stop_words]))
        .groupBy(F.spark_partition_id() % _SKETCH_GROUPS)
        .agg(
            F.call_function("approx_top_k_accumulate", "term", max_tracked).alias(
                "sketch"
            ),
            F.count("*").alias("n"),
        )
    )
    # Group by a constant so that empty input yields no rows rather than an empty sketch.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", "sketch", max_tracked).alias("sketch"),
        F.sum("n").alias("total_tokens"),
    )
    candidates = F.call_function(
        "approx_top_k_estimate", "sketch", F.lit(int(2 / min_share))
    )
    return (
        merged.select(F.inline(candidates), "total_tokens")
        .filter(F.col("count") >= min_share * F.col("total_tokens"))
        .select(
            F.col("item").alias("term"),
            F.col("count").alias("occurrences"),
            "total_tokens",
        )
    )
