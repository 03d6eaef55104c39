"""Text features as DataFrames: hashed term counts, TF-IDF weights, vocabularies and count vectors."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.ml.feature import CountVectorizerModel, HashingTF
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlake.functions import text
from offerlake.operators.ranking import top_overall, top_per_group
from offerlake.scratch import materialize, materialize_table

# Number of hash buckets and maximum vocabulary size.
HASH_BUCKETS = 262_144
VOCABULARY_SIZE = 262_144

MAX_STOP_WORDS = 100_000
_SHORT_VOCABULARY = 10_000


def collect_stop_words(stop_words: DataFrame) -> list[str]:
    """Collect the distinct lowercase stop words. The size is capped because plans and models embed the list."""
    rows = stop_words.select(F.lower("word")).limit(MAX_STOP_WORDS + 1).collect()
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"a stop-word table may have at most {MAX_STOP_WORDS} rows")
    return sorted({word for (word,) in rows if word is not None})


def clean_text(offers: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Split ``description`` into alphabetic tokens and remove stop words, preserving case and each intermediate column."""
    document = F.col("document")
    return (
        offers.withColumn("document", text.normalize_whitespace(F.col("description")))
        .withColumns(
            {
                "token": text.tokenize_with_punctuation(document),
                "normalized": text.tokenize_alphabetic(document),
            }
        )
        .withColumn(
            "tokens", text.without(F.col("normalized"), stop_words, lower_tokens=True)
        )
    )


def sparse_entries(vector: Column) -> Column:
    """Convert a sparse count vector to ``struct<indices array<int>, counts array<int>>``."""
    unwrapped = F.unwrap_udt(vector)
    return F.struct(
        unwrapped["indices"].alias("indices"),
        unwrapped["values"].cast("array<int>").alias("counts"),
    )


def hashed_counts(documents: DataFrame, buckets: int = HASH_BUCKETS) -> DataFrame:
    """Replace ``words`` with ``counts``, a sparse struct of term counts per hash bucket."""
    hashed = HashingTF(
        inputCol="words", outputCol="_vector", numFeatures=buckets
    ).transform(documents)
    return hashed.withColumn("counts", sparse_entries(F.col("_vector"))).drop(
        "words", "_vector"
    )


def explode_sparse_counts(documents: DataFrame, index: str, count: str) -> DataFrame:
    """Explode each document's sparse ``counts`` into one row per non-zero count."""
    entries = F.arrays_zip(
        F.col("counts.indices").alias(index), F.col("counts.counts").alias(count)
    )
    return documents.select("*", F.inline(entries)).drop("counts")


def learn_bucket_weights(documents: DataFrame) -> DataFrame:
    """Compute the document frequency of each hash bucket as ``bucket, doc_count``.

    Sentinel bucket -1 is added to every document to record the corpus size without a second pass.
    The corpus size also determines the weight of buckets that were not seen during fitting.
    """
    doc_buckets = documents.select(
        F.explode(F.concat(F.array(F.lit(-1)), "counts.indices")).alias("bucket")
    )
    return doc_buckets.groupBy("bucket").agg(F.count("*").alias("doc_count"))


def apply_bucket_weights(documents: DataFrame, weights: DataFrame) -> DataFrame:
    """Return one row per hashed document and bucket, with ``term_count``, ``doc_count`` and the TF-IDF ``weight``.

    ``weights`` has at most one row per hash bucket, so it is safe to broadcast.
    """
    num_docs = F.coalesce(
        weights.filter(F.col("bucket") == -1).select("doc_count").scalar(), F.lit(0)
    )
    entries = explode_sparse_counts(documents, "bucket", "term_count").join(
        F.broadcast(weights), "bucket", "left"
    )
    filled = entries.withColumn("doc_count", F.coalesce("doc_count", F.lit(0)))
    return filled.withColumn(
        "weight", F.col("term_count") * F.log((num_docs + 1) / (F.col("doc_count") + 1))
    )


def rank_terms(
    documents: DataFrame, stop_words: Collection[str] = (), size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return the ``size`` most frequent terms in ``words`` as ``term, term_index, total_count, doc_count``.

    Ties are broken by ascending term, so the indexes do not depend on partitioning or row order.
    """
    # Prepend each document's distinct words so that one aggregation yields both counts.
    with_distinct = documents.select(
        "words", F.array_distinct("words").alias("different")
    )
    exploded = with_distinct.select(
        F.size("different").alias("different_count"),
        F.posexplode(F.concat("different", "words")).alias("place", "term"),
    )
    in_distinct_prefix = F.col("place") < F.col("different_count")
    counts = (
        exploded.filter(~F.col("term").isin(list(stop_words)))
        .groupBy("term")
        .agg(
            F.count_if(~in_distinct_prefix).alias("total_count"),
            F.count_if(in_distinct_prefix).alias("doc_count"),
        )
    )
    candidates = (
        _filter_candidate_terms(counts, size, F.lit("all"))
        if size > _SHORT_VOCABULARY
        else counts
    )
    ranked = top_overall(candidates, [F.desc("total_count"), "term"], size)
    return ranked.select(
        "term", (F.col("rank") - 1).alias("term_index"), "total_count", "doc_count"
    )


def rank_terms_per_group(
    counts: DataFrame, group_col: str, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return each group's top ``size`` ``term, total_count`` rows with a ``term_index``. Assumes few groups."""
    ranked = top_per_group(
        _filter_candidate_terms(counts, size, F.col(group_col)),
        [group_col],
        [F.desc("total_count"), "term"],
        size,
    )
    return ranked.withColumn("term_index", F.col("rank") - 1).drop("rank")


def collect_terms(vocabulary: DataFrame) -> list[str]:
    """Collect the terms of a size-bounded vocabulary from :func:`rank_terms`, in index order."""
    return (
        vocabulary.select("term_index", "term")
        .toArrow()
        .sort_by("term_index")["term"]
        .to_pylist()
    )


def build_count_vectorizer(
    spark: SparkSession, terms: Sequence[str], source: str, output: str
) -> CountVectorizerModel:
    """Build a ``CountVectorizerModel`` from the given terms, which must not contain whitespace.

    ``CountVectorizerModel.from_vocabulary`` makes one JVM call per term, which takes about 30 seconds
    for a full vocabulary. This passes the terms as a single string instead.
    """
    jvm = spark.sparkContext._jvm
    vocabulary = jvm.java.util.regex.Pattern.compile(" ").split(" ".join(terms), -1)
    model = CountVectorizerModel(
        jvm.org.apache.spark.ml.feature.CountVectorizerModel(vocabulary)
    )
    return model.setInputCol(source).setOutputCol(output)


def vocabulary_counts(documents: DataFrame, terms: list[str]) -> DataFrame:
    """Replace ``words`` with ``counts``, a sparse struct of term counts over the given vocabulary."""
    if not terms:
        empty_array = F.array().cast("array<int>")
        empty_counts = F.struct(
            empty_array.alias("indices"), empty_array.alias("counts")
        )
        return documents.withColumn("counts", empty_counts).drop("words")
    vectorized = build_count_vectorizer(
        documents.sparkSession, terms, "words", "_vector"
    ).transform(documents)
    return vectorized.withColumn("counts", sparse_entries(F.col("_vector"))).drop(
        "words", "_vector"
    )


def compute_term_stddevs(documents: DataFrame) -> DataFrame:
    """Compute the sample standard deviation of each term's count, including zeros, as ``term_index, term_std``.

    The sums use exact integer arithmetic, so a term with a constant count gets exactly 0.
    """
    count = F.col("term_count").cast("bigint")
    sums = (
        explode_sparse_counts(documents.select("counts"), "term_index", "term_count")
        .groupBy("term_index")
        .agg(F.sum(count).alias("sum"), F.sum(count * count).alias("squares"))
    )
    num_docs = F.lit(documents.count()).cast("decimal(19, 0)")
    total, sum_squares = (
        F.col(name).cast("decimal(19, 0)") for name in ("sum", "squares")
    )
    variance = F.try_divide(
        (num_docs * sum_squares - total * total).cast("double"),
        (num_docs * (num_docs - 1)).cast("double"),
    )
    return sums.select(
        "term_index", F.coalesce(F.sqrt(variance), F.lit(0.0)).alias("term_std")
    )


def scaled_counts(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return one row per document and vocabulary term it contains, with the count divided by its standard deviation.

    The standard deviations have one row per term of a bounded vocabulary, so they are safe to broadcast.
    """
    vectorized = materialize(vocabulary_counts(documents, collect_terms(vocabulary)))
    stddevs = compute_term_stddevs(vectorized).join(
        vocabulary.select("term_index", "term"), "term_index"
    )
    entries = explode_sparse_counts(vectorized, "term_index", "term_count").join(
        F.broadcast(stddevs), "term_index"
    )
    scaled = F.coalesce(F.try_divide("term_count", "term_std"), F.lit(0.0))
    return entries.select(
        *documents.drop("words").columns, "term", "term_std", scaled.alias("scaled")
    )


def _filter_candidate_terms(
    counts: DataFrame, size: int, group_key: Column
) -> DataFrame:
    """Keep only the terms frequent enough to rank in the top ``size`` of their group.

    A top-N query sends ``size`` rows from every task to a single task, which is too many for a large N.
    To avoid that, first derive the minimum qualifying count from a small histogram of term counts.
    """
    materialized = materialize_table(counts)
    if materialized.count <= size:
        return materialized.rows
    keyed = materialized.rows.withColumn("_group", group_key)
    num_preceding = F.sum("count").over(
        Window.partitionBy("_group").orderBy(F.desc("total_count"))
    ) - F.col("count")
    histogram = (
        keyed.groupBy("_group", "total_count")
        .count()
        .withColumn("before", num_preceding)
    )
    cutoffs = (
        histogram.filter(F.col("before") < size)
        .groupBy("_group")
        .agg(F.min("total_count").alias("_cutoff"))
    )
    candidates = keyed.join(F.broadcast(cutoffs), "_group").filter(
        F.col("total_count") >= F.col("_cutoff")
    )
    return candidates.select(counts.columns)
