"""Build training pairs from the salary tables and text features from descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.functions.text import model_tokens, without
from offerlake.jobs.training import read_band_pairs, read_mean_pairs
from offerlake.models.saved import load_statistics, save_statistics
from offerlake.operators import labels, terms
from offerlake.plans import inputs
from offerlake.scratch import scratch_path
from offerlake.session import ensure_parallelism
from offerlake.sources.tables import read_table


def prepare_range_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the salary-band file into training pairs of description and band midpoint."""
    return read_band_pairs(spark, inputs.export_band_csv(spark, data_dir))


def prepare_average_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the mean-salary file into training pairs with raw, capped and clamped labels."""
    return read_mean_pairs(spark, inputs.export_mean_csv(spark, data_dir))


def assign_training_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the mean-salary pairs into consecutive full chunks of 50 rows."""
    chunked, num_chunks = labels.chunk_by_size(
        inputs.mean_salary_pairs(spark, data_dir).select("line_no")
    )
    return chunked.withColumn("chunk_count", F.lit(num_chunks).cast("bigint"))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically split the salary-band pairs into about 80% training and 20% test data."""
    split = F.when(labels.is_held_out(), "test").otherwise("train")
    return inputs.salary_band_pairs(spark, data_dir).select(
        "line_no", "salary", split.alias("split")
    )


def tokenize_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each training description the same way the salary models do."""
    tokenized = _tokenize(read_table(spark, data_dir, "salary_averages"))
    return tokenized.withColumn("word_count", F.array_size("words"))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the stop words from each description's tokens."""
    filtered_words = without(F.col("words"), inputs.stop_words(spark, data_dir))
    filtered = _tokenize(read_table(spark, data_dir, "salary_averages")).withColumn(
        "filtered_words", filtered_words
    )
    num_removed = F.array_size("words") - F.array_size("filtered_words")
    return filtered.select("line_no", "filtered_words", num_removed.alias("removed"))


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each description's tokens per hash bucket. These are the random forest's raw features."""
    return terms.explode_sparse_counts(
        terms.hashed_counts(_load_documents(spark, data_dir)), "bucket", "term_count"
    )


def tfidf_term_weights(
    spark: SparkSession, data_dir: str, weights_path: str | None = None
) -> DataFrame:
    """Compute TF-IDF weights from the hashed counts, saving the document frequencies for scoring new text."""
    path = weights_path or scratch_path(spark, "bucket-weights")
    documents = terms.hashed_counts(_load_documents(spark, data_dir))
    save_statistics(terms.learn_bucket_weights(documents), path)
    weighted = terms.apply_bucket_weights(documents, load_statistics(spark, path))
    return weighted.select("line_no", "bucket", "doc_count", "weight")


def build_term_vocabulary(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Build and save the frequency-ranked vocabulary of the descriptions, excluding stop words."""
    path = vocabulary_path or scratch_path(spark, "vocabulary")
    save_statistics(
        terms.rank_terms(
            _load_documents(spark, data_dir), inputs.stop_words(spark, data_dir)
        ),
        path,
    )
    return load_statistics(spark, path)


def count_vectorize_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each description to a sparse count vector over the vocabulary."""
    vocabulary = terms.collect_terms(build_term_vocabulary(spark, data_dir))
    return terms.vocabulary_counts(_load_documents(spark, data_dir), vocabulary).select(
        "line_no",
        F.lit(len(vocabulary)).alias("vector_size"),
        F.col("counts.indices").alias("term_indexes"),
        F.col("counts.counts").alias("term_counts"),
    )


def scale_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each term count by that term's standard deviation, without mean centering."""
    return terms.scaled_counts(
        _load_documents(spark, data_dir), build_term_vocabulary(spark, data_dir)
    )


def clean_offer_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each offer's description into alphabetic tokens, keeping the intermediate columns."""
    offers = inputs.offers(spark, data_dir, text_heavy=True)
    cleaned = terms.clean_text(offers, inputs.stop_words(spark, data_dir))
    return cleaned.select(
        "feed", "record_id", "document", "token", "normalized", "tokens"
    )


def _tokenize(salary_averages: DataFrame) -> DataFrame:
    return salary_averages.select(
        "line_no", model_tokens(F.col("job_description")).alias("words")
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    salary_averages = ensure_parallelism(
        read_table(spark, data_dir, "salary_averages"), "line_no"
    )
    return _tokenize(salary_averages.filter(F.col("job_description").isNotNull()))
