"""Predefined queries that each run one operator, with default settings, on a data directory's ``documents`` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.llm import (
    bpe,
    compression,
    decontamination,
    fill_in_middle,
    language_model,
    licenses,
    personal_data,
    pieces,
    quality_model,
    repeats,
    resampling,
    simhash,
    token_counts,
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark`` or ``labels`` Parquet table without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(modulus: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` is divisible by ``modulus``. Null ids belong to neither split."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus == 0


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under language models trained on 90% of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out(10).alias("held_out"), "text"
    )
    return language_model.train_language_model(docs, learn=~F.col("held_out")).score()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being labelled good, using a model trained on 80% of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out(5))
    size_bucket = F.floor(F.log2(F.col("n_chars").cast("double") + 1))
    model = quality_model.train_quality_model(
        docs, train_labels, metadata={"stated_size": size_bucket}
    )
    return model.score(docs.select("doc_id", "text", "n_chars")).select(
        "doc_id", is_held_out(5).alias("held_out"), "score", "predicted"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words in each document that overlap the benchmark, and a hash of the matched item ids."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(
        docs.select("doc_id", "text"), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        F.size("spans").cast("long").alias("n_spans"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, with name match positions for the three most common."""
    scanned = licenses.scan_licenses(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    name_matches = F.filter(
        "matches", lambda match: match["template"] < len(licenses.NAME_TEMPLATES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(name_matches).cast("long").alias("n_base"),
        F.array_min(name_matches["first_word"]).alias("first_word"),
        F.array_max(name_matches["first_word"]).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(name_matches["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 2,048-token context window."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs).drop("text")


def quality_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word-rule and compression-ratio filter results, with the underlying metrics."""
    return compression.judge_quality(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *(
            "compression_ratio",
            "n_chunks",
            "n_repetitive_chunks",
            "n_incompressible_chunks",
            "compression_fault",
        ),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spans of PII, and of terms that could reveal it, formatted as ``kind:start:end``."""
    sanitized = personal_data.sanitize(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return sanitized.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in personal_data.PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*personal_data.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 50+ bytes across documents; return removal counts and a hash of the remaining bytes."""
    return repeats.remove_repeats(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    encoded = pieces.encode(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        verify=True,
    )
    return encoded.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_pieces"),
        "piece_ids",
        "round_trips",
    )


def bpe_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with hashes of the token ids and the decoded text."""
    encoded = bpe.encode(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return bpe.decode(bpe.pack_token_ids(encoded)).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def importance_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against the benchmark, and its rank if it is in the 10% sample."""
    docs, target = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    weighted_docs = resampling.fit_importance(docs, target).weigh(
        docs.select("doc_id", "text")
    )
    return resampling.sample_by_weight(weighted_docs.drop("text")).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with hashes of the example and the restored text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return fill_in_middle.restore(fill_in_middle.transform(docs)).select(
        *(
            "doc_id",
            F.col("n_units").alias("n"),
            "form",
            "prefix_chars",
            "middle_chars",
        ),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"),
    )
