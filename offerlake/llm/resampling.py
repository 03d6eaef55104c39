"""Sample documents similar to a target corpus using importance resampling on hashed n-grams (Xie et al., 2023).

Each corpus is modelled as a distribution of word n-grams over hash buckets, and a document's weight is
its log-likelihood ratio under the two. Adding Gumbel noise and taking the top-k scores samples without
replacement in proportion to the likelihood ratios. Weights and scores are integers in thousandths of a nat,
so sums and ties do not depend on execution order.

N-grams are bucketed by CRC-32 but never materialized: each text's words are joined with single spaces and
scanned once for prefix CRCs, from which :mod:`~offerlake.llm.prefix_crc` derives the CRC of any n-gram.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.arrays import sizes_to_offsets, run_sums
from offerlake.llm.prefix_crc import PrefixCrcs, CrcShifter
from offerlake.llm.texts import (
    NON_ALPHANUMERIC,
    TextBlock,
    WordSpans,
    with_block_columns,
    map_text_blocks,
    seeded_random_columns,
    temp_column_name,
    to_text_block,
)
from offerlake.operators.ranking import with_row_index
from offerlake.scratch import materialize

SAMPLE_PERCENT = 10
MIN_WORDS = 20
SEED = 2024

# Capped because every task holds one value per bucket in memory.
MAX_BUCKETS = 1 << 22
_QUANTILE_ACCURACY = 1_000


@dataclass(frozen=True)
class NGrams:
    """Text features: all n-grams of ``shortest`` to ``longest`` words, hashed into ``buckets`` buckets.

    A word is a run of ASCII alphanumeric or non-ASCII characters. Only A-Z are lowercased.
    """

    shortest: int = 1
    longest: int = 1
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if not (
            1 <= self.shortest <= self.longest and 1 <= self.buckets <= MAX_BUCKETS
        ):
            raise ValueError(
                f"n-grams need 1 <= shortest <= longest, and 1 to {MAX_BUCKETS} buckets"
            )

    def hashed(
        self, words: WordSpans, shifter: CrcShifter
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the bucket ids of all n-grams and each text's offsets into them."""
        word_block = to_text_block(words.values)
        prefix_crcs = PrefixCrcs(
            np.insert(word_block.data, word_block.offsets[1:], ord(" ")), shifter
        )
        byte_offsets = sizes_to_offsets(word_block.sizes + 1)
        for length in range(self.shortest, self.longest + 1):
            ngram_starts = words.window_starts(length)
            crcs = prefix_crcs.between(
                byte_offsets[ngram_starts], byte_offsets[ngram_starts + length] - 1
            )
            yield crcs % self.buckets, np.searchsorted(ngram_starts, words.offsets)


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log ratios of target to source probability (``gains``), with add-one smoothing."""

    ngrams: NGrams
    gains: np.ndarray

    def weigh(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``n_words``, ``n_features`` and ``weight``, the sum of the features' log ratios. All are 0 for null text."""
        ngrams, log_ratios = self.ngrams, self.gains

        def compute_weights(blocks: Iterator[TextBlock]) -> Iterator[dict]:
            shifter = CrcShifter()
            for words in map(_words, blocks):
                n_features, weight = np.zeros((2, len(words.counts)), np.int64)
                for buckets, offsets in ngrams.hashed(words, shifter):
                    n_features += np.diff(offsets)
                    weight += run_sums(log_ratios[buckets], offsets)
                yield {
                    "n_words": words.counts,
                    "n_features": n_features,
                    "weight": weight,
                }

        return with_block_columns(
            docs, text, compute_weights, "n_words long, n_features long, weight long"
        )


def fit_importance(
    docs: DataFrame,
    target: DataFrame,
    text: str = "text",
    target_text: str = "text",
    ngrams: NGrams = NGrams(),
) -> ImportanceModel:
    """Fit a model on all features of both corpora. Rows are not deduplicated; an empty corpus is treated as uniform."""
    source_counts = _bucket_counts(docs, text, ngrams) + 1.0
    target_counts = _bucket_counts(target, target_text, ngrams) + 1.0
    ratios = target_counts * source_counts.sum() / (source_counts * target_counts.sum())
    return ImportanceModel(
        ngrams,
        np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios.tolist()]),
    )


def sample_by_weight(
    weighted_docs: DataFrame,
    key: str = "doc_id",
    percent: int = SAMPLE_PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``score``, the weight plus Gumbel noise derived from the seed and key, and the ``rank`` of sampled rows.

    Samples ``percent`` percent (rounded down) of the rows with at least ``min_words`` words. Ranks start
    at 1 in descending score order and are null for unsampled rows. Ties are broken by ascending key, nulls last;
    duplicate rows get distinct ranks. All columns are materialized once, so drop unneeded ones first.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"cannot draw {percent} in a hundred without replacement")
    row_id_col = temp_column_name()
    struct_col = temp_column_name()
    uniform = (seeded_random_columns(key, seed, 1)[0] + 0.5) / 2.0**32
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))
    new_columns = {
        "score": score,
        "rank": F.lit(None).cast("long"),
        row_id_col: F.monotonically_increasing_id(),
    }
    scored = materialize(weighted_docs.withColumns(new_columns))
    is_eligible = F.col("n_words") >= min_words

    # Sort only scores above an approximate quantile, set below the sampling threshold by more than its maximum error.
    quantile = max(0.0, 1 - percent / 100 - 2 / _QUANTILE_ACCURACY)
    aggregations = F.count("*"), F.percentile_approx(
        "score", quantile, _QUANTILE_ACCURACY
    )
    n_eligible, cutoff = scored.filter(is_eligible).agg(*aggregations).first()
    sample_size = n_eligible * percent // 100
    if not sample_size:
        return scored.drop(row_id_col)
    is_candidate = is_eligible & (F.col("score") >= cutoff)
    candidates = scored.filter(is_candidate).select(F.struct("*").alias(struct_col))
    sort_order = [
        F.col(struct_col)["score"].desc(),
        F.col(struct_col)[key].asc_nulls_last(),
        F.col(struct_col)[row_id_col],
    ]
    rank = F.when(F.col("place") < sample_size, F.col("place") + 1)
    ranked = with_row_index(candidates, sort_order)[0].select(
        F.col(struct_col).withField("rank", rank).alias(struct_col)
    )
    return (
        ranked.select(f"{struct_col}.*")
        .union(scored.filter(~is_candidate))
        .drop(row_id_col)
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = SAMPLE_PERCENT,
    ngrams: NGrams = NGrams(),
    seed: int = SEED,
) -> DataFrame:
    """Return the sampled rows of ``docs``, plus the columns from :meth:`ImportanceModel.weigh` and :func:`sample_by_weight`."""
    weighted_docs = fit_importance(docs, target, ngrams=ngrams).weigh(docs)
    return sample_by_weight(weighted_docs, percent=percent, seed=seed).filter(
        F.col("rank").isNotNull()
    )


def _words(block: TextBlock) -> WordSpans:
    return WordSpans(block.lower(), NON_ALPHANUMERIC)


def _bucket_counts(docs: DataFrame, text: str, ngrams: NGrams) -> np.ndarray:
    """Count n-grams per bucket. Each task pre-aggregates its counts, so it shuffles at most one row per bucket."""

    def count_partition(blocks: Iterator[TextBlock]) -> Iterator[dict]:
        shifter = CrcShifter()
        counts = np.zeros(ngrams.buckets, np.int64)
        for words in map(_words, blocks):
            for buckets, _ in ngrams.hashed(words, shifter):
                counts += np.bincount(buckets, minlength=ngrams.buckets)
        yield {"bucket": np.flatnonzero(counts), "features": counts[counts > 0]}

    totals = (
        map_text_blocks(docs, text, count_partition, "bucket int, features long")
        .groupBy("bucket")
        .sum("features")
        .toArrow()
    )
    counts = np.zeros(ngrams.buckets, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts
