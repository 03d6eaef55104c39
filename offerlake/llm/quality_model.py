"""Document quality classifier: a factorisation machine (Rendle, 2010) over word, structural and metadata features.

Each feature has a weight and a latent vector, and pairwise interactions are the dot products of those
vectors. The sum over all pairs equals half of (square of the sum - sum of the squares) in each
dimension, so scoring a document is linear in its number of features.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from string import ascii_uppercase, digits, punctuation
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm.adam import Adam
from offerlake.llm.arrays import (
    distinct,
    list_array,
    list_parts,
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
    run_sums,
)
from offerlake.llm.compression import word_statistics
from offerlake.llm.texts import (
    WHITE_SPACE,
    TextBlock,
    WordSpans,
    with_block_columns,
    repartition_small_scan,
    to_text_block,
)

MAX_TRAINING_ROWS = 10_000
THRESHOLD = 0.3
RANK = 4

WORD_BUCKETS = 1 << 13
METADATA_BUCKETS = 1 << 8
_STATISTICS, _BINS = 14, 10
_STRUCTURE_START = WORD_BUCKETS + METADATA_BUCKETS
NUM_FEATURES = _STRUCTURE_START + _STATISTICS * (_BINS + 1)

# Training runs as many full epochs as needed to reach the minimum number of steps.
_LEAST_STEPS, _BATCH_ROWS, _RATE = 400, 128, 0.05
# L2 penalties, relative to the summed loss. Word features are penalised most, being numerous and individually weak.
_WORD_PENALTY = 2.0
_OTHER_PENALTY = 0.1
_FACTOR_PENALTY = 1.0


class SparseFeatures(NamedTuple):
    """Feature matrix in CSR format: the entries of row ``i`` lie between ``offsets[i]`` and ``offsets[i + 1]``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, row_ids: np.ndarray) -> SparseFeatures:
        sizes = np.diff(self.offsets)[row_ids]
        indices = concat_ranges(self.offsets[row_ids], sizes)
        return SparseFeatures(
            sizes_to_offsets(sizes),
            self.columns[indices].astype(np.int64),
            self.values[indices],
        )


class FactorizationMachine:
    """Logistic regression with low-rank pairwise interactions. An untrained model predicts about 0.5 for every text."""

    def __init__(self, seed: int = 0) -> None:
        self._seed = seed
        self.parameters = np.zeros(1 + NUM_FEATURES * (1 + RANK))
        self.factors[:] = np.random.default_rng(seed).normal(
            0, 0.01, self.factors.shape
        )

    @property
    def weights(self) -> np.ndarray:
        return self.parameters[1 : 1 + NUM_FEATURES]

    @property
    def factors(self) -> np.ndarray:
        return self.parameters[1 + NUM_FEATURES :].reshape(RANK, NUM_FEATURES)

    def logits(self, features: SparseFeatures) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each row's log-odds and the per-dimension sums of its latent vectors, scaled by feature value."""
        logits = self.parameters[0] + run_sums(
            self.weights[features.columns] * features.values, features.offsets, float
        )
        factor_sums = []
        for factor in self.factors:
            scaled = factor[features.columns] * features.values
            factor_sums.append(run_sums(scaled, features.offsets, float))
            logits += 0.5 * (
                factor_sums[-1] ** 2 - run_sums(scaled**2, features.offsets, float)
            )
        return logits, factor_sums

    def probabilities(self, features: SparseFeatures) -> np.ndarray:
        return _sigmoid(self.logits(features)[0])

    def gradient(self, features: SparseFeatures, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean logistic loss."""
        logits, factor_sums = self.logits(features)
        errors = (_sigmoid(logits) - labels) / len(labels)
        row_ids = sizes_to_run_ids(np.diff(features.offsets))
        weighted_errors = errors[row_ids] * features.values
        interactions = (
            total[row_ids] - factor[features.columns] * features.values
            for factor, total in zip(self.factors, factor_sums)
        )
        feature_gradients = [
            np.bincount(features.columns, weighted_errors * term, NUM_FEATURES)
            for term in (1.0, *interactions)
        ]
        return np.concatenate([[errors.sum()], *feature_gradients])

    def fit(self, features: SparseFeatures, labels: np.ndarray) -> None:
        if not len(labels):
            self.parameters[:] = 0
            return
        penalty = np.full(len(self.parameters), _FACTOR_PENALTY)
        penalty[: 1 + NUM_FEATURES] = _OTHER_PENALTY
        penalty[1 : 1 + WORD_BUCKETS] = _WORD_PENALTY
        rng = np.random.default_rng(self._seed)
        optimiser = Adam(self.parameters)
        steps_per_epoch = math.ceil(len(labels) / _BATCH_ROWS)
        permutations = (
            rng.permutation(len(labels))
            for _ in range(math.ceil(_LEAST_STEPS / steps_per_epoch))
        )
        batches = [
            batch
            for permutation in permutations
            for batch in np.array_split(permutation, steps_per_epoch)
        ]
        for step, batch in enumerate(batches):
            gradient = self.gradient(
                features.take(batch), labels[batch]
            ) + penalty * self.parameters / len(labels)
            optimiser.step(gradient, _RATE * (1 - step / len(batches)))


@dataclass(frozen=True)
class QualityModel:
    """A trained factorisation machine and the metadata expressions it uses as features."""

    machine: FactorizationMachine
    metadata: Mapping[str, Column]

    def score(
        self, docs: DataFrame, text: str = "text", threshold: float = THRESHOLD
    ) -> DataFrame:
        """Add ``score``, the probability of label 1, and ``predicted``, which is 1 if ``score >= threshold``.

        Null or empty texts are scored on structural and metadata features. Null metadata is treated as its own category.
        """
        model = self.machine

        def score_blocks(blocks: Iterator[TextBlock]) -> Iterator[dict]:
            return (
                {"score": model.probabilities(features_of(block))} for block in blocks
            )

        scored = with_block_columns(
            docs,
            text,
            score_blocks,
            "score double",
            metadata=_hash_metadata(self.metadata),
        )
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    metadata: Mapping[str, Column] | None = None,
    training_rows: int = MAX_TRAINING_ROWS,
    seed: int = 0,
) -> QualityModel:
    """Train on at most ``training_rows`` labelled keys, sampled by a hash of the key and the seed.

    Features are extracted on the executors, and only the sample's features (at most ``NUM_FEATURES`` values
    per row) are collected to the driver. ``metadata`` maps names to categorical expressions over ``docs``.
    Null keys and labels are ignored, labels are averaged per key, and documents are deduplicated by key.
    With no labels, every score is 0.5. The model does not depend on how the input is partitioned.
    """
    metadata = dict(metadata or {})
    valid_labels = labels.select(
        F.col(key).alias("key"), F.col(label).cast("double").alias("label")
    ).dropna()
    shuffled_labels = (
        valid_labels.groupBy("key")
        .agg(F.avg("label").alias("label"))
        .orderBy(F.xxhash64("key", F.lit(seed)), "key")
    )
    projected_docs = docs.select(
        F.col(key).alias("key"),
        F.col(text).alias("text"),
        _hash_metadata(metadata).alias("metadata"),
    )
    labelled_docs = repartition_small_scan(projected_docs).join(
        F.broadcast(shuffled_labels.limit(training_rows)), "key"
    )

    def extract_features(blocks: Iterator[TextBlock]) -> Iterator[dict]:
        for features in map(features_of, blocks):
            yield {
                name: list_array(getattr(features, name), features.offsets)
                for name in ("columns", "values")
            }

    doc_features = with_block_columns(
        labelled_docs,
        "text",
        extract_features,
        "columns array<short>, values array<float>",
        metadata=F.col("metadata"),
    )
    deduplicated = (
        doc_features.groupBy("key")
        .agg(F.min(F.struct("label", "columns", "values")).alias("row"))
        .select("key", "row.*")
    )
    table = deduplicated.toArrow().sort_by("key")
    (columns, offsets), (values, _) = (
        list_parts(table[name].combine_chunks()) for name in ("columns", "values")
    )
    model = FactorizationMachine(seed)
    model.fit(
        SparseFeatures(offsets, columns.to_numpy(), values.to_numpy()),
        table["label"].to_numpy(),
    )
    return QualityModel(model, metadata)


def features_of(block: TextBlock) -> SparseFeatures:
    """Extract L2-normalised hashed words, hashed metadata, and structural statistics interpolated between two bins."""
    words = WordSpans(block.lower(), WHITE_SPACE)
    vocabulary, word_ids = distinct(words.values)
    buckets = (
        np.fromiter(
            map(xxhash.xxh32_intdigest, to_text_block(vocabulary)),
            np.int64,
            len(vocabulary),
        )
        % WORD_BUCKETS
    )
    flat_indices, counts = np.unique(
        words.owners() * NUM_FEATURES + buckets[word_ids], return_counts=True
    )
    word_values = np.sqrt(counts / words.counts[flat_indices // NUM_FEATURES])

    row_starts = np.arange(len(block))[:, None] * NUM_FEATURES
    metadata = block.columns["metadata"].flatten().to_numpy().reshape(len(block), -1)
    metadata_indices = np.unique(row_starts + WORD_BUCKETS + metadata)

    scaled_stats = (
        _compute_structural_features(
            block,
            words,
            np.bincount(flat_indices // NUM_FEATURES, minlength=len(block)),
        )
        * _BINS
    )
    lower_bins = np.minimum(scaled_stats.astype(np.int64), _BINS - 1)
    bin_indices = (
        row_starts
        + _STRUCTURE_START
        + np.arange(_STATISTICS) * (_BINS + 1)
        + lower_bins
    ).ravel()
    upper_weights = (scaled_stats - lower_bins).ravel()

    flat_indices = np.concatenate(
        [flat_indices, metadata_indices, bin_indices, bin_indices + 1]
    )
    values = np.concatenate(
        [word_values, np.ones(len(metadata_indices)), 1 - upper_weights, upper_weights]
    )
    order = np.argsort(flat_indices, kind="stable")
    offsets = np.searchsorted(
        flat_indices[order], np.arange(len(block) + 1) * NUM_FEATURES
    )
    return SparseFeatures(
        offsets, flat_indices[order] % NUM_FEATURES, values[order].astype(np.float32)
    )


def _compute_structural_features(
    block: TextBlock, words: WordSpans, buckets_used: np.ndarray
) -> np.ndarray:
    """Return per-text statistics in [0, 1]. A square-root transform spreads out ratios that are usually small."""
    word_stats = word_statistics(block)
    n_bytes = np.maximum(block.sizes, 1)
    n_words = np.maximum(words.counts, 1)
    n_lines = block.count(b"\n") + 1
    sentence_punct = b".,?;:'\"()-"
    other_punct = punctuation.encode().translate(None, sentence_punct)
    char_classes = (
        ascii_uppercase.encode(),
        digits.encode(),
        sentence_punct,
        other_punct,
        b"|\t",
        bytes(range(128, 256)),
    )
    statistics = [
        *(np.sqrt(block.count(char_class) / n_bytes) for char_class in char_classes),
        np.log2(1 + words.counts) / 16,
        word_stats["word_chars"] / n_words / 16,
        np.log2(1 + words.counts / n_lines) / 10,
        np.sqrt(word_stats["n_symbols"] / n_words),
        word_stats["n_dup_lines"] / n_lines,
        word_stats["n_repeat_words"] / n_words,
        buckets_used / np.minimum(n_words, WORD_BUCKETS),
        run_sums(words.ends - words.starts <= 3, words.offsets) / n_words,
    ]
    return np.column_stack(statistics).clip(0, 1)


def _hash_metadata(metadata: Mapping[str, Column]) -> Column:
    hashes = [
        F.xxhash64(F.lit(name), value.cast("string"))
        for name, value in metadata.items()
    ]
    return F.array(*(F.pmod(value, F.lit(METADATA_BUCKETS)) for value in hashes)).cast(
        "array<long>"
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
