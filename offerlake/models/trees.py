"""Compact array-based tree models, small enough to store in a single table row.

``pyspark.ml`` runs a series of Spark jobs for each model and saves it as a directory of files, which
does not scale to millions of fifty-pair chunks. Instead, Spark groups the chunks and this module
fits them, many per task.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping
from dataclasses import dataclass, fields
from typing import Any

import numpy as np
import pyarrow as pa

TREE_SCHEMA = """
    buckets array<int>, idf array<double>, tree_weights array<double>,
    features array<int>, thresholds array<double>, leaves array<double>"""

# The features, thresholds and leaves of one or more trees.
Trees = tuple[np.ndarray, np.ndarray, np.ndarray]

_NO_SPLIT = sys.float_info.max
_ROWS_PER_BLOCK = 2048
_ENTRIES_PER_BATCH = 100_000


@dataclass(frozen=True)
class TermCounts:
    """Hashed term counts for ``size`` descriptions in sparse COO format, sorted by row."""

    size: int
    rows: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.Array | pa.ChunkedArray) -> TermCounts:
        """Build term counts from an Arrow column of ``struct<indices, counts>``."""
        array = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        indices, counts = array.flatten()
        rows = np.repeat(np.arange(len(array)), indices.value_lengths().to_numpy())
        return cls(
            len(array), rows, indices.flatten().to_numpy(), counts.flatten().to_numpy()
        )


@dataclass(frozen=True)
class TreeModel:
    """A weighted sum of trees over the TF-IDF weights of a subset of hash ``buckets``.

    Each tree is complete and stored in level order: node ``i`` routes a row to node ``2i + 2`` if the
    weight at bucket index ``features[i]`` exceeds ``thresholds[i]``, and to ``2i + 1`` otherwise.
    """

    buckets: np.ndarray
    idf: np.ndarray
    tree_weights: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def compact(
        cls,
        buckets: np.ndarray,
        idf: np.ndarray,
        weights: list[float],
        trees: list[Trees],
    ) -> TreeModel:
        """Combine trees into one model, dropping unused buckets."""
        features, thresholds, leaves = (np.concatenate(part) for part in zip(*trees))
        used, reindexed = np.unique(features, return_inverse=True)
        return cls(
            buckets[used], idf[used], np.array(weights), reindexed, thresholds, leaves
        )

    @classmethod
    def columns(cls) -> list[str]:
        return [field.name for field in fields(cls)]

    @classmethod
    def from_row(cls, row: Mapping[str, Any]) -> TreeModel:
        return cls(*(np.asarray(row[name]) for name in cls.columns()))

    def to_row(self) -> dict[str, list]:
        return {name: getattr(self, name).tolist() for name in self.columns()}

    def predict(self, terms: TermCounts) -> np.ndarray:
        """Return one prediction per description, densifying only the model's buckets, one block of rows at a time."""
        column = np.minimum(
            np.searchsorted(self.buckets, terms.buckets), len(self.buckets) - 1
        )
        in_model = self.buckets[column] == terms.buckets
        rows = terms.rows[in_model]
        column = column[in_model]
        weights = terms.counts[in_model] * self.idf[column]

        predictions = np.empty(terms.size)
        for start in range(0, terms.size, _ROWS_PER_BLOCK):
            end = min(start + _ROWS_PER_BLOCK, terms.size)
            entries = slice(*np.searchsorted(rows, [start, end]))
            dense = np.zeros((end - start, len(self.buckets)))
            dense[rows[entries] - start, column[entries]] = weights[entries]
            predictions[start:end] = self._descend(dense)
        return predictions

    def _descend(self, dense: np.ndarray) -> np.ndarray:
        tree = np.arange(len(self.tree_weights))
        num_internal = len(self.features) // len(tree)
        node = np.zeros((len(dense), len(tree)), dtype=np.int64)
        for _ in range(num_internal.bit_length()):
            flat_idx = tree * num_internal + node
            node = (
                2 * node
                + 1
                + (
                    np.take_along_axis(dense, self.features[flat_idx], 1)
                    > self.thresholds[flat_idx]
                )
            )
        values = self.leaves[tree * (num_internal + 1) + node - num_internal]
        # Average with a single division, so that identical tree predictions yield exactly that value.
        return (values * (self.tree_weights / self.tree_weights[0])).sum(axis=1) / (
            1 / self.tree_weights[0]
        )


def fit_forest(
    terms: TermCounts,
    salary: np.ndarray,
    num_trees: int,
    depth: int,
    rng: np.random.Generator,
) -> TreeModel:
    """Fit a random forest on bootstrap samples, considering about a third of the buckets at each split."""
    chunk = _Chunk(terms)
    weights = rng.multinomial(
        terms.size, np.full(terms.size, 1 / terms.size), num_trees
    )
    batch_size = max(1, _ENTRIES_PER_BATCH // (len(chunk.rows) + 1))
    trees = [
        chunk.grow(salary, weights[i : i + batch_size], depth, rng)[0]
        for i in range(0, num_trees, batch_size)
    ]
    return TreeModel.compact(
        chunk.buckets, chunk.idf, [1 / num_trees] * num_trees, trees
    )


def fit_boosted(
    terms: TermCounts, salary: np.ndarray, num_trees: int, depth: int, step_size: float
) -> TreeModel:
    """Fit gradient-boosted trees with squared loss, weighting every tree after the first by ``step_size``."""
    chunk = _Chunk(terms)
    unit_weights = np.ones((1, terms.size))
    first_tree, predictions = chunk.grow(salary, unit_weights, depth)
    trees = [first_tree]
    for _ in range(num_trees - 1):
        tree, correction = chunk.grow(2 * (salary - predictions), unit_weights, depth)
        trees.append(tree)
        predictions = predictions + step_size * correction
    return TreeModel.compact(
        chunk.buckets, chunk.idf, [1.0] + [step_size] * (num_trees - 1), trees
    )


class _Chunk:
    """A chunk's non-zero TF-IDF weights, sorted by bucket and then by descending weight."""

    def __init__(self, terms: TermCounts) -> None:
        # Always include bucket 0, so that a chunk without tokens still has a valid feature index.
        self.buckets = np.union1d(terms.buckets, [0])
        feature = np.searchsorted(self.buckets, terms.buckets)
        self.idf = np.log(
            (terms.size + 1) / (np.bincount(feature, minlength=len(self.buckets)) + 1)
        )
        value = terms.counts * self.idf[feature]
        order = np.lexsort((-value, feature))
        order = order[value[order] > 0]
        self.rows = terms.rows[order]
        self.feature = feature[order]
        self.value = value[order]

    def grow(
        self,
        target: np.ndarray,
        sample_weights: np.ndarray,
        depth: int,
        rng: np.random.Generator | None = None,
    ) -> tuple[Trees, np.ndarray]:
        """Grow one tree per row of ``sample_weights``, building all trees together level by level.

        Returns the trees and their predictions, concatenated by tree and valid for rows with non-zero weight.
        """
        num_trees, num_rows = sample_weights.shape
        tree, entry = np.nonzero(sample_weights[:, self.rows])
        row = tree * num_rows + self.rows[entry]
        feature = self.feature[entry]
        value = self.value[entry]
        weight = sample_weights.ravel()
        targets = np.tile(target, num_trees)
        node = np.repeat(np.arange(num_trees), num_rows)
        min_gain = 1e-12 * np.square(target).max()

        features, thresholds = [], []
        for level in range(depth):
            node_weight, mean = _node_means(node, targets, weight, num_trees << level)
            entry_node = node[row]
            subset = (
                np.arange(len(entry_node))
                if rng is None
                else _feature_subsample_mask(rng, entry_node, feature)
            )
            subset = subset[
                np.argsort(
                    entry_node[subset].astype(np.min_scalar_type(len(node_weight))),
                    kind="stable",
                )
            ]
            row_idx = row[subset]
            residual = weight * (targets - mean[node])
            best_feature, threshold = _best_splits(
                entry_node[subset],
                feature[subset],
                value[subset],
                weight[row_idx],
                residual[row_idx],
                node_weight,
                min_gain,
            )
            features.append(best_feature.reshape(num_trees, -1))
            thresholds.append(threshold.reshape(num_trees, -1))
            node = 2 * node
            matching = np.flatnonzero(feature == best_feature[entry_node])
            node[row[matching[value[matching] > threshold[entry_node[matching]]]]] += 1

        _, leaves = _node_means(node, targets, weight, num_trees << depth)
        return (
            np.hstack(features).ravel(),
            np.hstack(thresholds).ravel(),
            leaves,
        ), leaves[node]


def _feature_subsample_mask(
    rng: np.random.Generator, node: np.ndarray, feature: np.ndarray
) -> np.ndarray:
    """Return the indices of entries whose feature is sampled for their node, using a random multiplicative hash."""
    node_factors, feature_factors = (
        rng.integers(1 << 32, size=index.max(initial=0) + 1, dtype=np.uint32) | 1
        for index in (node, feature)
    )
    return np.flatnonzero(
        node_factors[node] * feature_factors[feature] < (1 << 32) // 3
    )


def _best_splits(
    node: np.ndarray,
    feature: np.ndarray,
    value: np.ndarray,
    weight: np.ndarray,
    residual: np.ndarray,
    node_weight: np.ndarray,
    min_gain: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and threshold with the greatest variance reduction for each node.

    Entries must be sorted by node, feature and descending value, so that cumulative sums within a feature
    cover the right child of a split just below the entry. ``residual`` is weight * (target - node mean).
    """
    is_first = (np.diff(node, prepend=-1) != 0) | (np.diff(feature, prepend=-1) != 0)
    group_start = np.maximum.accumulate(np.where(is_first, np.arange(len(node)), 0))
    next_value = np.where(np.roll(is_first, -1), 0, np.roll(value, -1))
    candidates = np.flatnonzero(next_value < value)

    def sum_right(amount: np.ndarray) -> np.ndarray:
        prefix_sums = np.concatenate([[0], amount.cumsum()])
        return prefix_sums[candidates + 1] - prefix_sums[group_start[candidates]]

    right = sum_right(weight)
    total = node_weight[node[candidates]]
    gain = np.where(
        right < total,
        np.square(sum_right(residual)) * total / np.maximum(right * (total - right), 1),
        0,
    )
    best_gain = np.full(len(node_weight), min_gain)
    np.maximum.at(best_gain, node[candidates], gain)
    best_idx = candidates[(gain == best_gain[node[candidates]]) & (gain > min_gain)]
    best_idx = best_idx[np.unique(node[best_idx], return_index=True)[1]]

    best_feature = np.zeros(len(node_weight), dtype=np.int64)
    threshold = np.full(len(node_weight), _NO_SPLIT)
    best_feature[node[best_idx]] = feature[best_idx]
    threshold[node[best_idx]] = (value[best_idx] + next_value[best_idx]) / 2
    return best_feature, threshold


def _node_means(
    node: np.ndarray, target: np.ndarray, weight: np.ndarray, num_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    node_weight = np.bincount(node, weight, num_nodes)
    return node_weight, np.bincount(node, weight * target, num_nodes) / np.maximum(
        node_weight, 1
    )
