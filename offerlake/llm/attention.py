"""A single-layer causal self-attention network in NumPy, small enough to run on every token of a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from offerlake.llm.arrays import sizes_to_offsets, sizes_to_run_ids, concat_ranges
from offerlake.llm.subword_tree import BRANCHING_FACTOR, SubwordTree

WINDOW = 32
OVERLAP = 8
STRIDE = WINDOW - OVERLAP
WIDTH = 16

# Lower bound on an attention score after subtracting its query's maximum. Weights this small do not affect
# the sums, and smaller ones would become subnormal floats, which are several times slower to process.
_MIN_SCORE = -40.0
_SOFTMAX_SUM_LIMIT = 1e12


class WindowBatch(NamedTuple):
    """Rows of ``WINDOW`` input ids, the targets for their last ``STRIDE`` positions, and a non-padding mask."""

    text: np.ndarray
    inputs: np.ndarray
    targets: np.ndarray
    scored: np.ndarray


class _AttentionState(NamedTuple):
    """Attention activations. ``queries`` and ``weights`` have one column per target; the last three fields, one row."""

    embedded: np.ndarray
    queries: np.ndarray
    weights: np.ndarray
    own: np.ndarray
    mixed: np.ndarray
    hidden: np.ndarray


class _PathSteps(NamedTuple):
    """One row per step of each target's tree path, grouped by level. Each level covers a prefix of ``places``."""

    places: np.ndarray
    levels: list[slice]
    nodes: np.ndarray
    taken: np.ndarray
    hidden: np.ndarray
    gates: np.ndarray
    gated: np.ndarray
    odds: np.ndarray
    totals: np.ndarray


def iter_window_batches(
    ids: np.ndarray,
    offsets: np.ndarray,
    batch_size: int,
    rng: np.random.Generator | None = None,
) -> Iterator[WindowBatch]:
    """Yield batches of overlapping windows in which every token is a scored target exactly once.

    Windows start ``STRIDE`` tokens apart, and their first ``OVERLAP`` positions are context only. All texts
    end with the same end-of-text id, which also serves as the input preceding a text's first token.
    """
    previous_ids = np.roll(ids, 1)
    window_counts = -(-np.diff(offsets) // STRIDE)
    text_ids = sizes_to_run_ids(window_counts)
    relative_positions = np.arange(-OVERLAP, STRIDE)
    starts = offsets[text_ids] + STRIDE * concat_ranges(
        np.zeros_like(window_counts), window_counts
    )
    order = np.arange(len(text_ids)) if rng is None else rng.permutation(len(text_ids))
    for batch_start in range(0, len(order), batch_size):
        batch = order[batch_start : batch_start + batch_size]
        text_idx = text_ids[batch]
        positions = starts[batch, None] + relative_positions
        clipped = positions.clip(
            offsets[text_idx, None], offsets[text_idx + 1, None] - 1
        )
        yield WindowBatch(
            text_idx,
            previous_ids.take(clipped),
            ids.take(clipped[:, OVERLAP:]),
            (clipped == positions)[:, OVERLAP:],
        )


def initial_parameters(tree: SubwordTree, seed: int = 0) -> np.ndarray:
    """Return parameters for a network that ignores context and predicts each token from its weight in the tree."""
    shape = (sum(_parameter_row_counts(tree).values()), WIDTH)
    network = Network(
        tree, np.random.default_rng(seed).normal(0, 0.2, shape).astype(np.float32)
    )
    network.parts["gate"][:] = 1
    network.parts["output"][:] = 0
    return network.parameters


class Network:
    """Token embeddings, one masked attention head with a residual connection, and a hierarchical softmax.

    With one head, the key projection folds into the query projection, so the embeddings serve as keys.
    A token's probability is the product of the branch probabilities along its tree path. At each node, the hidden
    state goes through the node's gate and the level's output matrix, and is added to the count-based log priors.
    ``parameters`` stacks all parameter groups into one matrix with ``WIDTH`` columns.
    """

    def __init__(self, tree: SubwordTree, parameters: np.ndarray) -> None:
        self.tree, self.parameters = tree, parameters
        row_counts = _parameter_row_counts(tree)
        offsets = sizes_to_offsets(list(row_counts.values()))
        self.parts = dict(zip(row_counts, np.split(parameters, offsets[1:-1])))
        self._outputs = self.parts["output"].reshape(-1, BRANCHING_FACTOR, WIDTH)
        self._first_gate = offsets[1]
        self._dense_rows = np.arange(offsets[2], offsets[-1])

    def log10_probabilities(self, windows: WindowBatch) -> np.ndarray:
        """Return each target's log10 probability given the inputs up to its position, or zero for padding."""
        steps = self._choose(self._attend(windows.inputs).hidden, windows)
        probs = steps.odds.ravel().take(steps.taken) / steps.totals
        log_probs = np.log(np.maximum(probs, np.finfo(probs.dtype).tiny))
        return _path_sums(log_probs, steps, windows.targets.size).reshape(
            -1, STRIDE
        ) / np.log(10)

    def gradient(self, windows: WindowBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the parameter rows the batch uses and the total cross-entropy gradient for each."""
        state = self._attend(windows.inputs)
        steps = self._choose(state.hidden, windows)

        d_logits = steps.odds
        d_gated = np.empty_like(steps.gated)
        d_outputs = np.zeros_like(self._outputs)
        d_logits /= steps.totals[:, None]
        d_logits.ravel()[steps.taken] -= 1
        for level, output, d_output in zip(steps.levels, self._outputs, d_outputs):
            np.matmul(d_logits[level], output, out=d_gated[level])
            np.matmul(d_logits[level].T, steps.gated[level], out=d_output)
        nodes, d_gates = _sums_by_row(
            steps.nodes, d_gated * steps.hidden, len(self.parts["gate"])
        )
        d_gated *= steps.gates
        d_hidden = _path_sums(d_gated, steps, len(state.hidden))

        d_context = self.parts["value"] @ d_hidden.T
        d_scores = _dot_with_keys(state.embedded, d_context)
        d_scores -= np.einsum("kt,kt->t", d_scores, state.weights)
        d_scores *= state.weights
        d_queries = (_reshape_by_window(d_scores).mT @ state.embedded).reshape(
            -1, WIDTH
        )
        d_embedded = (
            _reshape_by_window(state.weights) @ _reshape_by_window(d_context).mT
        )
        d_embedded += (
            _reshape_by_window(d_scores) @ _reshape_by_window(state.queries).mT
        )
        d_embedded[:, OVERLAP:] += (d_hidden + d_queries @ self.parts["query"]).reshape(
            -1, STRIDE, WIDTH
        )
        ids, d_embedding = _sums_by_row(
            windows.inputs.ravel(), d_embedded, len(self.parts["embedding"])
        )

        dense_grads = (
            d_embedded.sum(axis=0),
            d_queries.T @ state.own,
            state.mixed.T @ d_hidden,
            *d_outputs,
        )
        row_indices = np.concatenate([ids, self._first_gate + nodes, self._dense_rows])
        return row_indices, np.concatenate([d_embedding, d_gates, *dense_grads])

    def _attend(self, inputs: np.ndarray) -> _AttentionState:
        embedded = self.parts["embedding"].take(inputs, axis=0)
        embedded += self.parts["position"]
        residual = embedded[:, OVERLAP:].reshape(-1, WIDTH)
        queries = self.parts["query"] @ residual.T

        # Put keys on axis 0 so each softmax step operates on a few long rows instead of many short ones.
        scores, (mask, min_scores) = _dot_with_keys(embedded, queries), _causal_masks(
            len(inputs)
        )
        scores[OVERLAP:] += mask[OVERLAP:]
        scores -= scores.max(axis=0)
        weights = np.exp(np.maximum(scores, min_scores, out=scores), out=scores)
        weights *= 1 / weights.sum(axis=0)

        context = (_reshape_by_window(weights).mT @ embedded).reshape(-1, WIDTH)
        return _AttentionState(
            embedded,
            queries,
            weights,
            residual,
            context,
            residual + context @ self.parts["value"],
        )

    def _choose(self, hidden: np.ndarray, windows: WindowBatch) -> _PathSteps:
        depths = (self.tree.depths.take(windows.targets) * windows.scored).ravel()
        level_sizes = [
            np.count_nonzero(depths > level) for level in range(depths.max())
        ]
        target_idx = np.argsort(-depths, kind="stable")[: level_sizes[0]]
        targets, hidden = windows.targets.take(target_idx), hidden.take(
            target_idx, axis=0
        )
        edges = np.concatenate(
            [
                level_edges.take(targets[:size])
                for level_edges, size in zip(self.tree.edges, level_sizes)
            ]
        )
        nodes = edges // BRANCHING_FACTOR
        levels = [
            slice(*bounds)
            for bounds in pairwise(sizes_to_offsets(level_sizes).tolist())
        ]

        hidden, gates = np.concatenate(
            [hidden[:size] for size in level_sizes]
        ), self.parts["gate"].take(nodes, axis=0)
        gated = hidden * gates
        logits = np.empty((len(nodes), BRANCHING_FACTOR), hidden.dtype)
        for level, output in zip(levels, self._outputs):
            np.matmul(gated[level], output.T, out=logits[level])
        logits += self.tree.log_shares.take(nodes, axis=0)
        branch_idx = edges + (np.arange(len(nodes)) - nodes) * BRANCHING_FACTOR
        return _PathSteps(
            target_idx,
            levels,
            nodes,
            branch_idx,
            hidden,
            gates,
            gated,
            *_softmax_terms(logits),
        )


def _parameter_row_counts(tree: SubwordTree) -> dict[str, int]:
    sparse_counts = {"embedding": len(tree.depths), "gate": len(tree.log_shares)}
    return sparse_counts | {
        "position": WINDOW,
        "query": WIDTH,
        "value": WIDTH,
        "output": len(tree.edges) * BRANCHING_FACTOR,
    }


@lru_cache(maxsize=4)
def _causal_masks(windows: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the additive causal mask and the lower bound for each score. Both are -inf at future key positions."""
    is_future = np.arange(WINDOW)[:, None] > np.arange(OVERLAP, WINDOW)
    mask = np.tile(np.where(is_future, -np.inf, 0).astype(np.float32), windows)
    return mask, mask + _MIN_SCORE


def _reshape_by_window(matrix: np.ndarray) -> np.ndarray:
    """View a matrix with one column per target as a stack of per-window matrices."""
    return matrix.reshape(len(matrix), -1, STRIDE).transpose(1, 0, 2)


def _dot_with_keys(embedded: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute the dot product of each target's column vector with every key in its window."""
    products = np.empty((WINDOW, vectors.shape[1]), vectors.dtype)
    np.matmul(embedded, _reshape_by_window(vectors), out=_reshape_by_window(products))
    return products


def _softmax_terms(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax numerators and per-row denominators.

    Computing the maxima of many short rows is slow, so they are subtracted only if the unshifted sums are out of range.
    """
    ones = np.ones(BRANCHING_FACTOR, logits.dtype)
    with np.errstate(over="ignore", invalid="ignore"):
        exp_logits = np.exp(logits)
        row_sums = exp_logits @ ones
    if 1 / _SOFTMAX_SUM_LIMIT < row_sums.min() and row_sums.max() < _SOFTMAX_SUM_LIMIT:
        return exp_logits, row_sums
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits, exp_logits @ ones


def _path_sums(values: np.ndarray, steps: _PathSteps, num_targets: int) -> np.ndarray:
    """Sum the per-step values along each target's tree path. Overwrites ``values`` in place."""
    for level in steps.levels[1:]:
        values[: level.stop - level.start] += values[level]
    sums = np.zeros((num_targets, *values.shape[1:]), values.dtype)
    sums[steps.places] = values[steps.levels[0]]
    return sums


def _sums_by_row(
    row_indices: np.ndarray, values: np.ndarray, num_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``row_indices`` into a table of ``num_rows`` rows and the sum of the vectors for each."""
    is_used = np.zeros(num_rows, bool)
    row_to_group = np.empty(num_rows, np.int32)
    is_used[row_indices] = True
    used_rows = np.flatnonzero(is_used)
    row_to_group[used_rows] = np.arange(len(used_rows))
    # View the values as complex numbers to scatter-add two columns at a time.
    sums = np.zeros(
        len(used_rows) * WIDTH // 2, np.result_type(values.dtype, np.complex64)
    )
    scatter_idx = (
        np.arange(len(sums))
        .reshape(len(used_rows), -1)
        .take(row_to_group.take(row_indices), axis=0)
    )
    np.add.at(sums, scatter_idx.ravel(), values.ravel().view(sums.dtype))
    return used_rows, sums.view(values.dtype).reshape(-1, WIDTH)
