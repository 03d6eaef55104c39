"""Map-side aggregation for one tree level: each task sums its pairs by node and split key for Spark to merge.

Pairs are packed into array blocks once, so each level emits one row per partial sum instead of one per token.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_SCHEMA = "member int, targets binary, draws binary, offsets binary, entries binary, marks binary"
SPLIT_STATS_SCHEMA = "node int, mark bigint, weight bigint, total bigint"

# Target number of split keys and sample weights per block, and number of array elements processed at a time.
_BLOCK_SIZE = 1 << 21
_STEP = 1 << 16
# Entries are stored in fixed-width rows because gathering whole rows is much faster than gathering scalars.
_ROW_WIDTH = 16
# A total's high bits are summed alone and its low bits are packed with the weight. Both stay exact, below 2**53.
_LOW_BITS, _WEIGHT_BITS = 10, 21
_MOST_PAIRS = 1 << 16
_BLOCK_DTYPES = (np.int64, np.int8, np.int64, np.int32, np.int64)


class RoutingTable(NamedTuple):
    """Node ``i`` routes a pair to ``children[i]``, plus 1 if it has split key ``marks[i]``. A leaf points to itself."""

    children: np.ndarray
    marks: np.ndarray


class PairBlock(NamedTuple):
    """A block of training pairs for one ensemble member, in a padded CSR-like layout.

    ``marks`` holds the sorted split keys. Each pair's ``entries`` are ascending indices into ``marks``, stored in
    the rows delimited by ``offsets``, with the last row padded with ``len(marks)``. ``draws`` holds the sample
    weight of each pair for each tree.
    """

    member: int
    targets: np.ndarray
    draws: np.ndarray
    offsets: np.ndarray
    entries: np.ndarray
    marks: np.ndarray

    def as_row(self) -> pa.RecordBatch:
        columns = (
            pa.array([values.astype(dtype, copy=False).tobytes()])
            for values, dtype in zip(self[1:], _BLOCK_DTYPES)
        )
        return pa.record_batch(
            [pa.array([self.member], pa.int32()), *columns], names=self._fields
        )

    def samples(
        self, routes: RoutingTable
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Route each tree's sampled pairs to their leaves and return the pair indices, weights and leaf IDs."""
        weights = self.draws.reshape(len(self.targets), -1)
        pair_indices, tree_indices = np.nonzero(weights)
        node_ids = self.member * weights.shape[1] + tree_indices
        stride = len(self.marks) + 2
        entry_keys = np.repeat(
            np.arange(len(weights)) * stride, np.diff(self.offsets) * _ROW_WIDTH
        )
        entry_keys += self.entries
        # Map split keys missing from this block to a sentinel index that matches no pair.
        key_indices = np.where(
            np.isin(routes.marks, self.marks),
            np.searchsorted(self.marks, routes.marks),
            stride - 1,
        )
        pending = np.arange(len(node_ids))
        while len(
            pending := pending[routes.children[node_ids[pending]] != node_ids[pending]]
        ):
            current_nodes = node_ids[pending]
            lookup_keys = pair_indices[pending] * stride + key_indices[current_nodes]
            goes_right = (
                entry_keys.take(np.searchsorted(entry_keys, lookup_keys), mode="clip")
                == lookup_keys
                if len(entry_keys)
                else 0
            )
            node_ids[pending] = routes.children[current_nodes] + goes_right
        return (
            pair_indices,
            weights[pair_indices, tree_indices].astype(np.int64),
            node_ids,
        )

    def sums(self, routes: RoutingTable, first_active: int) -> Iterator[pa.RecordBatch]:
        """Yield the total weight and weighted target sum of the matching pairs for each active node and split key."""
        pair_indices, weights, node_ids = self.samples(routes)
        order = np.argsort(node_ids)[np.count_nonzero(node_ids < first_active) :]
        pair_indices, weights, (active_ids, node_ranks) = (
            pair_indices[order],
            weights[order],
            np.unique(node_ids[order], return_inverse=True),
        )
        high_bits, low_bits = np.divmod(
            weights * self.targets[pair_indices], 1 << _LOW_BITS
        )
        packed_stats = high_bits + 1j * ((low_bits << _WEIGHT_BITS) + weights)
        row_starts = self.offsets[pair_indices]
        row_counts = np.diff(self.offsets)[pair_indices]
        rows = self.entries.reshape(-1, _ROW_WIDTH)
        cum_rows = np.append(0, np.cumsum(row_counts))
        stride = len(self.marks) + 1
        # Process nodes in small batches that share a histogram with one bin per node and split key.
        nodes_per_batch = max(1, _STEP // stride)
        for first_rank in range(0, len(active_ids), nodes_per_batch):
            start, end = np.searchsorted(
                node_ranks, [first_rank, first_rank + nodes_per_batch]
            )
            histogram = np.zeros(
                min(nodes_per_batch, len(active_ids) - first_rank) * stride, complex
            )
            slice_starts = np.searchsorted(
                cum_rows, np.arange(cum_rows[start], cum_rows[end], _STEP // _ROW_WIDTH)
            ).clip(start, end)
            for sample_slice in (
                slice(*bounds) for bounds in pairwise([*slice_starts, end])
            ):
                sample_indices = np.repeat(
                    np.arange(sample_slice.start, sample_slice.stop),
                    row_counts[sample_slice],
                )
                row_indices = (
                    row_starts[sample_indices]
                    - cum_rows[sample_indices]
                    + np.arange(
                        cum_rows[sample_slice.start], cum_rows[sample_slice.stop]
                    )
                )
                bin_indices = (
                    rows.take(row_indices, axis=0)
                    + ((node_ranks[sample_indices] - first_rank) * stride)[:, None]
                )
                np.add.at(
                    histogram,
                    bin_indices.ravel(),
                    np.repeat(packed_stats[sample_indices], _ROW_WIDTH),
                )
            histogram[stride - 1 :: stride] = 0
            nonempty_bins = np.flatnonzero(histogram.imag > 0)
            low_bits, weight = np.divmod(
                histogram.imag[nonempty_bins].astype(np.int64), 1 << _WEIGHT_BITS
            )
            total = (
                histogram.real[nonempty_bins].astype(np.int64) << _LOW_BITS
            ) + low_bits
            node = active_ids[first_rank + nonempty_bins // stride].astype(np.int32)
            split_key = self.marks[nonempty_bins % stride]
            yield pa.record_batch(
                [node, split_key, weight, total],
                names=["node", "mark", "weight", "total"],
            )


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack ``member, target, draws, marks`` rows into blocks. The input must be sorted by ``member``."""
    buffer, buffer_size = [], 0
    for batch in batches:
        members = batch["member"].to_numpy()
        slice_starts = np.union1d(
            np.flatnonzero(np.diff(members, prepend=-1)),
            np.arange(0, len(members), _MOST_PAIRS),
        )
        for start, end in pairwise([*slice_starts, len(members)]):
            is_full = (
                buffer_size >= _BLOCK_SIZE
                or sum(map(len, buffer)) + end - start > _MOST_PAIRS
            )
            if buffer and (is_full or buffer[0]["member"][0].as_py() != members[start]):
                yield _build_block(buffer).as_row()
                buffer, buffer_size = [], 0
            buffer.append(batch.slice(start, end - start))
            buffer_size += sum(
                len(buffer[-1][name].flatten()) for name in ("marks", "draws")
            )
    if buffer:
        yield _build_block(buffer).as_row()


def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[PairBlock]:
    for batch in batches:
        for member, *blobs in zip(*batch.columns):
            yield PairBlock(
                member.as_py(),
                *(
                    np.frombuffer(blob.as_buffer(), dtype)
                    for blob, dtype in zip(blobs, _BLOCK_DTYPES)
                ),
            )


def _build_block(batches: list[pa.RecordBatch]) -> PairBlock:
    members, targets, weights, key_lists = (
        pa.concat_arrays(arrays)
        for arrays in zip(*(batch.columns for batch in batches))
    )
    key_counts = key_lists.value_lengths().fill_null(0).to_numpy()
    encoded_keys = key_lists.flatten().dictionary_encode()
    split_keys, key_indices = np.unique(
        encoded_keys.dictionary.to_numpy(), return_inverse=True
    )
    pair_offsets = np.repeat(np.arange(len(key_counts)) * len(split_keys), key_counts)
    entries = key_indices[encoded_keys.indices.to_numpy()]
    entries += pair_offsets
    entries.sort()
    entries -= pair_offsets
    entries = np.insert(
        entries.astype(np.int32),
        np.repeat(np.cumsum(key_counts), -key_counts % _ROW_WIDTH),
        len(split_keys),
    )
    offsets = np.append(0, np.cumsum(-(-key_counts // _ROW_WIDTH)))
    return PairBlock(
        members[0].as_py(),
        targets.to_numpy(),
        weights.flatten().to_numpy(),
        offsets,
        entries,
        split_keys,
    )
