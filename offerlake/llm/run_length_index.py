"""A run-length Burrows-Wheeler transform (BWT) index for computing matching statistics.

This is the r-index of Gagie, Navarro and Prezza (2018), which samples the suffix array at run boundaries.
Matching statistics are streamed as in PHONI (Boucher et al., 2021): on a mismatch, jump to the nearest run of the
query symbol above or below, whichever has the sampled suffix sharing the longer prefix with the current suffix.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from offerlake.llm.arrays import sizes_to_offsets, run_offsets, suffix_array
from offerlake.llm.texts import TextBlock

_SYMBOLS = 257


class RunLengthIndex:
    """A shared index over multiple text collections, each mapped to a disjoint alphabet by its integer id."""

    def __init__(
        self, texts: TextBlock, collection_ids: np.ndarray, longest: int
    ) -> None:
        """Index ``texts``, capping match lengths at ``longest`` bytes. Zero terminators stop matches from crossing texts."""
        terminated_text = np.insert(
            texts.data.astype(np.uint16) + 1, texts.offsets[1:], 0
        )
        symbols = (
            np.repeat(collection_ids * _SYMBOLS, texts.sizes + 1) + terminated_text
        )
        suffix_order = suffix_array(symbols)
        bwt = symbols[suffix_order - 1]
        run_bounds = run_offsets(bwt)

        # Store only the runs, sorted by symbol and row, which is also their order in the BWT matrix's first column.
        run_order = np.argsort(bwt[run_bounds[:-1]], kind="stable")
        self._size = len(symbols)
        self._longest = longest
        self._least_suffix = suffix_order[0]
        self._heads = run_bounds[:-1][run_order]
        self._lengths = np.diff(run_bounds)[run_order]
        self._symbols = bwt[self._heads]
        self._keys = self._symbols * self._size + self._heads
        self._mapped_heads = sizes_to_offsets(self._lengths)
        self._first_samples, self._last_samples = (
            suffix_order[self._heads],
            suffix_order[self._heads + self._lengths - 1],
        )
        self._ahead = sliding_window_view(
            np.append(terminated_text, np.zeros(longest, np.uint16)), longest
        )

    def matching_statistics(
        self, patterns: TextBlock, collection_ids: np.ndarray, shortest: int = 0
    ) -> np.ndarray:
        """Return the length of the longest match starting at each pattern byte, within that pattern's collection.

        Patterns are scanned right to left. Once no match can reach ``shortest``, the remaining positions are left as 0.
        """
        match_lengths = np.zeros(len(patterns.data), np.int64)
        row, length = np.zeros((2, len(patterns)), np.int64)
        position = np.full(len(patterns), self._least_suffix)
        state = np.stack(
            [
                patterns.offsets[1:],
                patterns.sizes,
                collection_ids * _SYMBOLS + 1,
                row,
                position,
                length,
            ]
        )
        while True:
            n_remaining, length = state[1], state[-1]
            state = state.compress(
                (n_remaining > 0) & (n_remaining + length >= shortest), axis=1
            )
            if not state.size:
                return match_lengths
            state[:2] -= 1
            pattern_offset, _, alphabet_offset, row, position, length = state
            self._prepend(
                alphabet_offset + patterns.data[pattern_offset], row, position, length
            )
            match_lengths[pattern_offset] = length

    def _prepend(
        self,
        symbol: np.ndarray,
        row: np.ndarray,
        position: np.ndarray,
        length: np.ndarray,
    ) -> None:
        """Extend each match one symbol to the left, updating its BWT row, text position and length in place."""
        insertion_point = np.searchsorted(
            self._keys, symbol * self._size + row, "right"
        )
        prev_run = np.maximum(insertion_point - 1, 0)
        next_run = np.minimum(insertion_point, len(self._keys) - 1)
        has_prev = (insertion_point > 0) & (self._symbols[prev_run] == symbol)
        has_next = (insertion_point < len(self._keys)) & (
            self._symbols[next_run] == symbol
        )
        offset_in_run = row - self._heads[prev_run]

        mismatches = np.flatnonzero(
            ~has_prev | (offset_in_run >= self._lengths[prev_run])
        )
        prev_candidate = prev_run[mismatches]
        next_candidate = next_run[mismatches]
        prev_lcp = self._agreement(
            has_prev[mismatches],
            self._last_samples[prev_candidate],
            position[mismatches],
            length[mismatches],
        )
        next_lcp = self._agreement(
            has_next[mismatches],
            self._first_samples[next_candidate],
            position[mismatches],
            length[mismatches],
        )
        use_prev = prev_lcp >= next_lcp
        prev_run[mismatches] = np.where(use_prev, prev_candidate, next_candidate)
        offset_in_run[mismatches] = np.where(
            use_prev, self._lengths[prev_candidate] - 1, 0
        )
        position[mismatches] = np.where(
            use_prev,
            self._last_samples[prev_candidate],
            self._first_samples[next_candidate],
        )
        length[mismatches] = np.maximum(prev_lcp, next_lcp)

        row[:] = self._mapped_heads[prev_run] + offset_in_run
        position -= 1
        # The BWT is cyclic, so wrap around from the first symbol to the last.
        position[position < 0] = self._size - 1
        np.minimum(length + 1, self._longest, out=length)

    def _agreement(
        self,
        has_run: np.ndarray,
        sample: np.ndarray,
        position: np.ndarray,
        length: np.ndarray,
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each match and sampled suffix, or -1 if there is no run."""
        lcp = np.where(has_run, 0, -1)
        active = np.flatnonzero(has_run & (length > 0))
        is_mismatch = self._ahead[sample[active]] != self._ahead[position[active]]
        is_mismatch[
            np.arange(len(active)), np.minimum(length[active], self._longest - 1)
        ] = True
        lcp[active] = is_mismatch.argmax(axis=1)
        return lcp
