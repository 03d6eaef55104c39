"""Benchmark decontamination with one FM-index per shard of training text (Ferragina and Manzini, 2000).

Each shard's words are encoded with the benchmark vocabulary. Benchmark n-grams are matched by backward
search, using rank queries on a wavelet tree over the shard's Burrows-Wheeler transform. Matches are
located with a sampled suffix array, and overlapping matches are merged into spans for removal.
Each index is local to its task, so the training text is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm.arrays import (
    distinct,
    list_array,
    list_parts,
    merge_spans,
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
    run_sums,
    suffix_array,
)
from offerlake.llm.texts import (
    NON_ALPHANUMERIC,
    TextBlock,
    WordSpans,
    with_block_columns,
    text_bytes,
    to_text_block,
)
from offerlake.scratch import materialize

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
SHARD_BYTES = 2 << 20
SAMPLE_STEP = 8

# Approximate limit on the broadcast size. Larger benchmarks are searched in multiple passes.
BENCHMARK_BYTES = 16 << 20

_CONTAMINATION_SCHEMA = """
    n_words long, n_hit long, item_ids array<string>,
    spans array<struct<first_word: long, n_words: long, start: long, end: long>>"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window_words: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
    benchmark_bytes: int = BENCHMARK_BYTES,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with ``benchmark(item_id, text)``.

    An n-gram is ``window_words`` consecutive words. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased. A shorter item is a single n-gram, and an item without words never matches.

    Adds ``n_words``; ``n_hit``, the number of matched words; ``item_ids``, sorted as strings; ``spans``,
    the maximal runs of matched words with their UTF-8 byte ranges; and ``contaminated``, true if there is
    a match and at least ``percent`` percent of the words are matched. Item ids are deduplicated. Items
    with a null id still match but are omitted from ``item_ids``.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), text_bytes("text").alias("text")
    )
    total_bytes = items.agg(
        F.sum(F.length("text") + F.coalesce(F.length("item_id"), F.lit(0)) + 8)
    ).first()[0]
    n_passes = max(1, math.ceil((total_bytes or 0) / benchmark_bytes))
    for pass_idx in range(n_passes):
        batch = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_passes)) == pass_idx
        ).distinct()
        prev_cols = (
            {"spans": F.col("spans"), "item_ids": F.col("item_ids")} if pass_idx else {}
        )
        docs = _search(
            materialize(docs) if pass_idx else docs,
            text,
            batch.toArrow(),
            window_words,
            prev_cols,
        )
    n_hit = F.col("n_hit")
    return docs.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))
    )


def remove_spans(text: Column | str, spans: Column | str = "spans") -> Column:
    """Replace each span with a newline. Text without spans is returned unchanged."""
    text, spans = (
        F.col(column) if isinstance(column, str) else column for column in (text, spans)
    )
    raw = text.cast("binary")
    starts = F.concat(F.array(F.lit(0).cast("long")), spans["end"])
    ends = F.concat(spans["start"], F.array(F.octet_length(text).cast("long")))
    parts = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(raw, start + 1, end - start).cast("string"),
    )
    return F.when(F.size(spans) > 0, F.array_join(parts, "\n")).otherwise(text)


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            np.uint64
        )
        self._before = sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & np.uint64(1) == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


class FmIndex:
    """An FM-index that counts and locates patterns of positive integers in a non-negative integer sequence.

    The wavelet tree is stored level by level, least significant bit first, with each level stably
    partitioned by the previous level's bit. This puts the leaves in symbol order, so one root-to-leaf
    traversal gives a symbol's rank plus the count of all smaller symbols: the last-to-first (LF) mapping.
    """

    def __init__(self, symbols: np.ndarray, alphabet: int) -> None:
        # Shift symbols by one to reserve zero as a unique terminator.
        sequence = np.append(symbols.astype(np.int32) + 1, np.int32(0))
        suffixes = suffix_array(sequence)
        self._size = len(sequence)
        is_sampled = suffixes % SAMPLE_STEP == 0
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]
        self._levels = []
        level = sequence[suffixes - 1]
        for bit in range(alphabet.bit_length()):
            is_set = (level & (1 << bit)) != 0
            self._levels.append(RankBitVector(is_set))
            level = np.concatenate([level.compress(~is_set), level.compress(is_set)])

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array range matching each pattern ``symbols[start:start + length]``."""
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._size)
        active = np.arange(len(starts))
        for n_matched in range(int(lengths.max(initial=0))):
            active = active[
                (lengths[active] > n_matched) & (low[active] < high[active])
            ]
            symbol = symbols[starts[active] + lengths[active] - 1 - n_matched] + 1
            bounds = np.stack([low[active], high[active]])
            for bit, level in enumerate(self._levels):
                bounds = self._descend(level, bounds, (symbol >> bit) & 1 == 1)
            low[active], high[active] = bounds
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text positions of suffix array rows by following the LF mapping to a sampled suffix."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_STEP):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = rows[~is_sampled]
            for level in self._levels:
                rows = self._descend(level, rows, level.at(rows))
        return positions

    @staticmethod
    def _descend(
        level: RankBitVector, positions: np.ndarray, is_set: np.ndarray
    ) -> np.ndarray:
        rank = level.rank(positions)
        return np.where(is_set, level.zeros + rank, positions - rank)


class _BenchmarkNGrams:
    """The n-grams of a batch of benchmark items, as slices of one symbol array. Zero means out of vocabulary."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        words = WordSpans(
            to_text_block(items["text"].combine_chunks()).lower(), NON_ALPHANUMERIC
        )
        self.vocabulary, word_ids = distinct(words.values)
        self.symbols = word_ids.astype(np.int32) + 1
        ngram_counts = np.maximum(words.counts - window_words + 1, words.counts > 0)
        self.starts = concat_ranges(words.offsets[:-1], ngram_counts)
        self.lengths = np.repeat(
            np.minimum(words.counts, window_words), ngram_counts
        ).astype(np.int32)
        self.items = sizes_to_run_ids(ngram_counts).astype(np.int32)
        self.item_ids = items["item_id"].to_pylist()


def _search(
    docs: DataFrame,
    text: str,
    items: pa.Table,
    window_words: int,
    prev_cols: dict[str, Column],
) -> DataFrame:
    ngrams = _BenchmarkNGrams(items, window_words)

    def search_shards(shards: Iterator[TextBlock]) -> Iterator[dict]:
        return (_search_shard(shard, ngrams) for shard in shards)

    return with_block_columns(
        docs, text, search_shards, _CONTAMINATION_SCHEMA, SHARD_BYTES, **prev_cols
    )


def _search_shard(shard: TextBlock, ngrams: _BenchmarkNGrams) -> dict:
    words = WordSpans(shard.lower(), NON_ALPHANUMERIC)
    symbols = pc.index_in(words.values, ngrams.vocabulary).fill_null(-1).to_numpy() + 1
    # Append a zero separator to each document so matches and spans cannot cross document boundaries.
    bounds = sizes_to_offsets(words.counts + 1)
    index = FmIndex(
        np.insert(symbols, words.offsets[1:], 0), len(ngrams.vocabulary) + 1
    )

    low, high = index.search(ngrams.symbols, ngrams.starts, ngrams.lengths)
    found = np.flatnonzero(low < high)
    # Identical n-grams from different items share a range, so deduplicate to locate each range only once.
    hits, hit_ids = np.unique(
        np.stack([low[found], high[found], ngrams.lengths[found]]),
        axis=1,
        return_inverse=True,
    )
    counts = hits[1] - hits[0]
    starts = index.locate(concat_ranges(hits[0], counts))
    ends = starts + np.repeat(hits[2], counts)

    items_by_hit: list[set] = [set() for _ in range(hits.shape[1])]
    for hit_id, item_idx in zip(hit_ids.ravel().tolist(), ngrams.items[found].tolist()):
        items_by_hit[hit_id].add(ngrams.item_ids[item_idx])
    item_ids: list[set] = [set() for _ in range(len(shard))]
    rows = np.searchsorted(bounds, starts, "right") - 1
    for pair_key in np.unique(
        rows * len(items_by_hit) + sizes_to_run_ids(counts)
    ).tolist():
        item_ids[pair_key // len(items_by_hit)] |= items_by_hit[
            pair_key % len(items_by_hit)
        ]

    if "spans" in shard.columns.schema.names:
        spans, offsets = list_parts(shard.columns["spans"])
        prev_starts = spans.field("first_word").to_numpy() + np.repeat(
            bounds[:-1], np.diff(offsets)
        )
        starts = np.append(starts, prev_starts)
        ends = np.append(ends, prev_starts + spans.field("n_words").to_numpy())
        item_ids = [
            ids.union(prev_ids)
            for ids, prev_ids in zip(item_ids, shard.columns["item_ids"].to_pylist())
        ]

    starts, ends = merge_spans(starts, ends)
    rows = np.searchsorted(bounds, starts, "right") - 1
    offsets = np.searchsorted(starts, bounds)
    fields = {
        "first_word": starts - bounds[rows],
        "n_words": ends - starts,
        "start": words.starts[starts - rows] - shard.offsets[rows],
        "end": words.ends[ends - rows - 1] - shard.offsets[rows],
    }
    return {
        "n_words": words.counts,
        "n_hit": run_sums(ends - starts, offsets),
        "item_ids": [sorted(ids - {None}) for ids in item_ids],
        "spans": list_array(pa.record_batch(fields).to_struct_array(), offsets),
    }
