"""Exact substring deduplication: remove long byte sequences that also occur in an earlier document.

A corpus-wide index would not fit in one task, and querying every shard's index with every document
would be quadratic, so the corpus is partitioned by content. Each byte window has an anchor: its minimizer,
the minimum hash of its short substrings (Roberts et al., 2004). Consecutive windows with the same anchor
form a passage. Identical windows have the same anchor, so matches only occur among one anchor's passages:

1. Shuffle only anchors and positions to find candidate passages, whose anchor occurs in another document.
2. Extract the candidates and deduplicate them, keeping the minimum document key for each.
3. Query each anchor's passages against run-length indexes of its earlier passages, and flag the windows
   whose matching statistics reach the full window length.
4. Join the resulting bitmasks back to the documents, merge them into spans and remove those spans.

Common phrases cause skew: their anchors have too many distinct passages for one task. These are recursively
repartitioned by longer substrings until every tile (one anchor's distinct passages) is small enough.
Steps 2 and 3 run on every tile.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.llm.arrays import (
    binary_array,
    distinct,
    list_array,
    list_parts,
    merge_spans,
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
    run_offsets,
    run_starts,
    run_sums,
    rebatch_by_key,
)
from offerlake.llm.run_length_index import RunLengthIndex
from offerlake.llm.texts import (
    TextBlock,
    with_block_columns,
    map_text_blocks,
    temp_column_name,
    text_bytes,
    to_text_block,
)
from offerlake.operators.lookup import Lookup
from offerlake.scratch import materialize, materialize_table
from offerlake.session import settings

MATCH_BYTES = 50

# Maximum number of distinct passages per anchor to process in a single task.
TILE_PASSAGES = 1 << 11

# Cap the windows per passage so that its start offset and one bit per window can be packed into a long.
_WINDOWS_PER_PASSAGE = 32
_SLAB_BYTES = 1 << 16
_PASSAGES_PER_BATCH = 1 << 14
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Materialize each step with zstd so that its shuffle files can be deleted before the next step shuffles.
_LOW_DISK_USAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_REMOVAL_SCHEMA = "n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"


class _Passages(NamedTuple):
    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray

    def places(self) -> np.ndarray:
        return self.start * _WINDOWS_PER_PASSAGE + self.windows - 1


class _Anchoring(NamedTuple):
    """A minimizer scheme: each ``match_bytes`` window's anchor is the minimum hash of its ``anchor_bytes`` substrings."""

    match_bytes: int
    anchor_bytes: int

    def finer(self) -> _Anchoring:
        """Return a scheme with half as many window bytes outside the anchor, so fewer distinct windows share one."""
        return _Anchoring(
            self.match_bytes,
            self.match_bytes - (self.match_bytes - self.anchor_bytes) // 2,
        )

    def runs(self, raw: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and anchor of each run of equal anchors. Hashes one slab at a time to bound memory."""
        slab_runs = []
        for slab_start in range(0, len(raw) + 1, _SLAB_BYTES):
            n_windows = min(_SLAB_BYTES, len(raw) + 1 - slab_start)
            anchors = self._anchors(
                raw[slab_start : slab_start + n_windows + self.match_bytes], n_windows
            )
            changes = np.flatnonzero(run_starts(anchors))
            slab_runs.append((slab_start + changes, anchors[changes]))
        positions, anchors = map(np.concatenate, zip(*slab_runs))
        changes = run_starts(anchors)
        return positions[changes], anchors[changes].view(np.int64)

    def _anchors(self, raw: bytes, n_windows: int) -> np.ndarray:
        words64 = np.ndarray(
            n_windows + self.match_bytes,
            "<u8",
            raw + bytes(self.match_bytes + 8),
            strides=1,
        ).copy()
        n_substrings = self.match_bytes - self.anchor_bytes + 1
        hashes = np.zeros(n_windows + n_substrings - 1, np.uint64)
        for offset in [*range(0, self.anchor_bytes - 8, 8), self.anchor_bytes - 8]:
            hashes ^= words64[offset : offset + len(hashes)]
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(29)
        n_covered = 1
        while n_covered < n_substrings:
            step = min(n_covered, n_substrings - n_covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            n_covered = n_covered + step
        return hashes


def remove_repeats(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    match_bytes: int = MATCH_BYTES,
    tile_passages: int = TILE_PASSAGES,
) -> DataFrame:
    """Remove every window of ``match_bytes`` bytes that also occurs in a document with a smaller integer ``key``.

    Adds ``n_bytes``, ``n_removed``, the maximal removed ``spans`` and the ``kept`` bytes, which may not be
    valid UTF-8. Matches are computed on the original input and never cross document boundaries. Duplicates
    within a document, or between rows with the same key, are kept. Rows with a null key are left intact
    and excluded from matching.
    """
    if match_bytes < 8:
        raise ValueError("matches must have at least 8 bytes")
    key_col = temp_column_name()
    digest_col = temp_column_name()
    masks_col = temp_column_name()
    keyed_docs = docs.withColumns(
        {key_col: F.col(key).cast("long"), digest_col: F.xxhash64(text_bytes(text))}
    )
    texts = keyed_docs.select(
        F.col(key_col).alias("key"),
        F.col(digest_col).alias("digest"),
        F.col(text).alias("text"),
    )
    texts = texts.filter(F.col("key").isNotNull())

    anchoring = _Anchoring(match_bytes, 8 * max(1, match_bytes // 16))
    with settings(docs.sparkSession, _LOW_DISK_USAGE_CONF):
        candidates = materialize_table(_find_candidate_passages(texts, anchoring))
        occurrences = materialize_table(
            _explode_passages(
                texts.join(candidates.rows.hint("merge"), "key"), anchoring
            )
        )
        candidates.discard()
        duplicate_lookup = _build_duplicate_lookup(
            occurrences.rows, anchoring, tile_passages
        )
        duplicate_masks = materialize_table(
            _collect_duplicate_masks(occurrences.rows, duplicate_lookup)
        )
        occurrences.discard()

    def deduplicate_blocks(blocks: Iterator[TextBlock]) -> Iterator[dict]:
        return (_remove_duplicate_spans(block, match_bytes) for block in blocks)

    joined = keyed_docs.join(
        duplicate_masks.rows.toDF(key_col, digest_col, masks_col).hint("merge"),
        [key_col, digest_col],
        "left",
    )
    return with_block_columns(
        joined, text, deduplicate_blocks, _REMOVAL_SCHEMA, marks=F.col(masks_col)
    ).drop(key_col, digest_col, masks_col)


def _split_into_passages(block: TextBlock, anchoring: _Anchoring) -> _Passages:
    """Split each text into passages of consecutive windows that share an anchor."""
    anchor_starts, anchors = anchoring.runs(block.raw)
    start_limits = block.offsets[:-1] + np.maximum(
        block.sizes - anchoring.match_bytes + 1, 0
    )
    is_boundary = np.zeros(len(block.raw) + 1, bool)
    is_boundary[anchor_starts] = is_boundary[block.offsets] = is_boundary[
        start_limits
    ] = True
    bounds = np.flatnonzero(is_boundary)
    rows = np.searchsorted(block.offsets, bounds[:-1], "right") - 1
    has_full_window = bounds[:-1] < start_limits[rows]
    rows = rows[has_full_window]
    starts = bounds[:-1][has_full_window]
    ends = bounds[1:][has_full_window]

    n_splits = -((starts - ends) // _WINDOWS_PER_PASSAGE)
    rows = np.repeat(rows, n_splits)
    starts = np.repeat(starts, n_splits)
    ends = np.repeat(ends, n_splits)
    starts += _WINDOWS_PER_PASSAGE * concat_ranges(np.zeros_like(n_splits), n_splits)
    n_windows = np.minimum(ends - starts, _WINDOWS_PER_PASSAGE)
    anchors = anchors[np.searchsorted(anchor_starts, starts, "right") - 1]
    return _Passages(rows, starts - block.offsets[rows], n_windows, anchors)


def _find_candidate_passages(texts: DataFrame, anchoring: _Anchoring) -> DataFrame:
    """Return, per key, the packed positions (``places``) of passages whose anchor also occurs under another key."""

    def emit_anchor_rows(blocks: Iterator[TextBlock]) -> Iterator[dict]:
        for block in blocks:
            passages = _split_into_passages(block, anchoring)
            keys = block.columns["key"].to_numpy()[passages.row]
            positions = passages.places()
            # If an anchor is already shared within this block, one representative row is enough to match other blocks.
            # Salt the partition key of the remaining rows so that a common anchor does not cause skew.
            anchors, anchor_ids = distinct(passages.anchor)
            representatives = np.zeros(len(anchors), np.int64)
            representatives[anchor_ids] = np.arange(len(keys))
            is_shared = (
                np.bincount(anchor_ids, keys != keys[representatives[anchor_ids]])[
                    anchor_ids
                ]
                > 0
            )
            needs_salt = is_shared & (
                representatives[anchor_ids] != np.arange(len(keys))
            )
            partition_keys = np.where(
                needs_salt,
                passages.anchor + (keys << 20) + positions + 1,
                passages.anchor,
            )
            yield {
                "route": partition_keys,
                "key": keys,
                "place": positions * 2 + is_shared,
            }

    anchor_rows = map_text_blocks(
        texts,
        "text",
        emit_anchor_rows,
        "route long, key long, place long",
        key=F.col("key"),
    )
    window_spec = Window.partitionBy("route")
    is_shared = (F.col("place") % 2 == 1) | (
        F.min("key").over(window_spec) < F.max("key").over(window_spec)
    )
    candidates = (
        anchor_rows.withColumn("shared", is_shared).filter("shared").repartition("key")
    )
    return candidates.groupBy("key").agg(
        F.sort_array(F.collect_set(F.shiftright("place", 1))).alias("places")
    )


def _explode_passages(texts: DataFrame, anchoring: _Anchoring) -> DataFrame:
    """Return one row per passage of each text, filtered to the positions in ``places`` if that column exists."""

    def emit_passage_rows(blocks: Iterator[TextBlock]) -> Iterator[dict]:
        return (batch for block in blocks for batch in _passage_rows(block, anchoring))

    schema = (
        "key long, digest long, start int, windows byte, anchor long, passage binary"
    )
    return map_text_blocks(
        texts,
        "text",
        emit_passage_rows,
        schema,
        **{name: F.col(name) for name in texts.columns if name != "text"},
    )


def _passage_rows(block: TextBlock, anchoring: _Anchoring) -> Iterator[dict]:
    passages = _split_into_passages(block, anchoring)
    selected = np.arange(len(passages.row))
    if "places" in block.columns.column_names:
        candidates, offsets = list_parts(block.columns["places"])
        candidates = candidates.to_numpy() * len(block) + sizes_to_run_ids(
            np.diff(offsets)
        )
        selected = selected[
            np.isin(
                passages.places() * len(block) + passages.row,
                candidates,
                assume_unique=True,
                kind="sort",
            )
        ]
    for batch_start in range(0, len(selected), _PASSAGES_PER_BATCH):
        row, start, n_windows, anchor = (
            values[selected[batch_start : batch_start + _PASSAGES_PER_BATCH]]
            for values in passages
        )
        sizes = n_windows + anchoring.match_bytes - 1
        passage = binary_array(
            block.data[concat_ranges(block.offsets[row] + start, sizes)],
            sizes_to_offsets(sizes),
        )
        key_columns = {
            name: block.columns[name].take(row) for name in ("key", "digest")
        }
        yield key_columns | {
            "start": start,
            "windows": n_windows,
            "anchor": anchor,
            "passage": passage,
        }


def _build_duplicate_lookup(
    occurrences: DataFrame, anchoring: _Anchoring, tile_passages: int
) -> Lookup:
    """Map each distinct passage to its minimum key (``first``) and a bitmask of windows seen before it (``earlier``)."""
    passages = materialize_table(
        occurrences.groupBy("anchor", "passage").agg(F.min("key").alias("first"))
    )
    tile_sizes = passages.rows.groupBy("anchor").agg(F.count("*").alias("size"))
    # An anchor as long as its window cannot be refined, and has at most one distinct passage per window count.
    skewed_anchors = Lookup(
        tile_sizes.filter(
            (F.col("size") > tile_passages) & F.lit(anchoring.finer() != anchoring)
        ),
        ["anchor"],
    )
    passages_with_size = skewed_anchors.attach(
        passages.rows.withColumn("content", F.xxhash64("passage")), how="left"
    )

    def flag_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "anchor"):
            duplicate_masks = _flag_duplicate_windows(batch, anchoring.match_bytes)
            yield batch.select(["anchor", "content", "first"]).append_column(
                "earlier", pa.array(duplicate_masks)
            )

    tiles = (
        passages_with_size.filter(F.col("size").isNull())
        .repartition("anchor")
        .sortWithinPartitions("anchor", "first")
    )
    passage_masks = tiles.drop("size").mapInArrow(
        flag_duplicates, "anchor long, content long, first long, earlier long"
    )
    if not skewed_anchors.rows.isEmpty():
        passage_masks = passage_masks.union(
            _retile_and_find_duplicates(
                passages_with_size.filter(F.col("size").isNotNull()),
                anchoring.finer(),
                tile_passages,
            )
        )
    duplicate_lookup = Lookup(passage_masks, ["anchor", "content"])
    passages.discard()
    return duplicate_lookup


def _retile_and_find_duplicates(
    passages: DataFrame, anchoring: _Anchoring, tile_passages: int
) -> DataFrame:
    """Compute duplicate bitmasks for distinct passages recursively, treating each as a document keyed by ``first``."""
    texts = passages.select("first", "content", "passage").toDF("key", "digest", "text")
    subpassages = materialize(_explode_passages(materialize(texts), anchoring))
    duplicates = _find_duplicate_occurrences(
        subpassages, _build_duplicate_lookup(subpassages, anchoring, tile_passages)
    )
    combined_mask = F.bit_or(
        F.call_function("shiftleft", F.col("bits"), F.col("start"))
    ).alias("earlier")
    passage_masks = passages.join(
        duplicates.groupBy(F.col("digest").alias("content")).agg(combined_mask),
        "content",
        "left",
    )
    return passage_masks.select(
        "anchor", "content", "first", F.coalesce("earlier", F.lit(0))
    )


def _flag_duplicate_windows(batch: pa.RecordBatch, match_bytes: int) -> np.ndarray:
    """Return a bitmask per passage of the windows that also occur in an earlier document's passage.

    The batch must be sorted by ``anchor`` and ``first``. Each anchor's documents are repeatedly split in half,
    and each later half is queried against an index of the earlier half. Every passage is therefore compared
    with all earlier ones using O(log n) indexes.
    """
    anchors = batch["anchor"].to_numpy()
    doc_run_ids = np.cumsum(run_starts(anchors, batch["first"].to_numpy()))
    anchor_offsets = run_offsets(anchors)
    doc_ranks = doc_run_ids - np.repeat(
        doc_run_ids[anchor_offsets[:-1]], np.diff(anchor_offsets)
    )
    duplicate_masks = np.zeros(len(anchors), np.int64)
    for level in range(int(doc_ranks.max()).bit_length()):
        pair_ids = np.cumsum(run_starts(anchors, doc_ranks >> (level + 1)))
        is_later_half = (doc_ranks >> level) & 1 == 1
        query_rows = np.flatnonzero(is_later_half)
        indexed_rows = np.flatnonzero(
            ~is_later_half & (np.bincount(pair_ids, is_later_half)[pair_ids] > 0)
        )
        index = RunLengthIndex(
            to_text_block(batch["passage"].take(indexed_rows)),
            pair_ids[indexed_rows],
            match_bytes,
        )
        patterns = to_text_block(batch["passage"].take(query_rows))
        is_full_match = (
            index.matching_statistics(
                patterns, pair_ids[query_rows], shortest=match_bytes
            )
            >= match_bytes
        )
        window_offsets = concat_ranges(np.zeros_like(query_rows), patterns.sizes)
        duplicate_masks[query_rows] |= run_sums(
            is_full_match.astype(np.int64) << window_offsets, patterns.offsets
        )
    return duplicate_masks


def _find_duplicate_occurrences(
    occurrences: DataFrame, duplicate_lookup: Lookup
) -> DataFrame:
    """Return the passage occurrences that contain duplicate windows, with a bitmask of those windows in ``bits``."""
    full_mask = (
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.col("windows").cast("int")
        )
        - 1
    )
    duplicate_mask = F.when(F.col("key") > F.col("first"), full_mask).otherwise(
        F.col("earlier")
    )
    joined = duplicate_lookup.attach(
        occurrences.withColumn("content", F.xxhash64("passage")).drop("passage")
    )
    return joined.filter(duplicate_mask != 0).select(
        "key", "digest", "start", duplicate_mask.alias("bits")
    )


def _collect_duplicate_masks(
    occurrences: DataFrame, duplicate_lookup: Lookup
) -> DataFrame:
    """Collect each document's duplicate bitmasks, each packed into a long with its passage's start in the high bits."""
    packed_mask = F.shiftleft(
        F.col("start").cast("long"), _WINDOWS_PER_PASSAGE
    ) + F.col("bits")
    masks = _find_duplicate_occurrences(occurrences, duplicate_lookup).select(
        "key", "digest", packed_mask.alias("mark")
    )
    return (
        masks.repartition("key", "digest")
        .groupBy("key", "digest")
        .agg(F.collect_set("mark").alias("marks"))
    )


def _remove_duplicate_spans(block: TextBlock, match_bytes: int) -> dict:
    packed_masks, offsets = list_parts(block.columns["marks"])
    packed_masks = packed_masks.to_numpy()
    # Pad each text by one position so that spans from adjacent texts are not merged.
    padded_offsets = sizes_to_offsets(block.sizes + 1)
    passage_starts = np.repeat(padded_offsets[:-1], np.diff(offsets)) + (
        packed_masks >> _WINDOWS_PER_PASSAGE
    )
    masks = packed_masks.astype("<u4")

    def decode_positions(window_masks: np.ndarray) -> np.ndarray:
        passage_ids, window_offsets = np.divmod(
            np.flatnonzero(
                np.unpackbits(window_masks.view(np.uint8), bitorder="little")
            ),
            _WINDOWS_PER_PASSAGE,
        )
        return passage_starts[passage_ids] + window_offsets

    # Decode only the first and last window of each run of set bits.
    starts, ends = merge_spans(
        decode_positions(masks & ~(masks << 1)),
        decode_positions(masks & ~(masks >> 1)) + match_bytes,
    )

    rows = np.searchsorted(padded_offsets, starts, "right") - 1
    offsets = np.searchsorted(starts, padded_offsets)
    n_removed = run_sums(ends - starts, offsets)
    segment_sizes = np.diff(
        np.column_stack([starts - rows, ends - rows]).ravel(),
        prepend=0,
        append=len(block.data),
    )
    retained_bytes = block.data[
        np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
    ]
    spans = pa.record_batch(
        {"start": starts - padded_offsets[rows], "end": ends - padded_offsets[rows]}
    ).to_struct_array()
    return {
        "n_bytes": block.sizes,
        "n_removed": n_removed,
        "spans": list_array(spans, offsets),
        "kept": binary_array(retained_bytes, sizes_to_offsets(block.sizes - n_removed)),
    }
