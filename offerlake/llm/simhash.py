"""Near-duplicate detection by SimHash (Charikar, 2002), with a count filter over positional bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. An
inverted index from (position, byte) to fingerprints counts the matching bytes of each pair; pairs
that reach the minimum are verified by computing their exact distance.

A single byte's posting list holds 1/256 of the corpus, so the index is partitioned by the
intersections of the first few lists that a pair can share. Each task indexes the remaining byte
positions of its own lists to complete the count. No qualifying pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm.arrays import (
    balanced_slices,
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
    run_offsets,
    rebatch_by_key,
)
from offerlake.llm.texts import (
    WHITE_SPACE,
    TextBlock,
    WordSpans,
    with_block_columns,
    temp_column_name,
    text_bytes,
)
from offerlake.operators.components import connected_components
from offerlake.operators.lookup import Lookup
from offerlake.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Longer posting lists are split into parts of about this size, and each pair of parts is compared in its own tile.
LIST_ROWS = 512
_SHARED_BEFORE_SHUFFLE = 3


def add_fingerprints(
    docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add ``fingerprint``, a 64-bit SimHash computed by a bitwise majority vote over the text's shingle hashes.

    Shingles are n-grams of whitespace-separated words with A-Z lowercased, hashed with XXH64. A text shorter
    than ``shingle_words`` is one shingle, a text without words has fingerprint zero, and ties resolve to zero.
    """

    def fingerprint_blocks(blocks: Iterator[TextBlock]) -> Iterator[dict]:
        return (
            {"fingerprint": _compute_fingerprints(block, shingle_words)}
            for block in blocks
        )

    return with_block_columns(docs, text, fingerprint_blocks, "fingerprint long")


def find_near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    rows_per_part: int = LIST_ROWS,
) -> DataFrame:
    """Return each document's ``key``, ``fingerprint`` and ``component_id``, the smallest key in its connected component.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, including texts
    without words. Linking depends only on the text, even when keys are duplicated or null;
    ``component_id`` is null only if every key in the group is null.
    """
    grouped_df = _with_group_representatives(
        docs, key, text, shingle_words, max_distance, rows_per_part
    )
    return grouped_df.select(
        F.col("key").alias(key),
        "fingerprint",
        F.coalesce("leader.key", "key").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from :func:`find_near_duplicate_groups`, with all its columns.

    The row with the smallest key is kept, with nulls ordered last. Ties are broken by a hash of the text;
    among rows with the same key and text, the choice is arbitrary.
    """
    duplicates_df = _with_group_representatives(
        docs, key, text, shingle_words, max_distance, LIST_ROWS
    ).filter(F.col("leader").isNotNull())
    is_representative = F.col("leader.key").eqNullSafe(F.col("key")) & (
        F.col("leader.digest") == F.col("digest")
    )
    join_keys = [temp_column_name(), temp_column_name()]
    keep_col = temp_column_name()
    keep_flags_df = duplicates_df.groupBy("key", "digest").agg(
        F.max(is_representative).alias(keep_col), F.count("*").alias("copies")
    )
    affected_df = (
        keep_flags_df.filter(~F.col(keep_col) | (F.col("copies") > 1))
        .drop("copies")
        .toDF(*join_keys, keep_col)
    )

    lookup = Lookup(affected_df, join_keys)
    flagged_df = lookup.attach(
        docs.withColumns(dict(zip(join_keys, [F.col(key), _text_hash(text)]))),
        how="left",
    )
    deduplicated_df = flagged_df.filter(F.col(keep_col).isNull())
    if not lookup.rows.filter(keep_col).isEmpty():
        deduplicated_df = deduplicated_df.union(
            flagged_df.filter(keep_col).dropDuplicates(join_keys)
        )
    return deduplicated_df.drop(*join_keys, keep_col)


def build_fingerprint_edges(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    rows_per_part: int = LIST_ROWS,
) -> DataFrame:
    """Build edges ``a, b`` connecting exactly the distinct fingerprints that match directly or transitively.

    Each task reduces its verified pairs to a spanning forest, so the number of edges grows linearly,
    not quadratically, with the size of a near-duplicate group.
    """
    if not 0 <= max_distance < 8:
        raise ValueError(
            "a byte index finds fingerprints that differ in at most 7 bits"
        )
    min_matching_bytes = 8 - max_distance
    num_key_bytes = min(_SHARED_BEFORE_SHUFFLE, min_matching_bytes - 1)
    list_keys = [
        _posting_list_key(positions)
        for positions in combinations(
            range(max_distance + num_key_bytes), num_key_bytes
        )
    ]
    postings_df = fingerprints_df.select(
        "fingerprint", F.explode(F.array(*list_keys)).alias("list")
    )

    part_counts_df = postings_df.groupBy("list").agg(
        F.ceil(F.count("*") / rows_per_part).alias("parts")
    )
    sized_postings_df = (
        Lookup(part_counts_df.filter(F.col("parts") > 1), ["list"])
        .attach(postings_df, how="left")
        .fillna(1, ["parts"])
    )
    own_part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    other_part = F.col("other")
    tiles_df = sized_postings_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    ).select(
        F.xxhash64(
            "list", F.least(own_part, other_part), F.greatest(own_part, other_part)
        ).alias("tile"),
        F.shiftright("list", 32).cast("byte").alias("positions"),
        "fingerprint",
    )

    def build_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            tile_ids, position_masks, fingerprints = (
                column.to_numpy() for column in batch.columns
            )
            tile_sizes = np.diff(run_offsets(tile_ids))
            has_candidates = np.repeat(tile_sizes > 1, tile_sizes)
            position_masks = position_masks[has_candidates]
            fingerprints = fingerprints[has_candidates]
            tile_sizes = tile_sizes[tile_sizes > 1]
            tile_offsets = sizes_to_offsets(tile_sizes)
            for tile_slice in balanced_slices(
                sizes_to_offsets(tile_sizes**2), LIST_ROWS**2
            ):
                row_slice = slice(
                    tile_offsets[tile_slice.start], tile_offsets[tile_slice.stop]
                )
                pairs = _find_close_pairs(
                    fingerprints[row_slice],
                    tile_sizes[tile_slice],
                    position_masks[row_slice],
                    min_matching_bytes - num_key_bytes,
                    max_distance,
                )
                yield _spanning_forest_edges(fingerprints[row_slice], *pairs)

    return (
        tiles_df.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(build_tile_edges, "a long, b long")
    )


def _compute_fingerprints(block: TextBlock, shingle_words: int) -> np.ndarray:
    words = WordSpans(block, WHITE_SPACE)
    normalized = _normalize_words(block, words)
    word_offsets = sizes_to_offsets(words.ends - words.starts + 1)
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    ends = np.minimum(
        starts + shingle_words, np.repeat(words.offsets[1:], shingle_counts)
    )
    shingles = map(
        normalized.__getitem__,
        map(slice, word_offsets[starts].tolist(), (word_offsets[ends] - 1).tolist()),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(starts)
    )

    # Building per-text byte histograms first reduces the majority vote from 64 passes to 8.
    bit_table = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bin_offsets = sizes_to_run_ids(shingle_counts) * 256
    histograms = (
        np.bincount(bin_offsets + byte, minlength=256 * len(block))
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    )
    votes = np.hstack(
        [histogram.reshape(-1, 256) @ bit_table for histogram in histograms]
    )
    return (
        np.packbits(2 * votes > shingle_counts[:, None], axis=1, bitorder="little")
        .view(np.int64)
        .ravel()
    )


def _normalize_words(block: TextBlock, words: WordSpans) -> bytes:
    """Concatenate the lowercased words, each followed by one space."""
    word_bytes = np.frombuffer(block.raw.lower().translate(None, WHITE_SPACE), np.uint8)
    return np.insert(
        word_bytes, np.cumsum(words.ends - words.starts), ord(" ")
    ).tobytes()


def _with_group_representatives(
    docs: DataFrame,
    key: str,
    text: str,
    shingle_words: int,
    max_distance: int,
    rows_per_part: int,
) -> DataFrame:
    """Return each row's ``key, digest, fingerprint`` and its group representative, ``leader`` (null for singletons)."""
    projected_df = docs.select(
        F.col(key).alias("key"),
        _text_hash(text).alias("digest"),
        F.col(text).alias("text"),
    )
    fingerprinted_df = materialize(
        add_fingerprints(projected_df, "text", shingle_words).drop("text")
    )
    sort_key = F.struct(F.col("key").isNull().alias("keyless"), "key", "digest")
    distinct_df = materialize(
        fingerprinted_df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("size")
        )
    )

    components_df = connected_components(
        build_fingerprint_edges(
            distinct_df.select("fingerprint"), max_distance, rows_per_part
        )
    )
    joined_df = distinct_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    duplicates_df = materialize(
        joined_df.filter(F.col("component").isNotNull() | (F.col("size") > 1)).select(
            "fingerprint",
            "first",
            F.coalesce("component", "fingerprint").alias("component"),
        )
    )
    representatives = Lookup(
        duplicates_df.groupBy("component").agg(F.min("first").alias("leader")),
        ["component"],
    )
    return Lookup(
        representatives.attach(duplicates_df).select("fingerprint", "leader"),
        ["fingerprint"],
    ).attach(fingerprinted_df, how="left")


def _text_hash(text: str) -> Column:
    return F.xxhash64(text_bytes(text))


def _posting_list_key(positions: tuple[int, ...]) -> Column:
    """Build the key for the intersection of these positions' posting lists: a position bitmask, then the byte values."""
    key = F.lit(sum(1 << position for position in positions) << 32).cast("long")
    for index, position in enumerate(positions):
        key += F.shiftleft(
            F.shiftrightunsigned("fingerprint", 8 * position).bitwiseAND(255), 8 * index
        )
    return key


def _find_close_pairs(
    fingerprints: np.ndarray,
    tile_sizes: np.ndarray,
    position_masks: np.ndarray,
    min_matches: int,
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Find each tile's row pairs within ``max_distance`` that share at least ``min_matches`` bytes after its key positions."""
    rows, positions = np.nonzero(position_masks[:, None] < 1 << np.arange(8))
    terms = (sizes_to_run_ids(tile_sizes)[rows] * 8 + positions) * 256 + (
        (fingerprints[rows] >> 8 * positions) & 255
    )
    order = np.argsort(terms, kind="stable")
    rows = rows[order]
    list_offsets = run_offsets(terms[order])
    posting_indices = np.arange(len(rows))
    num_following = (
        np.repeat(list_offsets[1:], np.diff(list_offsets)) - posting_indices - 1
    )
    pairs, match_counts = np.unique(
        np.repeat(rows, num_following) * len(fingerprints)
        + rows[concat_ranges(posting_indices + 1, num_following)],
        return_counts=True,
    )
    a, b = np.divmod(pairs[match_counts >= min_matches], len(fingerprints))
    is_close = (
        np.bitwise_count((fingerprints[a] ^ fingerprints[b]).view(np.uint64))
        <= max_distance
    )
    return a[is_close], b[is_close]


def _spanning_forest_edges(
    fingerprints: np.ndarray, a: np.ndarray, b: np.ndarray
) -> pa.RecordBatch:
    """Run union-find on row pairs ``a, b`` and return edges from each component's smallest fingerprint to the others."""
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    root = np.arange(len(nodes))
    a = node_ids[a]
    b = node_ids[b]
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
    has_parent = root != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[root[has_parent]], "b": nodes[has_parent]})
