"""BPE encoding with chunk-level deduplication, and decoding.

Texts are split by content-defined chunking with a rolling hash, so a repeated passage yields the same chunks
regardless of its position. Chunks are encoded independently, then their boundaries are re-encoded until
the tokens match on both sides. The resulting ids are identical to those of the ``tokenizers`` library.

1. Find duplicate chunks by shuffling only their fingerprints, and broadcast the result as a bitset of
   bounded size.
2. For texts that contain a duplicate chunk, repartition all their chunks by content. Identical chunks are
   co-located and encoded once, and the ids are joined back to their texts. Spark splits skewed partitions.
3. The remaining texts have nothing to reuse, so they are chunked, encoded and repaired without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.arrays import (
    balanced_slices,
    binary_array,
    distinct,
    list_array,
    list_parts,
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
    run_sums,
)
from offerlake.llm.byte_bpe import ByteBpe, Tokens
from offerlake.llm.texts import (
    UTF8_CONTINUATION,
    TextBlock,
    with_block_columns,
    map_text_blocks,
    temp_column_name,
    to_text_block,
)
from offerlake.llm.vocabularies import read_vocabulary
from offerlake.scratch import materialize, materialize_table

TOKENIZER_FILE = "byte_bpe_50k.json"
CHUNK_BYTES = 512
BLOCK_BYTES = 2 << 20

# Caps the filter at 32 MB. A fuller filter has more false positives, which shuffle extra texts but never change ids.
MOST_FILTER_BITS = 1 << 28
_FILTER_BITS_PER_CHUNK = 256
_HASHED_BYTES = 16
_BYTE_HASHES = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32
)


@dataclass(frozen=True)
class Chunker:
    """Splits texts into chunks of about ``size`` bytes, never inside a UTF-8 character or a string in ``whole``."""

    size: int
    whole: Sequence[bytes] = ()

    def cut(self, texts: TextBlock) -> tuple[TextBlock, np.ndarray]:
        """Return all chunks and each text's offsets into them. An empty text has no chunks."""
        can_split = ~texts.marks(UTF8_CONTINUATION)
        for protected in self.whole:
            for match in (
                re.finditer(b"(?=%s)" % re.escape(protected), texts.raw)
                if protected in texts.raw
                else ()
            ):
                can_split[match.start() + 1 : match.start() + len(protected)] = False

        # Gear hash (Xia et al., 2014), computed by doubling the window instead of iterating byte by byte.
        hashes, window_size = _BYTE_HASHES[texts.data], 1
        while window_size < _HASHED_BYTES:
            hashes[window_size:] += hashes[:-window_size] << np.uint32(window_size)
            window_size *= 2
        splits = np.flatnonzero((hashes < (1 << 32) // self.size) & can_split)
        # Drop split points whose hash depends on the previous text, and keep only the first of a closely spaced run.
        splits = splits[
            splits - texts.offsets[np.searchsorted(texts.offsets, splits, "right") - 1]
            >= _HASHED_BYTES
        ]
        text_ids = np.searchsorted(texts.offsets, splits, "right")
        splits = splits[
            (np.diff(splits, prepend=0) > self.size // 8)
            | (np.diff(text_ids, prepend=0) > 0)
        ]
        boundaries = self._without_long_chunks(
            np.union1d(splits, texts.offsets), can_split
        )
        return TextBlock(texts.raw, boundaries), np.searchsorted(
            boundaries, texts.offsets
        )

    def _without_long_chunks(
        self, boundaries: np.ndarray, can_split: np.ndarray
    ) -> np.ndarray:
        """Split oversized chunks at fixed intervals, since periodic text may never hash to a split point."""
        max_size = 16 * self.size
        split_counts = (np.diff(boundaries) - 1) // max_size
        splits = np.repeat(boundaries[:-1], split_counts) + max_size * concat_ranges(
            np.ones_like(split_counts), split_counts
        )
        while not can_split[splits].all():
            splits -= ~can_split[splits]
        return np.union1d(boundaries, splits)


def encode(
    docs: DataFrame,
    text: str = "text",
    tokenizer_path: str | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add ``token_ids`` matching the ``tokenizers`` library, with no surrounding special tokens, truncation or padding.

    Null and empty texts yield no tokens. A special token's string within a text is encoded as that token, and
    invalid UTF-8 is treated as U+FFFD. ``chunk_bytes`` affects how much work is deduplicated, but never the ids.
    """
    if chunk_bytes < 2:
        raise ValueError("chunks must have at least 2 bytes on average")
    tokenizer = ByteBpe(
        read_vocabulary(docs.sparkSession, tokenizer_path, TOKENIZER_FILE)
    )
    chunker = Chunker(chunk_bytes, list(tokenizer.added))
    valid_text = F.make_valid_utf8(text)
    has_dup_col = temp_column_name()
    dup_filter = docs.sparkSession.sparkContext.broadcast(
        _build_duplicate_chunk_filter(docs.select(valid_text.alias("text")), chunker)
    )

    def has_duplicate_chunk(chunks: TextBlock, text_offsets: np.ndarray) -> np.ndarray:
        word_idx, bit_idx = np.divmod(
            _fingerprint_chunks(chunks) % (64 * len(dup_filter.value)), 64
        )
        return run_sums(dup_filter.value[word_idx] >> bit_idx & 1, text_offsets) > 0

    def flag_duplicates(blocks: Iterator[TextBlock]) -> Iterator[dict]:
        return (
            {has_dup_col: has_duplicate_chunk(*chunker.cut(block))} for block in blocks
        )

    def encode_locally(blocks: Iterator[TextBlock]) -> Iterator[dict]:
        for chunks, text_offsets in map(chunker.cut, blocks):
            has_dup = has_duplicate_chunk(chunks, text_offsets)
            chunk_counts = np.diff(text_offsets)
            local_chunks = to_text_block(
                _to_binary_array(chunks).filter(np.repeat(~has_dup, chunk_counts))
            )
            yield {has_dup_col: has_dup} | _repair_chunk_boundaries(
                tokenizer,
                tokenizer.encode(local_chunks),
                sizes_to_offsets(chunk_counts * ~has_dup),
            )

    docs_with_dups = (
        with_block_columns(docs, valid_text, flag_duplicates, f"{has_dup_col} boolean")
        .filter(has_dup_col)
        .drop(has_dup_col)
    )
    locally_encoded = with_block_columns(
        docs,
        valid_text,
        encode_locally,
        f"token_ids array<int>, {has_dup_col} boolean",
        BLOCK_BYTES,
    )
    return (
        locally_encoded.filter(~F.col(has_dup_col))
        .drop(has_dup_col)
        .union(_encode_with_chunk_dedup(docs_with_dups, text, tokenizer, chunker))
    )


def decode(
    encoded: DataFrame, ids: str = "token_ids", tokenizer_path: str | None = None
) -> DataFrame:
    """Add ``decoded``, the text for the token ids, including special tokens. A null list decodes to an empty string.

    As in the ``tokenizers`` library, null and out-of-vocabulary ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    tokenizer = ByteBpe(
        read_vocabulary(encoded.sparkSession, tokenizer_path, TOKENIZER_FILE)
    )

    @F.arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        blocks = []
        for row_slice in balanced_slices(list_parts(id_lists)[1], BLOCK_BYTES // 4):
            values, offsets = list_parts(id_lists[row_slice])
            values = values.fill_null(-1).to_numpy()
            token_ids = np.where(
                (values >= 0) & (values < tokenizer.unknown), values, tokenizer.unknown
            )
            texts = tokenizer.decode(Tokens(token_ids, offsets))
            blocks.append(
                pa.array(
                    [text.decode(errors="replace").encode() for text in texts],
                    pa.binary(),
                )
            )
        return pa.chunked_array(blocks, pa.binary()).combine_chunks()

    return encoded.withColumn("decoded", decode_ids(ids).cast("string"))


def pack_token_ids(encoded: DataFrame, ids: str = "token_ids") -> DataFrame:
    """Add ``packed_ids``, the ids serialized as little-endian uint32, the format that training jobs memory-map."""

    @F.arrow_udf("binary")
    def pack_ids(id_lists: pa.Array) -> pa.Array:
        values, offsets = list_parts(id_lists)
        return (
            Tokens(values.to_numpy().astype("<u4"), offsets).packed().cast(pa.binary())
        )

    return encoded.withColumn("packed_ids", pack_ids(ids))


def _fingerprint_chunks(chunks: TextBlock) -> np.ndarray:
    return (
        np.fromiter(map(xxhash.xxh3_64_intdigest, chunks), np.uint64, len(chunks)) >> 1
    ).astype(np.int64)


def _build_duplicate_chunk_filter(texts: DataFrame, chunker: Chunker) -> np.ndarray:
    """Build a bitset, stored as 64-bit words, with a bit set for each chunk fingerprint that occurs more than once."""

    def compute_fingerprints(blocks: Iterator[TextBlock]) -> Iterator[dict]:
        for chunks, _ in map(chunker.cut, blocks):
            yield {"fingerprint": _fingerprint_chunks(chunks)}

    counts = (
        map_text_blocks(texts, "text", compute_fingerprints, "fingerprint long")
        .groupBy("fingerprint")
        .count()
    )
    duplicates = materialize_table(
        counts.filter(F.col("count") > 1).select("fingerprint")
    )
    bitset = np.zeros(
        max(1, min(duplicates.count * _FILTER_BITS_PER_CHUNK, MOST_FILTER_BITS) // 64),
        np.int64,
    )
    bit_idx = F.col("fingerprint") % (64 * len(bitset))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_idx % 64).cast("int")
    )
    word_masks = (
        duplicates.rows.groupBy(F.shiftright(bit_idx, 6).cast("int"))
        .agg(F.bit_or(mask))
        .toArrow()
    )
    duplicates.discard()
    bitset[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    return bitset


def _encode_with_chunk_dedup(
    docs: DataFrame, text: str, tokenizer: ByteBpe, chunker: Chunker
) -> DataFrame:
    """Co-locate identical chunks and encode each once, then reassemble the texts and repair chunk boundaries."""
    row_id_col = temp_column_name()
    sizes_col = temp_column_name()
    packed_col = temp_column_name()
    indexed_docs = materialize(
        docs.withColumn(row_id_col, F.monotonically_increasing_id())
    )

    def split_into_chunks(blocks: Iterator[TextBlock]) -> Iterator[dict]:
        for block in blocks:
            chunks, text_offsets = chunker.cut(block)
            text_idx = sizes_to_run_ids(np.diff(text_offsets))
            positions = np.arange(len(chunks)) - text_offsets[text_idx]
            yield {
                "row": block.columns["row"].take(text_idx),
                "place": positions,
                "chunk": _to_binary_array(chunks),
            }

    def encode_unique_chunks(blocks: Iterator[TextBlock]) -> Iterator[dict]:
        for block in blocks:
            unique_chunks, chunk_idx = distinct(_to_binary_array(block))
            ids = (
                tokenizer.encode(to_text_block(unique_chunks)).take(chunk_idx).packed()
            )
            yield {
                "row": block.columns["row"],
                "place": block.columns["place"],
                "ids": ids,
            }

    def repair_boundaries(blocks: Iterator[TextBlock]) -> Iterator[dict]:
        for block in blocks:
            sizes, text_offsets = list_parts(block.columns["sizes"])
            yield _repair_chunk_boundaries(
                tokenizer,
                tokenizer.unpack(
                    TextBlock(block.raw, sizes_to_offsets(sizes.to_numpy()))
                ),
                text_offsets,
            )

    chunks = map_text_blocks(
        indexed_docs,
        F.make_valid_utf8(text),
        split_into_chunks,
        "row long, place int, chunk binary",
        row=F.col(row_id_col),
    )
    rebalanced = chunks.hint("rebalance", "chunk").sortWithinPartitions("chunk")
    key_cols = {name: F.col(name) for name in ("row", "place")}
    encoded = map_text_blocks(
        rebalanced,
        "chunk",
        encode_unique_chunks,
        "row long, place int, ids binary",
        BLOCK_BYTES,
        **key_cols,
    )
    ordered_sizes = F.sort_array(
        F.collect_list(F.struct("place", F.length("ids").alias("size")))
    )["size"]
    concatenated_ids = F.expr("listagg(ids) WITHIN GROUP (ORDER BY place)")
    ids_by_doc = (
        encoded.repartition("row")
        .groupBy("row")
        .agg(ordered_sizes, concatenated_ids)
        .toDF(row_id_col, sizes_col, packed_col)
    )
    reassembled = indexed_docs.join(ids_by_doc.hint("merge"), row_id_col)
    repaired = with_block_columns(
        reassembled,
        packed_col,
        repair_boundaries,
        "token_ids array<int>",
        BLOCK_BYTES,
        sizes=F.col(sizes_col),
    )
    return repaired.drop(row_id_col, sizes_col, packed_col)


def _to_binary_array(texts: TextBlock) -> pa.Array:
    return binary_array(texts.raw, texts.offsets)


def _repair_chunk_boundaries(
    tokenizer: ByteBpe, chunk_tokens: Tokens, text_offsets: np.ndarray
) -> dict:
    ids, offsets = tokenizer.repair(
        chunk_tokens.joined(text_offsets), np.delete(chunk_tokens.offsets, text_offsets)
    )
    return {"token_ids": list_array(ids.astype(np.int32), offsets)}
