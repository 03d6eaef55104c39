"""Token counting by batch encoding in Arrow UDFs that return only the lengths.

Batches are balanced by bytes, not rows. Texts are split at spaces and line breaks that no token spans,
so long texts are tokenized in segments. Each task caches segment token counts to avoid re-encoding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.arrays import balanced_slices, distinct, sizes_to_offsets, run_sums
from offerlake.llm.texts import (
    WHITE_SPACE,
    TextBlock,
    with_block_columns,
    to_text_block,
)
from offerlake.llm.vocabularies import read_vocabulary

TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
BATCH_BYTES = 4 << 20
ENCODER_BYTES = 1 << 17

_MAX_CACHED_SEGMENTS = 500_000
_MAX_CACHED_SEGMENT_BYTES = 64
_PROBE_TEXT = "It's one of the tests,  isn't it?\nOf the 12 345 ÉTÉ lines.\n\n New York in the end \t漢字 ok\nend "


def count_tokens(
    docs: DataFrame,
    text: str = "text",
    tokenizer_path: str | None = None,
    limit: int = TOKEN_LIMIT,
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit``, which are 0, 0 and false for null or empty text.

    The tokenizer is a ``tokenizers`` .json file or a ``sentencepiece`` .model file. Counts match the
    library's encoding of the full text, without BOS/EOS tokens, truncation or padding. A text is encoded
    unsplit if it has no safe split point or if the tokenizer's tokens can span words.
    """
    vocabulary = read_vocabulary(docs.sparkSession, tokenizer_path, TOKENIZER_FILE)
    is_json = (tokenizer_path or TOKENIZER_FILE).endswith(".json")
    probe = to_text_block(pa.array([_PROBE_TEXT]))
    counter = _CachingTokenCounter(vocabulary, is_json)
    unsplit_count = counter.count(probe, b"")[0]
    delimiters = next(
        candidate
        for candidate in (b" \n", b" ", b"")
        if counter.count(probe, candidate)[0] == unsplit_count
    )

    def count_block_tokens(blocks: Iterator[TextBlock]) -> Iterator[dict]:
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        counter = _CachingTokenCounter(vocabulary, is_json)
        return (
            {"n_bytes": block.sizes, "n_tokens": counter.count(block, delimiters)}
            for block in blocks
        )

    counts_df = with_block_columns(
        docs, text, count_block_tokens, "n_bytes long, n_tokens long", BATCH_BYTES
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)


def safe_split_mask(block: TextBlock, delimiters: bytes) -> np.ndarray:
    """Return a boolean mask of the delimiter bytes directly between two visible characters of the same text."""
    # Flag the last byte of characters that cannot be whitespace: visible ASCII, U+00C0 to U+0FFF, and U+4000 to U+DFFF.
    is_visible = block.marks(bytes(range(0x21, 0x7F))).copy()
    is_visible[1:] |= block.marks(bytes(range(0xC3, 0xE0)))[:-1]
    is_visible[2:] |= block.marks(bytes([0xE0, *range(0xE4, 0xEE)]))[:-2]
    # Also include U+3001 to U+3FFF and U+FF00 to U+FF7F, which cover kana and CJK punctuation.
    lead = block.data[:-2]
    middle = block.data[1:-1]
    last = block.data[2:]
    is_visible[2:] |= (lead == 0xE3) & ((middle != 0x80) | (last != 0x80))
    is_visible[2:] |= (lead == 0xEF) & ((middle == 0xBC) | (middle == 0xBD))
    split_mask = np.zeros(len(block.data), bool)
    split_mask[1:-1] = (
        block.marks(delimiters)[1:-1] & is_visible[:-2] & ~block.marks(WHITE_SPACE)[2:]
    )
    split_mask[block.offsets[1:][block.sizes > 0] - 1] = False
    return split_mask


class _CachingTokenCounter:
    """A tokenizer wrapper with a bounded cache of token counts for short segments."""

    def __init__(self, vocabulary: bytes, is_json: bool) -> None:
        self._is_json, self._known = is_json, {}
        if is_json:
            self._tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        else:
            self._tokenizer = sentencepiece.SentencePieceProcessor(
                model_proto=vocabulary
            )

    def count(self, block: TextBlock, delimiters: bytes) -> np.ndarray:
        if not self._is_json:
            # SentencePiece prepends a space to its input, so start every segment with one and strip it in _encode.
            prefixed = np.insert(block.data, block.offsets[:-1], ord(" ")).tobytes()
            block = TextBlock(prefixed, sizes_to_offsets(block.sizes + 1))
            delimiters = delimiters.replace(b"\n", b"")
        segments, offsets = block.segments(safe_split_mask(block, delimiters))
        unique_segments, segment_ids = distinct(segments)
        segment_bytes = list(to_text_block(unique_segments))
        token_counts = np.array(
            [self._known.get(segment, -1) for segment in segment_bytes], np.int64
        )

        cache_misses = np.flatnonzero(token_counts < 0)
        for batch_slice in balanced_slices(
            sizes_to_offsets(to_text_block(unique_segments).sizes[cache_misses]),
            ENCODER_BYTES,
        ):
            batch = [
                segment_bytes[index] for index in cache_misses[batch_slice].tolist()
            ]
            token_counts[cache_misses[batch_slice]] = batch_counts = self._encode(batch)
            if len(self._known) < _MAX_CACHED_SEGMENTS:
                self._known.update(
                    entry
                    for entry in zip(batch, batch_counts)
                    if len(entry[0]) <= _MAX_CACHED_SEGMENT_BYTES
                )
        return run_sums(token_counts[segment_ids], offsets)

    def _encode(self, segments: list[bytes]) -> list[int]:
        texts = [segment.decode(errors="replace") for segment in segments]
        if self._is_json:
            return list(
                map(
                    len,
                    self._tokenizer.encode_batch_fast(texts, add_special_tokens=False),
                )
            )
        return list(
            map(
                len, self._tokenizer.encode([text[1:] for text in texts], num_threads=1)
            )
        )
