"""Compression-ratio quality filters: repetitive text compresses too well, and encoded data too poorly.

Short texts compress worse than long ones, so the accepted band of ratios depends on text length. Both
the whole text and each fixed-size chunk are checked, which catches long runs of filler or encoded
data that the rest of the text would average out.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.arrays import distinct, sizes_to_offsets, concat_ranges, run_sums
from offerlake.llm.texts import (
    UTF8_CONTINUATION,
    WHITE_SPACE,
    TextBlock,
    WordSpans,
    with_block_columns,
    to_text_block,
)


class Band(NamedTuple):
    """The accepted range of compression ratios (compressed / original size) for texts of ``size`` bytes."""

    size: int
    lowest: float
    highest: float


# Prose falls well within these bands, while base64 (0.75 and up) exceeds them from 512 bytes on. Bounds
# between two sizes are interpolated on a logarithmic scale.
BANDS = (
    Band(32, 0.00, 10.0),
    Band(64, 0.45, 1.50),
    Band(128, 0.38, 1.20),
    Band(256, 0.34, 1.00),
    Band(512, 0.30, 0.83),
    Band(1024, 0.27, 0.76),
    Band(4096, 0.22, 0.70),
    Band(16384, 0.18, 0.66),
    Band(131072, 0.14, 0.62),
)
CHUNK_BYTES = 1024
MAX_BAD_CHUNK_FRACTION = 0.3
COMPRESSION_LEVEL = 3

MIN_WORDS = 10
REPEAT_WINDOW_WORDS = 5
MAX_REPEATED_PERCENT = 20
SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    compression_ratio double, n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long,
    compression_fault string"""


def judge_quality(
    docs: DataFrame,
    text: str = "text",
    bands: Sequence[Band] = BANDS,
    chunk_bytes: int = CHUNK_BYTES,
    most_bad_chunks: float = MAX_BAD_CHUNK_FRACTION,
) -> DataFrame:
    """Add word statistics, Zstandard compression metrics and a ``kept`` flag for each text.

    ``base_failed`` flags texts with fewer than ten whitespace-separated words (including null and empty texts)
    or with over 20% of their words in repeated 5-grams. ``compression_fault`` gives the failure reason if the
    whole text, or more than a ``most_bad_chunks`` fraction of its full chunks, is outside the band; bounds
    are inclusive. A text is kept if it passes both checks. Empty texts have a null ``compression_ratio``.
    """

    def compute_metrics(blocks: Iterator[TextBlock]) -> Iterator[dict]:
        compressor = zstandard.ZstdCompressor(
            level=COMPRESSION_LEVEL, write_content_size=False
        )
        for block in blocks:
            yield word_statistics(block) | _compute_compression_metrics(
                block, compressor, bands, chunk_bytes, most_bad_chunks
            )

    word_count = F.col("n_words")
    base_failed = (word_count < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * word_count
    )
    flag_cols = {
        "base_failed": base_failed,
        "kept": ~base_failed & F.col("compression_fault").isNull(),
    }
    return with_block_columns(docs, text, compute_metrics, _METRICS_SCHEMA).withColumns(
        flag_cols
    )


def word_statistics(block: TextBlock) -> dict[str, np.ndarray]:
    """Count each text's words, word code points, symbols, duplicate non-blank lines and words in repeated n-grams."""
    words = WordSpans(block, WHITE_SPACE)
    lines = WordSpans(block, b"\n")
    line_texts = to_text_block(lines.values)
    is_non_blank = line_texts.count(WHITE_SPACE) < line_texts.sizes
    unique_lines, line_idx = distinct(lines.values)
    text_idx = lines.owners()[is_non_blank]
    deduped_text_idx = np.unique(
        text_idx * len(unique_lines) + line_idx[is_non_blank]
    ) // max(1, len(unique_lines))
    return {
        "n_words": words.counts,
        "word_chars": block.sizes - block.count(WHITE_SPACE + UTF8_CONTINUATION),
        "n_symbols": block.count(SYMBOLS),
        "n_dup_lines": np.bincount(text_idx, minlength=len(block))
        - np.bincount(deduped_text_idx, minlength=len(block)),
        "n_repeat_words": run_sums(words.repeated(REPEAT_WINDOW_WORDS), words.offsets),
    }


def _compute_compression_metrics(
    block: TextBlock,
    compressor: zstandard.ZstdCompressor,
    bands: Sequence[Band],
    chunk_bytes: int,
    max_bad_fraction: float,
) -> dict:
    ratios = np.array([len(compressor.compress(text)) for text in block]) / np.maximum(
        block.sizes, 1
    )
    min_ratios, max_ratios = _interpolate_ratio_bounds(bands, block.sizes)

    chunk_counts = block.sizes // chunk_bytes
    starts = np.repeat(block.offsets[:-1], chunk_counts) + chunk_bytes * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    compressed_sizes = [
        len(compressor.compress(block.raw[start : start + chunk_bytes]))
        for start in starts.tolist()
    ]
    chunk_ratios = np.array(compressed_sizes) / chunk_bytes
    min_chunk_ratio, max_chunk_ratio = _interpolate_ratio_bounds(bands, chunk_bytes)
    repetitive_counts = run_sums(
        chunk_ratios < min_chunk_ratio, sizes_to_offsets(chunk_counts)
    )
    incompressible_counts = run_sums(
        chunk_ratios > max_chunk_ratio, sizes_to_offsets(chunk_counts)
    )

    failure_masks = {
        "repetitive": ratios < min_ratios,
        "incompressible": ratios > max_ratios,
        "bad_chunks": repetitive_counts + incompressible_counts
        > max_bad_fraction * chunk_counts,
    }
    return {
        "compression_ratio": np.ma.masked_where(block.sizes == 0, ratios),
        "n_chunks": chunk_counts,
        "n_repetitive_chunks": repetitive_counts,
        "n_incompressible_chunks": incompressible_counts,
        "compression_fault": np.select(
            list(failure_masks.values()), list(failure_masks), None
        ),
    }


def _interpolate_ratio_bounds(
    bands: Sequence[Band], sizes: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    band_sizes, min_ratios, max_ratios = np.array(sorted(bands)).T
    log_sizes = np.log(np.maximum(sizes, 1))
    return np.interp(log_sizes, np.log(band_sizes), min_ratios), np.interp(
        log_sizes, np.log(band_sizes), max_ratios
    )
