"""Fill-in-the-middle (FIM) training examples (Bavarian et al., 2022): move the middle of a text to its end.

Texts are split at unit boundaries, where a unit is a run of ASCII letters or any other single character.
Each split point is sampled as a rank among the text's boundaries. A
:class:`~offerlake.llm.rank_index.RankIndex` over all boundaries in a block predicts the byte offset, and
a stored residual corrects the prediction to the exact value.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import permutations, product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm.arrays import run_sums
from offerlake.llm.rank_index import RankIndex
from offerlake.llm.texts import (
    UTF8_CONTINUATION,
    TextBlock,
    with_block_columns,
    seeded_random_columns,
    temp_column_name,
    text_bytes,
)

PERCENT = 90
SUFFIX_FIRST_PERCENT = 20
SEED = 1

_ASCII_LETTERS = bytes(byte for byte in range(128) if chr(byte).isalpha())


@dataclass(frozen=True)
class Sentinels:
    """Sentinel tokens that mark the start of each segment.

    A sentinel must not overlap itself or another sentinel, or parsing would be ambiguous.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        nested = any(inner in outer for inner, outer in permutations(tokens, 2))
        overlapping = any(
            b.startswith(a[i:])
            for a, b in product(tokens, tokens)
            for i in range(1, len(a))
        )
        if nested or overlapping:
            raise ValueError(f"the sentinels {tokens} can overlap")


def transform(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    percent: int = PERCENT,
    suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
    sentinels: Sentinels = Sentinels(),
    seed: int = SEED,
) -> DataFrame:
    """Add ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and the FIM ``output``, without a shuffle.

    FIM is applied to ``percent`` percent of the texts. Of those, ``suffix_first_percent`` percent use ``spm``
    (suffix, prefix, middle) order and the rest use ``psm``. Any segment may be empty. Texts that are not
    sampled, are empty or contain a sentinel stay ``plain``, with null segment lengths. Null text produces
    an empty output. Sampling depends only on the seed and the key, so duplicate rows get the same split
    points. A null key is treated as empty.
    """
    first_rand, second_rand, fim_rand, order_rand = seeded_random_columns(key, seed, 4)
    raw_col = temp_column_name()
    start_col = temp_column_name()
    end_col = temp_column_name()

    def compute_splits(blocks: Iterator[TextBlock]) -> Iterator[dict]:
        for block in blocks:
            n_units, split_offsets, char_counts = _choose_split_points(block)
            sizes = {
                "n_units": n_units,
                "prefix_chars": char_counts[0],
                "middle_chars": char_counts[1],
            }
            yield sizes | {start_col: split_offsets[0], end_col: split_offsets[1]}

    schema = f"n_units long, prefix_chars long, middle_chars long, {start_col} int, {end_col} int"
    split_df = with_block_columns(
        docs.withColumn(raw_col, text_bytes(text)),
        raw_col,
        compute_splits,
        schema,
        first=first_rand,
        second=second_rand,
    )

    full_text = F.col(raw_col).cast("string")
    is_plain = (F.col("n_units") == 0) | (fim_rand % 100 >= percent)
    for sentinel in astuple(sentinels):
        is_plain |= full_text.contains(sentinel)
    form = (
        F.when(is_plain, "plain")
        .when(order_rand % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )

    def build_segment(sentinel: str, start: Column, end: Column) -> Column:
        return F.concat(
            F.lit(sentinel), F.substring(raw_col, start + 1, end - start).cast("string")
        )

    prefix = build_segment(sentinels.prefix, F.lit(0), F.col(start_col))
    middle = build_segment(sentinels.middle, F.col(start_col), F.col(end_col))
    suffix = build_segment(sentinels.suffix, F.col(end_col), F.length(raw_col))
    results = {
        name: F.when(F.col("form") != "plain", F.col(name))
        for name in ("prefix_chars", "middle_chars")
    }
    results["output"] = _select_by_form(
        full_text, F.concat(prefix, suffix, middle), F.concat(suffix, prefix, middle)
    )
    return (
        split_df.withColumn("form", form)
        .withColumns(results)
        .drop(raw_col, start_col, end_col)
    )


def restore(examples: DataFrame, sentinels: Sentinels = Sentinels()) -> DataFrame:
    """Add ``restored``, the original text reconstructed from only ``output`` and ``form``."""
    output = F.col("output")
    context, middle = (
        F.substring_index(output, sentinels.middle, side) for side in (1, -1)
    )

    def extract_between(start_token: str, end_token: str) -> Column:
        return F.substr(
            F.substring_index(context, end_token, 1), F.lit(len(start_token) + 1)
        )

    def extract_after(start_token: str) -> Column:
        return F.substring_index(context, start_token, -1)

    psm = F.concat(
        extract_between(sentinels.prefix, sentinels.suffix),
        middle,
        extract_after(sentinels.suffix),
    )
    spm = F.concat(
        extract_after(sentinels.prefix),
        middle,
        extract_between(sentinels.suffix, sentinels.prefix),
    )
    return examples.withColumn("restored", _select_by_form(output, psm, spm))


def _select_by_form(plain: Column, psm: Column, spm: Column) -> Column:
    return (
        F.when(F.col("form") == "psm", psm)
        .when(F.col("form") == "spm", spm)
        .otherwise(plain)
    )


def _choose_split_points(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's unit count, two split offsets in bytes, and three segment lengths in characters."""
    is_letter = block.marks(_ASCII_LETTERS)
    is_char_start = ~block.marks(UTF8_CONTINUATION)
    is_boundary = np.append(is_char_start, True)
    is_boundary[1:-1] &= ~(is_letter[1:] & is_letter[:-1])
    is_boundary[block.offsets] = True
    n_units = run_sums(is_boundary, block.offsets)
    boundaries = RankIndex(np.flatnonzero(is_boundary))

    split_ranks = np.sort(
        [
            block.columns[name].to_numpy() % (n_units + 1)
            for name in ("first", "second")
        ],
        axis=0,
    )
    split_offsets = boundaries[np.cumsum(n_units) - n_units + split_ranks]
    segment_offsets = np.append(
        np.column_stack([block.offsets[:-1], *split_offsets]), block.offsets[-1]
    )
    return (
        n_units,
        split_offsets - block.offsets[:-1],
        run_sums(is_char_start, segment_offsets).reshape(-1, 3).T,
    )
