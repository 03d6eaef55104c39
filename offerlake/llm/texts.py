"""Text blocks backed by flat byte buffers, and helpers that apply a function to a DataFrame block by block."""

from __future__ import annotations

import ctypes
import sys
import uuid
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerlake.llm.arrays import (
    balanced_slices,
    binary_array,
    distinct,
    sizes_to_offsets,
    sizes_to_run_ids,
    run_sums,
)
from offerlake.session import arrow_schema, ensure_parallelism

BLOCK_BYTES = 1 << 20

# Word separators: ASCII whitespace, or all non-alphanumeric ASCII bytes.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
UTF8_CONTINUATION = bytes(range(0x80, 0xC0))


class TextBlock:
    """UTF-8 texts stored in one contiguous buffer, with optional extra ``columns`` for the same rows."""

    def __init__(
        self, raw: bytes, offsets: np.ndarray, columns: pa.RecordBatch | None = None
    ) -> None:
        self.raw = raw
        self.offsets = offsets
        self.columns = columns
        self.data = np.frombuffer(raw, np.uint8)
        self.sizes = np.diff(offsets)

    def __len__(self) -> int:
        return len(self.sizes)

    def __getitem__(self, row: int) -> bytes:
        return self.raw[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[bytes]:
        offsets = self.offsets.tolist()
        return map(self.raw.__getitem__, map(slice, offsets, offsets[1:]))

    def lower(self) -> TextBlock:
        """Return a copy with A-Z lowercased. Byte offsets are unchanged."""
        return TextBlock(self.raw.lower(), self.offsets, self.columns)

    def marks(self, byte_set: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``byte_set``."""
        return np.frombuffer(
            self.raw.translate(bytes(byte in byte_set for byte in range(256))), bool
        )

    def count(self, byte_set: bytes) -> np.ndarray:
        """Count the bytes of each text that are in ``byte_set``."""
        return run_sums(self.marks(byte_set), self.offsets)

    def segments(self, split_mask: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Split before each byte flagged in ``split_mask``; return the segments and each text's offsets into them."""
        is_start = np.append(split_mask, True)
        is_start[self.offsets] = True
        segment_offsets = np.flatnonzero(is_start)
        return binary_array(self.raw, segment_offsets), np.searchsorted(
            segment_offsets, self.offsets
        )


def to_text_block(values: pa.Array, columns: pa.RecordBatch | None = None) -> TextBlock:
    """Convert an Arrow string or binary array to a block, treating nulls as empty texts."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return TextBlock(b"", np.zeros(1, np.int64), columns)
    offsets = np.frombuffer(values.buffers()[1], np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return TextBlock(
        values.buffers()[2][offsets[0] : offsets[-1]].to_pybytes(),
        offsets - offsets[0],
        columns,
    )


class WordSpans:
    """The words of a block: maximal runs of non-separator bytes that never cross a text boundary."""

    def __init__(self, block: TextBlock, separators: bytes) -> None:
        is_word_byte = ~block.marks(separators)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[block.offsets] = False
        self.starts = np.flatnonzero(is_word_byte > continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte > continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, block.offsets)
        self.counts = np.diff(self.offsets)
        self.values = binary_array(
            block.raw.translate(None, separators),
            sizes_to_offsets(self.ends - self.starts),
        )

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the row index of the text containing each word."""
        return sizes_to_run_ids(self.counts)

    def window_starts(self, ngram_size: int) -> np.ndarray:
        """Return the starting word index of every n-gram that fits within a single text."""
        return np.flatnonzero(
            np.arange(len(self)) + ngram_size
            <= np.repeat(self.offsets[1:], self.counts)
        )

    def repeated(self, ngram_size: int) -> np.ndarray:
        """Return a boolean mask of the words covered by an n-gram that occurs more than once in the same text."""
        vocabulary, word_ids = distinct(self.values)
        starts = self.window_starts(ngram_size)
        prefix_ids = self.owners()[starts]
        for offset in range(ngram_size):
            # Prune n-grams whose prefix is unique within their text, so few reach the last iterations.
            prefix_ids = distinct(
                prefix_ids * len(vocabulary) + word_ids[starts + offset]
            )[1]
            is_repeated = np.bincount(prefix_ids)[prefix_ids] > 1
            starts = starts[is_repeated]
            prefix_ids = prefix_ids[is_repeated]
        is_covered = np.zeros(len(self), bool)
        for offset in range(ngram_size):
            is_covered[starts + offset] = True
        return is_covered


BlockFunction = Callable[[Iterator[TextBlock]], Iterator[Mapping[str, Any]]]


def with_block_columns(
    docs: DataFrame,
    text: Column | str,
    block_fn: BlockFunction,
    schema: str,
    block_bytes: int = BLOCK_BYTES,
    **columns: Column,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``block_fn`` to each task's blocks. It must produce one row per text.

    Only the text and the named ``columns`` are sent to the Python workers. There is no shuffle unless
    the input has fewer partitions than the cluster has cores.
    """
    return_type = StructType.fromDDL(schema)
    batch_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for result in block_fn(
            _iter_text_blocks(
                map(pa.RecordBatch.from_struct_array, batches), block_bytes
            )
        ):
            yield _to_record_batch(result, batch_schema).to_struct_array()
        _release_memory()

    # Marked non-deterministic only so that a filter on the result does not evaluate the UDF twice.
    block_udf = F.arrow_udf(process_batches, return_type).asNondeterministic()
    result_col = temp_column_name()
    result_df = repartition_small_scan(docs).withColumn(
        result_col, block_udf(F.struct(*_input_columns(text, columns)))
    )
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in return_type.names}
    ).drop(result_col)


def map_text_blocks(
    docs: DataFrame,
    text: Column | str,
    block_fn: BlockFunction,
    schema: str,
    block_bytes: int = BLOCK_BYTES,
    **columns: Column,
) -> DataFrame:
    """Like :func:`with_block_columns`, but return only the output of ``block_fn``, which may have any number of rows."""
    batch_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in block_fn(_iter_text_blocks(batches, block_bytes)):
            yield _to_record_batch(result, batch_schema)
        _release_memory()

    return repartition_small_scan(
        docs.select(*_input_columns(text, columns))
    ).mapInArrow(process_batches, schema)


def repartition_small_scan(docs: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores. Skip plans with exchanges, as counting partitions would execute them."""
    has_exchanges = (
        docs._jdf.queryExecution().executedPlan().nodeName() == "AdaptiveSparkPlan"
    )
    return docs if has_exchanges else ensure_parallelism(docs)


def text_bytes(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return F.coalesce(
        (F.col(text) if isinstance(text, str) else text).cast("binary"), F.lit(b"")
    )


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def seeded_random_columns(key: str, seed: int, num_columns: int) -> list[Column]:
    """Derive up to eight uniform 32-bit integers per row from the leading words of the SHA-256 of ``<seed>:<key>``."""
    digest = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    return [
        F.conv(F.substring(digest, 8 * index + 1, 8), 16, 10).cast("long")
        for index in range(num_columns)
    ]


def word_counts(
    docs: DataFrame, text: str, separators: bytes, weight: Column | None = None
) -> DataFrame:
    """Return each distinct lowercased ``word``, as bytes, with its ``occurrences`` and their total ``weight``.

    Counts are pre-aggregated per block before the shuffle, so a frequent word costs one row per task.
    """

    def count_block_words(blocks: Iterator[TextBlock]) -> Iterator[dict]:
        for block in blocks:
            words = WordSpans(block.lower(), separators)
            vocabulary, word_ids = distinct(words.values)
            weights = np.repeat(block.columns["weight"].to_numpy(), words.counts)
            yield {
                "word": vocabulary,
                "occurrences": np.bincount(word_ids),
                "weight": np.bincount(word_ids, weights),
            }

    weight = (F.lit(1) if weight is None else weight).cast("long")
    partial_counts_df = map_text_blocks(
        docs,
        text,
        count_block_words,
        "word binary, occurrences long, weight long",
        8 * BLOCK_BYTES,
        weight=weight,
    )
    return partial_counts_df.groupBy("word").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("weight").alias("weight")
    )


def _input_columns(text: Column | str, columns: Mapping[str, Column]) -> list[Column]:
    return [
        text_bytes(text).alias("text"),
        *(column.alias(name) for name, column in columns.items()),
    ]


def _iter_text_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[TextBlock]:
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for row_slice in balanced_slices(sizes_to_offsets(sizes), block_bytes):
            yield to_text_block(batch["text"][row_slice], batch[row_slice])


def _release_memory() -> None:
    """Release unused memory to the OS. Spark reuses its workers, which would otherwise stay at peak memory usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _to_record_batch(
    columns: Mapping[str, Any], batch_schema: pa.Schema
) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values := columns[field.name], pa.Array)
            else pa.array(values, field.type)
        )
        for field in batch_schema
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=batch_schema)
