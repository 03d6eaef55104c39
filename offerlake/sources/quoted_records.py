"""Read CSV records with multiline quoted fields in parallel across file splits.

Spark reads such a file in a single task, because a split cannot tell whether its first line begins inside
quotes. Here a first pass computes each split's final quote state for both cases, as one small summary row.
Scanning the summaries in order resolves each split's initial state and first line number. A second pass then
assembles records within each split, and only fragments of records that cross a boundary are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.scratch import materialize
from offerlake.session import arrow_schema, settings

# Each array is indexed by initial state: outside quotes, then inside. Line offsets are 0-based.
_SPLIT_SUMMARY_SCHEMA = """
    split bigint, file string, start bigint, lines bigint, first_filled bigint,
    ends_inside array<boolean>, last_record array<bigint>"""
_RECORD_FRAGMENT_SCHEMA = (
    "line_no bigint, first_line bigint, is_whole boolean, record binary"
)


def read_quoted_records(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Return the text of each ``record`` after its file's header, and the ``line_no`` on which it starts.

    Line numbers are 1-based and continue across files in name order. Empty lines between records are
    skipped. A quote opens a field only as its first character, and is escaped inside it by doubling.
    """
    tracker = _QuoteStateTracker(separator)
    split_cols = [F.col("_metadata.file_path"), F.col("_metadata.file_block_start")]
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("value").cast("binary").alias("line"),
        F.xxhash64(*split_cols).alias("split"),
        *split_cols,
    )
    # Both passes must see the same splits, even if the cluster scales up between them.
    min_partitions_key = "spark.sql.files.minPartitionNum"
    with settings(
        spark,
        {
            min_partitions_key: spark.conf.get(
                min_partitions_key, str(spark.sparkContext.defaultParallelism)
            )
        },
    ):
        # Safe to collect: one row per split, no more than the driver already listed to plan the scan.
        boundaries = spark.sparkContext.broadcast(
            _resolve_split_boundaries(
                lines.mapInArrow(tracker.summarise, _SPLIT_SUMMARY_SCHEMA).toArrow()
            )
        )
        assembled = lines.select("line", "split").mapInArrow(
            lambda batches: tracker.join(batches, boundaries.value),
            _RECORD_FRAGMENT_SCHEMA,
        )
        fragments = materialize(assembled)

    merged_record = F.expr(
        "listagg(record, X'0A') WITHIN GROUP (ORDER BY first_line)"
    ).alias("record")
    boundary_records = (
        fragments.filter(~F.col("is_whole")).groupBy("line_no").agg(merged_record)
    )
    records = (
        fragments.filter("is_whole").select("line_no", "record").union(boundary_records)
    )
    return records.withColumn("record", F.col("record").cast("string")).filter(
        ~F.col("record").isin("", "\r")
    )


class _QuoteStateTracker:
    """Tracks whether each line of a file starts and ends inside a quoted field."""

    def __init__(self, separator: str) -> None:
        sep = re.escape(separator)
        quoted_text = '(?:[^"]|"")*'
        unquoted_field = f'(?:[^"{sep}][^{sep}]*)?{sep}'
        unclosed_quote = f'(?:(?:"{quoted_text}")?{unquoted_field})*"{quoted_text}'
        # Match lines that end inside quotes: one pattern for lines starting outside, one for lines starting inside.
        self._patterns = (
            f"^{unclosed_quote}$",
            f'^{quoted_text}(?:"{unquoted_field}{unclosed_quote})?$',
        )
        self._summary = arrow_schema(_SPLIT_SUMMARY_SCHEMA)
        self._pieces = arrow_schema(_RECORD_FRAGMENT_SCHEMA)

    def summarise(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split_id, split_batches in _group_by_split(batches):
            line_count = 0
            first_nonempty = None
            in_quotes = [False, True]
            last_record = [None, None]
            for batch in split_batches:
                for case, states in enumerate(self._states(batch["line"], in_quotes)):
                    record_starts = np.flatnonzero(~states[:-1])
                    in_quotes[case], last_record[case] = bool(states[-1]), (
                        line_count + record_starts[-1]
                        if len(record_starts)
                        else last_record[case]
                    )
                if (
                    first_nonempty is None
                    and (
                        index := pc.is_in(batch["line"], pa.array([b"", b"\r"]))
                        .index(False)
                        .as_py()
                    )
                    >= 0
                ):
                    first_nonempty = line_count + index
                line_count += len(batch)
            file_path, block_start = (
                batch[name][0].as_py() for name in ("file_path", "file_block_start")
            )
            summary = (
                split_id,
                file_path,
                block_start,
                line_count,
                first_nonempty,
                in_quotes,
                last_record,
            )
            yield pa.RecordBatch.from_pylist(
                [dict(zip(self._summary.names, summary))], self._summary
            )

    def join(
        self, batches: Iterator[pa.RecordBatch], boundaries: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for split_id, split_batches in _group_by_split(batches):
            _, line_no, in_quotes, record_line, header_line = boundaries[
                np.searchsorted(boundaries[:, 0], split_id)
            ].tolist()
            for batch in split_batches:
                (states,) = self._states(batch["line"], [bool(in_quotes)])
                offsets = np.union1d(np.flatnonzero(~states), [0, len(batch)])
                is_record_start = ~states[offsets[:-1]]
                start_lines = np.where(
                    is_record_start, line_no + offsets[:-1], record_line
                )
                lines = pa.ListArray.from_arrays(
                    offsets.astype(np.int32), batch["line"].cast(pa.binary())
                )
                columns = [
                    start_lines,
                    line_no + offsets[:-1],
                    is_record_start & ~states[offsets[1:]],
                    pc.binary_join(lines, b"\n"),
                ]
                yield pa.record_batch(columns, self._pieces).filter(
                    pa.array(start_lines != header_line)
                )
                line_no = line_no + len(batch)
                in_quotes = states[-1]
                record_line = start_lines[-1]

    def _states(self, lines: pa.Array, initial_states: list[bool]) -> list[np.ndarray]:
        """For each initial state, return whether a quote is open before each line and after the last.

        A line preserves the state, toggles it, or resets it to a fixed value. The current state is therefore
        the value of the last reset, XORed with the parity of the toggles since then.
        """
        opens_quote, stays_open = (
            pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)
            for pattern in self._patterns
        )
        parity = np.append(False, np.logical_xor.accumulate(opens_quote & ~stays_open))
        last_reset = np.maximum.accumulate(
            np.append(
                0, np.where(opens_quote == stays_open, np.arange(1, len(lines) + 1), 0)
            )
        )
        return [
            np.append(state, opens_quote)[last_reset] ^ parity[last_reset] ^ parity
            for state in initial_states
        ]


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group a task's batches by file split, preserving line order."""

    def slice_batches() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            split_offsets = np.flatnonzero(np.diff(batch["split"].to_numpy())) + 1
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *split_offsets.tolist(), len(batch)])
            )

    return groupby(slice_batches(), lambda batch: batch["split"][0].as_py())


def _resolve_split_boundaries(summaries: pa.Table) -> np.ndarray:
    """Return each split's id, first line, initial quote state, and the line numbers of its open record and header."""
    boundaries, line_no = [], 1
    sorted_batches = summaries.sort_by(
        [("file", "ascending"), ("start", "ascending")]
    ).to_batches(10_000)
    for _, splits in groupby(
        (split for batch in sorted_batches for split in batch.to_pylist()),
        lambda split: split["file"],
    ):
        in_quotes, record_line, header_line = False, 0, 0
        for split in splits:
            if not header_line and split["first_filled"] is not None:
                header_line = line_no + split["first_filled"]
            boundaries.append(
                (split["split"], line_no, in_quotes, record_line, header_line)
            )
            if split["last_record"][in_quotes] is not None:
                record_line = line_no + split["last_record"][in_quotes]
            line_no = line_no + split["lines"]
            in_quotes = split["ends_inside"][in_quotes]
    return np.array(sorted(boundaries), np.int64).reshape(-1, 5)
