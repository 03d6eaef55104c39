"""A Spark data sink that sends entries to a search cluster in bulk requests."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

FORMAT = "search_bulk"
BATCH_BYTES = 5 * 1024 * 1024


def send_bulk_entries(
    entries_df: DataFrame, send: Callable[[str], None], batch_bytes: int = BATCH_BYTES
) -> int:
    """Send a column of bulk entries, in order within each partition, and return how many the cluster accepted.

    Only committed task attempts are counted, although a failed attempt may already have sent some requests.
    An exception from ``send`` fails the job, with a note of how many entries the completed tasks delivered.
    """
    spark = entries_df.sparkSession
    delivered = spark.sparkContext.accumulator(0)

    class SearchBulkDataSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return FORMAT

        def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
            return _BulkWriter(send, batch_bytes, delivered)

    spark.dataSource.register(SearchBulkDataSource)
    try:
        entries_df.write.format(FORMAT).mode("append").save()
    except Exception as exc:
        exc.add_note(
            f"tasks that finished had delivered {delivered.value} entries; sending all again is safe"
        )
        raise
    return delivered.value


def iter_request_bodies(
    batches: Iterator[pa.RecordBatch], batch_bytes: int
) -> Iterator[tuple[str, int]]:
    """Yield ``(body, entry_count)`` pairs, concatenating entries until each body reaches ``batch_bytes``."""
    pending = pa.array([], pa.string())
    for batch in batches:
        pending = pa.concat_arrays([pending, batch.column(0).cast(pa.string())])
        offsets = np.append(0, np.cumsum(pc.binary_length(pending).to_numpy()))
        start = 0
        while (
            end := int(np.searchsorted(offsets, offsets[start] + batch_bytes))
        ) < len(offsets):
            yield _build_request_body(pending[start:end])
            start = end
        pending = pending[start:]
    if len(pending):
        yield _build_request_body(pending)


@dataclass(frozen=True)
class _BulkCommitMessage(WriterCommitMessage):
    entries: int


@dataclass(frozen=True)
class _BulkWriter(DataSourceArrowWriter):
    """Bulk request writer. Spark commits in a separate process, so the total is reported via an accumulator."""

    send: Callable[[str], None]
    batch_bytes: int
    delivered: Accumulator

    def write(self, batches: Iterator[pa.RecordBatch]) -> _BulkCommitMessage:
        sent_count = 0
        for body, entry_count in iter_request_bodies(batches, self.batch_bytes):
            self.send(body)
            sent_count += entry_count
        return _BulkCommitMessage(sent_count)

    def commit(self, messages: list[_BulkCommitMessage]) -> None:
        self.delivered.add(sum(message.entries for message in messages))

    def abort(self, messages: list[_BulkCommitMessage | None]) -> None:
        """Count the entries delivered by completed tasks, since indexed entries cannot be rolled back."""
        self.commit([message for message in messages if message is not None])


def _build_request_body(entries: pa.Array) -> tuple[str, int]:
    return pc.binary_join(pa.ListArray.from_arrays([0, len(entries)], entries), "")[
        0
    ].as_py(), len(entries)
