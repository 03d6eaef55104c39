"""A Spark data source for the job feeds, using page numbers as offsets.

After :func:`register_feed_source`, this fetches pages 101 to 200 of a feed on the executors::

    spark.read.format("job_feed").load(feed="flat", day="2024-04-15", after_page=100, last_page=200)

Every action on the DataFrame refetches the pages, so write it to storage before reusing it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

FORMAT = "job_feed"
RESPONSE_SCHEMA = "feed string, fetch_day date, page_no int, fetched_at timestamp, status int, body string"
PAGES_PER_BATCH = 32

# Takes a batch with the first three columns of RESPONSE_SCHEMA and appends the last three.
BatchFetcher = Callable[[pa.RecordBatch], pa.RecordBatch]


def register_feed_source(
    spark: SparkSession, fetch_batch: BatchFetcher, max_connections: int
) -> None:
    """Register the data source with a session. Each read makes at most ``max_connections`` concurrent requests."""

    class JobFeedDataSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return FORMAT

        def schema(self) -> str:
            return RESPONSE_SCHEMA

        def reader(self, schema: StructType) -> DataSourceReader:
            pages = range(
                int(self.options.get("after_page", 0)) + 1,
                int(self.options["last_page"]) + 1,
            )
            day = date.fromisoformat(self.options["day"])
            return _PageReader(
                fetch_batch, max_connections, self.options["feed"], day, pages
            )

    spark.dataSource.register(JobFeedDataSource)


@dataclass(frozen=True)
class _PageReader(DataSourceReader):
    answer: BatchFetcher
    connections: int
    feed: str
    day: date
    pages: range

    def partitions(self) -> list[InputPartition]:
        """Assign pages to partitions round-robin, so adjacent pages are fetched at about the same time."""
        num_partitions = max(1, min(self.connections, len(self.pages)))
        return [
            InputPartition(self.pages[i::num_partitions]) for i in range(num_partitions)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(partition.value), PAGES_PER_BATCH):
            pages = pa.array(
                partition.value[start : start + PAGES_PER_BATCH], pa.int32()
            )
            request_columns = {
                "feed": pa.repeat(self.feed, len(pages)),
                "fetch_day": pa.repeat(self.day, len(pages)),
            }
            yield self.answer(pa.record_batch(request_columns | {"page_no": pages}))
