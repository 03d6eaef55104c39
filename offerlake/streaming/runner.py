"""Checkpoint and trigger configuration for streaming queries."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from offerlake.session import settings


@dataclass(frozen=True)
class StreamRunner:
    """Start streaming queries with a checkpoint location and trigger.

    With an ``interval`` such as ``"5 minutes"``, the query runs until stopped. Without one, it
    processes all available data and terminates, which suits scheduled jobs.

    ``state_partitions`` defaults to the session's shuffle partitions and cannot change after the
    first run. Every partition is committed in every micro-batch, so aim for about one per core.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def start_with_state(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        state_config: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        partition_config = (
            {"spark.sql.shuffle.partitions": str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        with settings(spark, {**partition_config, **(state_config or {})}):
            return self.start(writer.outputMode("update"))
