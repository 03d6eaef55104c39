"""Streaming queries that maintain running metrics in keyed tables."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offerlake.functions.times import month_key, utc_day
from offerlake.operators.lookup import join_on
from offerlake.reports.validation import daily_errors
from offerlake.session import cached
from offerlake.sources.keyed_table import KeyedTable
from offerlake.streaming.runner import StreamRunner

# State has one entry per offer, so use RocksDB to keep it on executor disk instead of the heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def offer_counts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of distinct offer counts per publication day and country."""
    return _daily_metrics_table(
        spark, path, "day date, country string, offers bigint", "country"
    )


def model_errors_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of error metrics per model and scoring day."""
    schema = "model_name string, day date, pairs bigint, rmse double, bias double"
    return _daily_metrics_table(spark, path, schema, "model_name")


def count_offers(
    offers: DataFrame, table_path: str, runner: StreamRunner
) -> StreamingQuery:
    """Maintain a count of distinct offer IDs per publication day and country.

    IDs are deduplicated against the streaming state. Duplicates are also dropped before the shuffle
    to avoid skew from frequently fetched IDs. The table and the checkpoint must stay in sync: always
    reset them together.
    """
    group_cols = ["day", "country"]

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        table = offer_counts_table(batch_df.sparkSession, table_path)
        with cached(
            batch_df.groupBy(*group_cols).agg(F.count("*").alias("added"))
        ) as increments:
            # Keep replays idempotent: skip rows that this batch already wrote before a restart.
            updates = join_on(
                increments, table.read_near(increments), group_cols, "left"
            ).filter(F.coalesce(F.col("batch_id") < batch_id, F.lit(True)))
            total = F.coalesce("offers", F.lit(0)) + F.col("added")
            table.merge(
                updates.withColumns({"offers": total, "batch_id": F.lit(batch_id)})
            )

    offer_keys = offers.select(
        utc_day(F.col("date")).alias("day"), F.col("location").alias("country"), "_id"
    )
    deduplicated = (
        offer_keys.mapInArrow(_deduplicate_batches, offer_keys.schema)
        .filter(F.col("_id").isNotNull())
        .dropDuplicates()
    )
    return runner.start_with_state(
        offers.sparkSession,
        deduplicated.writeStream.foreachBatch(upsert_counts),
        _ROCKSDB_STATE_CONFIG,
    )


def monitor_errors(
    scores: DataFrame, table_path: str, runner: StreamRunner
) -> StreamingQuery:
    """Maintain daily error metrics for each model. State holds only a few sums per model and day."""

    def upsert_daily_errors(batch_df: DataFrame, batch_id: int) -> None:
        model_errors_table(batch_df.sparkSession, table_path).merge(
            batch_df.withColumn("batch_id", F.lit(batch_id))
        )

    return runner.start_with_state(
        scores.sparkSession,
        daily_errors(scores).writeStream.foreachBatch(upsert_daily_errors),
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch, since streaming ``dropDuplicates`` does no map-side deduplication."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def _daily_metrics_table(
    spark: SparkSession, path: str, schema: str, dimension_col: str
) -> KeyedTable:
    return KeyedTable(
        spark,
        path,
        f"{schema}, batch_id bigint",
        key=F.struct("day", dimension_col),
        order=["batch_id"],
        segment=month_key(F.col("day")),
    )
