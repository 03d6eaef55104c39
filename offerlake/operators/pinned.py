"""Deduplicate wide rows without shuffling them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.buckets import read_buckets, write_buckets
from offerlake.operators.ranking import ROW_BITS, latest
from offerlake.scratch import scratch_folder


class MaterializedRows:
    """Rows materialized to scratch storage, bucketed by source partition ID.

    Deduplication runs on a few narrow columns. Each partition's selected rows are encoded as a bitmap, and
    the bitmaps are shuffled to the buckets. The wide columns are then re-read once, without a shuffle.
    """

    def __init__(self, rows: DataFrame) -> None:
        spark = rows.sparkSession
        self._columns = rows.columns
        self._buckets = max(
            spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        self._folder = scratch_folder(spark)
        indexed = rows.withColumns(
            {"_task": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
        write_buckets(indexed, self._folder.path, "_task", self._buckets)
        self._folder.remove_at_exit()
        self._numbered = read_buckets(
            spark, self._folder.path, indexed.schema, "_task", self._buckets
        )

    @property
    def rows(self) -> DataFrame:
        return self._numbered.select(self._columns)

    def latest(
        self, keys: Sequence[str], order_by: Sequence[str], among: Column
    ) -> DataFrame:
        """Return the latest row per key by ``order_by``, considering only rows that match the ``among`` predicate."""
        row_index = F.col("_row").bitwiseAND((1 << ROW_BITS) - 1)
        word = F.shiftright(row_index, 6)
        bit = (row_index % 64).cast("int")
        latest_rows = latest(
            self._numbered.filter(among).select("_task", "_row", *keys, *order_by),
            keys,
            order_by,
        )
        bits = F.bit_or(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
        ).alias("bits")
        words = (
            latest_rows.repartition(self._buckets, "_task")
            .groupBy("_task", word.alias("word"))
            .agg(bits)
        )
        bitmaps = words.groupBy("_task").agg(
            F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("_won")
        )
        joined = self._numbered.filter(among).join(
            bitmaps.hint("shuffle_hash"), "_task"
        )
        return joined.filter(F.getbit(F.col("_won")[word], bit) == 1).select(
            self._columns
        )

    def discard(self) -> None:
        """Delete the scratch files immediately. The rows cannot be read afterwards."""
        self._folder.remove()
