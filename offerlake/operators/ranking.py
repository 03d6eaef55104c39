"""Top-N, latest-row, row index and running total operators that avoid sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake.operators.lookup import join_on
from offerlake.scratch import materialize
from offerlake.session import local_dataframe

Columns = Sequence[Column | str]

# ``monotonically_increasing_id`` stores the row number in this many low bits and the partition ID above them.
ROW_BITS = 33


def top_per_group(
    df: DataFrame, group_cols: Columns, order_by: Columns, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``rank``.

    Spark turns a limit on ``row_number`` into a window group limit that also runs before the shuffle, so
    each map task emits at most ``limit`` rows per group, regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit)


def latest(df: DataFrame, keys: Columns, order_by: Columns) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the greatest ``order_by`` values."""
    return top_per_group(df, keys, [F.desc(column) for column in order_by], 1).drop(
        "rank"
    )


def top_overall(df: DataFrame, order_by: Columns, limit: int) -> DataFrame:
    """Return the first ``limit`` rows overall, with a 1-based ``rank``. The limit is applied before the window."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))
    )


def with_row_index(df: DataFrame, order_by: Columns) -> tuple[DataFrame, int]:
    """Add ``place``, a 0-based row index over a unique ordering, and also return the row count.

    Range partitions are sorted and indexed in parallel, then offset by the sizes of the preceding
    partitions. They are materialized first because their boundaries would change on recomputation.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(
        partitioned.withColumn("_serial", F.monotonically_increasing_id())
    )
    indexed = indexed.withColumn("_range", F.shiftright("_serial", ROW_BITS))
    # One row per shuffle partition, which bounds both the collect and the broadcast.
    sizes = sorted(map(tuple, indexed.groupBy("_range").count().collect()))
    starts = [0, *accumulate(size for _, size in sizes)]
    offset_rows = [
        {"_range": partition_id, "_start": start}
        for (partition_id, _), start in zip(sizes, starts)
    ]
    offsets = local_dataframe(
        df.sparkSession, offset_rows, "_range bigint, _start bigint"
    )
    row_index = F.col("_start") + F.col("_serial").bitwiseAND((1 << ROW_BITS) - 1)
    joined = indexed.join(F.broadcast(offsets), "_range")
    return joined.select(*df.columns, row_index.alias("place")), starts[-1]


def with_running_total(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], weight_col: str
) -> DataFrame:
    """Add ``before``, the group's exclusive running sum of ``weight_col`` over a unique ordering, and its ``total``.

    Groups are range-partitioned, so each join key and row-level window covers only one range.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*group_cols)
    partition_sums = partitioned.groupBy(*group_cols, "_range").agg(
        F.sum(weight_col).alias("_sum")
    )
    offsets = partition_sums.select(
        *group_cols,
        "_range",
        (F.sum("_sum").over(group_window.orderBy("_range")) - F.col("_sum")).alias(
            "_start"
        ),
        F.sum("_sum").over(group_window).alias("total"),
    )
    row_window = (
        Window.partitionBy(*group_cols, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_sum = (
        F.col("_start") + F.sum(weight_col).over(row_window) - F.col(weight_col)
    )
    joined = join_on(partitioned, offsets, [*group_cols, "_range"])
    return joined.select(*df.columns, preceding_sum.alias("before"), "total")
