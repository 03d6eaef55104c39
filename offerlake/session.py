"""Spark session helpers. The library uses the caller's session and never stops it."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(name: str = "offerlake") -> SparkSession:
    """Get or create a session for the CLI. Master, memory and directories come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(name)
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set Spark SQL configs, restoring the previous values on exit.

    Configs are session-wide, so jobs running in parallel threads should each use their own session.
    """
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@lru_cache(maxsize=16)
def fixed_plan_session(spark: SparkSession, partitions: int) -> SparkSession:
    """Clone the session with adaptive query execution disabled, for running many short jobs of known size.

    The clone is cached because Spark compiles its generated code once per session.
    """
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(partitions),
        # The JVM won't JIT-compile larger methods, and interpreting them is far slower than no whole-stage codegen.
        "spark.sql.codegen.hugeMethodLimit": "8000",
        "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "18",
        "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
    }
    return SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession(), conf)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a block and unpersist it on exit."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 6,
) -> list[Result]:
    """Run independent Spark jobs concurrently so that short stages don't leave cores idle."""
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        # Wrap once per item: with a shared wrapper, threads would overwrite each other's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def ensure_parallelism(
    rows: DataFrame, *cols: Column | str, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, ahead of expensive per-row work.

    A large input already has enough partitions and is returned unchanged, without a shuffle. A streaming
    DataFrame has no partition count, so pass a comparable batch scan as ``sized_like``.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = (rows if sized_like is None else sized_like).rdd.getNumPartitions()
    return rows.repartition(cores, *cols) if num_partitions < cores else rows


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in fields))
        .limit(0)
    )


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def local_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame whose size is known to the planner and that is read without a Python worker."""
    if not rows:
        return empty_dataframe(spark, schema)
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), arrow_schema(schema)))
