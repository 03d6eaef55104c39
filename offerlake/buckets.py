"""Read and write bucketed Parquet folders, so that joins and windows on the bucket column avoid a shuffle.

Spark only supports bucketing through table metadata, so each call registers a temporary external table
over the folders. Dropping an external table does not delete its files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from offerlake.session import settings

# Compresses text-heavy tables much better than Spark's default, Snappy.
TEXT_CODEC = "zstd"


def bucket_id(column: str, buckets: int) -> Column:
    """Return the id of the bucket that each row is written to."""
    return F.pmod(F.hash(column), F.lit(buckets))


def write_buckets(
    rows: DataFrame,
    folder: str,
    column: str,
    buckets: int,
    partition_by: Sequence[str] = (),
) -> None:
    """Write bucketed Parquet to a new folder. Each task writes one file per bucket and partition in its data."""
    spark = rows.sparkSession
    writer = (
        rows.write.format("parquet")
        .options(path=folder, compression=TEXT_CODEC)
        .bucketBy(buckets, column)
    )
    with _temp_table_name(spark) as table_name, bucketed_write_conf(spark):
        writer.saveAsTable(table_name, partitionBy=list(partition_by) or None)


def bucketed_write_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Disable catalog partition management. Multithreaded writes must share one enclosing context."""
    return settings(spark, {"spark.sql.hive.manageFilesourcePartitions": "false"})


def read_buckets(
    spark: SparkSession, path_glob: str, schema: StructType, column: str, buckets: int
) -> DataFrame:
    """Read all folders matching ``path_glob``, with one task per bucket."""
    columns_ddl = StructType(
        [StructField(field.name, field.dataType) for field in schema]
    ).toDDL()
    location = path_glob.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        storage_ddl = f"USING parquet CLUSTERED BY ({column}) INTO {buckets} BUCKETS LOCATION '{location}'"
        spark.sql(f"CREATE TABLE {table_name} ({columns_ddl}) {storage_ddl}")
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"offerlake_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
