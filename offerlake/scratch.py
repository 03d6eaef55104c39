"""Scratch storage in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from offerlake.files import TempFolder

MAX_BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 32 * 1024 * 1024


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path accessible to all executors. It is not cleaned up automatically."""
    return f"{_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> TempFolder:
    """Return a unique temporary folder, accessible to all executors, that the caller can remove."""
    return TempFolder(spark, _scratch_root(spark))


@dataclass(frozen=True)
class MaterializedTable:
    """An intermediate result written to scratch storage, with its row count."""

    rows: DataFrame
    count: int
    _folder: TempFolder

    def is_small(self, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
        """Return whether the row count and size on disk are within the broadcast limits."""
        return self.count <= max_rows and self._folder.size() <= BROADCAST_BYTES

    def discard(self) -> None:
        """Delete the files now so intermediate tables do not accumulate. ``rows`` is unreadable afterwards."""
        self._folder.remove()

    def replaced_by(self, rows: DataFrame) -> MaterializedTable:
        """Materialize ``rows``, which may depend on this table, and then discard this table."""
        replacement = materialize_table(rows)
        self.discard()
        return replacement

    def read_by(self, spark: SparkSession) -> MaterializedTable:
        """Return the same table bound to the given Spark session."""
        return replace(
            self, rows=spark.read.schema(self.rows.schema).parquet(self._folder.path)
        )


def materialize_table(rows: DataFrame) -> MaterializedTable:
    """Write ``rows`` to a shared Parquet table, which truncates their lineage and survives executor loss.

    The table is removed when the application exits.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark)
    observation = Observation()
    rows.observe(observation, F.count("*").alias("rows")).write.parquet(folder.path)
    folder.remove_at_exit()
    return MaterializedTable(
        spark.read.schema(rows.schema).parquet(folder.path),
        observation.get["rows"],
        folder,
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` with :func:`materialize_table` and return only the DataFrame."""
    return materialize_table(rows).rows


def _scratch_root(spark: SparkSession) -> str:
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/offerlake"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="offerlake-"))
    return sc.getCheckpointDir()
