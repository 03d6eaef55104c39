"""A persistent merge-on-read Parquet table with one row per key, maintained by batch upserts."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from itertools import islice
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerlake.buckets import (
    bucket_id,
    read_buckets,
    write_buckets,
    bucketed_write_conf,
)
from offerlake.files import HadoopFileSystem, VersionedFolder
from offerlake.operators.ranking import latest
from offerlake.session import run_concurrently, empty_dataframe

MOST_LAYERS = 8
BUCKET_BYTES = 256 * 1024 * 1024

_MAX_BUCKETS = 65_536
# Each bucket is read by one task, so allow buckets this small until there is one per core.
_LEAST_BUCKET_BYTES = 4 * 1024 * 1024
_METADATA_SCHEMA = "_key string, _segment string, _deleted boolean, _layer string"


class Layer(NamedTuple):
    """Metadata for the files that one table version wrote to one segment."""

    version: str
    buckets: int
    size: int


# Maps each segment to its layers, oldest first.
Layers = dict[str, list[Layer]]


class KeyedTable:
    """Holds the latest row per ``key``, as ranked by ``order``, excluding deleted keys.

    Merges are idempotent and may be applied out of order. The table is partitioned into segments by
    ``segment``, a short alphanumeric string derived from the key. A merge writes only its batch, as a new
    layer in each affected segment, and a segment with more than ``MOST_LAYERS`` layers is compacted.

    Layers are bucketed by key, so all rows for a key are co-located in one task and reads need no shuffle.
    The bucket count doubles as the target segments grow. Each write commits a new version, so readers
    never see a partial write. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *,
        key: Column,
        order: Sequence[str],
        segment: Column,
    ) -> None:
        self._spark = spark
        self._files = HadoopFileSystem(spark)
        self._versions = VersionedFolder(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._stored_schema = StructType.fromDDL(f"{schema}, {_METADATA_SCHEMA}")
        self._key = key
        self._order = list(order)
        self._segment = segment

    def segments(self) -> list[str]:
        return sorted(self._state()[0])

    def read(self, segments: Collection[str] | None = None) -> DataFrame:
        """Read the current rows of the given segments (default: all). The result is empty before the first merge."""
        layers, buckets = self._state()
        selected = {
            name: seg_layers
            for name, seg_layers in layers.items()
            if segments is None or name in segments
        }
        return (
            self._resolve(selected, buckets)
            .filter(~F.col("_deleted"))
            .select(self._schema.names)
        )

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read the current rows, pruned to the segments that ``rows`` belong to."""
        return self.read(
            {name for (name,) in rows.select(self._segment).distinct().collect()}
        )

    def merge(self, batch: DataFrame, deleted: DataFrame | None = None) -> int:
        """Upsert a batch, creating the table if needed, and return the batch's row count. The batch is read once.

        Missing columns are filled with nulls, and the batch wins ties on ``order``. Rows in ``deleted`` are written
        as tombstones in the same version. These retain key and order, so only a higher-ranked row restores a key.
        """
        (folder,), (_, buckets) = self._versions.unused(1), self._state()
        new_layers, row_count = self._stage(batch, folder, buckets, deleted)
        self._commit(folder, new_layers, replaced={})
        self._compact()
        return row_count

    def merge_each(self, batches: Iterable[DataFrame]) -> list[int]:
        """Upsert batches in order, one version per batch, and return their row counts.

        Layers are independent, so all batches up to the next compaction are staged concurrently and then
        committed in order. If interrupted, the table holds a prefix of the batches, each fully applied.
        """
        pending, row_counts = iter(batches), []
        while batch_group := list(islice(pending, self._room())):
            folders, (_, buckets) = (
                self._versions.unused(len(batch_group)),
                self._state(),
            )
            jobs = [
                (batch, folder, buckets) for batch, folder in zip(batch_group, folders)
            ]
            with bucketed_write_conf(self._spark):
                staged = run_concurrently(
                    self._spark, lambda job: self._stage(*job), jobs, len(jobs)
                )
            for folder, (new_layers, row_count) in zip(folders, staged):
                self._commit(folder, new_layers, replaced={})
                row_counts.append(row_count)
            self._compact()
        return row_counts

    def update(self, rows: DataFrame) -> None:
        """Overwrite all current rows with ``rows``, which must have the same keys, leaving one layer per segment."""
        layers, buckets = self._state()
        tombstones_df = self._resolve(layers, buckets).filter("_deleted").drop("_layer")
        self._replace(layers, self._keyed(rows).union(tombstones_df))

    def live_folders(self) -> list[str]:
        """Return the folders referenced by the current version."""
        return self._folders(self._state()[0])

    def expired_folders(self, versions_kept: int = 2) -> list[str]:
        """Return the folders that can be deleted because none of the last ``versions_kept`` versions uses them.

        A fully unreferenced version is listed as one folder. Retain enough versions to cover the slowest reader.
        """
        retained = self._versions.committed(versions_kept)
        referenced = {
            folder
            for _, metadata in retained
            for folder in self._folders(_parse_layers(metadata))
        }
        expired = []
        for version in self._versions.folders():
            if retained and version < retained[-1][0]:
                layer_paths = list(self._segment_folders(version).values())
                unreferenced = [path for path in layer_paths if path not in referenced]
                expired += [version] if unreferenced == layer_paths else unreferenced
        return expired

    def _keyed(self, batch: DataFrame, is_deleted: bool = False) -> DataFrame:
        """Cast rows to the table schema and add metadata columns. Tombstones keep only metadata and order values."""

        def build_cast_exprs(source_columns: Collection[str]) -> list[str]:
            field_exprs = (
                (f"`{f.name}`" if f.name in source_columns else "NULL", f)
                for f in self._schema
            )
            return [
                f"CAST({expr} AS {f.dataType.simpleString()}) AS `{f.name}`"
                for expr, f in field_exprs
            ]

        key = F.to_json(
            F.array(self._key),
            {"timeZone": "UTC", "timestampFormat": "yyyyMMddHHmmssSSSSSS"},
        )
        metadata_columns = {
            "_key": key,
            "_segment": self._segment,
            "_deleted": F.lit(is_deleted),
        }
        df = batch.selectExpr(*build_cast_exprs(batch.columns)).withColumns(
            metadata_columns
        )
        return (
            df.selectExpr(*build_cast_exprs(self._order), *metadata_columns)
            if is_deleted
            else df
        )

    def _stage(
        self,
        batch: DataFrame,
        folder: str,
        buckets: int,
        deleted: DataFrame | None = None,
    ) -> tuple[dict[str, Layer], int]:
        """Write the latest row per key without committing. Return the new layers and the batch's row count."""
        observation = Observation()
        df = self._keyed(batch).observe(observation, F.count("*").alias("rows"))
        if deleted is not None:
            df = df.union(self._keyed(deleted, is_deleted=True))
        # The first batch, often a large backfill, is written by the deduplication tasks to avoid a second shuffle.
        latest_df = latest(df, ["_key"], [*self._order, "_deleted"])
        new_layers = self._write(
            latest_df, folder, buckets, in_place=not self.segments()
        )
        return new_layers, observation.get["rows"] if new_layers else 0

    def _room(self) -> int:
        """Return how many batches fit before compaction. The first runs alone, as its size sets the bucket count."""
        max_layer_count = max(map(len, self._state()[0].values()), default=MOST_LAYERS)
        return max(1, MOST_LAYERS + 1 - max_layer_count)

    def _compact(self) -> None:
        """Compact multi-layer segments that have an outdated bucket count or too many layers.

        Once any segment exceeds ``MOST_LAYERS``, all segments above half that limit are compacted. An older
        layer is included only once the newer ones total half its size. This avoids rewriting a large layer
        for a few small batches and keeps write amplification logarithmic.
        """
        (layers, buckets), to_compact = self._state(), {}
        is_compaction_due = any(
            len(seg_layers) > MOST_LAYERS for seg_layers in layers.values()
        )
        for name, seg_layers in layers.items():
            if len(seg_layers) > 1 and any(
                layer.buckets != buckets for layer in seg_layers
            ):
                to_compact[name] = seg_layers
            elif is_compaction_due and 2 * len(seg_layers) > MOST_LAYERS:
                while len(seg_layers) > 2 and seg_layers[0].size > 2 * sum(
                    layer.size for layer in seg_layers[1:]
                ):
                    seg_layers = seg_layers[1:]
                to_compact[name] = seg_layers
        if to_compact:
            # Layers are resolved with one task per bucket, which already matches the write partitioning.
            self._replace(
                to_compact,
                self._resolve(to_compact, buckets).drop("_layer"),
                in_place=True,
            )

    def _resolve(self, layers: Layers, buckets: int) -> DataFrame:
        """Return the latest row per key, including tombstones. Ranks on narrow columns to avoid sorting text."""
        single_layer_df = self._scan(
            {
                name: seg_layers
                for name, seg_layers in layers.items()
                if len(seg_layers) == 1
            }
        )
        multi_layer_segments = {
            name: seg_layers
            for name, seg_layers in layers.items()
            if len(seg_layers) > 1
        }
        if not multi_layer_segments:
            return single_layer_df
        df = self._scan_buckets(multi_layer_segments, buckets)
        winning_layer = F.max(F.struct(*self._order, "_deleted", "_layer"))[
            "_layer"
        ].alias("_winner")
        keys_df = df.groupBy(F.col("_key").alias("_contested")).agg(
            winning_layer, F.count("*").alias("_rivals")
        )
        is_stale = (F.col("_key") == F.col("_contested")) & (
            F.col("_layer") != F.col("_winner")
        )
        return single_layer_df.union(
            df.join(
                keys_df.filter("_rivals > 1").hint("shuffle_hash"),
                is_stale,
                "left_anti",
            )
        )

    def _replace(self, layers: Layers, rows: DataFrame, in_place: bool = False) -> None:
        (folder,), (_, buckets) = self._versions.unused(1), self._state()
        self._commit(
            folder, self._write(rows, folder, buckets, in_place), replaced=layers
        )

    def _write(
        self, rows: DataFrame, folder: str, buckets: int, in_place: bool = False
    ) -> dict[str, Layer]:
        """Write one layer per non-empty segment to a version folder."""
        version = folder.rsplit("/", 1)[1]
        layout = {
            "_layer": F.lit(version),
            "segment": F.col("_segment"),
            "_bucket": bucket_id("_key", buckets),
        }
        output_df = rows.withColumns(layout)
        # Rebalance by segment and bucket, splitting skewed partitions, to write few, evenly sized files.
        clustered_df = (
            output_df if in_place else output_df.hint("rebalance", "segment", "_bucket")
        )
        write_buckets(
            clustered_df.drop("_bucket"), folder, "_key", buckets, ["segment"]
        )
        segment_paths = self._segment_folders(folder)
        return {
            name: Layer(version, buckets, self._files.size(path))
            for name, path in segment_paths.items()
        }

    def _commit(
        self, folder: str, new_layers: dict[str, Layer], replaced: Layers
    ) -> None:
        """Commit a version that appends ``new_layers`` to their segments and removes the ``replaced`` layers."""
        layers, buckets = self._state()
        layers = {
            name: [x for x in seg_layers if x not in replaced.get(name, ())]
            for name, seg_layers in layers.items()
        }
        for name, layer in new_layers.items():
            layers.setdefault(name, []).append(layer)
        total_bytes = sum(x.size for name in new_layers for x in layers[name])
        cores = self._cores()
        target_buckets = max(
            total_bytes // BUCKET_BYTES,
            min(total_bytes // _LEAST_BUCKET_BYTES, cores - 1),
        )
        buckets = max(buckets, min(1 << target_buckets.bit_length(), _MAX_BUCKETS))
        non_empty_segments = {
            name: seg_layers for name, seg_layers in layers.items() if seg_layers
        }
        self._versions.commit(
            folder, {"layers": non_empty_segments, "buckets": buckets}
        )

    def _cores(self) -> int:
        return self._spark.sparkContext.defaultParallelism

    def _segment_folders(self, version_path: str) -> dict[str, str]:
        names = [
            name
            for name in self._files.names(version_path)
            if name.startswith("segment=")
        ]
        return {
            name.removeprefix("segment="): f"{version_path}/{name}" for name in names
        }

    def _state(self) -> tuple[Layers, int]:
        """Return the current layers and the bucket count for new layers."""
        current = self._versions.current()
        return (
            (_parse_layers(current[1]), current[1]["buckets"]) if current else ({}, 1)
        )

    def _folders(self, layers: Layers) -> list[str]:
        return [
            f"{self._versions.path}/{folder}" for folder in _relative_folders(layers)
        ]

    def _scan(self, layers: Layers) -> DataFrame:
        if not layers:
            return empty_dataframe(self._spark, self._stored_schema)
        return self._spark.read.schema(self._stored_schema).parquet(
            *self._folders(layers)
        )

    def _scan_buckets(self, layers: Layers, target_buckets: int) -> DataFrame:
        """Scan with one task per bucket. Mismatched or far too low bucket counts force a shuffle until compacted."""
        buckets, *other_bucket_counts = {
            layer.buckets for seg_layers in layers.values() for layer in seg_layers
        }
        if other_bucket_counts or 2 * buckets < target_buckets:
            return self._scan(layers).repartition(target_buckets, "_key")
        path_glob = f"{self._versions.path}/{{{','.join(_relative_folders(layers))}}}"
        return read_buckets(
            self._spark, path_glob, self._stored_schema, "_key", buckets
        )


def _parse_layers(metadata: dict[str, Any]) -> Layers:
    if "buckets" not in metadata:
        raise ValueError(
            "this table was written without buckets; merge its days into a new one"
        )
    return {
        name: [Layer(*layer) for layer in seg_layers]
        for name, seg_layers in metadata["layers"].items()
    }


def _relative_folders(layers: Layers) -> list[str]:
    return [
        f"{layer.version}/segment={name}"
        for name, seg_layers in layers.items()
        for layer in seg_layers
    ]
