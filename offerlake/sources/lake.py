"""Data lake tables, addressed by zone, name, feed and day under any root that Spark can write to.

Tables are partitioned by day: jobs read only their own partitions, and a rerun overwrites only those.
An overwrite writes to ``<root>/<zone>/<table>/_writes/write=<id>[/feed=<feed>]/fetch_day=<yyyy-MM-dd>`` and
then atomically commits those folders to the table's manifest. This gives snapshot isolation: a reader sees
all of an overwrite or none of it, and keeps the snapshot it started with. Data files are immutable.

Appended rows and files from other tools go directly in ``<table>[/feed=<feed>]/fetch_day=<yyyy-MM-dd>``.
They are read as part of their partition, unless they already existed when it was last overwritten.
"""

from __future__ import annotations

import dataclasses
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import islice
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from offerlake.buckets import TEXT_CODEC
from offerlake.feeds import FEEDS, Feed
from offerlake.files import HadoopFileSystem, Manifest
from offerlake.session import empty_dataframe

Days = Collection[date]


@dataclass(frozen=True)
class LakeTable:
    """A lake table definition. ``columns`` is the data file schema, excluding partition columns."""

    zone: str
    name: str
    columns: str
    per_feed: bool = False
    format: str = "parquet"
    read_options: tuple[tuple[str, str], ...] = ()
    day: str = "fetch_day"

    def as_text(self, whole_files: bool = False) -> LakeTable:
        """Return a definition that reads the same table as text, with one row per line or per file."""
        options = (("wholetext", str(whole_files).lower()),)
        return dataclasses.replace(
            self, columns="value string", format="text", read_options=options
        )

    @property
    def partitions(self) -> list[str]:
        return ["feed", self.day] if self.per_feed else [self.day]

    @property
    def schema(self) -> str:
        return (
            self.columns
            + (", feed string" if self.per_feed else "")
            + f", {self.day} date"
        )

    def part(self, feed: str | None, day: date | None) -> str:
        """Return the partition path suffix for a feed, a day or both."""
        return (f"/feed={feed}" if feed else "") + (
            f"/{self.day}={day.isoformat()}" if day else ""
        )


_OFFER_FIELDS = """
    record_id bigint, source_id bigint, date timestamp, name string, location string,
    tags array<string>, company string, content string, _id string, description string"""
_RESPONSE_FIELDS = "response_id bigint, fetched_at timestamp, page_no int, status int"
_RATING_STATS_FIELDS = (
    "avg_rating double, max_rating double, min_rating double, count_rating bigint"
)

PAGE_LOG = LakeTable(
    "raw", "page_log", f"{_RESPONSE_FIELDS}, body string", per_feed=True
)
REJECTED_RESPONSES = LakeTable(
    "raw", "rejected_answers", f"{_RESPONSE_FIELDS}, problem string", per_feed=True
)
RAW_OFFERS = LakeTable(
    "raw",
    "job",
    "_record_id bigint, _response_id bigint, _offer string",
    per_feed=True,
    format="json",
)
FORMATTED_OFFERS = LakeTable("formatted", "job", _OFFER_FIELDS, per_feed=True)
RATINGS = LakeTable(
    "formatted", "ratings", "tconst string, average_rating double, num_votes bigint"
)
COMBINED_OFFERS = LakeTable(
    "combined", "job", f"feed string, {_OFFER_FIELDS}, prediction double"
)
RATING_STATISTICS = LakeTable("usage", "job_statistics", _RATING_STATS_FIELDS)
TOP_RATED = LakeTable(
    "usage", "job_top10", "rank int, tconst string, average_rating double"
)
BULK_FILES = LakeTable("export", "job_bulk", "value string", format="text")
ARCHIVED_OFFERS = LakeTable("archive", "job", COMBINED_OFFERS.schema, day="expired_on")
BULK_DELETES = LakeTable(
    "export", "job_deletes", "value string", format="text", day="expired_on"
)

TABLES = {
    f"{table.zone}/{table.name}": table
    for table in (
        *(
            PAGE_LOG,
            REJECTED_RESPONSES,
            RAW_OFFERS,
            FORMATTED_OFFERS,
            RATINGS,
            COMBINED_OFFERS,
        ),
        *(RATING_STATISTICS, TOP_RATED, BULK_FILES, ARCHIVED_OFFERS, BULK_DELETES),
    )
}


@dataclass(frozen=True)
class WriteResult:
    """The row count and day partitions produced by a write."""

    rows: int
    days: list[date]


class Lake:
    """Reads and writes the day-partitioned tables under one root."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = HadoopFileSystem(spark)

    def path(
        self, table: LakeTable, feed: str | None = None, day: date | None = None
    ) -> str:
        """Return a table's path, or the partition path that holds the appended files for a feed or day."""
        return f"{self.root}/{table.zone}/{table.name}{table.part(feed, day)}"

    def stored_days(
        self, table: LakeTable, feeds: Sequence[Feed] = FEEDS
    ) -> list[date]:
        """Return the days that have been written, including empty partitions."""
        partitions = [
            *self._manifest(table).read(),
            *self._appended_parts(table, feeds),
        ]
        return sorted(
            {
                _parse_partition_day(part)
                for part in _filter_partitions(partitions, table, None, feeds)
            }
        )

    def folders(
        self, table: LakeTable, days: Days | None = None, feeds: Sequence[Feed] = FEEDS
    ) -> list[str]:
        """Return the current folders and files for the given days. External tools should read only these paths."""
        return [
            path
            for paths in self._snapshot(table, days, feeds).values()
            for path in paths
        ]

    def expired_folders(self, table: LakeTable, versions_kept: int = 2) -> list[str]:
        """Return the replaced folders unreferenced by the last ``versions_kept`` manifests, which can be deleted."""
        snapshots = (
            set(self._written(table, manifest, manifest))
            for manifest in self._manifest(table).history()
        )
        referenced = set().union(*islice(snapshots, max(1, versions_kept)))
        return sorted(filter(self._files.exists, set().union(*snapshots) - referenced))

    def read(
        self, table: LakeTable, days: Days | None = None, feeds: Sequence[Feed] = FEEDS
    ) -> DataFrame:
        """Read the current snapshot of the given days (default: all). Missing partitions yield no rows."""

        def scan(paths: list[str], **options: str) -> DataFrame:
            df = self.spark.read.load(
                paths, table.format, table.schema, **dict(table.read_options), **options
            )
            return df.drop("write")

        if self._is_streamed(table):
            return _filter_rows(scan([self.path(table)]), table, days, feeds)
        scans = [
            scan(paths, basePath=base)
            for base, paths in self._snapshot(table, days, feeds).items()
            if paths
        ]
        return (
            reduce(DataFrame.union, scans)
            if scans
            else empty_dataframe(self.spark, table.schema)
        )

    def replace(
        self,
        table: LakeTable,
        rows: DataFrame,
        days: Days | None = None,
        feeds: Sequence[Feed] = FEEDS,
    ) -> WriteResult:
        """Atomically overwrite the partitions for ``days``, or by default the partitions present in ``rows``.

        A requested day with no rows is truncated. ``rows`` may be derived from the partitions being overwritten,
        and jobs that overwrite other days or feeds of the table may run concurrently.
        """
        if self._is_streamed(table):
            raise ValueError(
                f"{self.path(table)} is kept by a stream; give batch jobs their own lake root"
            )
        feed = F.col("feed") if table.per_feed else F.lit(None).cast("string")
        observation = Observation()
        write_id = f"w{uuid.uuid4().hex}"
        df = _filter_rows(rows, table, days, feeds).observe(
            observation,
            F.count("*").alias("rows"),
            F.collect_set(F.struct(feed, F.col(table.day).cast("string"))).alias(
                "folders"
            ),
        )
        writer = (
            df.write.format(table.format)
            .options(ignoreNullFields="false")
            .partitionBy(*table.partitions)
        )
        codec_options = {"compression": TEXT_CODEC} if table.format == "parquet" else {}
        writer.save(f"{self.path(table)}/_writes/write={write_id}", **codec_options)

        metrics = observation.get
        manifest = self._manifest(table)
        appended = self._appended_parts(table, feeds)
        written = {
            table.part(name, date.fromisoformat(day))
            for name, day in metrics["folders"]
        }
        stale = (
            []
            if days is None
            else _filter_partitions([*manifest.read(), *appended], table, days, feeds)
        )
        entries = {
            part: {"write": write_id if part in written else None, "hides": {}}
            for part in {*written, *stale}
        }
        for part in entries.keys() & appended:
            entries[part]["hides"] = self._files.stamps(self.path(table) + part)
        manifest.update(entries)
        return WriteResult(
            metrics["rows"], sorted(set(map(_parse_partition_day, written)))
        )

    def append(self, table: LakeTable, rows: DataFrame) -> None:
        """Append rows to their day partitions."""
        rows.write.format(table.format).mode("append").partitionBy(
            *table.partitions
        ).save(self.path(table))

    def append_stream(self, table: LakeTable, rows: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends each row to its day partition exactly once."""
        writer = rows.writeStream.format(table.format).partitionBy(*table.partitions)
        return writer.option("path", self.path(table))

    def _manifest(self, table: LakeTable) -> Manifest:
        return Manifest(self.spark, f"{self.path(table)}/_manifests")

    def _snapshot(
        self, table: LakeTable, days: Days | None, feeds: Sequence[Feed]
    ) -> dict[str, list[str]]:
        """Return the current paths for the given days, grouped by the base path for partition discovery."""
        manifest = self._manifest(table).read()
        appended = []
        for part in _filter_partitions(
            self._appended_parts(table, feeds), table, days, feeds
        ):
            folder, superseded = self.path(table) + part, manifest.get(part, {}).get(
                "hides"
            )
            if superseded:
                stamps = self._files.stamps(folder)
                appended += [
                    f"{folder}/{name}"
                    for name in sorted(stamps)
                    if stamps[name] != superseded.get(name)
                ]
            else:
                appended.append(folder)
        written = self._written(
            table, manifest, _filter_partitions(manifest, table, days, feeds)
        )
        return {f"{self.path(table)}/_writes": written, self.path(table): appended}

    def _written(
        self, table: LakeTable, manifest: dict[str, Any], partitions: Collection[str]
    ) -> list[str]:
        writes = ((manifest[part]["write"], part) for part in partitions)
        return [
            f"{self.path(table)}/_writes/write={write_id}{part}"
            for write_id, part in writes
            if write_id
        ]

    def _appended_parts(self, table: LakeTable, feeds: Sequence[Feed]) -> set[str]:
        parents = (
            [table.part(feed.name, None) for feed in feeds] if table.per_feed else [""]
        )
        entries = (
            (parent, name)
            for parent in parents
            for name in self._files.names(self.path(table) + parent)
        )
        return {
            f"{parent}/{name}"
            for parent, name in entries
            if name.startswith(f"{table.day}=")
        }

    def _is_streamed(self, table: LakeTable) -> bool:
        """Check for a streaming sink's metadata log, which readers must use to find the committed files."""
        return self._files.exists(f"{self.path(table)}/_spark_metadata")


def collect_fetch_days(rows: DataFrame) -> list[date]:
    """Return the sorted distinct fetch days. With one value per day, the result is small enough to collect."""
    return sorted(day for (day,) in rows.select("fetch_day").distinct().collect())


def _parse_partition_day(part: str) -> date:
    return date.fromisoformat(part.rpartition("=")[2])


def _filter_partitions(
    parts: Collection[str], table: LakeTable, days: Days | None, feeds: Sequence[Feed]
) -> list[str]:
    """Return the sorted partition suffixes that match the given days and feeds."""
    prefixes = (
        tuple(f"{table.part(feed.name, None)}/" for feed in feeds)
        if table.per_feed
        else ""
    )
    return sorted(
        part
        for part in parts
        if part.startswith(prefixes)
        and (days is None or _parse_partition_day(part) in days)
    )


def _filter_rows(
    rows: DataFrame, table: LakeTable, days: Days | None, feeds: Sequence[Feed]
) -> DataFrame:
    if table.per_feed:
        rows = rows.filter(F.col("feed").isin([feed.name for feed in feeds]))
    return rows if days is None else rows.filter(F.col(table.day).isin(list(days)))
