"""Tests for the shuffle and write costs of stored tables. Test data is synthetic."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from offerlake.sources import keyed_table
from offerlake.sources.history import OfferHistory
from offerlake.sources.lake import BULK_FILES, COMBINED_OFFERS
from offerlake.sources.search import write_bulk_files
from tests.support import get_physical_plan, collect_tuples
from tests.test_search import make_versioned_table, make_version_df


def make_offers_df(spark, num_rows):
    """Build offers for a single fetch day, where only the first four share an ID."""
    return spark.range(num_rows).select(
        F.lit("flat").alias("feed"),
        F.col("id").alias("record_id"),
        F.lit(date(2024, 3, 4)).alias("fetch_day"),
        F.concat(F.lit("2024"), F.greatest("id", F.lit(3))).alias("_id"),
        *(
            F.col("id").cast("string").alias(name)
            for name in ("name", "location", "company", "content", "description")
        ),
        F.lit(None).cast("timestamp").alias("date"),
        F.array(F.lit("sql")).alias("tags"),
    )


def capture_write_plans(monkeypatch):
    """Return a list that collects the physical plan of each subsequent layer write."""
    plans = []
    original_write = keyed_table.write_buckets

    def capture_and_write(df, *args):
        plans.append(get_physical_plan(df))
        original_write(df, *args)

    monkeypatch.setattr(keyed_table, "write_buckets", capture_and_write)
    return plans


def test_zones_and_layers_use_zstd_compression(spark, lake, tmp_path):
    lake.replace(COMBINED_OFFERS, make_offers_df(spark, 10))
    make_versioned_table(spark, tmp_path / "table").merge(make_version_df(spark, 10, 1))
    files = Path(tmp_path).rglob("*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}


def test_compaction_avoids_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "MOST_LAYERS", 1)
    table = make_versioned_table(spark, tmp_path)
    plans = capture_write_plans(monkeypatch)
    table.merge_each([make_version_df(spark, 6, 1), make_version_df(spark, 4, 2)])
    assert len(plans) == 3 and "Exchange" not in plans[-1]
    assert collect_tuples(table.read().groupBy("turn").count()) == [(1, 2), (2, 4)]


def test_bucketed_scan_of_small_table_uses_all_cores(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "_LEAST_BUCKET_BYTES", 100)
    table = make_versioned_table(spark, tmp_path)
    num_cores = spark.sparkContext.defaultParallelism
    for version in range(3):
        table.merge(make_version_df(spark, 2_000, version))
    df = table.read()
    assert (
        "Bucketed: true" in get_physical_plan(df)
        and num_cores <= df.rdd.getNumPartitions() < 2 * num_cores
    )
    assert collect_tuples(df.groupBy("turn").count()) == [(2, 2_000)]


def test_history_backfill_shuffles_content_only_once(spark, tmp_path, monkeypatch):
    history = OfferHistory(spark, str(tmp_path))
    plans = capture_write_plans(monkeypatch)
    assert history.merge(make_offers_df(spark, 10)) == 10
    assert plans[0].count("Exchange") == 1
    assert collect_tuples(history.versions(), "content") == [
        (str(record_id),) for record_id in range(3, 10)
    ]


def test_bulk_export_shuffles_only_offers_with_duplicate_ids(spark, lake):
    offers_df = (
        make_offers_df(spark, 50).coalesce(1).sortWithinPartitions(F.desc("record_id"))
    )
    assert write_bulk_files(lake, offers_df).rows == 50
    files = [
        file
        for folder in lake.folders(BULK_FILES)
        for file in sorted(Path(folder).glob("part-*"))
    ]
    unshuffled, *shuffled = (
        [json.loads(line)["name"] for line in file.read_text().splitlines()[1::2]]
        for file in files
    )
    assert unshuffled == [str(record_id) for record_id in range(4, 50)] and sum(
        shuffled, []
    ) == ["0", "1", "2", "3"]
