"""Tests for atomic overwrites of daily lake partitions."""

import json
import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from offerlake.feeds import FLAT
from offerlake.files import HadoopFileSystem
from offerlake.session import run_concurrently
from offerlake.sources.lake import RATINGS, RAW_OFFERS
from tests.support import make_df, collect_tuples

DAYS = [date(2024, 3, day) for day in (1, 2, 3)]


def make_ratings_df(spark, code, days=DAYS):
    return make_df(spark, RATINGS.schema, [(code, 1.0, 1, day) for day in days])


def collect_codes(df):
    return [code for _, code in collect_tuples(df, "fetch_day", "tconst")]


def test_interrupted_overwrite_preserves_all_existing_partitions(
    spark, lake, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    lake.replace(RATINGS, make_ratings_df(spark, "old"))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(HadoopFileSystem, "publish_json", raise_interrupt)
        lake.replace(RATINGS, make_ratings_df(spark, "new", DAYS[1:]), DAYS)
    assert collect_codes(lake.read(RATINGS)) == ["old"] * 3
    lake.replace(RATINGS, make_ratings_df(spark, "new", DAYS[1:]), DAYS)
    assert (
        collect_codes(lake.read(RATINGS)) == ["new"] * 2
        and lake.stored_days(RATINGS) == DAYS
    )


def test_reader_snapshot_is_isolated_from_overwrites(spark, lake):
    lake.replace(RATINGS, make_ratings_df(spark, "old"))
    snapshot_df = lake.read(RATINGS)
    replaced_dirs = lake.folders(RATINGS, DAYS[:2])
    lake.replace(RATINGS, snapshot_df.withColumn("tconst", F.upper("tconst")), DAYS[:2])
    assert collect_codes(snapshot_df) == ["old"] * 3

    assert (
        lake.expired_folders(RATINGS) == []
        and lake.expired_folders(RATINGS, versions_kept=1) == replaced_dirs
    )
    for partition_dir in replaced_dirs:
        shutil.rmtree(partition_dir)
    assert (
        collect_codes(lake.read(RATINGS)) == ["OLD", "OLD", "old"]
        and lake.expired_folders(RATINGS, 1) == []
    )


def test_concurrent_writes_to_different_partitions_do_not_lose_data(spark, lake):
    run_concurrently(
        spark,
        lambda day: lake.replace(
            RATINGS, make_ratings_df(spark, str(day.day), [day]), [day]
        ),
        DAYS,
    )
    assert collect_codes(lake.read(RATINGS)) == ["1", "2", "3"]


def test_overwrite_supersedes_existing_files_but_not_later_writes(spark, lake):
    def write_raw_file(name, text):
        partition_dir.mkdir(parents=True, exist_ok=True)
        (partition_dir / name).write_text(json.dumps({"_offer": text}))

    partition_dir = Path(lake.path(RAW_OFFERS, FLAT.name, DAYS[0]))
    write_raw_file("first.json", "hidden")
    write_raw_file("second.json", "hidden")
    lake.replace(
        RAW_OFFERS,
        make_df(spark, RAW_OFFERS.schema, [(1, 1, "replaced", FLAT.name, DAYS[0])]),
    )
    write_raw_file("second.json", "written anew")
    write_raw_file("third.json", "added")
    assert collect_tuples(lake.read(RAW_OFFERS), "_offer") == [
        ("added",),
        ("replaced",),
        ("written anew",),
    ]
