"""Tests for the search table and bulk export. The endpoint and credentials are fake."""

import io
import json
import shutil
import time
import urllib.error
import uuid
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from offerlake.files import HadoopFileSystem
from offerlake.jobs.daily import export_offers, index_offers
from offerlake.operators.offers import INGESTION_ORDER, get_latest_offers
from offerlake.plans import dataflow, inputs
from offerlake.scratch import materialize
from offerlake.session import settings
from offerlake.sources import bulk_sink, keyed_table, search
from offerlake.sources.lake import BULK_FILES, collect_fetch_days
from offerlake.sources.search import (
    DOCUMENT_FIELDS,
    BulkEndpoint,
    search_table,
    send_bulk,
)
from tests.support import get_physical_plan, collect_dicts, collect_tuples


@pytest.fixture(scope="module")
def offers(spark, awkward_dir):
    """Return offers with their ingestion position encoded in ``content``."""
    return materialize(
        inputs.offers(spark, awkward_dir).withColumn(
            "content", F.concat_ws(" ", *INGESTION_ORDER)
        )
    )


def read_stored_rows(spark, path, reference_df):
    return collect_tuples(search_table(spark, path).read(), *reference_df.columns)


def parse_landing_positions(lines):
    """Yield the offer ID and ingestion position of each action/document pair, in input order."""
    for action, document in zip(lines[::2], lines[1::2], strict=True):
        day, feed, record_id = json.loads(document)["content"].split()
        yield json.loads(action)["index"].get("_id"), (day, feed, int(record_id))


def assert_each_id_in_landing_order(lines, offers_df):
    positions_by_id = {}
    for offer_id, position in parse_landing_positions(lines):
        positions_by_id.setdefault(offer_id, []).append(position)
    assert sum(map(len, positions_by_id.values())) == offers_df.count()
    assert all(
        positions == sorted(set(positions))
        for offer_id, positions in positions_by_id.items()
        if offer_id
    )


@pytest.mark.parametrize("bucket_bytes", [20_000, keyed_table.BUCKET_BYTES])
def test_indexing_is_idempotent_and_order_independent(
    spark, offers, tmp_path, monkeypatch, bucket_bytes
):
    monkeypatch.setattr(keyed_table, "BUCKET_BYTES", bucket_bytes)
    days = collect_fetch_days(offers)
    for batch_days in [days[3:], days[:1], days[1:4], days[:1]]:
        batch_df = offers.filter(F.col("fetch_day").isin(batch_days))
        assert index_offers(batch_df, str(tmp_path)) == batch_df.count()
    assert read_stored_rows(spark, str(tmp_path), offers) == collect_tuples(
        get_latest_offers(offers)
    )


def make_versioned_table(spark, path):
    schema = "id bigint, turn int, value string"
    segment = (F.col("id") % 2).cast("string")
    return keyed_table.KeyedTable(
        spark, str(path), schema, key=F.col("id"), order=["turn"], segment=segment
    )


def make_version_df(spark, num_rows, version):
    return spark.range(num_rows).withColumns(
        {"turn": F.lit(version), "value": F.md5(F.col("id").cast("string"))}
    )


def test_bucket_count_grows_with_table_and_layered_read_avoids_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "BUCKET_BYTES", 40_000)
    table = make_versioned_table(spark, tmp_path / "it's here")
    table.merge(make_version_df(spark, 3_000, 1))
    with monkeypatch.context() as patch:
        patch.setattr(table, "_compact", lambda: None)
        table.merge(make_version_df(spark, 500, 2))
    assert collect_tuples(table.read().groupBy("turn").count()) == [
        (1, 2_500),
        (2, 500),
    ]
    table.merge(make_version_df(spark, 1_000, 0))
    table.merge(make_version_df(spark, 100, 3))

    df = table.read()
    assert collect_tuples(df.groupBy("turn").count()) == [
        (1, 2_500),
        (2, 400),
        (3, 100),
    ]
    assert len(table.live_folders()) == 4 and df.rdd.getNumPartitions() >= 4
    assert "Exchange" not in get_physical_plan(
        df
    ) and "Bucketed: true" in get_physical_plan(df)


def test_concurrent_batch_writes_match_sequential_merges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "MOST_LAYERS", 3)
    sizes = [12, 9, 0, 7, 5, 3, 1]
    conf_key = "spark.sql.hive.manageFilesourcePartitions"
    batches = [
        make_version_df(spark, size, 1).withColumn("value", F.lit(str(size)))
        for size in sizes
    ]
    concurrent_table = make_versioned_table(spark, tmp_path / "together")
    sequential_table = make_versioned_table(spark, tmp_path / "singly")
    assert concurrent_table.merge_each([]) == [] and concurrent_table.segments() == []
    assert (
        concurrent_table.merge_each(batches)
        == [sequential_table.merge(batch_df) for batch_df in batches]
        == sizes
    )

    expected = [
        (key, 1, str(min(size for size in sizes if size > key))) for key in range(12)
    ]
    assert (
        collect_tuples(concurrent_table.read())
        == collect_tuples(sequential_table.read())
        == expected
    )
    layers = [
        [Path(folder).parts[-2:] for folder in table.live_folders()]
        for table in (concurrent_table, sequential_table)
    ]
    assert layers[0] == layers[1] and spark.conf.get(conf_key) == "true"


def test_merge_each_commits_only_batches_before_failure(spark, tmp_path):
    table = make_versioned_table(spark, tmp_path)
    batches = [make_version_df(spark, 4 - version, version) for version in range(3)]
    failing_df = batches[1].withColumn("value", F.raise_error("unreadable day"))
    with pytest.raises(Exception, match="unreadable day"):
        table.merge_each([batches[0], failing_df, batches[2]])
    assert collect_tuples(table.read(), "turn") == [(0,)] * 4
    table.merge_each(batches[1:])
    assert collect_tuples(table.read(), "id", "turn") == [
        (0, 2),
        (1, 2),
        (2, 1),
        (3, 0),
    ]


def test_oversized_buckets_fall_back_to_non_bucketed_scan(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "BUCKET_BYTES", 40_000)
    table = make_versioned_table(spark, tmp_path)
    monkeypatch.setattr(table, "_compact", lambda: None)
    table.merge_each(
        [
            make_version_df(spark, 2, 0),
            make_version_df(spark, 3_000, 1),
            make_version_df(spark, 2_000, 2),
        ]
    )
    assert "Bucketed: true" not in get_physical_plan(table.read())
    assert collect_tuples(table.read().groupBy("turn").count()) == [
        (1, 1_000),
        (2, 2_000),
    ]


def test_deleted_key_is_restored_only_by_newer_version(spark, tmp_path):
    table = make_versioned_table(spark, tmp_path)
    table.merge(make_version_df(spark, 4, 1))
    assert (
        table.merge(make_version_df(spark, 0, 1), deleted=table.read().filter("id < 3"))
        == 0
    )
    table.update(table.read().withColumn("value", F.lit("updated")))
    assert collect_tuples(table.read()) == [(3, 1, "updated")] and len(
        table.live_folders()
    ) == len(table.segments())
    table.merge(make_version_df(spark, 3, 1).union(make_version_df(spark, 1, 2)))
    assert collect_tuples(table.read(), "id", "turn") == [(0, 2), (3, 1)]


def test_reindexing_overwrites_existing_values(spark, offers, tmp_path):
    index_offers(offers.withColumn("prediction", F.lit(1.0)), str(tmp_path))
    index_offers(offers.withColumn("prediction", F.lit(2.0)), str(tmp_path))
    assert set(
        collect_tuples(search_table(spark, str(tmp_path)).read(), "prediction")
    ) == {(2.0,)}


def test_merge_writes_only_incoming_batch(spark, offers, tmp_path):
    table = search_table(spark, str(tmp_path))
    table.merge(offers)
    folders_before = set(table.live_folders())
    assert (
        table.merge(
            offers.filter(F.col("_id").startswith("202403")).orderBy("_id").limit(1)
        )
        == 1
    )
    assert (
        table.merge(offers.limit(0))
        == table.merge(offers.filter("record_id % 2 = 5"))
        == 0
    )
    (new_folder,) = set(table.live_folders()) - folders_before
    assert (
        folders_before < set(table.live_folders())
        and new_folder == f"{tmp_path}/v000002/segment=2024"
    )
    assert spark.read.parquet(new_folder).count() == 1
    assert read_stored_rows(spark, str(tmp_path), offers) == collect_tuples(
        get_latest_offers(offers)
    )


def test_layers_are_compacted_and_expired_versions_can_be_deleted(
    spark, offers, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MOST_LAYERS", 2)
    table = search_table(spark, str(tmp_path))
    for prediction in range(4):
        table.merge(offers.withColumn("prediction", F.lit(prediction)))
    assert len(table.live_folders()) <= 2 * len(table.segments())

    expired = table.expired_folders(versions_kept=1)
    assert f"{tmp_path}/v000001" in expired
    for folder in expired:
        shutil.rmtree(folder)
    assert table.expired_folders(versions_kept=1) == []
    assert read_stored_rows(spark, str(tmp_path), offers) == collect_tuples(
        get_latest_offers(offers)
    )
    assert set(collect_tuples(table.read(), "prediction")) == {(3.0,)}


def test_large_segment_is_not_rewritten_for_small_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "MOST_LAYERS", 2)
    schema = "id bigint, value string"
    table = keyed_table.KeyedTable(
        spark,
        str(tmp_path),
        schema,
        key=F.col("id"),
        order=["id"],
        segment=F.lit("all"),
    )
    table.merge(
        spark.range(5_000).withColumn("value", F.md5(F.col("id").cast("string")))
    )
    for value in "abc":
        table.merge(spark.range(1).withColumn("value", F.lit(value)))
    assert (
        f"{tmp_path}/v000001/segment=all" in table.live_folders()
        and len(table.live_folders()) == 2
    )
    assert table.read().count() == 5_000 and collect_tuples(
        table.read().filter("id = 0")
    ) == [(0, "c")]


def test_interrupted_merge_preserves_previous_version(
    spark, offers, tmp_path, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    first_day_df = offers.filter(F.col("fetch_day") == date(2024, 3, 4))
    index_offers(first_day_df, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(HadoopFileSystem, "publish_json", raise_interrupt)
        index_offers(offers, str(tmp_path))
    assert read_stored_rows(spark, str(tmp_path), offers) == collect_tuples(
        get_latest_offers(first_day_df)
    )
    index_offers(offers, str(tmp_path))
    assert read_stored_rows(spark, str(tmp_path), offers) == collect_tuples(
        get_latest_offers(offers)
    )


def test_exported_documents_match_source_offers(spark, data_dir):
    combined_rows = collect_dicts(dataflow.combine_and_score_offers(spark, data_dir))
    offers_by_key = {(row["feed"], row["record_id"]): row for row in combined_rows}
    exported_rows = collect_dicts(dataflow.export_search_bulk(spark, data_dir))
    assert len(exported_rows) == len(offers_by_key)
    for row in exported_rows:
        offer, document = offers_by_key[row["feed"], row["record_id"]], json.loads(
            row["document"]
        )
        if document["date"]:
            document["date"] = datetime.fromisoformat(
                document["date"].removesuffix("Z")
            )
        assert document == {
            field: offer[field] for field in [*DOCUMENT_FIELDS, "prediction"]
        }
        assert row["prediction"] == offer["prediction"]
        assert (row["prediction"] is None) == (offer["description"] is None)
        assert "\n" not in row["document"]
        id_fragment = f',"_id":"{offer["_id"]}"' if offer["_id"] else ""
        assert row["action"] == '{"index":{"_index":"jobs"' + id_fragment + "}}"


def test_bulk_files_keep_ingestion_order_per_id_and_rerun_overwrites_partitions(
    spark, lake, offers
):
    def read_bulk_lines():
        files = [
            file
            for folder in lake.folders(BULK_FILES)
            for file in sorted(Path(folder).glob("part-*"))
        ]
        return [line for file in files for line in file.read_text().splitlines()]

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert export_offers(lake, offers) == offers.count()
    assert_each_id_in_landing_order(read_bulk_lines(), offers)

    first_day, second_day = collect_fetch_days(offers)[:2]
    export_offers(
        lake, offers.filter(F.col("fetch_day") == second_day), [first_day, second_day]
    )
    assert_each_id_in_landing_order(
        read_bulk_lines(), offers.filter(F.col("fetch_day") != first_day)
    )


def test_send_bulk_delivers_latest_document_per_id_in_batches(offers, tmp_path):
    index_dir = tmp_path / "jobs"

    class FolderSender:
        """Fake sender that writes request bodies to files. Fails unless the index folder is created first."""

        def create_index(self, name):
            index_dir.with_name(name).mkdir()
            return True

        def __call__(self, body):
            (index_dir / f"{time.monotonic_ns():020d}-{uuid.uuid4().hex}").write_text(
                body
            )

    delivered_count = send_bulk(
        offers, FolderSender(), batch_bytes=2_000, connections=3
    )
    bodies = [file.read_text() for file in sorted(index_dir.iterdir())]
    assert len(bodies) > 10 and all(body.endswith("\n") for body in bodies)
    latest_rows = collect_tuples(get_latest_offers(offers), "_id", *INGESTION_ORDER)
    expected = Counter(
        (offer_id, (day.isoformat(), feed, record_id))
        for offer_id, day, feed, record_id in latest_rows
    )
    assert Counter(
        parse_landing_positions("".join(bodies).splitlines())
    ) == expected and delivered_count == len(latest_rows)


def test_request_bodies_are_split_by_byte_size_across_arrow_batches():
    batches = (
        pa.record_batch([pa.array(entries, pa.string())], ["entry"])
        for entries in (["é"], [], ["ab", "long", "c"])
    )
    assert list(bulk_sink.iter_request_bodies(batches, 4)) == [
        ("éab", 2),
        ("long", 1),
        ("c", 1),
    ]


def test_failed_bulk_request_fails_export(lake, offers):
    def open_url(request, timeout):
        if request.method == "POST":
            raise ConnectionError("the index is down")
        return io.BytesIO()

    with pytest.raises(Exception, match="the index is down") as exc_info:
        export_offers(
            lake,
            offers,
            sender=BulkEndpoint("https://search.example/_bulk", open_url=open_url),
        )
    assert "had delivered 0 entries" in exc_info.value.__notes__[-1]


def test_endpoint_uses_basic_auth_and_raises_on_rejected_documents(monkeypatch):
    responses = [
        {"errors": False},
        {"errors": True, "items": [{"index": {}}, {"index": {"error": "bad date"}}]},
    ]

    def open_url(request, timeout):
        assert request.data == "é\n".encode() and request.unredirected_hdrs == {
            "Authorization": "Basic dTpw"
        }
        return io.BytesIO(json.dumps(responses.pop(0)).encode())

    monkeypatch.setenv(search.USER_ENV_VAR, "u")
    monkeypatch.setenv(search.PASSWORD_ENV_VAR, "p")
    endpoint = BulkEndpoint("https://search.example/_bulk", open_url=open_url)
    endpoint("é\n")
    with pytest.raises(
        RuntimeError, match="1 documents were rejected, the first with bad date"
    ):
        endpoint("é\n")


def test_index_is_created_only_if_missing():
    requests = []

    def open_url(request, timeout):
        requests.append((request.method, request.full_url))
        if len(requests) == 1:
            raise urllib.error.HTTPError(
                request.full_url, 404, "no such index", {}, io.BytesIO()
            )
        return io.BytesIO()

    endpoint = BulkEndpoint("https://search.example/_bulk", open_url=open_url)
    assert [endpoint.create_index(), endpoint.create_index()] == [True, False]
    assert requests == [
        (method, "https://search.example/jobs") for method in ("HEAD", "PUT", "HEAD")
    ]
