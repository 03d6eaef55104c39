"""Tests for the core operators, including code paths used only for large inputs."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerlake import scratch
from offerlake.operators import labels, lookup
from offerlake.operators.components import connected_components
from offerlake.operators.distributions import density_curves, histogram
from offerlake.operators.ranking import with_row_index, with_running_total
from offerlake.session import settings
from tests import brute_force
from tests.support import make_df, collect_dicts, collect_tuples

NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_line_numbers_df(spark, count):
    return (
        spark.range(count)
        .select((F.col("id") * F.col("id") * 7 - 50).alias("line_no"))
        .repartition(5)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_lookup_join_results_match_with_and_without_broadcast(
    spark, monkeypatch, how, broadcast_rows
):
    monkeypatch.setattr(lookup, "HEAVY_KEYS", 2)
    values = {"hot": 1, None: 2, "a": 3, "b": 4, "unused": 5}
    keys = ["hot"] * 40 + [None] * 9 + ["a", "a", "b", "unknown"]
    table = lookup.Lookup(
        make_df(spark, "key string, value int", values.items()), ["key"], broadcast_rows
    )
    joined_df = table.attach(
        make_df(spark, "name string", [(key,) for key in keys]), ["name"], how
    )
    assert table.is_small == bool(broadcast_rows)
    assert Counter(collect_tuples(joined_df)) == Counter(
        (k, values.get(k)) for k in keys if k in values or how == "left"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skewed_key_is_split_across_tasks_when_row_exceeds_broadcast_limit(
    spark, monkeypatch, how
):
    monkeypatch.setattr(lookup, "HEAVY_KEYS", 3)
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", 0)
    values = {1: "hot", None: "null", 3: "light"}
    keys = [1] * 40 + [None] * 9 + [2] * 5 + [3, 4]
    table = lookup.Lookup(
        make_df(spark, "key bigint, value string", values.items()), ["key"]
    )
    facts_df = spark.range(0, len(keys), 1, 14).select(
        F.lit(keys)[F.col("id")].alias("key")
    )
    with settings(spark, NO_COALESCE_CONFIG):
        joined_rows = collect_tuples(
            table.attach(facts_df, how=how).withColumn("task", F.spark_partition_id())
        )
    expected = [
        (key, values.get(key)) for key in keys if key in values or how == "left"
    ]
    assert Counter(row[:2] for row in joined_rows) == Counter(expected)
    assert len({task for key, _, task in joined_rows if key == 1}) >= 3


def test_large_lookup_handles_empty_fact_table(spark):
    table = lookup.Lookup(
        make_df(spark, "key string, value int", [("a", 1)]), ["key"], broadcast_rows=0
    )
    joined_df = table.attach(make_df(spark, "key string", []), how="left")
    assert joined_df.columns == ["key", "value"] and joined_df.isEmpty()


def test_row_index_is_contiguous_across_range_partitions(spark):
    with settings(spark, NO_COALESCE_CONFIG):
        indexed_df, row_count = with_row_index(
            make_line_numbers_df(spark, 500), ["line_no"]
        )
    assert row_count == 500
    assert collect_tuples(indexed_df) == [
        (index * index * 7 - 50, index) for index in range(500)
    ]


def test_running_totals_continue_across_range_partitions(spark):
    rows = [
        (group, step, step % 4 + 1)
        for group, size in [("a", 300), (None, 40), ("c", 1)]
        for step in range(size)
    ]
    with settings(spark, NO_COALESCE_CONFIG):
        totals = collect_dicts(
            with_running_total(
                make_df(spark, "g string, step int, w int", rows), ["g"], ["step"], "w"
            )
        )
    assert len(totals) == len(rows)
    for row in totals:
        weights = [weight for group, _, weight in rows if group == row["g"]]
        assert (row["before"], row["total"]) == (
            sum(weights[: row["step"]]),
            sum(weights),
        )


@pytest.mark.parametrize(("pairs", "chunks"), [(0, 0), (49, 0), (50, 1), (120, 2)])
def test_chunk_by_size_drops_incomplete_chunks(spark, pairs, chunks):
    chunked_df, chunk_count = labels.chunk_by_size(make_line_numbers_df(spark, pairs))
    assert chunk_count == chunks
    assert collect_tuples(chunked_df, "chunk", "position") == [
        divmod(index, 50) for index in range(50 * chunks)
    ]


@pytest.mark.parametrize("pairs", [3, 100])
def test_chunk_by_count_distributes_all_pairs_evenly(spark, pairs):
    chunked_df, nonempty_chunks = labels.chunk_by_count(
        make_line_numbers_df(spark, pairs), 14
    )
    expected = [14 * index // pairs for index in range(pairs)]
    assert [chunk for _, chunk in collect_tuples(chunked_df)] == expected
    assert nonempty_chunks == sorted(set(expected))


def test_holdout_split_depends_on_seed_not_partitioning(spark):
    def collect_holdout(df, seed=labels.SEED):
        return collect_tuples(df.filter(labels.is_held_out(seed=seed)))

    df = make_line_numbers_df(spark, 10_000)
    assert (
        collect_holdout(df)
        == collect_holdout(df.orderBy(F.desc("line_no")).coalesce(1))
        != collect_holdout(df, seed=1)
    )
    assert abs(len(collect_holdout(df)) - 2_000) <= 200


def test_connected_components_are_exact_for_long_chains_and_stars(spark):
    nodes = [f"n{index}" for index in range(260)]
    random.Random(1).shuffle(nodes)
    chain = nodes[:120]
    star = nodes[120:240]
    pairs = nodes[240:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(pairs[::2], pairs[1::2]),
    ]
    edges += [(b, a) for a, b in edges[:20]] + [("alone", "alone")]

    nodes_by_component = {}
    for node, component in collect_tuples(
        connected_components(make_df(spark, "a string, b string", edges))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    expected = [chain, star, *map(list, zip(pairs[::2], pairs[1::2]))]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def test_histogram_includes_values_on_bin_edges(spark):
    rows = [
        ("wide", 0.0),
        ("wide", 5.0),
        ("wide", 10.0),
        ("wide", 10.0),
        (None, 3.0),
        (None, 3.0),
    ]
    bins_df = histogram(
        make_df(spark, "g string, x double", rows), ["g"], "x", {"n": "x"}, bins=2
    )
    assert collect_tuples(bins_df) == [
        (None, 1, 3.0, 3.0, 2, 2),
        (None, 2, 3.0, 3.0, 0, 2),
        ("wide", 1, 0.0, 5.0, 1, 4),
        ("wide", 2, 5.0, 10.0, 3, 4),
    ]


def test_density_curves_approximate_exact_kde(spark):
    rng = np.random.default_rng(1)
    series = {
        ("smooth",): rng.lognormal(11, 0.5, 3_000),
        ("outlier",): np.append(rng.normal(0, 1, 20_000), [-1e5, 3.3e5]),
        ("two",): [1.0, 2.0],
        ("flat",): [5.0] * 3,
        ("one",): [1.0],
    }
    df = make_df(
        spark,
        "g string, x double",
        [(*key, value) for key, values in series.items() for value in values],
    )
    brute_force.assert_densities(collect_tuples(density_curves(df, ["g"], "x")), series)
