"""Tests for SimHash fingerprints and near-duplicate groups against an all-pairs reference."""

import random

import numpy as np
import pytest
import xxhash

from offerlake.llm import queries, simhash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    lowercase_ascii,
    generate_text,
    split_on_whitespace,
    read_table_rows,
)


def fingerprint(text):
    words = split_on_whitespace(lowercase_ascii(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes)
    )


def find_connected_components(nodes, has_edge):
    component_ids = {}
    for start in sorted(nodes):
        frontier = [] if start in component_ids else [start]
        while frontier:
            component_ids.update(dict.fromkeys(frontier, start))
            frontier = [
                node
                for node in nodes
                if node not in component_ids
                and any(has_edge(node, visited) for visited in frontier)
            ]
    return component_ids


def test_simhash_groups_match_all_pairs_reference(spark, sample_dir):
    fingerprints = {
        row["doc_id"]: fingerprint(row["text"])
        for row in read_table_rows(sample_dir, "documents")
    }
    component_ids = find_connected_components(
        fingerprints, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    actual = collect_by_id(queries.simhash_groups(spark, sample_dir))
    assert {
        doc_id: (row["fingerprint"], row["component_id"])
        for doc_id, row in actual.items()
    } == {
        doc_id: (f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    }
    assert len(set(component_ids.values())) < len(set(fingerprints.values()))


def test_edge_case_fingerprints_match_reference(spark):
    actual = collect_by_id(
        simhash.find_near_duplicate_groups(corpus(spark, EDGE_CASE_TEXTS))
    )
    assert [
        actual[doc_id]["fingerprint"] % 2**64 for doc_id in sorted(actual)
    ] == list(map(fingerprint, EDGE_CASE_TEXTS))
    assert [actual[doc_id]["component_id"] for doc_id in range(4)] == [0, 0, 0, 3]


@pytest.mark.parametrize("distance, list_rows", [(4, 512), (4, 8), (0, 8), (7, 64)])
def test_skewed_buckets_preserve_connectivity_without_emitting_all_pairs(
    spark, distance, list_rows
):
    rng, values = random.Random(distance), set()
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(25):
            value ^= sum(
                1 << bit
                for bit in rng.sample(range(64), rng.choice([1, 3, 4, 4, 5, 8]))
            )
            values.add(value)
    dense_cluster = {value ^ low_bits for low_bits in range(200)}
    signed_values = {value - (value >> 63 << 64) for value in values | dense_cluster}

    df = spark.createDataFrame(
        [(value,) for value in signed_values], "fingerprint long"
    )
    edges = {
        frozenset(row)
        for row in simhash.build_fingerprint_edges(df, distance, list_rows).collect()
    }
    expected = find_connected_components(
        signed_values, lambda a, b: ((a ^ b) % 2**64).bit_count() <= distance
    )
    assert (
        find_connected_components(
            signed_values, lambda a, b: frozenset((a, b)) in edges
        )
        == expected
    )
    assert len(edges) < len(dense_cluster) ** 2 / 4


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(1, 900)
    second_text = generate_text(2, 50)
    third_text = generate_text(3, 50)
    assert (fingerprint(text) ^ fingerprint(text + " more")).bit_count() <= 4
    rows = [
        (5, text),
        (3, text + " more"),
        (None, text),
        (7, second_text),
        (7, second_text),
        (7, third_text),
        (None, None),
        (None, ""),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        corpus(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    )
    actual = [(row["doc_id"], row["text"] or "") for row in deduplicated_df.collect()]
    assert sorted(actual, key=str) == sorted(
        [(3, text + " more"), (7, second_text), (7, third_text), (None, "")], key=str
    )
