"""Tests for per-task split statistics at one tree level against a row-by-row reference, using synthetic pairs."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from offerlake.models import pair_blocks
from offerlake.models.pair_blocks import RoutingTable, pack, unpack

# Two ensemble members with two trees each. Node 1 is a finalized leaf, and no training pair contains mark 99.
ROUTES = RoutingTable(
    np.array([4, 1, 6, 8, 4, 5, 6, 7, 8, 9]), np.array([3, -1, 99, 20, *[-1] * 6])
)


@pytest.mark.parametrize("step, most_pairs", [(16, 7), (1 << 16, 1 << 16)])
def test_sums_are_exact_regardless_of_block_size(monkeypatch, step, most_pairs):
    monkeypatch.setattr(pair_blocks, "_STEP", step)
    monkeypatch.setattr(pair_blocks, "_MOST_PAIRS", most_pairs)
    rng = np.random.default_rng(1)
    pairs = [
        {
            "member": index // 60,
            "target": int(rng.integers(-(2**52), 2**52)),
            "draws": rng.integers(0, 4, 2).tolist(),
            "marks": rng.permutation(40)[: index % 37 if index > 7 else 0].tolist(),
        }
        for index in range(100)
    ]
    expected, actual = Counter(), Counter()
    for pair in pairs:
        for root, weight in enumerate(pair["draws"], 2 * pair["member"]):
            node = ROUTES.children[root] + (ROUTES.marks[root] in pair["marks"])
            for mark in pair["marks"] if weight and node >= 4 else ():
                expected.update(
                    {
                        (node, mark, "weight"): weight,
                        (node, mark, "total"): weight * pair["target"],
                    }
                )

    for block in unpack(pack(pa.Table.from_pylist(pairs).to_batches(25))):
        rows = [row for batch in block.sums(ROUTES, 4) for row in batch.to_pylist()]
        assert len({(row["node"], row["mark"]) for row in rows}) == len(rows)
        for row in rows:
            actual.update(
                {
                    (row["node"], row["mark"], name): row[name]
                    for name in ("weight", "total")
                }
            )
    assert actual == expected
