"""Train trees for many chunks at once, level by level, from the sparse term counts of their descriptions.

Each description is encoded as a set of split keys (the ``marks`` column), one per token: the k-th occurrence of
a term has the key (term, k). The split "count >= k" sends a training pair right exactly when it has that key,
so one ``groupBy(node, mark)`` computes the statistics for every candidate split of every active node. Each level
therefore takes one Spark job regardless of the number of chunks and trees, its cost scales with the token count
rather than the vocabulary size, and a large chunk is distributed over many tasks. Each task pre-aggregates its
own pairs (see :mod:`~offerlake.models.pair_blocks`), and only one row per node is collected to the driver.

Salaries are summed as fixed-point integers and all sampling is hash-based, so a model depends only on its own
pairs and the seed, not on the data layout or on the other chunks trained in the same pass.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from offerlake.functions.numbers import number_array
from offerlake.models.pair_blocks import (
    BLOCK_SCHEMA,
    SPLIT_STATS_SCHEMA,
    RoutingTable,
    pack,
    unpack,
)
from offerlake.models.settings import (
    BOOSTED_TREES,
    FOREST,
    ModelSettings,
    build_filtering_stages,
    build_hashing_stages,
)
from offerlake.models.term_trees import Trees
from offerlake.operators.lookup import Lookup
from offerlake.operators.terms import rank_terms_per_group, sparse_entries
from offerlake.scratch import MaterializedTable, materialize_table
from offerlake.session import fixed_plan_session, local_dataframe, ensure_parallelism

# Nodes are embedded in query plans as literals, so this limits how many chunks can be trained in one pass.
MAX_NODES = 250_000

# A split key stores the count in this many low bits and the term index in the bits above.
_COUNT_BITS = 32
_NO_SPLIT_KEY = -1
# Leaves headroom within 63 bits even if a bootstrap sample gives every pair the maximum weight.
_SUM_BITS = 59
# Lookup table of bootstrap weights, taken at evenly spaced quantiles of the Poisson distribution.
_POISSON_CDF = list(accumulate(1 / math.e / math.factorial(k) for k in range(12)))
_DRAWS = [bisect(_POISSON_CDF, (i + 0.5) / 1024) for i in range(1024)]
# Feature subsampling: each random forest split considers one in this many terms.
_TERMS_PER_OFFER = 3
# Differences in means below this fraction of the largest salary are treated as rounding error.
_EPSILON = 1e-9
_LEAST_BYTES_PER_TASK = 1 << 20
_MOST_BYTES_PER_TASK = 32 << 20

# Maps each (member, term index) key in a set to its term.
TermResolver = Callable[[set[tuple[int, int]]], dict[tuple[int, int], str]]


@dataclass(frozen=True)
class _Chunk:
    number: int
    pairs: int
    lowest: float
    highest: float
    text_bytes: int

    @property
    def largest(self) -> float:
        return max(abs(self.lowest), abs(self.highest), 1.0)

    @property
    def scale(self) -> float:
        """The fixed-point scale: the largest power of two at which salaries can be summed without risking overflow."""
        return 2.0 ** (
            _SUM_BITS - math.frexp(self.largest)[1] - self.pairs.bit_length()
        )


@dataclass
class _Node:
    """A tree node. ``path`` is 1 at the root and gains one bit per level. ``total`` sums ``weight`` pairs' targets."""

    member: int
    tree: int
    path: int
    weight: int
    total: int
    mark: int = _NO_SPLIT_KEY
    gain: float = 0.0
    child: int | None = None

    def salt(self, seed: int) -> int:
        """Return a nonzero hash of the seed, tree and path, identical for this node position in every chunk."""
        digest = hashlib.blake2b(
            f"{seed} {self.tree} {self.path}".encode(), digest_size=8
        ).digest()
        return int.from_bytes(digest, signed=True) | 1


def chunks_per_pass(settings: ModelSettings) -> int:
    """Return the maximum number of chunks that :func:`train_chunk_trees` accepts in one call."""
    return max(1, MAX_NODES // (settings.trees << settings.depth + 1))


def train_chunk_trees(
    pairs_df: DataFrame, settings: ModelSettings, vocabulary_df: DataFrame | None = None
) -> dict[int, Trees]:
    """Train an independent model for each ``chunk`` of ``line_no, description, salary`` rows.

    If ``vocabulary_df`` (``term, term_index``) is given, its terms are counted as is, regardless of model family.
    """
    aggregations = (
        F.count("*"),
        F.min("salary"),
        F.max("salary"),
        F.sum(F.octet_length("description")),
    )
    max_chunks = chunks_per_pass(settings)
    chunks = [
        _Chunk(*row)
        for row in pairs_df.groupBy("chunk")
        .agg(*aggregations)
        .orderBy("chunk")
        .head(max_chunks + 1)
    ]
    if len(chunks) > max_chunks:
        raise ValueError(
            f"at most {max_chunks} chunks can be grown together with these settings"
        )
    if not chunks:
        return {}

    chunk_ids = number_array((chunk.number for chunk in chunks), "bigint")
    member = (F.array_position(chunk_ids, F.col("chunk")) - 1).cast("int")
    target = F.rint(
        F.col("salary")
        * number_array((chunk.scale for chunk in chunks), "double")[member]
    ).cast("bigint")
    text_df = ensure_parallelism(
        pairs_df.select(
            member.alias("member"), "line_no", target.alias("target"), "description"
        ),
        "line_no",
    )
    buckets = (
        settings.buckets
        if settings.family == FOREST and vocabulary_df is None
        else None
    )
    examples, resolve_terms = (
        _bucket_split_keys(text_df, chunks, buckets)
        if buckets
        else _term_split_keys(text_df, settings, vocabulary_df)
    )

    rounds = _TreeTrainer(chunks, settings).run(examples)
    terms = resolve_terms(
        {
            (node.member, node.mark >> _COUNT_BITS)
            for nodes in rounds
            for node in nodes
            if node.child
        }
    )
    return dict(
        zip(
            (chunk.number for chunk in chunks),
            _assemble_chunk_models(rounds, chunks, terms, settings, buckets),
        )
    )


def _encode_split_keys(term: Column, count: Column) -> Column:
    base_key = F.shiftleft(term.cast("bigint"), _COUNT_BITS)
    return F.sequence(base_key + 1, base_key + count, F.lit(1).cast("bigint"))


def _bucket_split_keys(
    text_df: DataFrame, chunks: Sequence[_Chunk], buckets: int
) -> tuple[MaterializedTable, TermResolver]:
    """Build split keys that represent the TF-IDF weights of hashed tokens.

    A weight is the count times the bucket's IDF, so splitting on weights is equivalent to splitting on counts.
    The exception is a bucket present in every pair of a chunk: its IDF is 0, so it gets no split keys.
    """
    entries = sparse_entries(F.col("hashed_counts"))
    hashed_df = PipelineModel(build_hashing_stages(buckets)).transform(text_df)
    split_keys = F.flatten(
        F.zip_with(entries["indices"], entries["counts"], _encode_split_keys)
    )
    examples = materialize_table(
        hashed_df.select("member", "line_no", "target", split_keys.alias("marks"))
    )

    key_counts_df = (
        examples.rows.select("member", F.explode("marks").alias("mark"))
        .groupBy("member", "mark")
        .count()
    )
    common_keys_df = key_counts_df.filter(
        F.col("count")
        == number_array((chunk.pairs for chunk in chunks), "bigint")[F.col("member")]
    )
    if not common_keys_df.isEmpty():
        zero_idf_df = common_keys_df.groupBy("member").agg(
            F.collect_set(F.shiftright("mark", _COUNT_BITS)).alias("weightless")
        )
        nonzero_idf_keys = F.filter(
            "marks",
            lambda key: ~F.array_contains("weightless", F.shiftright(key, _COUNT_BITS)),
        )
        joined_df = Lookup(zero_idf_df, ["member"]).attach(examples.rows, how="left")
        filtered_df = joined_df.withColumn(
            "marks",
            F.when(F.isnull("weightless"), F.col("marks")).otherwise(nonzero_idf_keys),
        )
        examples = examples.replaced_by(filtered_df.drop("weightless"))
    return examples, lambda term_keys: {
        (member, bucket): str(bucket) for member, bucket in term_keys
    }


def _term_split_keys(
    text_df: DataFrame, settings: ModelSettings, vocabulary_df: DataFrame | None
) -> tuple[MaterializedTable, TermResolver]:
    """Build split keys from the given vocabulary, or else from each chunk's own terms indexed by frequency rank."""
    pair_cols = ["member", "line_no", "target"]
    join_keys = ["member", "term"] if vocabulary_df is None else ["term"]
    filtered_df = PipelineModel(build_filtering_stages(settings)).transform(text_df)
    tokens_df = filtered_df.select(
        *pair_cols,
        F.explode_outer("filtered_words" if vocabulary_df is None else "words").alias(
            "term"
        ),
    )
    term_counts = materialize_table(tokens_df.groupBy(*pair_cols, "term").count())
    if vocabulary_df is None:
        totals_df = (
            term_counts.rows.dropna(subset="term")
            .groupBy(*join_keys)
            .agg(F.sum("count").alias("total_count"))
        )
        vocabulary_df = rank_terms_per_group(
            totals_df, "member", settings.vocabulary_size
        )
    term_lookup = Lookup(vocabulary_df.select(*join_keys, "term_index"), join_keys)
    split_keys = F.flatten(
        F.collect_list(_encode_split_keys(F.col("term_index"), F.col("count")))
    )
    indexed_df = ensure_parallelism(
        term_lookup.attach(term_counts.rows, how="left"),
        "line_no",
        sized_like=term_counts.rows,
    )
    examples = term_counts.replaced_by(
        indexed_df.groupBy(*pair_cols).agg(split_keys.alias("marks"))
    )

    def resolve_terms(term_keys: set[tuple[int, int]]) -> dict[tuple[int, int], str]:
        key_rows = [
            {"member": member, "term_index": index} for member, index in term_keys
        ]
        keys_df = F.broadcast(
            local_dataframe(
                text_df.sparkSession, key_rows, "member int, term_index int"
            )
        )
        matched_rows = (
            term_lookup.rows.join(keys_df, [*join_keys[:-1], "term_index"])
            .toArrow()
            .to_pylist()
        )
        return {(row["member"], row["term_index"]): row["term"] for row in matched_rows}

    return examples, resolve_terms


class _TreeTrainer:
    """Trains one tree per chunk in each boosting round or, without boosting, all trees in a single round."""

    def __init__(self, chunks: Sequence[_Chunk], settings: ModelSettings) -> None:
        self._chunks = chunks
        self._settings = settings
        self._is_forest = settings.family == FOREST
        self._trees = settings.trees if self._is_forest else 1

        # Expressions reused in every level's query plan. They read node values from literal arrays.
        # A hash of node and term drives the forest's feature subsampling. It is also XORed into the split key's
        # low bits, which Spark's fast hash map uses to assign slots. A second XOR restores the key.
        term_hash_sql = f"shiftrightunsigned(xxhash64(salt ^ shiftright(mark, {_COUNT_BITS})), {_COUNT_BITS})"
        self._is_offered = F.expr(
            f"{term_hash_sql} < {2**_COUNT_BITS // _TERMS_PER_OFFER}"
            if self._is_forest
            else "true"
        )
        self._scrambled = F.expr(f"mark ^ {term_hash_sql} AS mark")
        self._right = F.expr("sum(weight) AS weight"), F.expr("sum(total) AS total")
        # The gain is null for a split key present in all of a node's pairs.
        mean_diff_sql = "(total / weight - try_divide(totals[node] - total, weights[node] - weight))"
        gain_sql = f"{mean_diff_sql} * {mean_diff_sql} * (double(weight) * (weights[node] - weight)) / weights[node]"
        # Break ties by the smallest split key, which with a vocabulary belongs to the most frequent term.
        self._best = F.expr(
            f"max(struct({gain_sql} AS gain, -(mark ^ {term_hash_sql}) AS negated, weight, total)) AS best"
        )

    def run(self, examples: MaterializedTable) -> list[list[_Node]]:
        """Train the trees and return each round's nodes. ``examples`` is consumed and cannot be reused."""
        spark = examples.rows.sparkSession
        total_bytes = sum(chunk.text_bytes for chunk in self._chunks)
        num_cores = spark.sparkContext.defaultParallelism
        num_partitions = max(
            1,
            min(num_cores, total_bytes * self._trees // _LEAST_BYTES_PER_TASK),
            total_bytes // _MOST_BYTES_PER_TASK,
        )
        examples = examples.read_by(
            fixed_plan_session(spark, min(num_partitions, 4 * num_cores))
        )

        weighted_df = examples.rows.select(
            "member", "line_no", "target", self._draws().alias("draws"), "marks"
        )
        roots = self._roots(weighted_df)
        partitioned_df = weighted_df.repartitionByRange(
            num_partitions, "member", "line_no"
        ).sortWithinPartitions("member")
        blocks = examples.replaced_by(
            partitioned_df.drop("line_no").mapInArrow(pack, BLOCK_SCHEMA)
        )

        rounds = []
        num_rounds = (
            self._settings.trees if self._settings.family == BOOSTED_TREES else 1
        )
        while len(rounds) < num_rounds:
            rounds.append(self._grow(blocks.rows, roots))
            if len(rounds) < num_rounds:
                residuals_df, roots = self._residuals(
                    blocks.rows,
                    rounds[-1],
                    _boosting_weight(len(rounds) - 1, self._settings),
                )
                blocks = blocks.replaced_by(residuals_df)
        blocks.discard()
        return rounds

    def _draws(self) -> Column:
        """Return a pair's sample weight for each tree: its bootstrap count in a forest, otherwise 1."""
        if not self._is_forest:
            return F.array(F.lit(1).cast("tinyint"))

        def draw_bootstrap_weight(tree: Column) -> Column:
            quantile_index = F.pmod(
                F.xxhash64(F.lit(self._settings.seed), "line_no", tree),
                F.lit(len(_DRAWS)),
            )
            return number_array(_DRAWS, "int")[quantile_index].cast("tinyint")

        return F.transform(
            number_array(range(self._trees), "int"), draw_bootstrap_weight
        )

    def _roots(self, weighted_df: DataFrame) -> list[_Node]:
        samples_df = weighted_df.select(
            "member", "target", F.posexplode("draws").alias("tree", "weight")
        )
        samples_by_tree = samples_df.withColumn(
            "total", F.col("weight") * F.col("target")
        ).groupBy("member", "tree")
        return [
            _Node(member, tree, 1, *stats)
            for member, tree, *stats in sorted(
                samples_by_tree.agg(*self._right).collect()
            )
        ]

    def _grow(self, blocks_df: DataFrame, roots: list[_Node]) -> list[_Node]:
        nodes, first_active = list(roots), 0
        for _ in range(self._settings.depth):
            if first_active == len(nodes):
                break
            best_splits = self._best_splits(blocks_df, nodes, first_active)
            first_active = len(nodes)
            for node_id in sorted(best_splits):
                self._split(nodes, nodes[node_id], best_splits[node_id])
        return nodes

    def _best_splits(
        self, blocks_df: DataFrame, nodes: list[_Node], first_active: int
    ) -> dict[int, Row]:
        """Return each active node's best split by variance reduction, with the statistics of its right child."""
        salts = [0] * first_active + [
            node.salt(self._settings.seed) for node in nodes[first_active:]
        ]
        salt = F.get(number_array(salts, "bigint"), "node")
        routes = _build_routing_table(nodes)
        weights, totals = (
            number_array(values, "bigint")
            for values in zip(*((n.weight, n.total) for n in nodes))
        )

        def compute_split_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in unpack(batches):
                yield from block.sums(routes, first_active)

        best_splits_df = (
            blocks_df.mapInArrow(compute_split_stats, SPLIT_STATS_SCHEMA)
            .withColumn("salt", salt)
            .filter(self._is_offered)
            .groupBy("node", self._scrambled)
            .agg(*self._right)
            .withColumns({"salt": salt, "weights": weights, "totals": totals})
            .groupBy("node")
            .agg(self._best)
        )
        return dict(best_splits_df.collect())

    def _split(self, nodes: list[_Node], node: _Node, best_split: Row) -> None:
        gain, negated_key, right_weight, right_total = best_split
        chunk = self._chunks[node.member]
        left_stats = (node.weight - right_weight, node.total - right_total)
        if (
            gain
            and abs(right_total / right_weight - left_stats[1] / left_stats[0])
            > _EPSILON * chunk.largest * chunk.scale
        ):
            node.mark, node.gain, node.child = (
                -negated_key,
                gain / chunk.scale / chunk.scale,
                len(nodes),
            )
            nodes.append(_Node(node.member, node.tree, 2 * node.path, *left_stats))
            nodes.append(
                _Node(
                    node.member, node.tree, 2 * node.path + 1, right_weight, right_total
                )
            )

    def _residuals(
        self, blocks_df: DataFrame, nodes: list[_Node], tree_weight: float
    ) -> tuple[DataFrame, list[_Node]]:
        """Return the blocks with each ``target`` replaced by its residual, and the root nodes for the next round."""
        predictions = [round(tree_weight * node.total / node.weight) for node in nodes]
        roots = [
            _Node(root.member, 0, 1, root.weight, root.total)
            for root in nodes[: len(self._chunks)]
        ]
        for node, prediction in zip(nodes, predictions):
            if not node.child:
                roots[node.member].total -= node.weight * prediction
        routes = _build_routing_table(nodes)
        prediction_array = np.array(predictions, np.int64)

        def subtract_predictions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in unpack(batches):
                *_, leaf_ids = block.samples(routes)
                yield block._replace(
                    targets=block.targets - prediction_array[leaf_ids]
                ).as_row()

        return blocks_df.mapInArrow(subtract_predictions, BLOCK_SCHEMA), roots


def _build_routing_table(nodes: list[_Node]) -> RoutingTable:
    children = [node.child or node_id for node_id, node in enumerate(nodes)]
    return RoutingTable(
        np.array(children, np.int64), np.array([node.mark for node in nodes], np.int64)
    )


def _boosting_weight(round_index: int, settings: ModelSettings) -> float:
    """Return 1 for the first round, then twice the step size, as the squared loss gradient is twice the residual."""
    return 2 * settings.step if round_index else 1.0


def _assemble_chunk_models(
    rounds: list[list[_Node]],
    chunks: Sequence[_Chunk],
    terms: dict[tuple[int, int], str],
    settings: ModelSettings,
    buckets: int | None,
) -> list[Trees]:
    """Group the nodes into one model per chunk. Node order is preserved, so siblings stay adjacent."""
    divisor = settings.trees if settings.family == FOREST else 1
    is_averaged = settings.family != BOOSTED_TREES
    salary_bounds = [
        [chunk.lowest, chunk.highest] if is_averaged else None for chunk in chunks
    ]
    models = [
        Trees([], [], [], [], [], [], buckets, divisor, bounds)
        for bounds in salary_bounds
    ]
    for round_index, nodes in enumerate(rounds):
        local_indices = []
        for node in nodes:
            model, chunk = models[node.member], chunks[node.member]
            local_indices.append(len(model.terms))
            if node.path == 1:
                model.roots.append(local_indices[-1])
            term_index, count = divmod(node.mark, 1 << _COUNT_BITS)
            model.terms.append(terms[node.member, term_index] if node.child else None)
            model.counts.append(count if node.child else 0)
            # The bootstrap sample of a very small chunk can be empty.
            mean = (
                node.total / node.weight / chunk.scale
                if node.weight
                else (chunk.lowest + chunk.highest) / 2
            )
            model.values.append(_boosting_weight(round_index, settings) * mean)
            model.gains.append(node.gain)
        for node, local_index in zip(nodes, local_indices):
            models[node.member].children.append(
                local_indices[node.child] if node.child else local_index
            )
    return models
