"""Trees that ask how often a description uses a term, and how any number of them score and explain in one pass."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.ml import Model, PipelineModel
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions.numbers import number_array
from offerlake.models.settings import build_hashing_stages, build_tokenizer
from offerlake.operators.terms import sparse_entries, build_count_vectorizer

TREES_TYPE = """struct<
    roots array<int>, children array<int>, terms array<string>, counts array<int>, `values` array<double>,
    gains array<double>, buckets int, divisor int, bounds array<double>>"""


@dataclass(frozen=True)
class Trees:
    """The nodes of one model's trees.

    Node ``i`` sends a description to node ``children[i]``, or to the one after that if it has ``terms[i]`` at
    least ``counts[i]`` times. A leaf has no term and is its own child. With ``buckets``, terms are the
    numbers of hash buckets. The estimate is the sum of the leaves' ``values`` over ``divisor``. A mean of
    salaries is held to their ``bounds``, which rounding could otherwise leave by a hair.
    """

    roots: list[int]
    children: list[int]
    terms: list[str | None]
    counts: list[int]
    values: list[float]
    gains: list[float]
    buckets: int | None
    divisor: int
    bounds: list[float] | None

    @property
    def depth(self) -> int:
        return sum(1 for _ in self._splits(self.roots))

    def cut_to(self, depth: int) -> Trees:
        """The same trees with the nodes at ``depth`` as their leaves."""
        kept = {
            node
            for level, nodes in enumerate(self._splits(self.roots))
            if level < depth
            for node in nodes
        }
        children = [
            child if node in kept else node for node, child in enumerate(self.children)
        ]
        terms = [term if node in kept else None for node, term in enumerate(self.terms)]
        return replace(self, children=children, terms=terms)

    def importances(self) -> dict[str, float]:
        """Each term's share of the variance that a tree's splits remove, averaged over the trees that split."""
        grown = [
            [node for nodes in self._splits([root]) for node in nodes]
            for root in self.roots
        ]
        shares: Counter[str] = Counter()
        for nodes in grown:
            removed = sum(self.gains[node] for node in nodes) * sum(map(bool, grown))
            for node in nodes:
                shares[self.terms[node]] += self.gains[node] / removed
        return dict(shares)

    def _splits(self, nodes: Sequence[int]) -> Iterator[list[int]]:
        """The inner nodes from the given ones down, a level at a time."""
        while nodes := [node for node in nodes if self.terms[node] is not None]:
            yield nodes
            nodes = [self.children[node] + side for node in nodes for side in (0, 1)]


class TermTrees(Model):
    """Estimates a salary as the mean of its ``members``, JVM-side and without a shuffle.

    A description is tokenised once, and counted once over the terms that any member asks about. All
    members' nodes then form one set of constant arrays that index those counts, so the plan has the same
    size for any number of members.
    """

    def __init__(self, members: Sequence[Trees]) -> None:
        super().__init__()
        if len({member.buckets for member in members}) != 1:
            raise ValueError(
                "members must all count plain terms, or all hash into the same number of buckets"
            )
        self.members = list(members)
        self.buckets = members[0].buckets
        self.depth = max(member.depth for member in members)
        asked = {
            term for member in members for term in member.terms if term is not None
        }
        self.terms = sorted(asked or {"0"}, key=int if self.buckets else None)

        starts = list(accumulate((len(member.terms) for member in members), initial=0))
        place = {term: index for index, term in enumerate(self.terms)}
        self._roots = [
            start + root
            for start, member in zip(starts, members)
            for root in member.roots
        ]
        self._children = [
            start + child
            for start, member in zip(starts, members)
            for child in member.children
        ]
        self._places = [
            place.get(term, 0) for member in members for term in member.terms
        ]
        self._least = [
            math.inf if term is None else n
            for m in members
            for term, n in zip(m.terms, m.counts)
        ]

    def with_member_estimates(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the list of all members' estimates under ``name``."""
        members = self.members
        roots = number_array(self._roots, "int")
        sizes = [len(member.roots) for member in members]
        firsts = number_array(accumulate(sizes, initial=1), "int")
        lengths = number_array(sizes, "int")
        values = number_array(
            (value for member in members for value in member.values), "double"
        )
        divisors = number_array((member.divisor for member in members), "double")
        bounds = zip(*(member.bounds or (-math.inf, math.inf) for member in members))
        lowest, highest = (number_array(side, "double") for side in bounds)

        def estimates(counts: Column) -> Column:
            def leaf(root: Column) -> Column:
                return F.aggregate(
                    F.array_repeat(F.lit(0), self.depth),
                    root,
                    lambda node, _: self._step(counts, node),
                )

            def estimate(member: Column) -> Column:
                total = _array_sum(
                    F.slice(roots, firsts[member], lengths[member]),
                    lambda root: values[leaf(root)],
                )
                return F.greatest(
                    lowest[member], F.least(highest[member], total / divisors[member])
                )

            return F.transform(number_array(range(len(members)), "int"), estimate)

        counted = self._counted(build_tokenizer().transform(rows))
        return counted.withColumn(
            name, _evaluate_once(vector_to_array("features"), estimates)
        )

    def explain(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """For each row with a description, its unique ``key`` and ``prediction``, and what that is made of.

        On a description's way through a tree, each split credits its term with the child's value minus the
        parent's. ``baseline`` is the value of the roots. ``words`` are the description's different tokens
        that a split on the way asked about, in order, and ``effects`` their credits; tokens in one bucket
        share its credit. ``absent_effect`` is the credit of the terms it lacks. All add up to the estimate.
        """
        shares = [
            value / (member.divisor * len(self.members))
            for member in self.members
            for value in member.values
        ]
        asked = [0] * len(shares)
        credits = [0.0] * len(shares)
        for node, first in enumerate(self._children):
            for child in (first, first + 1) if first != node else ():
                asked[child], credits[child] = (
                    self._places[node],
                    shares[child] - shares[node],
                )
        place_of = number_array(asked, "int")
        credit_of = number_array(credits, "double")

        def credited(counts: Column) -> Column:
            levels = [number_array(self._roots, "int")]
            for _ in range(self.depth):
                levels.append(
                    F.transform(levels[-1], lambda node: self._step(counts, node))
                )
            return _evaluate_once(
                F.array_distinct(F.concat(*levels)),
                lambda passed: by_term(passed, counts),
            )

        def by_term(passed: Column, counts: Column) -> Column:
            def credit(is_meant: Callable[[Column], Column]) -> Column:
                meant = F.filter(passed, lambda node: is_meant(place_of[node]))
                return _array_sum(meant, lambda node: credit_of[node])

            # The first nodes passed are the roots, which no split led to.
            below_roots = F.slice(passed, len(self._roots) + 1, len(shares))
            places = F.array_distinct(
                F.transform(below_roots, lambda node: place_of[node])
            )
            present = F.filter(places, lambda place: counts[place] > 0)
            entries = F.transform(
                present, lambda own: F.struct(own, credit(lambda place: place == own))
            )
            absent = credit(lambda place: counts[place] == 0)
            return F.struct(
                F.map_from_entries(entries).alias("present"), absent.alias("absent")
            )

        scored = self.transform(
            rows.select(*key, "description").filter(F.col("description").isNotNull())
        )
        paths = scored.withColumn(
            "credits", _evaluate_once(vector_to_array("features"), credited)
        )
        # Each word passes through the counting step alone, which tells the place of its term.
        each = F.posexplode_outer(F.array_distinct("words")).alias("number", "word")
        words = paths.select(*key, "prediction", "credits", each).withColumn(
            "words", F.array_compact(F.array("word"))
        )
        place = F.get(sparse_entries(F.col("features"))["indices"], 0)
        placed = (
            self._counted(words)
            .withColumn("place", place)
            .withColumn("credit", F.expr("credits.present[place]"))
        )
        is_asked = F.col("credit").isNotNull()
        found = (
            placed.filter(is_asked | (F.coalesce("number", F.lit(0)) == 0))
            .groupBy(*key, "prediction", F.col("credits.absent").alias("absent_effect"))
            .agg(
                F.sort_array(
                    F.collect_list(
                        F.when(is_asked, F.struct("word", "place", "credit"))
                    )
                ).alias("found")
            )
        )

        def effect(word: Column) -> Column:
            return word["credit"] / F.size(
                F.filter("found", lambda other: other["place"] == word["place"])
            )

        baseline = F.lit(math.fsum(shares[root] for root in self._roots)).alias(
            "baseline"
        )
        listed = F.col("found.word").alias("words"), F.transform("found", effect).alias(
            "effects"
        )
        return found.select(*key, "prediction", baseline, *listed, "absent_effect")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored = self.with_member_estimates(dataset, "prediction")
        return scored.withColumn(
            "prediction",
            _array_sum(F.col("prediction"), lambda each: each) / len(self.members),
        )

    def _counted(self, rows: DataFrame) -> DataFrame:
        """Add ``features``, the counts of ``terms`` among ``words``."""
        if not self.buckets:
            return build_count_vectorizer(
                rows.sparkSession, self.terms, "words", "features"
            ).transform(rows)
        slicer = VectorSlicer(
            inputCol="hashed_counts",
            outputCol="features",
            indices=list(map(int, self.terms)),
        )
        return PipelineModel(
            [build_hashing_stages(self.buckets)[-1], slicer]
        ).transform(rows)

    def _step(self, counts: Column, node: Column) -> Column:
        count = counts[number_array(self._places, "int")[node]]
        goes_right = count >= number_array(self._least, "double")[node]
        return number_array(self._children, "int")[node] + F.when(
            goes_right, 1
        ).otherwise(0)


def _array_sum(items: Column, amount: Callable[[Column], Column]) -> Column:
    return F.aggregate(items, F.lit(0.0), lambda total, item: total + amount(item))


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``. Left as a column, the value could be moved into a loop and computed in every turn."""
    return F.transform(F.array(value), use)[0]
