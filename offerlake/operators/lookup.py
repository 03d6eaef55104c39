"""Skew-aware joins between a fact table and a lookup table with one row per key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.scratch import MAX_BROADCAST_ROWS, materialize, materialize_table

HEAVY_KEYS = 10_000


class Lookup:
    """A materialized lookup table with unique ``keys``, whose size determines the join strategy.

    A small table is broadcast. Otherwise, only the rows for the fact table's most frequent (hot) keys
    are broadcast, and the rest use a shuffle join that is no longer skewed.
    If the hot-key rows are also too large to broadcast, they use a salted join instead.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        broadcast_rows: int = MAX_BROADCAST_ROWS,
    ) -> None:
        table = materialize_table(rows)
        self.rows = table.rows
        self.keys = list(keys)
        self.is_small = table.is_small(broadcast_rows)

    def attach(
        self, facts: DataFrame, on: Sequence[str] | None = None, how: str = "inner"
    ) -> DataFrame:
        """Add the table's non-key columns to ``facts`` with a null-safe inner or left join."""
        on = list(on or self.keys)
        if self.is_small:
            return _join(facts, on, F.broadcast(self.rows), self.keys, how)

        # Identify hot keys by hash, which has a fixed size. A cold key with a colliding hash is treated as hot.
        key_hash = F.xxhash64(
            *(
                F.col(col).try_cast(self.rows.schema[key].dataType)
                for col, key in zip(on, self.keys)
            )
        )
        key_counts = facts.groupBy(key_hash.alias("_heavy")).agg(
            F.count("*").alias("_weight")
        )
        hot_keys = materialize(key_counts.orderBy(F.desc("_weight")).limit(HEAVY_KEYS))
        # Allocate salts in proportion to key frequency, so replication adds at most num_partitions rows in total.
        num_partitions = int(
            facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        total = hot_keys.agg(F.sum("_weight")).first()[0] or 1
        splits = F.broadcast(
            hot_keys.select(
                "_heavy",
                F.ceil(F.col("_weight") / total * num_partitions).alias("_splits"),
            )
        )

        is_hot = key_hash == F.col("_heavy")
        cold_df = _join(
            facts.join(splits, is_hot, "left_anti"), on, self.rows, self.keys, how
        )
        hot_facts = facts.join(splits, is_hot).drop("_heavy")
        hot_lookup = materialize_table(
            self.rows.join(splits, F.xxhash64(*self.keys) == F.col("_heavy")).drop(
                "_heavy"
            )
        )
        if hot_lookup.is_small():
            hot_df = _join(
                hot_facts.drop("_splits"),
                on,
                F.broadcast(hot_lookup.rows.drop("_splits")),
                self.keys,
                how,
            )
        else:
            hot_df = _salted_join(hot_facts, on, hot_lookup.rows, self.keys, how)
        return hot_df.unionByName(cold_df)


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named columns using null-safe equality."""
    return _join(left, keys, right, keys, how)


def _salted_join(
    facts: DataFrame, on: Sequence[str], rows: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join using ``_splits`` salts per key. A fact's salt derives from its partition ID, so it is stable on retry."""
    salted = facts.withColumn("_splits", F.spark_partition_id() % F.col("_splits"))
    replicated = rows.withColumn(
        "_splits", F.explode(F.sequence(F.lit(0), F.col("_splits") - 1))
    )
    return _join(
        salted, [*on, "_splits"], replicated.hint("merge"), [*keys, "_splits"], how
    ).drop("_splits")


def _join(
    left: DataFrame,
    left_keys: Sequence[str],
    right: DataFrame,
    right_keys: Sequence[str],
    how: str,
) -> DataFrame:
    aliases = {key: f"_right_{key}" for key in right_keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias))
        for key, alias in zip(left_keys, aliases.values())
    ]
    return left.join(
        right.withColumnsRenamed(aliases), reduce(and_, conditions), how
    ).drop(*aliases.values())
