"""An ensemble of saved chunk models.

Members are stored as a table with one row per chunk. Each row holds either the chunk's trees or the path
to its ``pyspark.ml`` pipeline. For every member type, the text is tokenized only once per scoring pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml import Model, PipelineModel
from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.files import HadoopFileSystem
from offerlake.models.pipelines import load_stages
from offerlake.models.settings import build_hashing_stages, build_tokenizer
from offerlake.models.term_trees import TREES_TYPE, TermTrees, Trees
from offerlake.models.trees import TREE_SCHEMA, TermCounts, TreeModel
from offerlake.operators.terms import sparse_entries
from offerlake.scratch import materialize_table
from offerlake.session import run_concurrently, empty_dataframe

MEMBER_SCHEMA = f"""
    chunk bigint, planned bigint, family string, fingerprint bigint, pipeline string, stages array<string>,
    trees {TREES_TYPE}, {TREE_SCHEMA}"""

# Maximum members a scoring task holds at once, keyed by the column that each member type populates.
MEMBERS_PER_PASS = {"trees": 200, "leaves": 2_000, "pipeline": 64}

ScoringPass = Callable[[DataFrame], DataFrame]


def read_members(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table of chunk models, or return an empty DataFrame if ``folder`` does not exist yet."""
    if not HadoopFileSystem(spark).exists(folder):
        return empty_dataframe(spark, MEMBER_SCHEMA)
    return spark.read.schema(MEMBER_SCHEMA).parquet(folder)


class Ensemble(Model):
    """Predicts salary as the mean of its members' predictions, which it also outputs in chunk order.

    Averaging is per member, not per tree. For equal-sized forests this is equivalent to pooling their trees;
    boosted trees fit each other's residuals and cannot be pooled. Any number of members is allowed:
    ensembles too large for one task are scored in multiple passes, which streaming does not support.
    """

    def __init__(
        self, members: DataFrame, folder: str, per_pass: int | None = None
    ) -> None:
        super().__init__()
        self.members, self._folder = members, folder
        self.size, *non_null_counts = members.agg(
            F.count("*"), *map(F.count, MEMBERS_PER_PASS)
        ).first()
        if not self.size:
            raise ValueError("an ensemble needs at least one member")
        if self.size not in non_null_counts:
            raise ValueError(f"{folder} mixes the models of different training jobs")
        self._kind = list(MEMBERS_PER_PASS)[non_null_counts.index(self.size)]
        self._per_pass = per_pass or MEMBERS_PER_PASS[self._kind]

    @classmethod
    def of_all(cls, spark: SparkSession, folder: str) -> Ensemble:
        return cls(read_members(spark, folder), folder)

    def save(self, path: str) -> None:
        """Save a self-contained copy of the members to a new folder."""
        spark = self.members.sparkSession
        self.members.write.parquet(path)
        if self._kind == "pipeline":
            pipeline_names = [
                name for (name,) in self.members.select("pipeline").collect()
            ]
            fs = HadoopFileSystem(spark)
            run_concurrently(
                spark,
                lambda name: fs.copy(f"{self._folder}/{name}", f"{path}/{name}"),
                pipeline_names,
            )

    def as_trees(self) -> TermTrees:
        """Combine all members into one model. They must be large-chunk tree models that fit in a single pass."""
        if self._kind != "trees" or self.size > self._per_pass:
            raise ValueError(
                f"this needs at most {MEMBERS_PER_PASS['trees']} tree models of large chunks"
            )
        return _build_term_trees(self._block_after(None))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if dataset.isStreaming and self.size > self._per_pass:
            raise ValueError(
                f"a stream can be scored by at most {self._per_pass} of these members, not {self.size}"
            )
        last_chunk, score_fn = self._first_pass
        scored_df = score_fn(
            dataset.withColumn("member_predictions", F.array().cast("array<double>"))
        )
        scratch_table = None
        for _ in range(self._per_pass, self.size, self._per_pass):
            scratch_table = (
                scratch_table.replaced_by(scored_df)
                if scratch_table
                else materialize_table(scored_df)
            )
            last_chunk, score_fn = self._pass_after(last_chunk)
            scored_df = score_fn(scratch_table.rows)
        prediction_sum = F.aggregate(
            "member_predictions", F.lit(0.0), lambda acc, prediction: acc + prediction
        )
        return scored_df.withColumn("prediction", prediction_sum / self.size)

    @cached_property
    def _first_pass(self) -> tuple[int, ScoringPass]:
        """The first scoring pass, cached so that a single-pass ensemble loads its members only once."""
        return self._pass_after(None)

    def _pass_after(self, chunk: int | None) -> tuple[int, ScoringPass]:
        """Load the next batch of members; return its last chunk number and a function that appends its predictions."""
        member_rows = self._block_after(chunk)
        spark = self.members.sparkSession
        if self._kind == "trees":
            score_fn = partial(_apply_term_trees, _build_term_trees(member_rows))
        elif self._kind == "leaves":
            score_fn = partial(
                _apply_small_trees, [TreeModel.from_row(row) for row in member_rows]
            )
        else:
            pipeline_specs = [
                (f"{self._folder}/{row['pipeline']}", row["stages"])
                for row in member_rows
            ]
            score_fn = partial(
                _apply_pipelines,
                run_concurrently(
                    spark, lambda spec: load_stages(spark, *spec), pipeline_specs
                ),
            )
        return member_rows[-1]["chunk"], score_fn

    def _block_after(self, chunk: int | None) -> list[dict[str, Any]]:
        remaining_df = (
            self.members
            if chunk is None
            else self.members.filter(F.col("chunk") > chunk)
        )
        return remaining_df.orderBy("chunk").limit(self._per_pass).toArrow().to_pylist()


def with_hashed_counts(rows: DataFrame) -> DataFrame:
    """Add ``counts``, the description's hashed token counts in the format that small-chunk tree models expect."""
    hashed_df = PipelineModel(build_hashing_stages()).transform(rows)
    return hashed_df.select(
        *rows.columns, sparse_entries(F.col("hashed_counts")).alias("counts")
    )


def _build_term_trees(member_rows: Sequence[dict[str, Any]]) -> TermTrees:
    return TermTrees([Trees(**row["trees"]) for row in member_rows])


def _apply_term_trees(model: TermTrees, rows: DataFrame) -> DataFrame:
    updated_predictions = F.concat("member_predictions", "_estimates")
    scored_df = model.with_member_estimates(rows, "_estimates")
    return scored_df.withColumn("member_predictions", updated_predictions).select(
        rows.columns
    )


def _apply_pipelines(models: Sequence[PipelineModel], rows: DataFrame) -> DataFrame:
    """Append each pipeline's prediction using shared tokens. No vocabulary contains stop words, so their removal is skipped."""
    scored_df = build_tokenizer().setOutputCol("filtered_words").transform(rows)
    base_columns = scored_df.columns
    for model in models:
        scoring_pipeline = PipelineModel(
            [
                stage
                for stage in model.stages
                if not isinstance(stage, Tokenizer | StopWordsRemover)
            ]
        )
        updated_predictions = F.array_append("member_predictions", F.col("prediction"))
        scored_df = (
            scoring_pipeline.transform(scored_df)
            .withColumn("member_predictions", updated_predictions)
            .select(base_columns)
        )
    return scored_df.select(rows.columns)


def _apply_small_trees(members: Sequence[TreeModel], rows: DataFrame) -> DataFrame:
    @F.arrow_udf("array<double>")
    def predict(counts: pa.Array) -> pa.Array:
        term_counts = TermCounts.from_arrow(counts)
        predictions = np.column_stack(
            [member.predict(term_counts) for member in members]
        )
        return pa.ListArray.from_arrays(
            np.arange(0, predictions.size + 1, len(members), dtype=np.int32),
            predictions.ravel(),
        )

    updated_predictions = F.concat("member_predictions", predict("counts"))
    return (
        with_hashed_counts(rows)
        .withColumn("member_predictions", updated_predictions)
        .drop("counts")
    )
