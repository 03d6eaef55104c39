"""Train and save one model per chunk of training pairs, keyed by chunk number.

There are two training jobs, and neither switches to the other's algorithm based on data size:

- :func:`train_small_chunks` fits a large number of tree models on a few pairs each, many per task.
- :func:`train_large_chunks` distributes each chunk's pairs across the cluster and trains all their trees together.
"""

from __future__ import annotations

import math
import threading
import uuid
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Model, PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from offerlake.files import HadoopFileSystem
from offerlake.models.ensemble import (
    MEMBER_SCHEMA,
    Ensemble,
    read_members,
    with_hashed_counts,
)
from offerlake.models.families import fit_model
from offerlake.models.growing import chunks_per_pass, train_chunk_trees
from offerlake.models.pipelines import save_stages
from offerlake.models.settings import (
    DECISION_TREE,
    FOREST,
    TREE_FAMILIES,
    ModelSettings,
    build_filtering_stages,
)
from offerlake.models.trees import TermCounts, TreeModel, fit_boosted, fit_forest
from offerlake.scratch import materialize
from offerlake.session import arrow_schema, run_concurrently, local_dataframe

# Exceeding either limit fails the job with an error suggesting how to chunk the data instead.
SMALL_CHUNK_PAIRS = 5_000
MAX_LARGE_CHUNKS = 100_000

_ROW_OVERHEAD_BYTES = 64
_BYTES_PER_TASK = 32 * 1024 * 1024
_CHUNKS_PER_COMMIT = 100_000
_MAX_COMMITS = 10
_MAX_CONCURRENT_FITS = 8


def train_small_chunks(
    pairs: DataFrame, folder: str, settings: ModelSettings = ModelSettings()
) -> int:
    """Fit and save a tree model for each untrained ``chunk`` of ``pairs``; return the number fitted.

    Each model is trained only on its own chunk. Models are committed in batches, so rerunning an
    interrupted job resumes it.
    """
    if settings.family not in TREE_FAMILIES:
        raise ValueError(
            f"only trees are fitted many to a task, not the family {settings.family}"
        )
    untrained_df = materialize(_find_untrained_chunks(pairs, folder, settings))
    num_chunks, total_bytes, largest = untrained_df.agg(
        F.count("*"), F.sum("bytes"), F.max("pairs")
    ).first()
    if num_chunks and largest > SMALL_CHUNK_PAIRS:
        raise ValueError(
            f"a chunk of {largest} pairs is too large for one task; ask for a number of chunks instead"
        )

    num_cores = pairs.sparkSession.sparkContext.defaultParallelism
    num_commits = min(_MAX_COMMITS, math.ceil(num_chunks / _CHUNKS_PER_COMMIT))
    for commit_index in range(num_commits):
        num_partitions = max(
            min(num_cores, num_chunks),
            math.ceil(total_bytes / num_commits / _BYTES_PER_TASK),
        )
        batch_df = untrained_df.filter(F.col("chunk") % num_commits == commit_index)
        _fit_in_tasks(pairs, batch_df, settings, num_partitions).write.mode(
            "append"
        ).parquet(folder)
    return num_chunks


def train_large_chunks(
    pairs: DataFrame, folder: str, settings: ModelSettings = ModelSettings()
) -> int:
    """Fit and save a model of any family for each untrained ``chunk``; return the number fitted.

    Each model's text stages and regressor are fitted only on its own chunk. Tree models for nearly 200
    chunks train in the same Spark jobs as a single chunk; other families need one ``pyspark.ml`` fit per
    chunk. Models are committed as they finish, so rerunning an interrupted job resumes it.
    """
    untrained_chunks = (
        _find_untrained_chunks(pairs, folder, settings)
        .orderBy("chunk")
        .head(MAX_LARGE_CHUNKS + 1)
    )
    if len(untrained_chunks) > MAX_LARGE_CHUNKS:
        raise ValueError(
            f"over {MAX_LARGE_CHUNKS} chunks would each be spread over the cluster; choose fewer chunks"
        )
    (_fit_trees_in_batches if settings.family in TREE_FAMILIES else _fit_pipelines)(
        pairs, untrained_chunks, folder, settings
    )
    return len(untrained_chunks)


def load_chunk_model(spark: SparkSession, folder: str, chunk: int) -> Model:
    """Load one saved chunk model of any family, ready to score arbitrary text."""
    return load_ensemble(spark, folder, [chunk])


def load_ensemble(
    spark: SparkSession, folder: str, chunks: Sequence[int] | None = None
) -> Ensemble:
    """Load an ensemble that averages the given chunks' models (all by default). Raise if any is missing.

    If ``chunks`` is omitted, the saved chunk numbers must be contiguous from 0 and cover every planned chunk.
    """
    members = read_members(spark, folder)
    if chunks is None:
        num_saved, max_chunk, num_planned = members.agg(
            F.count("*"), F.max("chunk"), F.max("planned")
        ).first()
        if not num_saved:
            raise FileNotFoundError(f"no chunk models have been saved in {folder}")
        expected_df = spark.range(max(max_chunk + 1, num_planned)).toDF("chunk")
    else:
        members = members.filter(F.col("chunk").isin(list(chunks)))
        expected_df = local_dataframe(
            spark, [{"chunk": chunk} for chunk in chunks], "chunk bigint"
        )
    missing = expected_df.join(members, "chunk", "left_anti").orderBy("chunk").head(20)
    if missing:
        raise FileNotFoundError(
            f"{folder} has no saved model for the chunks {[chunk for (chunk,) in missing]}"
        )
    return Ensemble(members, folder)


def score_with_chunk_models(pairs: DataFrame, folder: str) -> DataFrame:
    """Score each pair with its own small chunk's saved tree model; return ``line_no, chunk, salary, prediction``.

    To score with a large chunk's pipeline, use :func:`load_chunk_model`.
    """

    def score_chunk(rows: pa.Table, models: pa.Table) -> pa.Table:
        if rows.num_rows and not models.num_rows:
            raise FileNotFoundError(
                f"there is no saved tree model for chunk {rows['chunk'][0]}"
            )
        predictions = []
        if rows.num_rows:
            model_row = {
                name: models[name][0].values.to_numpy()
                for name in models.column_names[1:]
            }
            predictions = TreeModel.from_row(model_row).predict(
                TermCounts.from_arrow(rows["counts"])
            )
        return rows.drop_columns("counts").append_column(
            "prediction", pa.array(predictions, pa.float64())
        )

    models_df = (
        read_members(pairs.sparkSession, folder)
        .select("chunk", *TreeModel.columns())
        .dropna()
    )
    features_df = with_hashed_counts(pairs).select(
        "line_no", "chunk", "salary", "counts"
    )
    cogrouped = features_df.groupBy("chunk").cogroup(models_df.groupBy("chunk"))
    return cogrouped.applyInArrow(
        score_chunk, "line_no bigint, chunk bigint, salary double, prediction double"
    )


def _find_untrained_chunks(
    pairs: DataFrame, folder: str, settings: ModelSettings
) -> DataFrame:
    """Return the line range, size and fingerprint of each untrained chunk, with the total chunk count as ``planned``.

    Raise if a saved model was trained with different pairs or settings, as resuming would silently mix two training runs.
    """
    settings_repr = F.lit(repr(settings))
    chunk_stats_df = pairs.groupBy("chunk").agg(
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        F.count("*").alias("pairs"),
        F.sum(F.octet_length("description") + _ROW_OVERHEAD_BYTES).alias("bytes"),
        F.xxhash64(
            settings_repr, F.bit_xor(F.xxhash64("line_no", "description", "salary"))
        ).alias("fingerprint"),
    )
    chunk_stats_df = chunk_stats_df.withColumn(
        "planned", chunk_stats_df.agg(F.count("*")).scalar()
    )
    if not HadoopFileSystem(pairs.sparkSession).exists(folder):
        return chunk_stats_df
    saved_df = read_members(pairs.sparkSession, folder).select(
        "chunk", F.col("fingerprint").alias("saved")
    )
    joined_df = materialize(chunk_stats_df.join(saved_df, "chunk", "left"))
    mismatch = joined_df.filter(F.col("saved") != F.col("fingerprint")).first()
    if mismatch:
        raise ValueError(
            f"chunk {mismatch['chunk']} in {folder} is from other pairs or settings; use a new folder"
        )
    return joined_df.filter(F.col("saved").isNull()).drop("saved")


def _fit_trees_in_batches(
    pairs: DataFrame, due: Sequence[Row], folder: str, settings: ModelSettings
) -> None:
    for start in range(0, len(due), chunks_per_pass(settings)):
        batch = due[start : start + chunks_per_pass(settings)]
        trees_by_chunk = train_chunk_trees(_filter_to_chunks(pairs, batch), settings)
        members = [
            _member(chunk_stats, settings)
            | {"trees": vars(trees_by_chunk[chunk_stats["chunk"]])}
            for chunk_stats in batch
        ]
        _commit(pairs.sparkSession, members, folder)


def _fit_pipelines(
    pairs: DataFrame, due: Sequence[Row], folder: str, settings: ModelSettings
) -> None:
    # Serialize commits: concurrent Spark appends to one folder would delete each other's temporary files.
    spark = pairs.sparkSession
    commit_lock = threading.Lock()

    def fit_chunk(chunk_stats: Row) -> None:
        # The leading underscore hides the pipelines from readers of the table.
        pipeline_path = f"_pipelines/{chunk_stats['chunk']}-{uuid.uuid4().hex}"
        stages = save_stages(
            spark,
            fit_model(_filter_to_chunks(pairs, [chunk_stats]), settings),
            f"{folder}/{pipeline_path}",
        )
        with commit_lock:
            _commit(
                spark,
                [
                    _member(chunk_stats, settings)
                    | {"pipeline": pipeline_path, "stages": stages}
                ],
                folder,
            )

    run_concurrently(spark, fit_chunk, due, _MAX_CONCURRENT_FITS)


def _filter_to_chunks(pairs: DataFrame, chunks: Sequence[Row]) -> DataFrame:
    """Filter to the given chunks. The line range predicate is pushed down so the scan skips other chunks' files."""
    in_line_range = F.col("line_no").between(
        min(row["first_line"] for row in chunks),
        max(row["last_line"] for row in chunks),
    )
    return pairs.filter(
        in_line_range & F.col("chunk").isin([row["chunk"] for row in chunks])
    )


def _member(chunk_stats: Row, settings: ModelSettings) -> dict:
    return {name: chunk_stats[name] for name in ("chunk", "planned", "fingerprint")} | {
        "family": settings.family
    }


def _commit(spark: SparkSession, members: Sequence[dict], folder: str) -> None:
    local_dataframe(spark, members, MEMBER_SCHEMA).coalesce(1).write.mode(
        "append"
    ).parquet(folder)


def _fit_in_tasks(
    pairs: DataFrame, due: DataFrame, settings: ModelSettings, num_partitions: int
) -> DataFrame:
    schema = arrow_schema(MEMBER_SCHEMA)
    family = settings.family
    max_depth = settings.depth
    step_size = settings.step
    seed = settings.seed
    is_forest = family == FOREST
    num_trees = 1 if family == DECISION_TREE else settings.trees

    def fit_chunk(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("line_no")
        metadata = {
            name: rows[name][0].as_py() for name in ("chunk", "planned", "fingerprint")
        }
        term_counts = TermCounts.from_arrow(rows["counts"])
        salary = rows["salary"].to_numpy()
        if is_forest:
            model = fit_forest(
                term_counts,
                salary,
                num_trees,
                max_depth,
                np.random.default_rng([seed, metadata["chunk"]]),
            )
        else:
            model = fit_boosted(term_counts, salary, num_trees, max_depth, step_size)
        return pa.Table.from_pylist(
            [{**metadata, "family": family, **model.to_row()}], schema
        )

    training_df = pairs.repartition(num_partitions, "chunk").join(
        due.select("chunk", "planned", "fingerprint"), "chunk"
    )
    if not is_forest:
        filtered_df = PipelineModel(build_filtering_stages(settings)).transform(
            training_df
        )
        training_df = filtered_df.withColumn(
            "description", F.array_join("filtered_words", " ")
        ).select(training_df.columns)
    features_df = with_hashed_counts(training_df).select(
        "chunk", "planned", "fingerprint", "line_no", "salary", "counts"
    )
    return features_df.groupBy("chunk").applyInArrow(fit_chunk, MEMBER_SCHEMA)
