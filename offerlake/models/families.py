"""Distributed training for all model families: trees use sparse term counts, the others use ``pyspark.ml``."""

from __future__ import annotations

import math

from pyspark.ml import Model, PipelineModel, Transformer
from pyspark.ml.feature import StandardScaler
from pyspark.ml.regression import IsotonicRegression, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.models.growing import train_chunk_trees
from offerlake.models.settings import (
    ISOTONIC,
    LASSO,
    TREE_FAMILIES,
    ModelSettings,
    build_filtering_stages,
)
from offerlake.models.term_trees import TermTrees
from offerlake.operators import terms
from offerlake.session import cached

_MAX_PAIRS_PER_TASK = 25_000
_NO_PAIRS_MESSAGE = "there are no training pairs"


def fit_model(
    pairs_df: DataFrame, settings: ModelSettings = ModelSettings()
) -> TermTrees | PipelineModel:
    """Fit the text preprocessing stages and the regressor using only ``line_no, description, salary``."""
    return (
        fit_trees(pairs_df, settings)
        if settings.family in TREE_FAMILIES
        else _fit_pipeline(pairs_df, settings)
    )


def fit_trees(
    pairs_df: DataFrame, settings: ModelSettings, vocabulary_df: DataFrame | None = None
) -> TermTrees:
    """Train a single tree-based model on all pairs, using the terms in ``vocabulary_df`` as features if given."""
    chunk_models = train_chunk_trees(
        pairs_df.withColumn("chunk", F.lit(0)), settings, vocabulary_df
    )
    if not chunk_models:
        raise ValueError(_NO_PAIRS_MESSAGE)
    return TermTrees([chunk_models[0]])


def _fit_pipeline(pairs_df: DataFrame, settings: ModelSettings) -> PipelineModel:
    num_pairs = pairs_df.count()
    if num_pairs == 0:
        raise ValueError(_NO_PAIRS_MESSAGE)
    filtering_stages = build_filtering_stages(settings)
    with cached(
        _apply_stages(
            filtering_stages, _repartition_deterministically(pairs_df, num_pairs)
        )
    ) as tokens_df:
        vectorizer_stages = _fit_vectorizer_stages(
            tokens_df, settings, _learn_vocabulary(tokens_df, settings)
        )
        with cached(_apply_stages(vectorizer_stages, tokens_df)) as features_df:
            return PipelineModel(
                [
                    *filtering_stages,
                    *vectorizer_stages,
                    _fit_regressor(features_df, settings),
                ]
            )


def _fit_regressor(features_df: DataFrame, settings: ModelSettings) -> Model:
    if settings.family == ISOTONIC:
        # Pre-aggregate by feature value to avoid skew, since Spark sends all rows with the same value to
        # one task. The few weighted points that remain produce the same fit.
        aggregated_df = features_df.groupBy("features").agg(
            F.avg("salary").alias("salary"), F.count("*").alias("pairs")
        )
        return IsotonicRegression(labelCol="salary", weightCol="pairs").fit(
            aggregated_df
        )
    l1_ratio = 1.0 if settings.family == LASSO else 0.5
    # L-BFGS keeps rows sparse; the normal equation solver would be quadratic in the vocabulary size.
    regressor = LinearRegression(
        labelCol="salary",
        regParam=settings.penalty,
        elasticNetParam=l1_ratio,
        solver="l-bfgs",
    )
    return regressor.fit(features_df)


def _learn_vocabulary(tokens_df: DataFrame, settings: ModelSettings) -> list[str]:
    documents_df = tokens_df.select(F.col("filtered_words").alias("words"))
    if settings.family != ISOTONIC:
        return terms.collect_terms(
            terms.rank_terms(documents_df, size=settings.vocabulary_size)
        )
    top_terms = terms.collect_terms(
        terms.rank_terms(documents_df, size=settings.feature_index + 1)
    )
    if 0 < len(top_terms) <= settings.feature_index:
        raise ValueError(
            f"feature {settings.feature_index} is beyond the {len(top_terms)} terms found"
        )
    return top_terms[-1:]


def _fit_vectorizer_stages(
    tokens_df: DataFrame, settings: ModelSettings, vocabulary: list[str]
) -> list[Transformer]:
    output_col = "term_counts" if settings.family == LASSO else "features"
    vectorizer = terms.build_count_vectorizer(
        tokens_df.sparkSession, vocabulary or [""], "filtered_words", output_col
    )
    if settings.family != LASSO:
        return [vectorizer]
    return [
        vectorizer,
        StandardScaler(inputCol=output_col, outputCol="features").fit(
            vectorizer.transform(tokens_df)
        ),
    ]


def _repartition_deterministically(pairs_df: DataFrame, num_pairs: int) -> DataFrame:
    """Partition and sort by ``line_no`` for reproducible fits, since the solver's sums depend on row order."""
    # Every iteration aggregates one gradient per task, so scale partitions with the square root of the row count.
    target_partitions = 2 ** max(0, round(math.log2(math.sqrt(num_pairs) / 30)))
    num_partitions = max(target_partitions, math.ceil(num_pairs / _MAX_PAIRS_PER_TASK))
    train_df = pairs_df.select("line_no", "description", "salary")
    return train_df.repartition(num_partitions, "line_no").sortWithinPartitions(
        "line_no"
    )


def _apply_stages(stages: list[Transformer], df: DataFrame) -> DataFrame:
    return (
        PipelineModel(stages).transform(df).select(stages[-1].getOutputCol(), "salary")
    )
