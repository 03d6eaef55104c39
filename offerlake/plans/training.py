"""Train, merge, validate and compare the salary models."""

from __future__ import annotations

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.jobs import training
from offerlake.models import chunks, selection
from offerlake.models.saved import load_model, with_predictions
from offerlake.models.settings import (
    BOOSTED_TREES,
    DECISION_TREE,
    ELASTIC_NET,
    FOREST,
    ISOTONIC,
    LASSO,
    ModelSettings,
)
from offerlake.operators.labels import chunk_by_count
from offerlake.plans import inputs
from offerlake.plans.features import build_term_vocabulary
from offerlake.scratch import scratch_path
from offerlake.session import empty_dataframe, ensure_parallelism


def train_salary_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the production random forest from the salary-band file, with a 20% holdout."""
    return training.train_from_file(
        spark, inputs.export_band_csv(spark, data_dir), scratch_path(spark, "model")
    ).scored


def validate_salary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved production random forest on unseen data from the mean-salary file."""
    model_path = scratch_path(spark, "model")
    training.train_on_split(inputs.salary_band_pairs(spark, data_dir), model_path)
    result = training.validate(
        spark, inputs.export_mean_csv(spark, data_dir), model_path
    )
    metrics = {"rmse": result.rmse, "baseline_rmse": result.baseline_rmse}
    return result.scored.withColumns(
        {name: F.lit(value).cast("double") for name, value in metrics.items()}
    )


def train_chunk_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save one random forest per 50 mean-salary pairs, and score each pair with its chunk's model."""
    models_dir = scratch_path(spark, "chunk-models")
    chunked = training.train_chunks_from_means(
        spark, inputs.export_mean_csv(spark, data_dir), models_dir
    )
    return chunks.score_with_chunk_models(
        ensure_parallelism(chunked, "chunk"), models_dir
    )


def merge_chunk_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train 14 per-chunk random forests, merge them into a saved ensemble and score all pairs with it."""
    ensemble, chunked = _build_forest_ensemble(spark, data_dir)
    scored = with_predictions(
        ensemble, ensure_parallelism(chunked, "line_no"), keep_features=True
    )
    return scored.select(
        "line_no",
        F.col("chunk").cast("int"),
        "salary",
        "member_predictions",
        "prediction",
    )


def ensemble_offer_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the current offers with the ensemble and report the range of its members' predictions."""
    ensemble, _ = _build_forest_ensemble(spark, data_dir)
    scored = with_predictions(
        ensemble, inputs.current(spark, data_dir), keep_features=True
    )
    predictions = F.when(F.col("description").isNotNull(), F.col("member_predictions"))
    bounds = [
        F.array_min(predictions).alias("lowest_member"),
        F.array_max(predictions).alias("highest_member"),
    ]
    return scored.select("feed", "record_id", "name", "prediction", *bounds)


def boosted_chunk_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an ensemble of 41 per-chunk boosted models on word counts with a 20% holdout, and score all pairs."""
    path = inputs.export_mean_csv(spark, data_dir)
    settings = _settings(spark, data_dir, BOOSTED_TREES)
    models_dir = scratch_path(spark, "models")
    return training.train_ensemble(
        spark, path, models_dir, training.BOOSTED_MEMBERS, settings
    ).scored


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees to predict salary from word counts."""
    return _fit(spark, data_dir, BOOSTED_TREES)


def fit_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree to predict salary from word counts."""
    return _fit(spark, data_dir, DECISION_TREE)


def fit_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of salary on word counts, with L1 and L2 regularization."""
    return _fit(spark, data_dir, ELASTIC_NET)


def fit_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of salary on scaled word counts, with L1 regularization."""
    return _fit(spark, data_dir, LASSO)


def fit_isotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit salary as a non-decreasing function of the most frequent term's count."""
    model_path = scratch_path(spark, "model")
    pairs = inputs.mean_salary_pairs(spark, data_dir)
    if pairs.isEmpty():
        return empty_dataframe(
            spark,
            "term_count int, term string, pairs bigint, mean_salary double, fitted double",
        )
    training.train(pairs, model_path, _settings(spark, data_dir, ISOTONIC))
    return selection.isotonic_steps(
        load_model(spark, model_path), ensure_parallelism(pairs, "line_no")
    )


def compare_salary_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all six model families on the same split and rank them by holdout error."""
    return selection.compare_families(
        inputs.mean_salary_pairs(spark, data_dir), _settings(spark, data_dir)
    )


def cross_validate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the random forest's depth by three-fold cross-validation on the salary-band pairs."""
    return selection.cross_validate_depth(
        inputs.salary_band_pairs(spark, data_dir), ModelSettings()
    )


def salary_term_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vocabulary term's feature importance in a random forest salary model."""
    pairs = inputs.mean_salary_pairs(spark, data_dir)
    return selection.term_importance(
        pairs, build_term_vocabulary(spark, data_dir), ModelSettings()
    )


def _build_forest_ensemble(
    spark: SparkSession, data_dir: str
) -> tuple[Model, DataFrame]:
    """Train, save and reload the ensemble, and return it with its chunked training pairs."""
    models_dir = scratch_path(spark, "chunk-models")
    model_path = scratch_path(spark, "model")
    pairs = inputs.mean_salary_pairs(spark, data_dir).select(
        "line_no", "description", "salary"
    )
    chunked, chunk_ids = chunk_by_count(pairs, training.ENSEMBLE_MEMBERS)
    chunks.train_large_chunks(chunked, models_dir)
    training.merge_chunks(spark, models_dir, model_path, chunk_ids)
    return load_model(spark, model_path), chunked


def _settings(
    spark: SparkSession, data_dir: str, family: str = FOREST
) -> ModelSettings:
    return ModelSettings(family, stop_words=tuple(inputs.stop_words(spark, data_dir)))


def _fit(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    pairs = inputs.mean_salary_pairs(spark, data_dir)
    settings = _settings(spark, data_dir, family)
    return training.train_and_test(pairs, scratch_path(spark, "model"), settings).scored
