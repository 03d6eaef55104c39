"""Train, merge and validate salary models from salary files."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.functions.numbers import root_mean_square
from offerlake.models.chunks import (
    load_ensemble,
    train_large_chunks,
    train_small_chunks,
)
from offerlake.models.families import fit_model
from offerlake.models.saved import load_model, save_model, with_predictions
from offerlake.models.settings import TREE_FAMILIES, ModelSettings
from offerlake.operators.labels import (
    CHUNK_SIZE,
    build_band_pairs,
    chunk_by_size,
    chunk_by_count,
    is_held_out,
    build_mean_pairs,
)
from offerlake.operators.ranking import with_row_index
from offerlake.scratch import materialize
from offerlake.session import ensure_parallelism
from offerlake.sources.salary_files import SALARY_BANDS, SALARY_MEANS

log = logging.getLogger(__name__)

ENSEMBLE_MEMBERS = 14
BOOSTED_MEMBERS = 41
HOLD_OUT_EVERY = 5

PairReader = Callable[[SparkSession, str], DataFrame]


@dataclass(frozen=True)
class Evaluation:
    """A saved model's predictions and RMSE, with the RMSE of a baseline that predicts the mean."""

    scored: DataFrame
    rmse: float | None
    baseline_rmse: float | None


def read_band_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read training pairs from a salary-band file."""
    return build_band_pairs(SALARY_BANDS.read(spark, path))


def read_mean_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read training pairs from a mean-salary file."""
    return build_mean_pairs(SALARY_MEANS.read(spark, path))


def train(
    pairs: DataFrame, model_path: str, settings: ModelSettings = ModelSettings()
) -> None:
    """Fit a model on all pairs and save it."""
    save_model(pairs.sparkSession, fit_model(pairs, settings), model_path)


def train_on_split(
    pairs: DataFrame, model_path: str, settings: ModelSettings = ModelSettings()
) -> None:
    """Fit and save a model, holding out a random 20% of the pairs."""
    train(pairs.filter(~is_held_out(seed=settings.seed)), model_path, settings)


def train_and_test(
    pairs: DataFrame, model_path: str, settings: ModelSettings = ModelSettings()
) -> Evaluation:
    """Run :func:`train_on_split`, then evaluate the saved model on the holdout set.

    The reloaded model scores all pairs, and ``is_test`` flags the holdout rows.
    """
    train_on_split(pairs, model_path, settings)
    flagged_pairs = pairs.select(
        "line_no",
        "description",
        "salary",
        is_held_out(seed=settings.seed).alias("is_test"),
    )
    return _evaluate_holdout(
        _score_pairs(flagged_pairs, model_path), F.col("is_test"), settings.family
    )


def train_from_file(
    spark: SparkSession,
    path: str,
    model_path: str,
    settings: ModelSettings = ModelSettings(),
    read_pairs: PairReader = read_band_pairs,
) -> Evaluation:
    """Train, save and evaluate a model from a salary file, parsing the file only once."""
    return train_and_test(materialize(read_pairs(spark, path)), model_path, settings)


def train_chunks_from_means(
    spark: SparkSession,
    path: str,
    folder: str,
    chunk_size: int = CHUNK_SIZE,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Train and save one model per full chunk of a mean-salary file; return the pairs with a ``chunk`` column."""
    pairs = materialize(
        read_mean_pairs(spark, path).select("line_no", "description", "salary")
    )
    chunked_pairs, chunk_count = chunk_by_size(pairs, chunk_size)
    train_chunks = (
        train_small_chunks if settings.family in TREE_FAMILIES else train_large_chunks
    )
    fitted_count = train_chunks(chunked_pairs, folder, settings)
    log.info(
        "%d of %d chunk models fitted, the others were already saved",
        fitted_count,
        chunk_count,
    )
    return chunked_pairs


def merge_chunks(
    spark: SparkSession,
    folder: str,
    model_path: str,
    chunk_ids: Sequence[int] | None = None,
) -> int:
    """Save an averaging ensemble of the given chunk models (default: all in ``folder``) and return its size.

    Fails if any chunk model is missing.
    """
    ensemble = load_ensemble(spark, folder, chunk_ids)
    save_model(spark, ensemble, model_path)
    return ensemble.size


def train_ensemble(
    spark: SparkSession,
    path: str,
    folder: str,
    member_count: int,
    settings: ModelSettings = ModelSettings(),
) -> Evaluation:
    """Train a model on each of ``member_count`` equal chunks of a mean-salary file and evaluate their ensemble.

    Every fifth pair is held out and has a null ``chunk``. Members are saved to ``<folder>/members``
    and the ensemble to ``<folder>/ensemble``. The reloaded ensemble scores all pairs.
    """
    train_pairs, holdout_pairs = split_systematic_holdout(read_mean_pairs(spark, path))
    chunked_pairs, chunk_ids = chunk_by_count(train_pairs, member_count)
    train_large_chunks(chunked_pairs, f"{folder}/members", settings)
    merge_chunks(spark, f"{folder}/members", f"{folder}/ensemble", chunk_ids)

    pairs = ensure_parallelism(
        chunked_pairs.unionByName(holdout_pairs, allowMissingColumns=True), "line_no"
    )
    predictions = with_predictions(
        load_model(spark, f"{folder}/ensemble"), pairs, keep_features=True
    )
    scored = materialize(
        predictions.select(
            "line_no",
            F.col("chunk").cast("int"),
            "salary",
            "member_predictions",
            "prediction",
        )
    )
    return _evaluate_holdout(
        scored, F.col("chunk").isNull(), f"{len(chunk_ids)} merged models"
    )


def split_systematic_holdout(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split pairs into training and holdout sets, holding out every fifth row in file order."""
    indexed_pairs, _ = with_row_index(
        pairs.select("line_no", "description", "salary"), ["line_no"]
    )
    is_holdout = (F.col("place") + 1) % HOLD_OUT_EVERY == 0
    return indexed_pairs.filter(~is_holdout).drop("place"), indexed_pairs.filter(
        is_holdout
    ).drop("place")


def validate(spark: SparkSession, path: str, model_path: str) -> Evaluation:
    """Evaluate a saved model on a mean-salary file, applying the salary cap but no lower bound."""
    pairs = read_mean_pairs(spark, path).select(
        "line_no", "description", F.col("capped_salary").alias("salary")
    )
    scored = _score_pairs(pairs, model_path)
    residual = F.col("salary") - F.col("prediction")
    rmse, baseline_rmse = scored.agg(
        root_mean_square(residual), F.stddev_pop("salary")
    ).first()
    log.info("RMSE on %s: %s (always guessing the mean: %s)", path, rmse, baseline_rmse)
    return Evaluation(scored, rmse, baseline_rmse)


def _evaluate_holdout(
    scored: DataFrame, is_test: Column, model_name: str
) -> Evaluation:
    salary = F.col("salary")
    test_salary = F.when(is_test, salary)
    rmse, baseline_rmse = scored.agg(
        root_mean_square(test_salary - F.col("prediction")),
        F.hypot(
            F.stddev_pop(test_salary),
            F.avg(test_salary) - F.avg(F.when(~is_test, salary)),
        ),
    ).first()
    log.info(
        "held-out RMSE of the %s: %s (always guessing the mean: %s)",
        model_name,
        rmse,
        baseline_rmse,
    )
    return Evaluation(scored, rmse, baseline_rmse)


def _score_pairs(pairs: DataFrame, model_path: str) -> DataFrame:
    model = load_model(pairs.sparkSession, model_path)
    return materialize(
        with_predictions(model, ensure_parallelism(pairs, "line_no")).drop(
            "description"
        )
    )
