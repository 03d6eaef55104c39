"""Retrain the salary model on more data and promote it only if it outperforms the serving model."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.functions.numbers import clamped, root_mean_square
from offerlake.jobs import training
from offerlake.models.saved import load_model, save_model, with_predictions
from offerlake.models.settings import ModelSettings
from offerlake.scratch import materialize_table
from offerlake.sources.lake import COMBINED_OFFERS, Lake
from offerlake.sources.search import search_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelComparison:
    """Holdout RMSE for both models and a mean baseline; each is ``None`` if the holdout set is empty."""

    old_rmse: float | None
    new_rmse: float | None
    baseline_rmse: float | None

    @property
    def promoted(self) -> bool:
        return self.new_rmse is not None and self.new_rmse < self.old_rmse


def candidate_path(model_path: str) -> str:
    """Return the path of the latest retrained model, whether or not it was promoted."""
    return f"{model_path}/candidate"


def refresh_model(
    lake: Lake,
    mean_file: str,
    band_file: str,
    model_path: str,
    table_path: str,
    settings: ModelSettings = ModelSettings(),
) -> ModelComparison:
    """Train on the mean salaries and 80% of the salary bands, then compare with the serving model on the other 20%.

    If the new model has a lower RMSE, the combined zone and search table are rescored before it
    replaces the model at ``model_path``. Rerunning an interrupted job therefore repeats the same
    comparison and completes the promotion. Otherwise the serving model and stored predictions are unchanged.
    """
    spark = lake.spark
    band_pairs = training.read_band_pairs(spark, band_file).withColumn(
        "salary", clamped(F.col("salary"))
    )
    train_pairs, holdout_pairs = training.split_systematic_holdout(band_pairs)
    # Interleave the two files' line numbers to keep them unique.
    mean_pairs = training.read_mean_pairs(spark, mean_file).select(
        2 * F.col("line_no"), "description", "salary"
    )
    training_table = materialize_table(
        train_pairs.withColumn("line_no", 2 * F.col("line_no") + 1).union(mean_pairs)
    )
    training.train(training_table.rows, candidate_path(model_path), settings)
    training_table.discard()

    old_model = load_model(spark, model_path)
    new_model = load_model(spark, candidate_path(model_path))
    rmse_exprs = (
        root_mean_square(F.col("salary") - F.col(name))
        for name in ("old_prediction", "new_prediction")
    )
    comparison = ModelComparison(
        *with_both_estimates(old_model, new_model, holdout_pairs)
        .agg(*rmse_exprs, F.stddev_pop("salary"))
        .first()
    )
    log.info(
        "%s; the new model is %s",
        comparison,
        "promoted" if comparison.promoted else "not promoted",
    )
    if comparison.promoted:
        _rescore_offers(lake, table_path, new_model)
        save_model(spark, new_model, model_path)
    return comparison


def with_both_estimates(old_model: Model, new_model: Model, df: DataFrame) -> DataFrame:
    """Add ``old_prediction`` and ``new_prediction`` columns. The input must not have a ``prediction`` column."""
    for name, model in (("old_prediction", old_model), ("new_prediction", new_model)):
        df = with_predictions(model, df).withColumnRenamed("prediction", name)
    return df


def _rescore_offers(lake: Lake, table_path: str, model: Model) -> None:
    lake.replace(COMBINED_OFFERS, with_predictions(model, lake.read(COMBINED_OFFERS)))
    table = search_table(lake.spark, table_path)
    table.update(with_predictions(model, table.read()))
