"""Compare, tune and explain salary models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from statistics import fmean

from pyspark.ml import Model, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from offerlake.functions.numbers import root_mean_square
from offerlake.models.families import fit_model, fit_trees
from offerlake.models.growing import train_chunk_trees
from offerlake.models.saved import with_predictions
from offerlake.models.settings import FAMILIES, FOREST, ModelSettings
from offerlake.models.term_trees import TermTrees
from offerlake.operators.ranking import with_row_index
from offerlake.session import run_concurrently, local_dataframe, ensure_parallelism


def compare_families(
    pairs_df: DataFrame, settings: ModelSettings, hold_out_every: int = 5
) -> DataFrame:
    """Fit every model family on the same training set and rank by holdout RMSE (every fifth pair by default)."""
    indexed_df, _ = with_row_index(
        pairs_df.select("line_no", "description", "salary"), ["line_no"]
    )
    is_holdout = (F.col("place") + 1) % hold_out_every == 0
    train_df = indexed_df.filter(~is_holdout)
    test_df = indexed_df.filter(is_holdout)
    train_count, train_mean = train_df.agg(F.count("*"), F.avg("salary")).first()

    def evaluate_family(family: str) -> dict:
        model = fit_model(train_df, replace(settings, family=family))
        return {
            "model": family,
            "train_pairs": train_count,
            **_compute_error_metrics(model, test_df, train_mean).asDict(),
        }

    metrics = run_concurrently(pairs_df.sparkSession, evaluate_family, FAMILIES)
    metrics.sort(key=lambda row: (row["rmse"] or 0, row["model"]))
    return local_dataframe(
        pairs_df.sparkSession,
        [{**row, "rank": rank} for rank, row in enumerate(metrics, 1)],
        "model string, train_pairs bigint, test_pairs bigint, baseline_rmse double, rmse double, rank int",
    )


def cross_validate_depth(
    pairs_df: DataFrame,
    settings: ModelSettings,
    depths: Sequence[int] = (2, 5, 8),
    num_folds: int = 3,
) -> DataFrame:
    """Return the random forest's RMSE for each depth and fold, flagging the depth with the lowest mean RMSE.

    Pairs are assigned to folds round-robin. All forests are trained in the same Spark jobs, each with its fold held
    out, and only at the maximum depth: truncating a deeper forest gives exactly the shallower one.
    """
    spark = pairs_df.sparkSession
    indexed_df, num_pairs = with_row_index(
        pairs_df.select("line_no", "description", "salary"), ["line_no"]
    )
    if num_pairs < 2:
        raise ValueError("there are no training pairs once a fold is held out")
    folds_df = indexed_df.withColumn("fold", (F.col("place") % num_folds).cast("int"))
    train_df = folds_df.withColumn(
        "chunk", F.explode(F.lit(list(range(num_folds))))
    ).filter("chunk != fold")
    forests = train_chunk_trees(
        train_df, replace(settings, family=FOREST, depth=max(depths))
    )
    train_means = dict(train_df.groupBy("chunk").agg(F.avg("salary")).collect())

    def evaluate_fold(fold: int) -> list[dict]:
        truncated_forests = TermTrees([forests[fold].cut_to(depth) for depth in depths])
        scored_df = truncated_forests.with_member_estimates(
            ensure_parallelism(folds_df.filter(F.col("fold") == fold), "line_no"),
            "estimates",
        )
        predictions = [
            F.lit(train_means[fold]),
            *(F.col("estimates")[index] for index in range(len(depths))),
        ]
        rmse_exprs = (
            root_mean_square(F.col("salary") - prediction) for prediction in predictions
        )
        test_count, baseline_rmse, *model_rmses = scored_df.agg(
            F.count("*"), *rmse_exprs
        ).first()
        fold_metrics = {
            "fold": fold,
            "test_pairs": test_count,
            "baseline_rmse": baseline_rmse,
        }
        return [
            {"depth": depth, "rmse": rmse, **fold_metrics}
            for depth, rmse in zip(depths, model_rmses)
        ]

    metrics = [
        row
        for rows in run_concurrently(spark, evaluate_fold, range(num_folds))
        for row in rows
    ]
    best_depth = min(
        sorted(depths),
        key=lambda d: fmean(row["rmse"] or 0 for row in metrics if row["depth"] == d),
    )
    return local_dataframe(
        spark,
        [{**row, "is_best": row["depth"] == best_depth} for row in metrics],
        "depth int, fold int, test_pairs bigint, baseline_rmse double, rmse double, is_best boolean",
    )


def term_importance(
    pairs_df: DataFrame, vocabulary_df: DataFrame, settings: ModelSettings
) -> DataFrame:
    """Return each vocabulary term's feature importance: its share of a random forest's variance reduction."""
    (forest,) = fit_trees(
        pairs_df, replace(settings, family=FOREST), vocabulary_df
    ).members
    importance_rows = [
        {"term": term, "importance": importance}
        for term, importance in forest.importances().items()
    ]
    importance_df = local_dataframe(
        pairs_df.sparkSession, importance_rows, "term string, importance double"
    )
    joined_df = vocabulary_df.join(F.broadcast(importance_df), "term", "left")
    return joined_df.select(
        "term", "total_count", F.coalesce("importance", F.lit(0.0)).alias("importance")
    )


def isotonic_steps(model: PipelineModel, pairs_df: DataFrame) -> DataFrame:
    """Return an isotonic model's curve: the mean observed salary and the fitted salary for each count of its term."""
    (term,) = model.stages[-2].vocabulary
    scored_df = with_predictions(model, pairs_df, keep_features=True)
    curve_df = scored_df.groupBy(
        vector_to_array("features")[0].cast("int").alias("term_count")
    ).agg(
        F.lit(term).alias("term"),
        F.count("*").alias("pairs"),
        F.avg("salary").alias("mean_salary"),
        F.max("prediction").alias("fitted"),
    )
    # The window covers only one row per distinct count. If no count is positive, there was no term to train on.
    has_term = F.max("term_count").over(Window.partitionBy("term")) > 0
    return curve_df.withColumn("found", has_term).filter("found").drop("found")


def _compute_error_metrics(model: Model, test_df: DataFrame, train_mean: float) -> Row:
    salary = F.col("salary")
    return (
        with_predictions(model, test_df)
        .agg(
            F.count("*").alias("test_pairs"),
            root_mean_square(salary - train_mean).alias("baseline_rmse"),
            root_mean_square(salary - F.col("prediction")).alias("rmse"),
        )
        .first()
    )
