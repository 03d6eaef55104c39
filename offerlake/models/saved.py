"""Save, load and apply salary models and ensembles, and persist fitted text statistics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.ml import Model, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerlake.files import HadoopFileSystem, VersionedFolder
from offerlake.models.ensemble import Ensemble
from offerlake.models.pipelines import load_stages, save_stages
from offerlake.models.term_trees import TermTrees, Trees

SalaryModel = TermTrees | PipelineModel | Ensemble


def save_model(spark: SparkSession, model: SalaryModel, path: str) -> None:
    """Save ``model`` and its text preprocessing stages as the current version under ``path``.

    The new version is written alongside earlier ones, so running scoring jobs are unaffected
    and a failed save causes no data loss.
    """
    with VersionedFolder(spark, path).next() as (version_dir, metadata):
        if isinstance(model, Ensemble):
            model.save(f"{version_dir}/members")
        elif isinstance(model, TermTrees):
            metadata["trees"] = [asdict(member) for member in model.members]
        else:
            metadata["stages"] = save_stages(spark, model, version_dir)


def load_model(spark: SparkSession, path: str) -> SalaryModel:
    """Load the latest model saved under ``path``. Also accepts a directory written by ``PipelineModel.save``."""
    current_version = VersionedFolder(spark, path).current()
    if current_version is None:
        if not HadoopFileSystem(spark).exists(f"{path}/metadata"):
            raise FileNotFoundError(f"no model has been saved under {path}")
        return PipelineModel.read().session(spark).load(path)
    version_dir, metadata = current_version
    if "trees" in metadata:
        return TermTrees([Trees(**member) for member in metadata["trees"]])
    if "stages" in metadata:
        return load_stages(spark, version_dir, metadata["stages"])
    return Ensemble.of_all(spark, f"{version_dir}/members")


def with_predictions(
    model: Model, df: DataFrame, *, keep_features: bool = False
) -> DataFrame:
    """Add a ``prediction`` column that is null if and only if ``description`` is null.

    Requires no shuffle and supports streaming DataFrames. ``keep_features`` keeps the model's intermediate columns.
    """
    description = F.col("description")
    filled_df = df.drop("prediction").withColumns(
        {
            "_described": description.isNotNull(),
            "description": F.coalesce(description, F.lit("")),
        }
    )
    scored_df = model.transform(filled_df)
    masked_df = scored_df.withColumns(
        {
            name: F.when(F.col("_described"), F.col(name))
            for name in ("description", "prediction")
        }
    )
    result_df = (
        masked_df
        if keep_features
        else masked_df.select(*filled_df.columns, "prediction")
    )
    return result_df.drop("_described")


def explain_predictions(
    model: SalaryModel, df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return per-term contributions to each prediction of a tree model or ensemble; see :meth:`TermTrees.explain`."""
    tree_model = model.as_trees() if isinstance(model, Ensemble) else model
    if not isinstance(tree_model, TermTrees):
        raise ValueError("only the estimates of trees can be explained")
    return tree_model.explain(df, key_cols)


def save_statistics(stats_df: DataFrame, path: str) -> None:
    """Save fitted statistics, such as a vocabulary or bucket weights, for featurizing new text."""
    with VersionedFolder(stats_df.sparkSession, path).next() as (version_dir, metadata):
        stats_df.write.parquet(f"{version_dir}/rows")
        metadata["schema"] = stats_df.schema.jsonValue()


def load_statistics(spark: SparkSession, path: str) -> DataFrame:
    """Load the latest statistics saved under ``path``."""
    current_version = VersionedFolder(spark, path).current()
    if current_version is None:
        raise FileNotFoundError(f"no statistics have been saved under {path}")
    version_dir, metadata = current_version
    return spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
        f"{version_dir}/rows"
    )
