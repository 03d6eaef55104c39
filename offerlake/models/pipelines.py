"""Save and load fitted pipelines. Each stage triggers a few small Spark jobs, so stages are processed concurrently."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer, feature, regression
from pyspark.sql import SparkSession

from offerlake.session import run_concurrently


def save_stages(spark: SparkSession, model: PipelineModel, path: str) -> list[str]:
    """Write the stages to a new directory and return their class names, which are needed to load them."""

    def save_stage(index: int) -> None:
        model.stages[index].write().session(spark).save(f"{path}/stage-{index}")

    run_concurrently(spark, save_stage, range(len(model.stages)))
    return [type(stage).__name__ for stage in model.stages]


def load_stages(
    spark: SparkSession, path: str, class_names: Sequence[str]
) -> PipelineModel:
    def load_stage(index: int) -> Transformer:
        stage_class = getattr(feature, class_names[index], None) or getattr(
            regression, class_names[index]
        )
        return stage_class.read().session(spark).load(f"{path}/stage-{index}")

    return PipelineModel(run_concurrently(spark, load_stage, range(len(class_names))))
