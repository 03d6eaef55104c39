"""Reports on the validation scores table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlake.reports import validation
from offerlake.sources.tables import read_table


def model_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's RMSE, bias and prediction range."""
    return validation.error_summary(_read_scores(spark, data_dir))


def prediction_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's predictions in 20 equal-width bins."""
    return validation.prediction_histogram(_read_scores(spark, data_dir))


def salary_histogram_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predicted and actual salaries in the same 20 bins."""
    return validation.comparison_histograms(_read_scores(spark, data_dir))


def salary_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate density curves of predicted and actual salaries for each model."""
    return validation.salary_densities(_read_scores(spark, data_dir))


def actual_vs_predicted_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin actual and predicted salaries into a 2D grid for comparison with the identity line."""
    return validation.scatter_grid(_read_scores(spark, data_dir))


def calibration_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean predicted and actual salary per model and prediction decile."""
    return validation.calibration(_read_scores(spark, data_dir))


def approx_prediction_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each model's predictions and absolute errors."""
    return validation.approximate_percentiles(_read_scores(spark, data_dir))


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "validation_scores")
