"""Model evaluation metrics and plot data from a log of ``model_name, salary, prediction``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions.numbers import (
    cap_salary,
    is_finite,
    root_mean_square,
    integer_divide,
)
from offerlake.functions.times import utc_day
from offerlake.operators.distributions import density_curves, histogram
from offerlake.operators.ranking import with_running_total

# Salary upper bound and square cell size for the actual vs. predicted grid.
GRID_LIMIT = 250_000
GRID_CELL = 10_000

PERCENTS = (5, 25, 50, 75, 95, 99)
_RANK_ACCURACY = 2_000


def get_valid_pairs(scores: DataFrame) -> DataFrame:
    """Return rows with a finite salary and prediction, capping the salary as in training."""
    return scores.filter(_is_valid_pair()).withColumn(
        "salary", cap_salary(F.col("salary"))
    )


def error_summary(scores: DataFrame) -> DataFrame:
    """Compute each model's RMSE, bias and prediction range. Models with no valid pairs are still included."""
    prediction = F.when(_is_valid_pair(), F.col("prediction"))
    return scores.groupBy("model_name").agg(
        *_error_metrics(prediction - cap_salary(F.col("salary"))),
        F.min(prediction).alias("min_prediction"),
        F.max(prediction).alias("max_prediction"),
    )


def daily_errors(scores: DataFrame) -> DataFrame:
    """Compute each model's RMSE and bias per UTC scoring day. Also supports streaming DataFrames."""
    grouped = get_valid_pairs(scores).groupBy(
        "model_name", utc_day(F.col("scored_at")).alias("day")
    )
    return grouped.agg(*_error_metrics(F.col("prediction") - F.col("salary")))


def prediction_histogram(scores: DataFrame) -> DataFrame:
    """Count each model's finite predictions in equal-width bins over their range."""
    finite = scores.filter(is_finite(F.col("prediction")))
    return histogram(finite, ["model_name"], "prediction", {"n": "prediction"}).drop(
        "total"
    )


def comparison_histograms(scores: DataFrame) -> DataFrame:
    """Count predicted and actual salaries in shared bins spanning each model's prediction range."""
    count_columns = {"predicted": "prediction", "actual": "salary"}
    return histogram(
        get_valid_pairs(scores), ["model_name"], "prediction", count_columns
    ).drop("bin_hi", "total")


def salary_densities(scores: DataFrame) -> DataFrame:
    """Estimate density curves of predicted and actual salaries for each model."""
    values = _unpivot_series(
        get_valid_pairs(scores),
        "series",
        predicted=F.col("prediction"),
        actual=F.col("salary"),
    )
    return density_curves(values, ["model_name", "series"], "value")


def scatter_grid(
    scores: DataFrame, limit: int = GRID_LIMIT, cell_size: int = GRID_CELL
) -> DataFrame:
    """Compute the pair count, overprediction count and mean residual per actual vs. predicted grid cell."""
    salary = F.col("salary")
    prediction = F.col("prediction")

    def bucketize(value: Column) -> Column:
        return F.least(
            F.floor(value / cell_size), F.lit((limit - 1) // cell_size)
        ).cast("int")

    return (
        scores.filter(salary.between(0, limit) & prediction.between(0, limit))
        .groupBy(
            "model_name",
            bucketize(salary).alias("salary_cell"),
            bucketize(prediction).alias("prediction_cell"),
        )
        .agg(
            F.count("*").alias("pairs"),
            F.count_if(prediction > salary).alias("above"),
            F.avg(salary - prediction).alias("mean_residual"),
        )
    )


def calibration(scores: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute mean prediction, mean salary and RMSE per model and prediction quantile (deciles by default).

    Duplicate pairs are ranked as one weighted row, whose weight is then split across the bins it spans.
    """
    prediction = F.col("prediction")
    salary = F.col("salary")
    pair_count = F.col("pairs")
    start = F.col("before")
    total = F.col("total")
    decile = F.col("decile")
    distinct_pairs = (
        get_valid_pairs(scores).groupBy("model_name", "prediction", "salary").count()
    )
    ranked = with_running_total(
        distinct_pairs, ["model_name"], ["prediction", "salary"], "count"
    )
    end = start + F.col("count")

    def get_bin_start(bin_index: Column) -> Column:
        return integer_divide(bin_index * total + num_bins - 1, num_bins)

    def weighted_mean(value: Column) -> Column:
        return F.sum(pair_count * value) / F.sum(pair_count)

    spanned_bins = F.sequence(
        integer_divide(num_bins * start, total),
        integer_divide(num_bins * (end - 1), total),
    )
    binned = ranked.withColumn("decile", F.explode(spanned_bins)).withColumn(
        "pairs",
        F.least(end, get_bin_start(decile + 1))
        - F.greatest(start, get_bin_start(decile)),
    )
    return (
        binned.filter(pair_count > 0)
        .groupBy("model_name", (decile + 1).cast("int").alias("decile"))
        .agg(
            F.sum(pair_count).alias("pairs"),
            weighted_mean(prediction).alias("mean_prediction"),
            weighted_mean(salary).alias("mean_salary"),
            F.sqrt(weighted_mean((prediction - salary) * (prediction - salary))).alias(
                "rmse"
            ),
        )
    )


def approximate_percentiles(
    scores: DataFrame, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate percentiles of each model's predictions and absolute errors, with at most 0.05% rank error."""
    error = F.abs(F.col("prediction") - F.col("salary"))
    values = _unpivot_series(
        get_valid_pairs(scores),
        "measure",
        prediction=F.col("prediction"),
        abs_error=error,
    )
    percentiles = values.groupBy("model_name", "measure").agg(
        F.count("*").alias("pairs"),
        F.percentile_approx(
            "value", [percent / 100 for percent in percents], _RANK_ACCURACY
        ).alias("value"),
    )
    percentile_entries = F.arrays_zip(F.lit(list(percents)).alias("percent"), "value")
    exploded = percentiles.select(
        "model_name", "measure", "pairs", F.inline(percentile_entries)
    )
    return exploded.select("model_name", "measure", "percent", "pairs", "value")


def _is_valid_pair() -> Column:
    return is_finite(F.col("salary")) & is_finite(F.col("prediction"))


def _error_metrics(error: Column) -> list[Column]:
    return [
        F.count(error).alias("pairs"),
        root_mean_square(error).alias("rmse"),
        F.avg(error).alias("bias"),
    ]


def _unpivot_series(pairs: DataFrame, variable_col: str, **values: Column) -> DataFrame:
    wide = pairs.select(
        "model_name", *(value.alias(name) for name, value in values.items())
    )
    return wide.unpivot("model_name", list(values), variable_col, "value")
