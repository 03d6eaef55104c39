"""Histograms and kernel density estimates for arbitrary groups of any size."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.operators.lookup import Lookup, join_on

BINS = 20
CURVE_POINTS = 200

# Values are binned into this many cells per kernel bandwidth. The binning error is less than
# 0.05% of the peak density, even where the nearest values are seven bandwidths away.
_CELLS_PER_BANDWIDTH = 128


def histogram(
    df: DataFrame,
    group_cols: Sequence[str],
    range_col: str,
    count_cols: Mapping[str, str],
    bins: int = BINS,
) -> DataFrame:
    """Compute an equal-width histogram over each group's range of ``range_col``, including empty bins.

    ``count_cols`` maps each output column to the source column it counts; out-of-range values are
    ignored. Bins include their lower edge, and the last bin also includes its upper edge. If the range
    is a single value, all counts go to bin 1. ``total`` is the group's row count.
    """
    low = F.col("_low")
    high = F.col("_high")
    bin_number = F.col("bin")
    ranges = Lookup(
        df.groupBy(*group_cols).agg(
            F.min(range_col).alias("_low"),
            F.max(range_col).alias("_high"),
            F.count("*").alias("total"),
        ),
        group_cols,
    )

    def assign_bin(value: Column) -> Column:
        capped_bin = F.least(
            F.lit(bins), 1 + F.floor(bins * (value - low) / (high - low))
        )
        return F.when(
            value.between(low, high),
            F.when(low == high, 1).otherwise(capped_bin).cast("int"),
        )

    def get_bin_edge(index: Column) -> Column:
        return F.when(index == bins, high).otherwise(low + index * (high - low) / bins)

    assigned_bins = F.array(
        *(assign_bin(F.col(source)) for source in count_cols.values())
    )
    bin_counts = (
        ranges.attach(df)
        .select(*group_cols, F.posexplode(assigned_bins).alias("_series", "bin"))
        .groupBy(*group_cols, "bin")
        .agg(
            *(
                F.count_if(F.col("_series") == index).alias(name)
                for index, name in enumerate(count_cols)
            )
        )
    )
    grid = ranges.rows.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    return join_on(grid, bin_counts, [*group_cols, "bin"], "left").select(
        *group_cols,
        "bin",
        get_bin_edge(bin_number - 1).alias("bin_lo"),
        get_bin_edge(bin_number).alias("bin_hi"),
        *(F.coalesce(name, F.lit(0)).alias(name) for name in count_cols),
        "total",
    )


def density_curves(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    num_points: int = CURVE_POINTS,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate per group, at evenly spaced points from its minimum to maximum.

    The bandwidth follows Scott's rule. Kernels are evaluated per cell of binned values rather than
    per row, so the rows are only scanned and aggregated. Groups with zero variance are omitted.
    """
    low = F.col("_low")
    high = F.col("_high")
    bandwidth = F.col("_bandwidth")
    size = F.col("_size")
    summary = df.groupBy(*group_cols).agg(
        F.min(value_col).alias("_low"),
        F.max(value_col).alias("_high"),
        F.count("*").alias("_size"),
        (F.stddev_samp(value_col) * F.pow(F.count("*"), -1 / 5)).alias("_bandwidth"),
    )
    group_stats = Lookup(summary.filter((low < high) & (bandwidth > 0)), group_cols)
    curve_cols = [*group_cols, "_low", "_high", "_size", "_bandwidth"]
    cells = (
        group_stats.attach(df)
        .groupBy(
            *curve_cols,
            F.floor((F.col(value_col) - low) / bandwidth * _CELLS_PER_BANDWIDTH).alias(
                "_cell"
            ),
        )
        .agg(
            F.count("*").alias("_weight"),
            F.avg(F.col(value_col) - low).alias("_offset"),
        )
    )
    point_offset = F.col("point") * (high - low) / (num_points - 1)
    distance = (point_offset - F.col("_offset")) / bandwidth
    return (
        cells.withColumn(
            "point", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1)))
        )
        .groupBy(*curve_cols, "point")
        .agg(F.sum(F.col("_weight") * F.exp(-distance * distance / 2)).alias("_mass"))
        .select(
            *group_cols,
            "point",
            (low + point_offset).alias("x"),
            (F.col("_mass") / (size * bandwidth * math.sqrt(2 * math.pi))).alias(
                "density"
            ),
        )
    )
