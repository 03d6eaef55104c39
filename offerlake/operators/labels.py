"""Build (description, salary) training pairs and divide them into train/test splits and chunks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions.numbers import (
    cap_salary,
    clamped,
    is_finite,
    parse_decimal,
    integer_divide,
)
from offerlake.operators.ranking import with_row_index

SEED = 123
TEST_FRACTION = 0.2
CHUNK_SIZE = 50


def build_band_pairs(salary_bands: DataFrame) -> DataFrame:
    """Label complete salary-band records with the unadjusted midpoint of the band."""
    low, high = F.col("sal_low"), F.col("sal_high")
    complete = salary_bands.filter(
        F.col("description").isNotNull() & is_finite(low) & is_finite(high)
    )
    return complete.select("line_no", "description", ((low + high) / 2).alias("salary"))


def build_mean_pairs(mean_salaries: DataFrame) -> DataFrame:
    """Build training pairs from complete mean-salary records, which state salaries in thousands.

    The label is returned in three forms: as stated, capped (for validation) and clamped (``salary``, for training).
    """
    stated_salary = F.col("stated_salary")
    pairs = mean_salaries.select(
        "line_no",
        F.col("job_description").alias("description"),
        (parse_decimal(F.col("avg_salary")) * 1000).alias("stated_salary"),
    )
    complete = pairs.filter(
        F.col("description").isNotNull() & stated_salary.isNotNull()
    )
    return complete.withColumns(
        {"capped_salary": cap_salary(stated_salary), "salary": clamped(stated_salary)}
    )


def is_held_out(fraction: float = TEST_FRACTION, seed: int = SEED) -> Column:
    """Flag holdout rows by hashing the seed and ``line_no``, so the split is independent of partitioning."""
    num_buckets = 1 << 32
    return F.pmod(F.xxhash64(F.lit(seed), F.col("line_no")), F.lit(num_buckets)) < int(
        fraction * num_buckets
    )


def chunk_by_size(pairs: DataFrame, size: int = CHUNK_SIZE) -> tuple[DataFrame, int]:
    """Split pairs into consecutive chunks of ``size``, dropping the remainder.

    Returns the pairs with ``chunk`` and ``position`` added, and the number of chunks.
    """
    if size < 1:
        raise ValueError(f"a chunk needs at least one pair, not {size}")
    indexed, total = with_row_index(pairs, ["line_no"])
    row_index = F.col("place")
    full_chunks = indexed.filter(row_index < total - total % size)
    chunk_cols = {
        "chunk": integer_divide(row_index, size),
        "position": (row_index % size).cast("int"),
    }
    return full_chunks.withColumns(chunk_cols).drop("place"), total // size


def chunk_by_count(pairs: DataFrame, num_chunks: int) -> tuple[DataFrame, list[int]]:
    """Split all pairs into ``num_chunks`` consecutive chunks of nearly equal size.

    Returns the pairs with ``chunk`` added, and the IDs of the non-empty chunks.
    """
    indexed, total = with_row_index(pairs, ["line_no"])
    chunk_ids = (
        list(range(num_chunks))
        if total >= num_chunks
        else [i * num_chunks // total for i in range(total)]
    )
    chunk = integer_divide(F.col("place") * num_chunks, max(total, 1))
    return indexed.withColumn("chunk", chunk).drop("place"), chunk_ids
