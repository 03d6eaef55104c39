"""Numeric column expressions and salary label bounds."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

# Yearly salaries are capped for training and validation, and raised to the floor for training only.
SALARY_FLOOR = 40_000.0
SALARY_CAP = 400_000.0

_DECIMAL = r"^[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\z"
_JAVA_NUMBERS = {
    "int": ("int", ">i4"),
    "bigint": ("long", ">i8"),
    "double": ("double", ">f8"),
}


def is_finite(value: Column) -> Column:
    """Check whether a value is finite, preserving nulls. NaN is excluded because Spark orders it above infinity."""
    return (value > float("-inf")) & (value < float("inf"))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number, or return null. A plain cast would accept ``95d`` and ``NaN``."""
    trimmed = F.trim(text)
    return finite_or_null(F.when(trimmed.rlike(_DECIMAL), trimmed.try_cast("double")))


def cap_salary(salary: Column, cap: float = SALARY_CAP) -> Column:
    """Limit the salary to ``cap``, preserving nulls."""
    return F.when(salary > cap, cap).otherwise(salary)


def clamped(
    salary: Column, floor: float = SALARY_FLOOR, cap: float = SALARY_CAP
) -> Column:
    """Clamp the salary between ``floor`` and ``cap``, preserving nulls."""
    return F.when(salary < floor, floor).otherwise(cap_salary(salary, cap))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, exact for all 64-bit values."""
    return F.call_function("div", dividend, F.lit(divisor))


def root_mean_square(error: Column) -> Column:
    """Return an aggregate expression for the root mean square of ``error``."""
    return F.sqrt(F.avg(error * error))


def number_array(values: Iterable[float], element_type: str) -> Column:
    """Build an ``int``, ``bigint`` or ``double`` array literal, sent to the JVM in bulk rather than per element."""
    java_type, dtype = _JAVA_NUMBERS[element_type]
    np_array = np.fromiter(values, dtype)
    gateway = SparkContext._gateway
    java_array = gateway.new_array(getattr(gateway.jvm, java_type), len(np_array))
    buffer = getattr(gateway.jvm, "java.nio.ByteBuffer").wrap(np_array.tobytes())
    getattr(buffer, f"as{java_type.title()}Buffer")().get(java_array)
    return F.lit(java_array)
