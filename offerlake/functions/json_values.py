"""Type-checked accessors for JSON stored as ``variant``. A type mismatch returns null."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from offerlake.session import settings

# By default the parser rejects strings over 20 million characters and numbers over 1,000 characters as malformed.
UNLIMITED_LENGTH_OPTIONS = {"maxStringLen": str(2**31 - 1), "maxNumLen": str(2**31 - 1)}


def allow_duplicate_keys(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily allow duplicate JSON keys, keeping the last value. Spark rejects them by default."""
    return settings(spark, {"spark.sql.variant.allowDuplicateKeys": "true"})


def parse_object(text: Column) -> Column:
    """Parse JSON like ``parse_json``, but without its non-configurable string length limit."""
    return F.from_json(
        F.concat(F.lit("["), text, F.lit("]")),
        "array<variant>",
        UNLIMITED_LENGTH_OPTIONS | {"mode": "FAILFAST"},
    )[0]


def member(value: Column, field_name: str) -> Column:
    """Extract a field from a JSON object."""
    return F.try_variant_get(value, f"$.{field_name}", "variant")


def as_map(value: Column) -> Column:
    """Convert a JSON object to a map from field name to value."""
    return F.try_variant_get(value, "$", "map<string, variant>")


def as_list(value: Column) -> Column:
    """Convert a JSON array to an array of variants."""
    return F.try_variant_get(value, "$", "array<variant>")


def as_string(value: Column) -> Column:
    """Extract a JSON string. Numbers and objects are not coerced."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def as_integer(value: Column) -> Column:
    """Extract a JSON integer. Numeric strings are not coerced."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.cast("bigint"))


def type_name(value: Column) -> Column:
    """Return the JSON type: ``string``, ``number``, ``boolean``, ``array``, ``object`` or ``null``."""
    variant_type = F.lower(F.substring_index(F.schema_of_variant(value), "<", 1))
    return (
        F.when(variant_type == "void", "null")
        .when(variant_type.isin("string", "boolean", "array", "object"), variant_type)
        .otherwise("number")
    )
