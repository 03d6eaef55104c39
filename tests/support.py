"""Test helpers for collecting results as Python values and comparing them."""

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from offerlake.session import arrow_schema, local_dataframe
from offerlake.sources.tables import SCHEMAS


def collect_dicts(df):
    """Collect DataFrame rows as dicts, converting timestamps to naive UTC."""
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def collect_tuples(df, *columns):
    """Collect DataFrame rows as a sorted list of tuples."""
    rows = collect_dicts(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples."""
    column_names = arrow_schema(schema).names
    return local_dataframe(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    )


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_table(path, table_name, rows):
    """Write tuples or dicts to a Parquet file using the named input table's schema."""
    schema = arrow_schema(SCHEMAS[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def run_duckdb(data_dir, statement):
    """Run SQL in DuckDB against the tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.sql(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
            )
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def assert_same_rows(actual, expected):
    """Assert that rows are equal as multisets of tuples, within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"\ngot    {got}\nwanted {wanted}"
    assert len(actual) == len(expected)


def rmse(pairs):
    squared_errors = [(actual - prediction) ** 2 for actual, prediction in pairs]
    return math.sqrt(sum(squared_errors) / len(squared_errors))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _is_close(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row):
    """Build a nulls-first sort key. Floats only break ties, since they may differ by rounding error."""
    exact_key = [
        (0, "") if value is None else (1, _to_sortable(value)) for value in row
    ]
    return exact_key, [value for value in row if isinstance(value, float)]


def _to_sortable(value):
    if isinstance(value, float):
        return 0
    return repr(value) if isinstance(value, (list, dict)) else value
