"""Helpers for order-insensitive result comparison and running the jobs' SQL in DuckDB."""

from __future__ import annotations

import io
import json
import math
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructType

INPUT_TABLES = (
    "taxi_trips",
    "taxi_reissues",
    "weather_files",
    "weather_obs",
    "taxi_zones",
    "payment_types",
)


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')")
        return pa.table(conn.sql(query))


def explain_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def count_scanned_rows(df: DataFrame, column: str) -> int:
    """Execute ``df`` and count the output rows of the Parquet scans that read ``column``."""

    def sum_scan_rows(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        if (
            node.nodeName().startswith("Scan parquet")
            and column in node.schema().fieldNames()
        ):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan().executedPlan())


def collect_rows(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, with timestamps as naive UTC regardless of the system time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    for index, field in enumerate(table.schema):
        if pa.types.is_timestamp(field.type):
            table = table.set_column(
                index, field.name, table[index].cast(pa.timestamp("us"))
            )
    return table.to_pylist()


def collect_sorted_column(df: DataFrame, column: str) -> list:
    """Return a column's values in ascending order, nulls first."""
    return sorted(
        (row[column] for row in collect_rows(df.select(column))), key=_value_sort_key
    )


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | pa.Table | list[dict]
):
    """Assert equal rows in any order, with the same column order and a 1e-9 float tolerance."""
    actual, expected = (
        sorted(
            result if isinstance(result, list) else collect_rows(result),
            key=_row_sort_key,
        )
        for result in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for got, wanted in zip(actual, expected, strict=True):
        assert list(got) == list(
            wanted
        ), f"columns {list(got)}, expected {list(wanted)}"
        if got != wanted:
            assert all(
                map(_values_match, got.values(), wanted.values())
            ), f"{got}, expected {wanted}"


def reference_parse_json(text: str | None, schema: StructType) -> dict | None:
    """Parse ``text`` with strict typing, using Python's JSON parser as the reference."""
    try:
        # parse_constant=int rejects NaN and Infinity, which are not valid JSON.
        return _coerce_to_type(json.loads(text or "", parse_constant=int), schema)
    except ValueError:
        return None


def _coerce_to_type(value, data_type):
    if isinstance(data_type, StructType):
        if isinstance(value, dict):
            return {
                field.name: _coerce_to_type(value.get(field.name), field.dataType)
                for field in data_type
            }
    elif isinstance(data_type, ArrayType):
        if isinstance(value, list):
            return [
                _coerce_to_type(element, data_type.elementType) for element in value
            ]
    elif isinstance(data_type, StringType):
        return value if isinstance(value, str) else None
    elif isinstance(data_type, DoubleType):
        return float(value) if type(value) in (int, float) else None
    elif type(value) is int and abs(value) < 2 ** (
        31 if isinstance(data_type, IntegerType) else 63
    ):
        return value
    return None


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _row_sort_key(row: dict) -> tuple:
    """Sort by non-float columns first, so floating-point error cannot misalign rows."""
    non_float_keys = [
        _value_sort_key(None if isinstance(value, float) else value)
        for value in row.values()
    ]
    return non_float_keys, [_value_sort_key(value) for value in row.values()]


def _value_sort_key(value) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 6))
    return (1, value if isinstance(value, int | str | datetime) else str(value))
