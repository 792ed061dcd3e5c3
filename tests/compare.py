"""Helpers for comparing a job's output with the result of its SQL definition."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from meterproof.plans.definitions import build_definition_sql
from meterproof.sources.tables import SCHEMAS, table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
        return pa.table(conn.sql(sql))


def run_definition(name: str, data_dir: str) -> list[dict]:
    return run_sql(build_definition_sql(name), data_dir).to_pylist()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows with float columns last in the sort key, so rounding error does not reorder them."""
    rows = zip(*(column.to_pylist() for column in table.columns))
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    column_order = sorted(range(table.num_columns), key=lambda i: is_float[i])
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in column_order]
    )


def _is_close(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-7, abs_tol=1e-7)
    return found == expected


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            f"[{field.type.value_type}]" if field.type.num_fields else str(field.type),
        )
        for field in table.schema
    ]


def assert_same_table(df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual = df.toArrow()
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_definition(df: DataFrame, name: str, data_dir: str) -> None:
    assert_same_table(df, run_sql(build_definition_sql(name), data_dir))
