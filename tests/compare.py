"""Compare DataFrames with DuckDB results and with each other, ignoring row order."""

from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (default: all) as sorted tuples, without local time zone conversion."""
    table = _sort_table(df.select(*columns or ["*"]).toArrow())
    return list(zip(*(column.to_pylist() for column in table.columns)))


def approx_rows(expected: Iterable[tuple]) -> list:
    """Wrap expected rows for comparison with :func:`rows` within a floating-point tolerance."""
    return [
        tuple(
            pytest.approx(v, rel=1e-8, abs=1e-8) if isinstance(v, float) else v
            for v in row
        )
        for row in expected
    ]


def physical_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_table(actual.toArrow(), run_sql(sql, data_dir))


def assert_same_frame(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, within a floating-point tolerance."""
    assert _schema_string(actual) == _schema_string(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        first_mismatch = np.flatnonzero(~_compare_values(actual[name], expected[name]))[
            :1
        ]
        actual_rows = actual.take(first_mismatch).to_pylist()
        expected_rows = expected.take(first_mismatch).to_pylist()
        assert (
            not actual_rows
        ), f"{name} differs: {actual_rows} instead of {expected_rows}"


def _schema_string(table: pa.Table) -> str:
    return from_arrow_schema(table.schema, prefer_timestamp_ntz=True).simpleString()


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that rounding errors rarely change the order."""
    sort_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return (
        table.sort_by([(field.name, "ascending") for field in sort_fields])
        if sort_fields
        else table
    )


def _compare_values(a: pa.ChunkedArray, b: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_floating(a.type):
        is_close = np.isclose(a.fill_null(0), b.fill_null(0), rtol=1e-9, atol=1e-8)
        return is_close & np.equal(a.is_null(), b.is_null())
    if a.type == b.type and a.equals(b):
        return np.full(len(a), True)
    return np.array([x == y for x, y in zip(a.to_pylist(), b.to_pylist())], bool)
