"""Helpers that build small tables and compare results."""

import math
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rungboard.plans.sql import build_statement
from rungboard.sources.schemas import SCHEMAS

day = date.fromisoformat

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named schema. `row_seq` defaults to the list index, other columns to null."""
    indexed_rows = [{"row_seq": index, **row} for index, row in enumerate(rows)]
    return pa.Table.from_pylist(indexed_rows, to_arrow_schema(SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows))


def create_df(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table in `SCHEMAS` to `folder` as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def connect_duckdb(folder: str, *query_names: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the folder's tables and the named queries registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).to_view(name)
    for query_name in query_names:
        connection.sql(build_statement(query_name)).to_view(query_name)
    return connection


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def get_query_plan(df: DataFrame, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def _sort_key(row: tuple):
    """Sort by non-float values first so floating-point error cannot reorder distinct rows."""
    exact = [repr(value) if not isinstance(value, float) else "" for value in row]
    return exact, [value for value in row if isinstance(value, float)]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two DataFrames or lists of tuples contain the same rows, ignoring order."""
    actual, expected = (
        sorted(
            collect_tuples(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(actual: DataFrame, query_name: str, folder: str) -> None:
    """Assert that column names, types and rows match the named SQL query's result in DuckDB."""
    connection = connect_duckdb(folder)
    expected = connection.sql(build_statement(query_name))
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, types))
    assert_same_rows(actual, expected.fetchall())


class Stop(Exception):
    """Raised to simulate a job failure."""


def crash_at_call(
    monkeypatch, target, name: str, call_number: int, after: bool = False
) -> list:
    """Patch a function to raise `Stop` before (or after) its n-th call.

    Returns a list that records each call's positional arguments. A `call_number` of 0 records
    calls without ever raising.
    """
    original, calls = getattr(target, name), []

    def wrapper(*args, **kwargs):
        calls.append(args)
        should_crash = len(calls) == call_number
        result = original(*args, **kwargs) if after or not should_crash else None
        if should_crash:
            raise Stop
        return result

    monkeypatch.setattr(target, name, wrapper)
    return calls
