"""Helpers for comparing Spark results with DuckDB's, and for building small inputs."""

from __future__ import annotations

import itertools
import json
import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.sources.files import Files
from tidemark.sources.schemas import INPUT_TABLE_SCHEMAS, SECTION_COLUMNS

# These columns are differences of nearly equal numbers, so comparisons also need an absolute tolerance.
_NEAR_ZERO_COLUMNS = (
    "correlation",
    "growth_rate",
    "change",
    "slope",
    "intercept",
    "r_squared",
    "mean_return",
)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stop_at_move(moves: int) -> Iterator[None]:
    """Allow ``moves`` file moves during commits, then raise ``SimulatedCrash`` on the next one."""
    original_move = Files.move
    counter = itertools.count()

    def move_or_crash(files: Files, source: str, target: str) -> None:
        if next(counter) >= moves:
            raise SimulatedCrash
        original_move(files, source, target)

    with mock.patch.object(Files, "move", move_or_crash):
        yield


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def create_arrow_table(
    rows: Iterable[Sequence | Mapping], schema: StructType
) -> pa.Table:
    """Build an Arrow table from dicts or tuples of the leading columns. Omitted columns are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def append_input_file(
    data_dir: Path | str, table_name: str, rows: Iterable[Sequence | Mapping] | pa.Table
) -> None:
    """Write a new Parquet file to an input table's directory."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = (
        rows
        if isinstance(rows, pa.Table)
        else create_arrow_table(rows, INPUT_TABLE_SCHEMAS[table_name])
    )
    pq.write_table(
        table, table_dir / f"delivery-{len(list(table_dir.iterdir()))}.parquet"
    )


def write_data_folder(data_dir: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Tables not provided are written empty."""
    for name in INPUT_TABLE_SCHEMAS:
        append_input_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(statement).to_arrow_table()


def tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order, with timestamps as naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (column.to_pylist() for column in table.columns)
    return [
        tuple(v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in row)
        for row in zip(*columns)
    ]


def sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, sorted by non-float columns first so rounding differences do not affect the order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    column_order = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.field(i).type),
    )

    def sort_key(row: tuple) -> list:
        return [
            (row[i] is None, repr(row[i]) if isinstance(row[i], list) else row[i])
            for i in column_order
        ]

    return sorted(tuples(table), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match, within floating-point tolerance.

    Zeros must match exactly, except in columns covered by ``_NEAR_ZERO_COLUMNS``.
    """
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _schema_signature(actual) == _schema_signature(expected)
    assert actual.num_rows == expected.num_rows
    collect_rows = tuples if ordered else sorted_tuples
    for actual_row, expected_row in zip(collect_rows(actual), collect_rows(expected)):
        for column, actual_value, expected_value in zip(
            actual.column_names, actual_row, expected_row
        ):
            assert _values_match(
                column, actual_value, expected_value
            ), f"{column}: {actual_row} != {expected_row}"


def approx_value(value: object, rel_tol: float) -> object:
    """Wrap a float in ``pytest.approx`` with a relative tolerance. Return other values unchanged."""
    return (
        pytest.approx(value, rel=rel_tol, abs=0) if isinstance(value, float) else value
    )


def _schema_signature(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _values_match(column: str, actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        abs_tol = (
            1e-9
            if any(substring in column for substring in _NEAR_ZERO_COLUMNS)
            else 0.0
        )
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=abs_tol)
    if column in SECTION_COLUMNS and actual != expected and actual and expected:
        return json.loads(actual) == json.loads(expected)
    return actual == expected
