"""Test helpers for writing small tables, running queries on them and comparing results."""

import io
import os
import uuid
from collections.abc import Callable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulseloom.schemas import TABLE_SCHEMAS


class Stop(Exception):
    """Raised to simulate a process crash."""


def get_test_data_dir(name: str) -> str:
    """Return the path of the named dataset under `TEST_DATA_DIR`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def make_arrow_table(rows: Sequence[Sequence], ddl: str) -> pa.Table:
    """Build an Arrow table from rows and a Spark DDL schema string."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, rows: Sequence[Sequence], schema: str) -> DataFrame:
    """Build a DataFrame from rows; `schema` is a DDL string or a table name in `TABLE_SCHEMAS`."""
    return spark.createDataFrame(
        make_arrow_table(rows, TABLE_SCHEMAS.get(schema, schema))
    )


def write_tables(folder: Path, **rows_by_table: Sequence[Sequence]) -> str:
    """Write every table to `folder` as Parquet and return its path; omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def add_parquet_file(folder: str, rows: Sequence[Sequence], schema: str) -> None:
    """Atomically add a Parquet file to `folder`."""
    Path(folder).mkdir(exist_ok=True)
    temp_path = Path(folder, "_draft")
    pq.write_table(make_arrow_table(rows, schema), temp_path)
    temp_path.rename(Path(folder, f"{uuid.uuid4().hex}.parquet"))


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Collect an Arrow table or DataFrame as a list of row tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


class DataFolder:
    """A folder of Parquet tables that can be queried with both Spark and DuckDB."""

    def __init__(self, spark: SparkSession, folder: str, supplied: bool = False):
        self.spark = spark
        self.folder = folder
        self.supplied = supplied
        self._duck = duckdb.connect()
        self._duck.sql("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            self._duck.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")

    def run(self, query: Callable[[SparkSession, str], DataFrame]) -> pa.Table:
        return query(self.spark, self.folder).toArrow()

    def sql(self, statement: str) -> pa.Table:
        return self._duck.sql(statement).to_arrow_table()

    def rows(self, statement: str) -> list[tuple]:
        return to_tuples(self.sql(statement))


def _order(row: tuple) -> list:
    """Return a sort key with exact values first, so floating-point error rarely affects order."""

    def normalize(value):
        if isinstance(value, list):
            return str(list(map(normalize, value)))
        return f"{round(value, 2) + 0.0}" if isinstance(value, float) else repr(value)

    exact_values = [
        normalize(value) for value in row if not isinstance(value, float | list | None)
    ]
    return [exact_values, [normalize(value) for value in row]]


def assert_tables_equal(
    actual: pa.Table | DataFrame, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that columns, types and rows match, ignoring row order; null and NaN are distinct."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    if not actual.num_rows:
        return
    sorted_tables = []
    for table in (actual, expected):
        sort_keys = list(map(_order, to_tuples(table)))
        sorted_tables.append(
            table.take(sorted(range(len(sort_keys)), key=sort_keys.__getitem__))
        )
    for name in actual.column_names:
        actual_col, expected_col = (
            table[name].combine_chunks() for table in sorted_tables
        )
        if pa.types.is_list(expected_col.type):
            assert actual_col.value_lengths().equals(expected_col.value_lengths()), name
            actual_col, expected_col = actual_col.flatten(), expected_col.flatten()
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(expected_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            arrays = [
                column.fill_null(0).to_numpy() for column in (actual_col, expected_col)
            ]
            np.testing.assert_allclose(
                *arrays, rtol=tolerance, atol=tolerance, err_msg=name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def assert_quantiles(
    result: pa.Table, groups: list[tuple], percentiles: list[int]
) -> None:
    """Assert that each estimate occurs in its `(*key, values)` group, within 0.1% rank error."""
    values_by_key = {group[:-1]: np.array(group[-1]) for group in groups}
    rows = to_tuples(result)
    assert sorted(row[:-2] for row in rows) == [
        (*k, p) for k in sorted(values_by_key) for p in percentiles
    ]
    for *key, percentile, count, estimate in rows:
        values = values_by_key[tuple(key)]
        assert count == len(values) and estimate in values
        assert np.sum(values < estimate) <= (percentile / 100 + 0.001) * count + 1
        assert np.sum(values <= estimate) >= (percentile / 100 - 0.001) * count - 1
