"""Test helpers for reading tables without Spark, creating DataFrames and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df):
    return df.toArrow().to_pylist()


def run_duckdb_sql(data_dir, sql):
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, data_dir, sql):
    expected = run_duckdb_sql(data_dir, sql)
    assert df.columns == expected.column_names
    assert_same_rows(collect_rows(df), expected.to_pylist())


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two lists of dicts match, ignoring row order. Null, NaN and the empty string are all distinct."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_match(actual_row[column], expected_row[column], tolerance)
            for column in expected_row
        ), f"{actual_row} != {expected_row}"


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 100
        )
    return actual == expected


def _sort_key(row):
    def normalize(value):
        if isinstance(value, datetime):
            return str(value.timestamp())
        return f"{value + 0.0:.5f}" if isinstance(value, float) else str(value)

    return [normalize(value) for value in row.values()]


def assert_rows(df, expected, tolerance=1e-9):
    """Assert that a DataFrame matches the expected dicts, which must have all its columns. Extra keys are ignored."""
    assert_same_rows(
        collect_rows(df),
        [{column: row[column] for column in df.columns} for row in expected],
        tolerance,
    )


def create_vectors_df(spark, rows):
    """Create a DataFrame of labelled vectors from dicts with ``label``, ``vector`` and an optional ``fold``."""
    data = [
        (
            row_id,
            row.get("fold", 0),
            float(row["label"]),
            indices,
            [float(row["vector"][i]) for i in indices],
        )
        for row_id, row in enumerate(rows)
        for indices in [sorted(row["vector"])]
    ]
    return create_df(
        spark,
        data,
        "row_id bigint, fold int, label double, indices array<int>, weights array<double>",
    )


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples via Arrow. Unlike one built from a list, it is read without a Python worker."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
