"""Helpers for comparing results regardless of row order, with a tolerance for floating-point sums."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stressledger.plans.definitions import load_job_sql
from stressledger.schemas import SOURCE_SCHEMAS

# Leakage values are around 1e-9, so the tolerance must be relative.
RELATIVE_TOLERANCE = 1e-8


def open_database(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def run_reference_query(job: str, data_dir: str) -> pa.Table:
    with open_database(data_dir) as connection:
        return connection.sql(load_job_sql(job)).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def _compute_match_mask(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    both_null = pc.and_(pc.is_null(left), pc.is_null(right)).to_numpy()
    if pa.types.is_floating(left.type):
        return both_null | np.isclose(
            left.to_numpy(), right.to_numpy(), RELATIVE_TOLERANCE, 0
        )
    return both_null | pc.equal(left, right).fill_null(False).to_numpy()


def find_first_difference(actual: pa.Table, expected: pa.Table) -> str | None:
    """Describe the first schema or row mismatch, or return None if the tables match."""
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    if schemas[0] != schemas[1]:
        return f"columns {schemas[0]} instead of {schemas[1]}"
    if len(actual) != len(expected):
        return f"{len(actual)} rows instead of {len(expected)}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        for row_index in np.flatnonzero(
            ~_compute_match_mask(actual[name], expected[name])
        )[:1]:
            actual_row, expected_row = (
                table.slice(row_index, 1).to_pylist() for table in (actual, expected)
            )
            return f"{name} differs: {actual_row} instead of {expected_row}"
    return None


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert find_first_difference(actual.toArrow(), expected_table) is None
