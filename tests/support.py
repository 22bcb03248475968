"""Helpers for building test DataFrames and comparing results with SQL or brute-force references."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsewatch.operators import skew
from lapsewatch.sources import files


def create_arrow_table(schema: str, rows: Sequence[Sequence]) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema.

    Timestamps and decimals may be given as strings, and trailing nulls may be omitted.
    """
    fields = to_arrow_schema(StructType.fromDDL(schema))
    columns = [
        [row[i] if i < len(row) else None for row in rows] for i in range(len(fields))
    ]
    arrays = [
        pa.array(column).cast(field.type) for column, field in zip(columns, fields)
    ]
    return pa.Table.from_arrays(arrays, schema=fields)


def table(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*columns or ["*"]).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def large_scale_plans(spark: SparkSession) -> Iterator[None]:
    """Force large-scale plans on small data: many partitions, no auto-broadcast, salted keys."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides), patch.object(skew, "ROWS_PER_LANE", 3):
        yield


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(path_part: str) -> Iterator[None]:
    """Inject and expect a failure just before writing a marker whose path contains ``path_part``."""
    original_write = files.write_bytes

    def write_or_fail(spark: SparkSession, path: str, *content: bytes) -> None:
        if path_part in path:
            raise Stopped(f"Stopped at {path_part}")
        original_write(spark, path, *content)

    with patch.object(files, "write_bytes", write_or_fail):
        with pytest.raises((Stopped, StreamingQueryException), match="Stopped at"):
            yield


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            parquet_path = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"create view {path.stem} as select * from '{parquet_path}'"
            )
        return pa.table(connection.sql(statement))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Doubles are compared with a tolerance of 1e-9.
    """
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ], f"{actual.schema.types} differ from {expected.schema.types}, or the names do"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    sorted_rows = (
        sorted(zip(*tbl.to_pydict().values()), key=_sort_key)
        for tbl in (actual, expected)
    )
    for row, expected_row in zip(*sorted_rows):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"


def area_under_roc(labels: Sequence[int], scores: Sequence[float]) -> float:
    churned = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    n_pos = churned.sum()
    return (ranks[churned].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * (~churned).sum())


def nearest_distances(points: np.ndarray, k: int) -> np.ndarray:
    """Return each point's distances to its ``k`` nearest neighbours, by brute force."""
    return np.array(
        [np.sort(np.linalg.norm(points - p, axis=1))[1 : k + 1] for p in points]
    )


def _sort_key(row: tuple) -> list:
    exact = [
        (value is not None, value)
        for value in row
        if not isinstance(value, float | None)
    ]
    rounded = [
        f"{value + 0:.5e}"
        for value in row
        if isinstance(value, float) and abs(value) > 1e-9
    ]
    return [[value is not None for value in row], exact, rounded]


def _values_match(value: object, wanted: object) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        both_nan = math.isnan(value) and math.isnan(wanted)
        return both_nan or math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return value == wanted
