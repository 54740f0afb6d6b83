"""Helpers for building small test tables and comparing results against reference SQL."""

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rotorwear.schemas import TABLES, to_ddl
from rotorwear.session import create_local_relation

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "INTEGER[]": "array<int>",
    "DOUBLE[]": "array<double>",
}

# Disable partition coalescing and automatic broadcast joins so that small tables shuffle like large ones.
FORCE_SHUFFLE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_sample_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample fleets sf0.001 and sf0.01"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def create_table_df(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the table's declared schema, filling missing columns with null."""
    columns = TABLES[table]
    return create_local_relation(
        spark, [[row.get(name) for name in columns] for row in rows], to_ddl(columns)
    )


def write_rows(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write rows to a single Parquet file with the table's declared schema."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in TABLES[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every declared table to a data directory; omitted tables are written empty."""
    for table in TABLES:
        write_rows(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


@contextmanager
def started_together(actions: Mapping[str, Callable]) -> Iterator[dict[str, Future]]:
    """Submit actions to a thread pool. Small Spark jobs mostly wait, so running them concurrently speeds up tests."""
    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(action) for name, action in actions.items()}
        pool.shutdown(cancel_futures=True)


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run DuckDB SQL over a data directory; return the (column name, Spark type) pairs and the rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE TABLE {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        schema_rows = connection.sql(f"DESCRIBE {sql}").fetchall()
        columns = [
            (name, _SPARK_TYPES.get(dtype, dtype.lower()))
            for name, dtype, *_ in schema_rows
        ]
        return columns, connection.sql(sql).fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match, ignoring order and floating-point rounding differences."""
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    mismatches = [
        (row, other)
        for row, other in zip(actual_rows, expected_rows)
        if not _values_match(row, other)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual_rows)} rows differ, such as (found, wanted) {mismatches[:2]}"


def assert_matches_sql(
    actual: DataFrame, sql: str, data_dir: str, may_be_empty: bool = False
) -> None:
    """Assert that a DataFrame's column names, types and rows match the result of a DuckDB query."""
    columns, rows = run_sql(sql, data_dir)
    assert rows or may_be_empty, "the data gives the comparison nothing to compare"
    assert actual.dtypes == columns, f"{actual.dtypes} instead of {columns}"
    assert_same_rows(actual, rows)


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def get_sort_key(row: tuple) -> tuple:
        exact = [
            "" if isinstance(value, float | list) else repr(value) for value in row
        ]
        rounded = [
            f"{round(value * math.e, 7) + 0.0:.6e}"
            for value in row
            if isinstance(value, float)
        ]
        return exact, rounded

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=get_sort_key,
    )


def _values_match(value: object, other: object) -> bool:
    if isinstance(value, tuple | list) and isinstance(other, tuple | list):
        return len(value) == len(other) and all(map(_values_match, value, other))
    if isinstance(value, float) and isinstance(other, float | int):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(value) and math.isnan(other)
        )
    return value == other
