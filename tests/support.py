"""Test helpers for building small source datasets and comparing results regardless of row order."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from martwright import jobs
from martwright.definitions import build_definition_sql
from martwright.sources.landing import LANDING_SCHEMA, LANDING_TABLE
from martwright.sources.staged import LOOKUP_SCHEMAS, STAGED_SCHEMAS

SCHEMAS = {**STAGED_SCHEMAS, **LOOKUP_SCHEMAS, LANDING_TABLE: LANDING_SCHEMA}

# Force small test inputs through the code paths meant for large, skewed tables.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.martwright.hotKeyRows": "5",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(name: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build a source table from positional rows or mappings keyed by column name. Omitted values are null."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[name].split(","))
    )
    records = (
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    )
    return pa.Table.from_pylist(
        [{"source_file": f"{name}.csv", **record} for record in records], schema
    )


def write_source(folder: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write a Parquet source dataset and return its path. Tables that are not given are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS.keys() | tables.keys():
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def make_landing_row(path: str, content: bytes | str, day: int = 1) -> tuple:
    """Build a row for the landing files table."""
    return (
        path,
        datetime(2024, 1, day),
        content.encode() if isinstance(content, str) else content,
    )


def run_sql(source: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the source tables and return the result."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(source, f"{name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return conn.sql(sql).to_arrow_table()


def run_jobs(
    spark: SparkSession, names: Iterable[str], source: str
) -> dict[str, Future]:
    """Run jobs concurrently, since each is mostly idle on small inputs. Return futures of Arrow tables by job name."""

    def run_job(name: str) -> pa.Table:
        return getattr(jobs, name)(spark, source).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_job, name) for name in names}


def get_selected_names(request: pytest.FixtureRequest) -> list[str]:
    """Return the ``name`` parameter of each selected test that uses the requesting fixture."""
    return [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable[Sequence],
) -> list[tuple]:
    """Collect the rows as tuples, sorted deterministically by value."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=_sort_key)


def assert_rows_equal(actual, expected) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order. Floats use a 1e-9 tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql_definition(
    actual: DataFrame | pa.Table, name: str, source: str
) -> None:
    """Assert that a result has the same column names, types and rows as the named SQL definition."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = run_sql(source, build_definition_sql(name))
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows_equal(actual, expected)


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sort_key(row: tuple) -> tuple:
    exact_keys = [
        (0,) if value is None else (1,) if isinstance(value, float) else (2, value)
        for value in row
    ]
    return exact_keys, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
