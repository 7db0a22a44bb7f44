"""Helpers for building test tables and comparing job results with their SQL definitions."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from bellwether.plans.definitions import sql_definition
from bellwether.sources.tables import (
    INDEX_LEVEL_TYPE,
    PRICE_TYPE,
    SUPPLIED_TABLES,
    Table,
)
from bellwether.sources.warehouse import Warehouse

_TYPES = {
    "bigint": (pa.int64(), int),
    "int": (pa.int32(), int),
    "string": (pa.string(), str),
    "boolean": (pa.bool_(), bool),
    "date": (pa.date32(), lambda value: date.fromisoformat(str(value))),
    "timestamp_ntz": (
        pa.timestamp("us"),
        lambda value: datetime.fromisoformat(str(value)),
    ),
    PRICE_TYPE: (pa.decimal128(18, 4), lambda value: round(Decimal(str(value)), 4)),
    INDEX_LEVEL_TYPE: (
        pa.decimal128(20, 2),
        lambda value: round(Decimal(str(value)), 2),
    ),
}
_REQUIRED_DEFAULTS = {
    **dict.fromkeys(
        ("market", "symbol", "marketsymbol", "company", "index_name", "short_name"), ""
    ),
    **dict.fromkeys(("fetched_at", "received_at"), "2024-06-27 06:00:00"),
    "inactive": False,
}


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from rows, using the given table's schema.

    Unless provided, IDs are sequential from 1, required columns get a default and other columns are null.
    """
    rows_with_defaults = [
        {table.columns[0]: row_id, **_REQUIRED_DEFAULTS, **row}
        for row_id, row in enumerate(rows, 1)
    ]
    columns = {}
    for column in table.columns:
        arrow_type, convert = _TYPES[table.fields[column]]
        values = (row.get(column) for row in rows_with_defaults)
        columns[column] = pa.array(
            [None if value is None else convert(value) for value in values], arrow_type
        )
    return pa.table(columns)


def make_df(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    return table.conform(spark.createDataFrame(make_arrow_table(table, rows)))


def write_tables(data_dir: Path, **rows_by_table: Iterable[Mapping]) -> str:
    """Write each source table as Parquet and return the directory path. Unspecified tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in SUPPLIED_TABLES:
        pq.write_table(
            make_arrow_table(table, rows_by_table.pop(table.name, [])),
            data_dir / f"{table.name}.parquet",
        )
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(data_dir)


def make_bar(stock_id: int, day: object, close: object, **values: object) -> dict:
    """Build an OHLCV bar whose open, high and low default to the close price."""
    prices = dict.fromkeys(
        ("open_price", "high_price", "low_price", "close_price"), close
    )
    return {
        "stock_id": stock_id,
        "observation_date": day,
        "volume": 100,
        **prices,
        **values,
    }


def make_record(
    marketsymbol: str, day: object, close: object, **values: object
) -> dict:
    return {**make_bar(0, day, close, **values), "marketsymbol": marketsymbol}


def make_page(symbol: str, shares: object, **columns: object) -> dict:
    """Build a synthetic quote page with the given shares outstanding."""
    return {
        "symbol": symbol,
        "html": f"<tr><td>Shares Out.:</td><td>{shares}</td></tr>",
        **columns,
    }


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def failing_writes_to(table: Table) -> Iterator[None]:
    """Inject a failure before any write to the table and assert that the enclosed job raises it."""
    original_write = Warehouse._write

    def write_or_raise(
        warehouse: Warehouse, target: Table, df: DataFrame, kind: str
    ) -> DataFrame:
        if target.name == table.name:
            raise OSError("staged failure")
        return original_write(warehouse, target, df, kind)

    with mock.patch.object(Warehouse, "_write", write_or_raise), pytest.raises(
        Exception, match="staged failure"
    ):
        yield


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the result as a sorted list of tuples, optionally selecting columns first."""
    if columns:
        result = result.select(list(columns))
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_exact_values_first
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database loaded with a copy of each source table."""
    connection = duckdb.connect()
    for table in SUPPLIED_TABLES:
        connection.execute(
            f"CREATE TABLE {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
        )
    return connection


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    for actual_row, expected_row in zip(rows_of(actual), rows_of(expected)):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), f"{actual.column_names}\n{actual_row}\n{expected_row}"
    assert actual.num_rows == expected.num_rows


def assert_matches_definition(
    spark: SparkSession, job: Callable[..., DataFrame], data_dir: str
) -> None:
    """Assert that a job's output matches its SQL definition run in DuckDB.

    Generated IDs, which the definition omits, only need to be unique and non-null.
    """
    actual = job(spark, data_dir).toArrow()
    expected = connect_duckdb(data_dir).sql(sql_definition(job)).to_arrow_table()
    if "id" in actual.column_names and "id" not in expected.column_names:
        assert len(set(actual["id"].to_pylist()) - {None}) == actual.num_rows
        actual = actual.drop_columns("id")
    assert_results_equal(actual, expected)


def assert_all_match_definitions(
    spark: SparkSession,
    subtests: pytest.Subtests,
    jobs: Iterable[Callable[..., DataFrame]],
    data_dir: str,
) -> None:
    """Run a subtest per job with a SQL definition. Jobs run concurrently because small jobs leave most cores idle."""
    with ThreadPoolExecutor(6) as pool:
        jobs_with_sql = filter(sql_definition, jobs)
        futures = {
            job.__name__: pool.submit(assert_matches_definition, spark, job, data_dir)
            for job in jobs_with_sql
        }
    assert futures
    for name, future in futures.items():
        with subtests.test(job=name):
            future.result()


def _exact_values_first(row: tuple) -> tuple:
    non_float_key = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
