"""Compare a query's result with its plain SQL statement."""

import math
from collections.abc import Iterable
from decimal import Decimal

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from barograph.sources.dataset import TABLE_SCHEMAS


def run_duckdb_sql(
    text: str, data_dir: str, tables: Iterable[str] = TABLE_SCHEMAS
) -> pa.Table:
    """The result of DuckDB SQL over a data set's tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in tables:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(text).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    exact_first = sorted(
        range(len(columns)), key=lambda i: pa.types.is_floating(columns[i].type)
    )
    rows = zip(*[column.to_pylist() for column in columns])
    return sorted(rows, key=lambda row: [_sort_key(row[i]) for i in exact_first])


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    return (1,) if value != value else (2, value)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, (float, Decimal)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-12, abs_tol=2e-9)
    return actual == expected


def assert_same_rows(result: DataFrame, expected: pa.Table) -> None:
    """Require equal columns, types and rows, in any order. A ninth decimal may differ."""
    actual = result.toArrow()
    assert actual.column_names == expected.column_names
    for ours, theirs in zip(actual.schema, expected.schema):
        assert (
            ours.type.id == theirs.type.id
        ), f"{ours.name}: {ours.type} is not {theirs.type}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for ours, theirs in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert ours == theirs or all(
            map(_values_match, ours, theirs)
        ), f"{ours} is not {theirs}"
