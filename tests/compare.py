"""Compare Spark results with expected rows and with each query's reference SQL."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from playlake.activity import filter_plays
from playlake.plans.lake import Lake
from playlake.registry import Query, get_reference_sql
from playlake.sources.inputs import Inputs

INPUT_TABLES = (
    "song_records",
    "log_events",
    "song_files",
    "log_lines",
    "warehouse_users",
)

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def load_timestamped_plays(
    spark: SparkSession, data_dir: str, *columns: str
) -> pd.DataFrame:
    """Load plays with non-null `ts` and `columns` into pandas for computing expected results."""
    plays = filter_plays(Inputs(spark, data_dir).log_events(), "ts", *columns).select(
        "ts", *columns
    )
    return plays.toPandas().assign(moment=lambda pdf: pd.to_datetime(pdf.ts, unit="ms"))


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats + [
            f"{value:.6e}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9) or repr(actual) == repr(
            expected
        )
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = _sort_rows(actual.collect() if isinstance(actual, DataFrame) else actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        is_equal = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert (
            is_equal
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_reference_sql(
    result: DataFrame, query: Query, data_dir: str | Path
) -> list[str]:
    """Assert that types and rows match the reference SQL. Return the columns the SQL omits."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(get_reference_sql(query))
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        actual_fields = [
            field for field in result.dtypes if field[0] in expected.columns
        ]
        assert actual_fields == list(
            zip(expected.columns, expected_types)
        ), f"{actual_fields} against {expected_types}"
        assert_rows_equal(result.select(*expected.columns), expected.fetchall())
        return [name for name in result.columns if name not in expected.columns]


def assert_unique_keys(songplays: DataFrame) -> None:
    keys = [row.songplay_id for row in songplays.select("songplay_id").collect()]
    assert None not in keys
    assert len(set(keys)) == len(keys)


def assert_same_star(actual: Lake, expected: Lake) -> None:
    """Assert that the five star schema tables match across lakes, ignoring surrogate key values."""
    for actual_table, expected_table in zip(actual.star, expected.star):
        assert_rows_equal(
            actual_table.read().drop("songplay_id"),
            expected_table.read().drop("songplay_id").collect(),
        )
    assert_unique_keys(actual.songplays.read())
