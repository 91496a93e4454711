"""Helpers for comparing a DataFrame with expected rows or DuckDB query results, ignoring row order."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"varchar": "string", "integer": "int"}


def collect_rows(frame: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, converting timezone-aware timestamps to naive UTC."""

    def normalise_timestamp(value):
        is_tz_aware = isinstance(value, datetime) and value.tzinfo
        return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value

    return [
        tuple(map(normalise_timestamp, row.values()))
        for row in frame.toArrow().to_pylist()
    ]


def _row_sort_key(row: tuple) -> tuple:
    return [repr(v) for v in row if not isinstance(v, float)], [
        v for v in row if isinstance(v, float)
    ]


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else map(tuple, actual),
        key=_row_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)

    def values_equal(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(values_equal, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"extra {actual_rows[len(expected_rows) :][:3]}, missing {expected_rows[len(actual_rows) :][:3]}"


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the tables in `data_dir` and return its schema (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        result = connection.sql(sql)
        dtypes = [str(dtype).lower() for dtype in result.types]
        return [
            (name, _SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(result.columns, dtypes)
        ], result.fetchall()


def records(data_dir: str, sql: str) -> list[dict]:
    columns, rows = run_sql(data_dir, sql)
    return [dict(zip(dict(columns), row)) for row in rows]


def assert_matches_sql(frame: DataFrame, data_dir: str, sql: str) -> None:
    columns, rows = run_sql(data_dir, sql)
    assert frame.dtypes == columns
    assert_rows_equal(frame, rows)


def count_scanned_rows(frame: DataFrame) -> int:
    """Execute a DataFrame and return the number of rows its scans read. The plan must not contain shuffles."""
    frame.collect()
    scans = frame._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(index).metrics().apply("numOutputRows").value()
        for index in range(scans.size())
    )


def rows_shuffled(frame: DataFrame) -> int:
    """Execute a DataFrame and return the total number of shuffle records written."""

    def count_shuffle_records(node) -> int:
        node_name = node.nodeName()
        children = node.children()
        if node_name == "AdaptiveSparkPlan":
            return count_shuffle_records(node.executedPlan())
        if node_name.endswith("QueryStage"):
            return count_shuffle_records(node.plan())
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node_name == "Exchange"
            else 0
        )
        return node_records + sum(
            count_shuffle_records(children.apply(index))
            for index in range(children.size())
        )

    plan = frame._jdf.queryExecution().executedPlan()
    plan.execute().count()
    return count_shuffle_records(plan)


def final_plan(frame: DataFrame) -> str:
    """Execute a DataFrame and return the final physical plan chosen by adaptive query execution (AQE)."""
    frame.collect()
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
