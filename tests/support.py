"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import json
import math
import os
from contextlib import contextmanager
from datetime import datetime

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.plans.dataset import SCHEMAS
from starsift.sources.store import KeyedTable

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def sample_dir(scale_factor: str) -> str:
    """Return the sample dataset directory for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def make_arrow_table(schema_ddl: str, rows) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, schema_ddl: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema_ddl, rows), schema_ddl)


def make_lines_df(spark: SparkSession, lines) -> DataFrame:
    return make_df(spark, "line_id bigint, line string", enumerate(lines, start=1))


def make_feed_row(line_id: int, arrived_at: str, kind: str, line: str | dict) -> tuple:
    text = line if isinstance(line, str) else json.dumps(line)
    return line_id, datetime.fromisoformat(arrived_at), kind, text


def make_feed_df(spark: SparkSession, rows) -> DataFrame:
    return make_df(spark, SCHEMAS["feed_lines"], [make_feed_row(*row) for row in rows])


def evaluate(spark: SparkSession, expression: Column, values) -> list:
    """Evaluate the expression on ``values`` as a string column ``value``, preserving order."""
    df = make_df(spark, "position int, value string", enumerate(values))
    return [row[1] for row in sorted(df.select("position", expression).collect())]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stopping_at(table_name: str, after_write: bool = False):
    """Inject a failure just before or after a table's next upsert and expect the job to raise."""
    original_upsert = KeyedTable.upsert

    def failing_upsert(table, *args, **kwargs):
        if table.spec.name != table_name:
            return original_upsert(table, *args, **kwargs)
        if after_write:
            original_upsert(table, *args, **kwargs)
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(KeyedTable, "upsert", failing_upsert)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = f"{data_dir}/{name}.parquet"
        file_glob = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.read_parquet(file_glob).create_view(name)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match DuckDB, and return the row count."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        types = (_SPARK_TYPES[str(data_type)] for data_type in relation.types)
        expected_dtypes = list(zip(relation.columns, types, strict=True))
        assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
        expected = relation.fetchall()
    assert_same_rows(df.collect(), expected)
    return len(expected)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal ignoring order, comparing floats to nine digits."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_key(row: tuple) -> list:
    return [(v is not None, round(v, 6) if isinstance(v, float) else v) for v in row]
