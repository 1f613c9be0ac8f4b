"""Helpers for building test DataFrames and comparing them with expected rows or DuckDB results."""

import math
import re
import tomllib
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, raise_error
from pyspark.sql.types import TimestampType

from lakemart.sources.frames import as_schema

PYTHON_OPERATORS = ("EvalPython", "InPandas", "InArrow")
CROSS_JOIN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin")

RESULT_SCHEMAS = tomllib.loads(
    Path(__file__).with_name("result_schemas.toml").read_text()
)


def make_df(spark, schema: str, *rows: tuple) -> DataFrame:
    """Build a DataFrame by casting from strings, so dates and decimals can be plain strings."""
    fields = as_schema(schema)
    string_arrays = {
        f"c{index}": pa.array(
            [None if row[index] is None else str(row[index]) for row in rows],
            pa.string(),
        )
        for index in range(len(fields))
    }
    typed_columns = (
        col(c).cast(f.dataType).alias(f.name)
        for c, f in zip(string_arrays, fields, strict=True)
    )
    return spark.createDataFrame(pa.table(string_arrays)).select(*typed_columns)


def _plain(value):
    is_primitive = value is None or isinstance(value, (int, float, str))
    return (
        value
        if is_primitive
        else tuple(value) if isinstance(value, list) else str(value)
    )


def rows_of(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset, converting dates, timestamps and decimals to strings."""
    return Counter(
        tuple(map(_plain, row)) for row in df.select(*columns or "*").collect()
    )


def assert_rows(df: DataFrame, *expected: tuple) -> None:
    actual = rows_of(df)
    assert actual == Counter(expected), f"found {sorted(actual.elements(), key=repr)}"


def get_physical_plan(df: DataFrame) -> str:
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark) -> Iterator[list[str]]:
    """Yield a list that, on exit, holds the physical plan of every query and write in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return -1 if executions.isEmpty() else executions.last().executionId()

    plans, baseline_id = [], get_last_execution_id()
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield plans
    new_executions = map(
        status_store.execution, range(baseline_id + 1, get_last_execution_id() + 1)
    )
    plans += [
        execution.get().physicalPlanDescription()
        for execution in new_executions
        if execution.isDefined()
    ]
    assert plans, "nothing ran"


def find_file_scans(plans: Iterable[str], path: str) -> list[str]:
    """Return the plan descriptions of all Parquet scans under ``path``."""
    scans = (
        scan
        for plan in plans
        for scan in re.findall(r"(?s)\) Scan parquet.*?\n\n", plan)
    )
    return [scan for scan in scans if path in scan]


def get_bytes_read(spark) -> int:
    """Return the cumulative bytes read from files by tasks in the local session."""
    spark_context = spark.sparkContext._jsc.sc()
    spark_context.listenerBus().waitUntilEmpty()
    return spark_context.statusStore().executorList(True).head().totalInputBytes()


@contextmanager
def shuffled_bytes(spark) -> Iterator[list[int]]:
    """Yield a list that, on exit, holds the block's shuffle write bytes in the local session."""
    spark_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().executorList(True).head().totalShuffleWrite()

    bytes_written = []
    baseline_bytes = get_total_shuffle_bytes()
    yield bytes_written
    bytes_written.append(get_total_shuffle_bytes() - baseline_bytes)


def find_operators(plans: Iterable[str], operators: Iterable[str]) -> set[str]:
    return {operator for plan in plans for operator in operators if operator in plan}


def failing(df: DataFrame) -> DataFrame:
    """Return ``df`` with a filter that raises an error inside a task when evaluated."""
    return df.filter(raise_error(lit("made to fail")).isNull())


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the source tables."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(sql)
        table = result.to_arrow_table()
        # DuckDB widens integer sums to a 128-bit HUGEINT, which it exports to Arrow as a decimal.
        fields = zip(table.schema, map(str, result.types), strict=True)
        downcast_fields = [
            field.with_type(pa.int64()) if sql_type == "HUGEINT" else field
            for field, sql_type in fields
        ]
        return table.cast(pa.schema(downcast_fields))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [value for value in row if not isinstance(value, float)]
        floats = [
            value for value in row if isinstance(value, float) and not math.isnan(value)
        ]
        return repr(non_floats), floats, repr(row)

    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )


def _same(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right


def _type_family(data_type: pa.DataType) -> str:
    """Return the type name without width or precision, which can differ in Spark and DuckDB."""
    if pa.types.is_timestamp(data_type):
        return "timestamp" if data_type.tz else "timestamp_ntz"
    return re.match("[a-z]+", str(data_type).removeprefix("large_"))[0]


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, type families and rows match the DuckDB result.

    Timezone-aware timestamps are treated as processing times: they must be non-null, but their
    values are not compared.
    """
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names, (
        df.columns,
        expected.column_names,
    )
    schemas = [
        [(field.name, _type_family(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], set(schemas[0]) ^ set(schemas[1])
    timestamp_columns = [
        field.name for field in df.schema if isinstance(field.dataType, TimestampType)
    ]
    assert not any(
        actual[name].null_count for name in timestamp_columns
    ), "a clock column has nulls"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    actual_rows, expected_rows = (
        _sorted_rows(table.drop_columns(timestamp_columns))
        for table in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows, strict=True):
        assert all(map(_same, left, right)), f"{left} instead of {right}"


def assert_query_matches_sql(spark, query, data_dir: str, sql: str) -> None:
    """Assert that the query matches DuckDB and runs no Python operators or cross joins.

    Also check the exact result schema if the query is listed in ``RESULT_SCHEMAS``.
    """
    with executed_plans(spark) as plans:
        result = query(spark, data_dir)
        assert_matches_sql(result, data_dir, sql)
    assert not find_operators(plans, [*PYTHON_OPERATORS, *CROSS_JOIN_OPERATORS])
    if query.__name__ in RESULT_SCHEMAS:
        assert_schema(result, query)


def assert_schema(result: DataFrame, query) -> None:
    expected = as_schema(RESULT_SCHEMAS[query.__name__])
    assert (
        result.schema.simpleString() == expected.simpleString()
    ), result.schema.simpleString()
