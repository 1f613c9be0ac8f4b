"""Helpers for working with DataFrames that have arbitrary column names."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, isnotnull, lit

from lakemart.errors import SchemaMismatchError


def quoted(name: str) -> str:
    """Quote a column name for Spark SQL, so that spaces and dots are part of the name."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str | Column) -> Column:
    """Return the column with this literal name. Column expressions are returned unchanged."""
    return col(quoted(name)) if isinstance(name, str) else name


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column in ``df``."""
    existing_names = {column_name.lower() for column_name in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def prevent_inlining(expr: Column) -> Column:
    """Stop the optimizer from inlining a costly ``withColumn`` expression into later filters."""
    return explode(array(expr))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))


def all_not_null(names: Iterable[str]) -> Column:
    """Return a predicate that is true when all the named columns are non-null."""
    return all_of(isnotnull(quoted(name)) for name in names)


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise if ``df`` is missing any named column. Matching is case-insensitive, as in Spark."""
    existing_names = {name.lower() for name in df.columns}
    missing = [name for name in names if name.lower() not in existing_names]
    if missing:
        raise SchemaMismatchError(f"the batch lacks the columns {', '.join(missing)}")
