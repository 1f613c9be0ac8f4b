"""Validation of a batch against its expected schema.

Values are trimmed before conversion, and nulls or empty strings count as missing values rather than
failures. String columns and columns that already have the expected type pass through unchanged.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    count,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StringType, StructType

from lakemart.functions.columns import all_of, column, require_columns
from lakemart.functions.parsing import parse_as
from lakemart.sources.frames import as_schema


@dataclass(frozen=True)
class ValidationResult:
    """A batch split into typed and rejected rows. Each input row is in exactly one of the two."""

    typed: DataFrame
    rejected: DataFrame
    extra_columns: list[str]


@dataclass(frozen=True)
class _Conversion:
    value: Column
    missing: Column

    @property
    def failed(self) -> Column:
        return ~self.missing & self.value.isNull()


def _build_conversions(df: DataFrame, expected: StructType) -> dict[str, _Conversion]:
    require_columns(df, expected.names)
    actual = df.select(*map(column, expected.names)).schema
    conversions = {}
    for field, actual_field in zip(expected, actual, strict=True):
        original = column(field.name)
        if actual_field.dataType == field.dataType:
            conversions[field.name] = _Conversion(original, original.isNull())
        else:
            text = trim(original.cast("string"))
            is_missing = text.isNull() | (text == "")
            conversions[field.name] = _Conversion(
                parse_as(text, field.dataType), is_missing
            )
    return conversions


def validate_schema(
    df: DataFrame, expected: StructType | str, passthrough_cols: Sequence[str] = ()
) -> ValidationResult:
    """Convert valid rows to the expected types and reject rows where any conversion fails.

    Typed rows have ``passthrough_cols`` followed by the expected columns. Rejected rows keep their
    raw values and list their ``failed_columns``. Raises if an expected column is missing.
    """
    conversions = _build_conversions(df, as_schema(expected))
    is_valid = all_of(~conversion.failed for conversion in conversions.values())
    values = [conversion.value.alias(name) for name, conversion in conversions.items()]
    failures = array(*(when(conv.failed, name) for name, conv in conversions.items()))
    known_cols = {name.lower() for name in [*conversions, *passthrough_cols]}
    return ValidationResult(
        typed=df.filter(is_valid).select(*map(column, passthrough_cols), *values),
        rejected=df.filter(~is_valid).withColumn(
            "failed_columns", array_compact(failures)
        ),
        extra_columns=[name for name in df.columns if name.lower() not in known_cols],
    )


def failure_counts(
    df: DataFrame, expected: StructType | str, position_col: str
) -> DataFrame:
    """Count valid, missing and failed values for each non-string column in a single scan.

    The first failure is the one with the lowest value in ``position_col``.
    """
    expected = as_schema(expected)
    column_stats = []
    for name, conversion in _build_conversions(df, expected).items():
        if isinstance(expected[name].dataType, StringType):
            continue
        failed_position = when(conversion.failed, column(position_col))
        valid_count = count(conversion.value)
        missing_count = count_if(conversion.missing)
        column_stats.append(
            struct(
                lit(name).alias("column_name"),
                valid_count.alias("valid_count"),
                missing_count.alias("missing_count"),
                (count("*") - valid_count - missing_count).alias("failed_count"),
                F.min(failed_position).alias("first_failed_row"),
                min_by(column(name).cast("string"), failed_position).alias(
                    "first_failed_text"
                ),
            )
        )
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))
