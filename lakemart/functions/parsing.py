"""Strict parsing of strings into typed values.

A plain cast is lenient: it accepts ``2024`` as a date and ``1e3`` as a monetary amount, and rounds
``1.005`` to cents. This module validates strings against the target type's format before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from lakemart.errors import ParameterError

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}"
_NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"

_TYPE_PATTERNS = {
    BooleanType(): "(?i:true|t|yes|y|1|false|f|no|n|0)",
    ByteType(): "-?[0-9]{1,3}",
    ShortType(): "-?[0-9]{1,5}",
    IntegerType(): "-?[0-9]{1,10}",
    LongType(): "-?[0-9]{1,18}",
    FloatType(): _NUMBER_PATTERN,
    DoubleType(): _NUMBER_PATTERN,
    DateType(): _DATE_PATTERN,
    TimestampType(): _TIMESTAMP_PATTERN,
    TimestampNTZType(): _TIMESTAMP_PATTERN,
}


def _get_type_pattern(data_type: DataType) -> str:
    if isinstance(data_type, DecimalType):
        integer_part = f"-?[0-9]{{1,{max(data_type.precision - data_type.scale, 1)}}}"
        return integer_part + (
            rf"(?:\.[0-9]{{1,{data_type.scale}}})?" if data_type.scale else ""
        )
    if data_type not in _TYPE_PATTERNS:
        raise ParameterError(f"text cannot be converted to {data_type.simpleString()}")
    return _TYPE_PATTERNS[data_type]


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null for invalid values."""
    if isinstance(data_type, StringType):
        return text
    return when(
        text.rlike(rf"\A{_get_type_pattern(data_type)}\z"), text.try_cast(data_type)
    )
