"""Flags and display names. String comparisons are exact, and results are never null."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws

from lakemart.functions.columns import column

# The status of a completed order, and the retail segment of enterprise customers.
COMPLETED_STATUS = "completed"
ENTERPRISE_SEGMENT = "Corporate"


def is_completed(status: str | Column) -> Column:
    """Return 1 for a completed order and 0 otherwise, so the flag can be summed as a count."""
    return column(status).eqNullSafe(COMPLETED_STATUS).cast("int")


def is_enterprise(segment: str | Column) -> Column:
    """Return whether a retail line item was sold to an enterprise customer."""
    return column(segment).eqNullSafe(ENTERPRISE_SEGMENT)


def full_name(first_name: str | Column, last_name: str | Column) -> Column:
    """Concatenate the first and last name with a space, skipping nulls."""
    return concat_ws(" ", column(first_name), column(last_name))
