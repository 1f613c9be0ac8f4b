"""Date and time expressions. Results for timezone-naive inputs ignore the session time zone."""

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    date_format,
    find_in_set,
    floor,
    lit,
    lower,
    month,
    quarter,
    regexp_replace,
    split,
    substring,
    transform,
    trunc,
    try_make_timestamp_ntz,
    when,
    year,
)

from lakemart.errors import ParameterError
from lakemart.functions.columns import column

MONTH_DAY_YEAR = "M/d/yyyy"

# Numeric and month-name date formats, each with an optional time component.
COMMON_DATE_FORMATS = tuple(
    f"{fmt}[ HH:mm[:ss]]"
    for fmt in (MONTH_DAY_YEAR, "yyyy-MM-dd", "d-MMM-yyyy", "MMMM d, yyyy")
)

# English month names.
_MONTHS = "january february march april may june july august september october november december".split()
_SHORT_MONTHS = [name[:3] for name in _MONTHS]

# Regex for each date format token. Year 0000 is invalid.
_FORMAT_TOKEN_PATTERNS = {
    "yyyy": "(?<y>(?!0000)[0-9]{4})",
    "MMMM": f"(?<M>(?i:{'|'.join(_MONTHS)}))",
    "MMM": f"(?<M>(?i:{'|'.join(_SHORT_MONTHS)}))",
    "MM": "(?<M>[0-9]{2})",
    "M": "(?<M>[0-9]{1,2})",
    "dd": "(?<d>[0-9]{2})",
    "d": "(?<d>[0-9]{1,2})",
    "HH": "(?<H>[01][0-9]|2[0-3])",
    "mm": "(?<m>[0-5][0-9])",
    "ss": "(?<s>[0-5][0-9])",
    "[": "(?:",
    "]": ")?",
}
_FORMAT_TOKEN_RE = re.compile(
    "|".join([*map(re.escape, _FORMAT_TOKEN_PATTERNS), "."]), re.DOTALL
)
_SECONDS_PER_DAY = 86_400


def parse_date(
    text: str | Column, formats: str | Sequence[str] = MONTH_DAY_YEAR
) -> Column:
    """Parse ``text`` as a timestamp; null unless it is a valid date that fully matches a format.

    A format requires ``yyyy``, a day (``d`` or ``dd``) and a month (``M`` or ``MM``, or ``MMM`` or
    ``MMMM`` for a case-insensitive English name). ``HH``, ``mm`` and ``ss`` are optional and
    default to 0. Square brackets mark optional sections. Parsing is stricter than Spark's and
    does not depend on a time zone.
    """
    formats = [formats] if isinstance(formats, str) else formats
    if not formats:
        raise ParameterError("at least one date form is needed")
    return coalesce(*(_parse_with_format(column(text), fmt) for fmt in formats))


def _parse_with_format(text: Column, fmt: str) -> Column:
    tokens = _FORMAT_TOKEN_RE.findall(fmt)
    fields = [
        token[0]
        for token in tokens
        if token in _FORMAT_TOKEN_PATTERNS and token.isalpha()
    ]
    is_complete = set("yMd") <= set(fields) and fmt.count("[") == fmt.count("]")
    if not is_complete or len(set(fields)) < len(fields):
        raise ParameterError(
            f"{fmt!r} is not a date form such as {COMMON_DATE_FORMATS[0]}"
        )
    format_regex = "".join(
        _FORMAT_TOKEN_PATTERNS.get(token, re.escape(token)) for token in tokens
    )
    # Text in any other format matches the catch-all branch, leaving all capture groups empty.
    pattern = rf"(?s)\A(?:{format_regex}|.*)\z"
    iso_date = "${y}-${M}-${d}"
    if len(fields) == 3 and "MMM" not in fmt:
        return (
            regexp_replace(text, pattern, iso_date)
            .try_cast("date")
            .cast("timestamp_ntz")
        )

    def build_timestamp(parts: Column) -> Column:
        values = [parts[i].try_cast("int") for i in range(6)]
        if "MMM" in fmt:
            month_abbr = lower(substring(parts[1], 1, 3))
            values[1] = find_in_set(month_abbr, lit(",".join(_SHORT_MONTHS)))
        return when(parts[0] != "", try_make_timestamp_ntz(*values))

    time_of_day = "".join(
        f"-0${{{field}}}" if field in fields else "-0" for field in "Hms"
    )
    parts = split(regexp_replace(text, pattern, iso_date + time_of_day), "-")
    # Wrap in a single-element array so the regex is evaluated once rather than once per field.
    return transform(array(parts), build_timestamp)[0]


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_calendar_date(timestamp: str | Column) -> Column:
    """Cast a timestamp to a date."""
    return column(timestamp).cast("date")


def date_parts(date: str | Column) -> dict[str, Column]:
    """Return calendar ``year``, ``month`` and ``quarter`` expressions for ``withColumns``."""
    date = column(date)
    return {"year": year(date), "month": month(date), "quarter": quarter(date)}


def month_name(date: str | Column) -> Column:
    """Return the full English month name."""
    return date_format(column(date), "MMMM")


def month_start(date: str | Column) -> Column:
    """Return the first day of the month."""
    return trunc(column(date), "month")


def month_index(date: str | Column) -> Column:
    """Return the number of months since year 0, for computing calendar month differences."""
    date = column(date)
    return year(date) * 12 + month(date) - 1


def elapsed_seconds(start: str | Column, end: str | Column) -> Column:
    """Return the seconds between two timezone-naive timestamps, rounded down."""
    elapsed = column(end).cast("timestamp_ntz") - column(start).cast("timestamp_ntz")
    return floor(elapsed.cast("decimal(18,6)")).cast("bigint")


def shipping_days(ordered_at: str | Column, shipped_at: str | Column) -> Column:
    """Return elapsed 24-hour days, rounded down. ``datediff`` would count date boundaries."""
    return floor(elapsed_seconds(ordered_at, shipped_at) / _SECONDS_PER_DAY)


def format_load_date(timestamp: str | Column) -> Column:
    """Format ``timestamp`` as the date string used in raw directory names."""
    return to_calendar_date(timestamp).cast("string")
