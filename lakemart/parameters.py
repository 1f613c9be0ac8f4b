"""Job parameters, validated before any data is read or written."""

import re
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from itertools import pairwise

from lakemart.errors import ParameterError

FULL_LOAD = "full_load"
INCREMENTAL = "incremental"
LOAD_TYPES = (FULL_LOAD, INCREMENTAL)

_IDENTIFIER = re.compile(r"[A-Za-z][A-Za-z0-9_]*")


def validate_identifier(name: str) -> str:
    """Return ``name`` if it is safe to use in a path and in SQL."""
    if not isinstance(name, str) or not _IDENTIFIER.fullmatch(name):
        raise ParameterError(f"{name!r} is not a plain identifier")
    return name


def as_date(value: date | str) -> date:
    """Parse a date from a ``date`` or an ISO string."""
    try:
        return date.fromisoformat(str(value))
    except ValueError:
        raise ParameterError(
            f"{value!r} is not a date of the form 2024-12-31"
        ) from None


def as_datetime(value: datetime | date | str) -> datetime:
    """Parse a timezone-naive datetime. A date is interpreted as midnight."""
    try:
        parsed = datetime.fromisoformat(str(value))
    except ValueError:
        raise ParameterError(
            f"{value!r} is not a time of the form 2024-12-31 06:00:00"
        ) from None
    if parsed.tzinfo is not None:
        raise ParameterError(f"{value!r} has a time zone, but change times have none")
    return parsed


@dataclass(frozen=True)
class DateRange:
    """A range of calendar dates from ``start`` to ``end``, inclusive."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ParameterError(
                f"the range ends on {self.end}, before it starts on {self.start}"
            )

    @classmethod
    def of(cls, start: date | str, end: date | str) -> "DateRange":
        """Build a range from dates or ISO strings."""
        return cls(as_date(start), as_date(end))

    def days(self) -> list[date]:
        """Return every date in the range, in order."""
        return [
            self.start + timedelta(days=i)
            for i in range((self.end - self.start).days + 1)
        ]


@dataclass(frozen=True)
class Windows:
    """Half-open tumbling windows of a fixed ``length`` that cover ``[start, end)``."""

    start: datetime
    end: datetime
    length: timedelta

    def __post_init__(self) -> None:
        span = self.end - self.start
        if span <= timedelta(0):
            raise ParameterError(
                f"the window must end after it starts, not at {self.end}"
            )
        if self.length != span and (
            self.length <= timedelta(0)
            or self.length.microseconds
            or span % self.length
        ):
            raise ParameterError(
                f"{span} cannot be divided into windows of {self.length}"
            )

    @classmethod
    def of(
        cls,
        start: datetime | date | str,
        end: datetime | date | str,
        length: timedelta | None = None,
    ) -> "Windows":
        """Split the range into windows of ``length`` (whole seconds), or one window if omitted."""
        start, end = as_datetime(start), as_datetime(end)
        return cls(start, end, end - start if length is None else length)

    def bounds(self) -> list[tuple[datetime, datetime]]:
        """Return the start and end of every window, in order."""
        num_windows = (self.end - self.start) // self.length
        return list(
            pairwise(self.start + i * self.length for i in range(num_windows + 1))
        )


@dataclass(frozen=True, order=True)
class Batch:
    """A single extract of a table. Batches sort in the order in which they must be applied."""

    table_name: str
    load_date: date
    load_type: str = INCREMENTAL

    def __post_init__(self) -> None:
        validate_identifier(self.table_name)
        if self.load_type not in LOAD_TYPES:
            raise ParameterError(
                f"load type {self.load_type!r} is not one of {LOAD_TYPES}"
            )

    @classmethod
    def of(
        cls, table_name: str, load_date: date | str, load_type: str = INCREMENTAL
    ) -> "Batch":
        """Build a batch, accepting ``load_date`` as a date or an ISO string."""
        return cls(table_name, as_date(load_date), load_type)

    def __str__(self) -> str:
        return f"{self.load_type} batch of {self.table_name} for {self.load_date}"
