"""Exceptions for expected job failures, so a scheduler can distinguish them from crashes."""


class LakemartError(Exception):
    """Base class for all errors in this package."""


class ParameterError(LakemartError, ValueError):
    """A job parameter or setting is empty, malformed or out of range."""


class MissingDataError(LakemartError):
    """A required raw batch or stored table does not exist."""


class SchemaMismatchError(LakemartError):
    """A batch is missing columns required by its target."""


class AmbiguousMergeError(LakemartError):
    """Multiple source rows match the same target row and there is no tiebreaker."""


class DateParseError(LakemartError):
    """A strict load encountered a string that cannot be parsed as a date."""


class QualityGateError(LakemartError):
    """At least one table failed the quality gate."""


class DatabaseWriteError(LakemartError):
    """A database table does not contain the rows that were written to it."""


class UnstableModelError(LakemartError):
    """Model refinement did not converge to a usable state."""
