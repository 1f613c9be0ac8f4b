"""The retail job: load CSV exports of order lines through the raw, silver and gold layers."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from lakemart.errors import DateParseError
from lakemart.functions.columns import all_of, prevent_inlining
from lakemart.functions.dates import MONTH_DAY_YEAR, parse_date
from lakemart.functions.measures import nan_to_null
from lakemart.operators.audit import add_audit_columns, drop_audit_columns
from lakemart.operators.dedup import dedup_keep_first
from lakemart.operators.filters import drop_missing
from lakemart.parameters import FULL_LOAD, Batch, as_date
from lakemart.reports.retail import with_reporting_columns
from lakemart.sources.csv_files import POSITION_COLUMNS, scan_csv
from lakemart.sources.datasets import RETAIL_SCHEMA
from lakemart.sources.lake import Lake
from lakemart.sources.raw import BatchDirectory
from lakemart.sources.scratch import Scratch

log = logging.getLogger(__name__)

RETAIL_TABLE = "retail_orders"

# The source_system value for the exports, and the first column name in their CSV header.
SOURCE_SYSTEM = "Superstore_CSV"
FIRST_HEADER_COLUMN = "Order ID"

LINE_KEY = ("order_id", "product_id")
DATE_COLUMNS = ("order_date", "ship_date")
REQUIRED_AMOUNTS = ("sales", "profit")

# One or more accepted date formats; see :func:`lakemart.functions.dates.parse_date`.
DateFormats = str | Sequence[str]

_PARSED_DATES_COLUMN = "_dates"


@dataclass(frozen=True)
class RawCounts:
    """Row, column and rejected record counts of the CSV exports."""

    rows: int
    columns: int
    rejected_records: int


@dataclass(frozen=True)
class SilverCounts:
    """The number of rows removed by each cleaning step, and the number remaining."""

    bad_date_rows: int
    duplicates_removed: int
    incomplete_removed: int
    rows: int


@dataclass(frozen=True)
class RetailRun:
    """The row counts of all three layers."""

    raw: RawCounts
    silver: SilverCounts
    gold_rows: int


def has_valid_dates(date_format: DateFormats = MONTH_DAY_YEAR) -> Column:
    """Return a condition that is true when each date of a raw line is null or parseable."""
    return all_of(
        isnull(name) | parse_date(name, date_format).isNotNull()
        for name in DATE_COLUMNS
    )


def _deduplicate_lines(
    raw_df: DataFrame, file_order: Sequence[str], date_format: DateFormats
) -> DataFrame:
    """Keep the first line with valid dates per order and product, parsing each date only once."""
    dates_struct = struct(
        *(parse_date(name, date_format).alias(name) for name in DATE_COLUMNS)
    )
    parsed_dates = {name: col(_PARSED_DATES_COLUMN)[name] for name in DATE_COLUMNS}
    is_valid = all_of(
        isnull(name) | parsed_dates[name].isNotNull() for name in DATE_COLUMNS
    )
    valid_df = raw_df.withColumn(
        _PARSED_DATES_COLUMN, prevent_inlining(dates_struct)
    ).filter(is_valid)
    return dedup_keep_first(
        valid_df.withColumns(parsed_dates).drop(_PARSED_DATES_COLUMN),
        LINE_KEY,
        file_order,
    )


def clean_lines(
    raw_df: DataFrame,
    file_order: Sequence[str],
    date_format: DateFormats = MONTH_DAY_YEAR,
) -> DataFrame:
    """Keep the first line with valid dates per order and product, then drop any missing amounts."""
    return drop_missing(
        _deduplicate_lines(raw_df, file_order, date_format), REQUIRED_AMOUNTS
    )


def compute_cleaning_counts(
    raw_df: DataFrame,
    file_order: Sequence[str],
    date_format: DateFormats = MONTH_DAY_YEAR,
) -> DataFrame:
    """Return one row counting the lines :func:`clean_lines` drops and keeps, in a single scan."""
    is_complete = all_of(nan_to_null(name).isNotNull() for name in REQUIRED_AMOUNTS)
    grouped_df = raw_df.groupBy(
        *LINE_KEY, has_valid_dates(date_format).alias("readable")
    ).agg(
        count("*").alias("lines"),
        min_by(is_complete, struct(*file_order)).alias("kept"),
    )
    is_valid = col("readable")
    line_count = col("lines")
    is_first_complete = col("kept")
    counts_df = grouped_df.agg(
        F.sum(line_count).alias("raw_rows"),
        lit(len(raw_df.columns)).alias("raw_columns"),
        F.sum(when(~is_valid, line_count)).alias("bad_date_rows"),
        F.sum(when(is_valid, line_count - 1)).alias("duplicates_removed"),
        count_if(is_valid & ~is_first_complete).alias("incomplete_removed"),
        count_if(is_valid & is_first_complete).alias("silver_rows"),
    )
    return counts_df.fillna(0)


class RetailJob:
    """One day's retail load. Each step overwrites its own output, so it is safe to rerun."""

    def __init__(self, lake: Lake, load_date: date | str) -> None:
        self.lake = lake
        self.batch = Batch(RETAIL_TABLE, as_date(load_date), FULL_LOAD)
        self.raw_folder = f"{lake.raw.root}/load_date={self.batch.load_date}"
        self.silver = lake.silver(RETAIL_TABLE)
        self.gold = lake.gold(RETAIL_TABLE)

    def run(
        self,
        csv_path: str,
        schema: StructType | str | None = None,
        date_format: DateFormats = MONTH_DAY_YEAR,
        strict: bool = False,
    ) -> RetailRun:
        """Load the exports at ``csv_path`` through all three layers."""
        raw_counts = self.land_exports(csv_path, schema)
        silver_counts = self.load_silver(POSITION_COLUMNS, date_format, strict)
        return RetailRun(raw_counts, silver_counts, self.load_gold())

    def land_exports(
        self, csv_path: str, schema: StructType | str | None = None
    ) -> RawCounts:
        """Land the valid records with their file positions, and quarantine the rest.

        Without a schema, columns are read from the CSV header, in any order, and the types
        of columns not in ``RETAIL_SCHEMA`` are inferred.
        """
        first_header_column = None if schema is None else FIRST_HEADER_COLUMN
        with Scratch(self.lake.spark) as scratch:
            scan = scan_csv(
                scratch,
                csv_path,
                schema,
                first_header_column,
                known_types=RETAIL_SCHEMA,
            )
            counts = RawCounts(
                rows=self.land(scan.accepted),
                columns=len(scan.accepted.columns) - len(POSITION_COLUMNS),
                rejected_records=self.lake.quarantine("bad_record").land(
                    scan.rejected, self.batch
                ),
            )
        log.info("landed %s: %s", self.raw_folder, counts)
        return counts

    def land(self, lines_df: DataFrame) -> int:
        """Write a DataFrame of order lines as the raw batch for this load date."""
        return BatchDirectory(self.lake.spark, self.raw_folder).land(lines_df)

    def read_raw(self) -> DataFrame:
        """Read the raw batch for this load date."""
        return BatchDirectory(self.lake.spark, self.raw_folder).read()

    def load_silver(
        self,
        file_order: Sequence[str],
        date_format: DateFormats = MONTH_DAY_YEAR,
        strict: bool = False,
    ) -> SilverCounts:
        """Clean the raw batch and overwrite silver with it.

        Lines with an unparseable date are quarantined. With ``strict``, they also fail the
        load before silver is modified.
        """
        raw_df = self.read_raw()
        bad_dates_df = raw_df.filter(~has_valid_dates(date_format))
        bad_date_count = self.lake.quarantine("bad_date").land(bad_dates_df, self.batch)
        if strict and bad_date_count:
            raise DateParseError(
                f"{bad_date_count} lines have a date that is not {date_format}"
            )

        observation = Observation()
        deduped_df = _deduplicate_lines(raw_df, file_order, date_format).observe(
            observation, count("*").alias("rows")
        )
        complete_df = drop_missing(deduped_df, REQUIRED_AMOUNTS)
        silver_count = self.silver.replace(
            add_audit_columns(
                complete_df, self.batch.load_date, SOURCE_SYSTEM, FULL_LOAD
            )
        )
        deduped_count = observation.get["rows"]
        counts = SilverCounts(
            bad_date_count,
            raw_df.count() - bad_date_count - deduped_count,
            deduped_count - silver_count,
            silver_count,
        )
        log.info("cleaned %s: %s", self.raw_folder, counts)
        return counts

    def load_gold(self) -> int:
        """Overwrite gold with the silver table plus reporting columns, and return the row count."""
        return self.gold.replace(
            with_reporting_columns(drop_audit_columns(self.silver.read()))
        )
