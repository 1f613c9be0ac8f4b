"""Jobs that check data before it is used: the quality gate and schema validation."""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, to_json
from pyspark.sql.types import StructType

from lakemart.concurrency import run_each
from lakemart.errors import QualityGateError
from lakemart.operators.conform import validate_schema
from lakemart.operators.quality import batch_verdicts, quality_report
from lakemart.parameters import Batch, as_date
from lakemart.sources.lake import Lake
from lakemart.sources.parquet import partition_by_day
from lakemart.sources.table import Table

log = logging.getLogger(__name__)

LOAD_DATE_PARTITIONING = partition_by_day("load_day", "load_date")


def get_report_table(lake: Lake, table_name: str) -> Table:
    """Return the table that stores the latest quality report for ``table_name``."""
    return lake.table("quality", table_name.replace(".", "_"))


def run_quality_gate(
    lake: Lake,
    df: DataFrame,
    table_name: str,
    load_date: date | str,
    today: date | None = None,
) -> None:
    """Run quality checks on a table, write and log the report, then raise if the checks failed."""
    report_table = get_report_table(lake, table_name)
    report_table.replace(quality_report(df, table_name, as_date(load_date), today))
    result_columns = ["passed", "duplicate_count", "negative_revenue"]
    report = (
        report_table.read()
        .select(*result_columns, to_json(struct("*")).alias("text"))
        .first()
    )
    log.info("quality report: %s", report.text)
    if not report.passed:
        raise QualityGateError(
            f"{table_name} has {report.duplicate_count} duplicate rows "
            f"and {report.negative_revenue or 0} rows with negative revenue"
        )


def check_tables(
    lake: Lake,
    table_names: Iterable[str],
    read_table: Callable[[str], DataFrame],
    load_date: date | str,
    today: date | None = None,
) -> DataFrame:
    """Run the quality gate on several tables and return all reports, including failed ones.

    Errors other than ``QualityGateError`` are re-raised after the other reports are written.
    """
    outcomes = run_each(
        lake.spark,
        table_names,
        lambda name: run_quality_gate(lake, read_table(name), name, load_date, today),
    )
    for outcome in outcomes.values():
        if not isinstance(outcome.error, QualityGateError):
            outcome.result()
    return reduce(
        DataFrame.unionByName,
        (get_report_table(lake, name).read() for name in outcomes),
    )


@dataclass(frozen=True)
class QualityGateResult:
    """Rows split by whether their load date passed, plus the partition names of those dates."""

    passed: DataFrame
    held_back: DataFrame
    days: set[str]


def validate_load_dates(
    lake: Lake, df: DataFrame, table_name: str
) -> QualityGateResult:
    """Validate each load date, including null, as a separate batch and store the results."""
    partitions = LOAD_DATE_PARTITIONING.partitions_of(df)
    results_df = batch_verdicts(df, ["load_date"], today=col("load_date"))
    results_table = get_report_table(lake, f"{table_name}_verdicts")
    if results_table.exists():
        results_df = results_df.unionByName(
            results_table.read().filter(~LOAD_DATE_PARTITIONING.holds(partitions))
        )
    results_table.replace(results_df)
    has_failed = LOAD_DATE_PARTITIONING.holds(
        LOAD_DATE_PARTITIONING.partitions_of(
            results_table.read().filter(~col("passed"))
        )
    )
    return QualityGateResult(df.filter(~has_failed), df.filter(has_failed), partitions)


def run_gated_load(lake: Lake, df: DataFrame, table_name: str) -> DataFrame:
    """Publish the load dates that pass the gate and quarantine all rows of those that fail.

    Each date in ``df`` overwrites its partition in both tables, so reruns are idempotent and a
    corrected date is removed from quarantine. Returns the check results with published row counts.
    """
    gate_result = validate_load_dates(lake, df, table_name)
    published_table = lake.table("published", table_name)
    quarantine_table = lake.table("quarantine", table_name)
    for table, output_df in (
        (quarantine_table, gate_result.held_back),
        (published_table, gate_result.passed),
    ):
        table.create_if_absent(df.schema, LOAD_DATE_PARTITIONING)
        table.replace_partitions(output_df, gate_result.days)

    results_df = get_report_table(lake, f"{table_name}_verdicts").read()
    counts_df = published_table.read().groupBy(col("load_date").alias("day")).count()
    return results_df.join(
        counts_df, col("load_date").eqNullSafe(col("day")), "left"
    ).select(*results_df.columns, coalesce("count", lit(0)).alias("published_rows"))


@dataclass(frozen=True)
class ConformedBatch:
    """Row counts and unexpected columns from validating a text batch against a schema."""

    typed_rows: int
    rejected_rows: int
    extra_columns: list[str]


def conform_batch(
    lake: Lake,
    staged_df: DataFrame,
    batch: Batch,
    expected_schema: StructType | str,
    keep: Sequence[str] = (),
) -> ConformedBatch:
    """Cast and land the valid rows of a text batch for the silver load; quarantine the rest."""
    validation = validate_schema(staged_df, expected_schema, keep)
    if validation.extra_columns:
        log.warning(
            "the %s has unexpected columns: %s", batch, validation.extra_columns
        )
    return ConformedBatch(
        rejected_rows=lake.quarantine("bad_value").land(validation.rejected, batch),
        typed_rows=lake.raw.land(validation.typed, batch),
        extra_columns=validation.extra_columns,
    )
