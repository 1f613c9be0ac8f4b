"""Build the gold layer from stored silver tables, with one transform per report table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lakemart.concurrency import Outcome, run_each
from lakemart.errors import MissingDataError
from lakemart.operators.audit import drop_audit_columns
from lakemart.sources.catalog import register_table
from lakemart.sources.frames import create_literal_df
from lakemart.sources.lake import Lake
from lakemart.sources.run_log import FAILED, SUCCESS

MANIFEST_SCHEMA = "table_name string, inputs string, status string, row_count bigint"


@dataclass(frozen=True)
class GoldReport:
    """A report table definition. ``transform`` receives the ``gold`` inputs, then the ``silver``."""

    name: str
    transform: Callable[..., DataFrame]
    gold: tuple[str, ...] = ()
    silver: tuple[str, ...] = ()


def build_gold_layer(lake: Lake, stages: Sequence[Sequence[GoldReport]]) -> DataFrame:
    """Build and register every report, and return the stored manifest with one row per report.

    Reports within a stage run concurrently and may depend on reports from earlier stages, so shared
    work is computed once. If a report fails, its existing table and those of its downstream reports
    are left unchanged; all other reports are still built.
    """
    reports = {report.name: report for stage in stages for report in stage}
    outcomes: dict[str, Outcome[int]] = {}

    def build_report(name: str) -> int:
        report = reports[name]
        missing_deps = [
            dep for dep in report.gold if dep not in outcomes or outcomes[dep].error
        ]
        if missing_deps:
            raise MissingDataError(f"{name} needs {', '.join(missing_deps)}")
        input_dfs = [lake.gold(dep).read() for dep in report.gold]
        input_dfs += [
            drop_audit_columns(lake.silver(dep).read()) for dep in report.silver
        ]
        table = lake.gold(name)
        row_count = table.replace(report.transform(*input_dfs))
        register_table(table, "gold", f"{name}_gold")
        return row_count

    for stage in stages:
        outcomes.update(
            run_each(lake.spark, [report.name for report in stage], build_report)
        )

    entries = [
        _manifest_entry(reports[name], outcome) for name, outcome in outcomes.items()
    ]
    manifest = lake.table("monitoring", "gold_manifest")
    manifest.replace(create_literal_df(lake.spark, entries, MANIFEST_SCHEMA))
    return manifest.read()


def _manifest_entry(report: GoldReport, outcome: Outcome[int]) -> dict[str, object]:
    input_tables = [f"gold.{name}_gold" for name in report.gold]
    input_tables += [f"silver.{name}" for name in report.silver]
    return {
        "table_name": f"gold.{report.name}_gold",
        "inputs": ",".join(input_tables),
        "status": FAILED if outcome.error else SUCCESS,
        "row_count": outcome.value,
    }
