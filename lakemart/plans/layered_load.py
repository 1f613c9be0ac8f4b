"""Layered load: load a raw batch into silver, rebuild gold from silver, and log the attempt.

All tables share the same pipeline; per-table settings are defined in :class:`TableLoadSpec`.
"""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from lakemart.concurrency import Outcome, run_each
from lakemart.functions.columns import all_not_null
from lakemart.operators.audit import add_audit_columns, drop_audit_columns
from lakemart.operators.compare import fingerprint
from lakemart.operators.merge import (
    ReplayGuard,
    get_latest_changes,
    split_conflicting_changes,
    upsert_table,
)
from lakemart.parameters import FULL_LOAD, INCREMENTAL, Batch, validate_identifier
from lakemart.plans.screening import BatchValidator
from lakemart.sources.catalog import register_table
from lakemart.sources.key_blocks import overwrite_keyed_table
from lakemart.sources.lake import Lake
from lakemart.sources.scratch import Scratch

log = logging.getLogger(__name__)

# The source_system value for silver rows, unless the table's spec overrides it.
DEFAULT_SOURCE_SYSTEM = "Oracle"


@dataclass(frozen=True)
class TableLoadSpec:
    """Load configuration for a source table.

    Attributes:
        keys: Merge key columns used to match incremental rows to silver rows.
        latest_by: Ordering columns for deduplication; the row with the greatest values is kept for
            each key. If unset, a batch with duplicates of a key already in silver is rejected.
        quarantine_null_keys: Quarantine incremental rows with a null in any key column.
        gold: The silver-to-gold transform. If unset, no gold table is built.
        quarantine_conflicts: Quarantine a key's latest rows if they differ instead of picking one.
        screening: Validation, cleaning and quality gate applied to every batch before silver.
    """

    name: str
    keys: tuple[str, ...] = ("id",)
    latest_by: tuple[str, ...] = ()
    quarantine_null_keys: bool = False
    gold: Callable[[DataFrame], DataFrame] | None = None
    source_system: str = DEFAULT_SOURCE_SYSTEM
    quarantine_conflicts: bool = False
    screening: BatchValidator | None = None

    def __post_init__(self) -> None:
        validate_identifier(self.name)

    @property
    def change_order(self) -> list[str]:
        """The columns that order a key's changes across batches, once audit columns are added."""
        return list(dict.fromkeys(["load_date", *self.latest_by]))

    @property
    def judges_each_batch(self) -> bool:
        """Whether batches must be processed individually, before audit columns are added."""
        return bool(
            self.screening or self.quarantine_conflicts or "load_date" in self.latest_by
        )


def load_to_silver(
    lake: Lake, spec: TableLoadSpec, batch: Batch, keep_newer: bool = False
) -> None:
    """Overwrite silver with a full batch, or merge an incremental one; then register the table."""
    if batch.load_type == INCREMENTAL:
        merge_increments(lake, spec, [batch], keep_newer)
        return
    silver = lake.silver(spec.name)
    row_count = overwrite_keyed_table(
        silver, read_full_load(lake, spec, batch), spec.keys[0]
    )
    log.info(
        "%s now has %s rows", register_table(silver, "silver", spec.name), row_count
    )


def _apply_validation(lake: Lake, spec: TableLoadSpec, batch: Batch) -> DataFrame:
    raw_df = lake.raw.read(batch)
    return (
        raw_df if spec.screening is None else spec.screening.apply(lake, raw_df, batch)
    )


def read_full_load(lake: Lake, spec: TableLoadSpec, batch: Batch) -> DataFrame:
    """Read and validate a full batch, and add audit columns."""
    valid_df = _apply_validation(lake, spec, batch)
    return add_audit_columns(valid_df, batch.load_date, spec.source_system, FULL_LOAD)


def read_increments(
    lake: Lake, spec: TableLoadSpec, batches: Sequence[Batch], scratch: Scratch
) -> DataFrame:
    """Read and validate incremental batches, and add audit columns with each batch's load date."""

    def prepare_batch(batch: Batch) -> DataFrame:
        df = _apply_validation(lake, spec, batch)
        if spec.quarantine_conflicts:
            df, conflicts_df = split_conflicting_changes(
                df, spec.keys, spec.latest_by, scratch
            )
            lake.quarantine("conflict").land(conflicts_df, batch)
        elif "load_date" in spec.latest_by:
            df = get_latest_changes(df, spec.keys, spec.latest_by)
        return df.withColumn("load_date", lit(batch.load_date))

    if spec.judges_each_batch:
        changes_df = reduce(DataFrame.unionByName, map(prepare_batch, batches))
    else:
        changes_df = lake.raw.read_dated(batches)
    return add_audit_columns(
        changes_df, col("load_date"), spec.source_system, INCREMENTAL
    )


def merge_increments(
    lake: Lake, spec: TableLoadSpec, batches: Sequence[Batch], keep_newer: bool = False
) -> None:
    """Upsert incremental batches into silver in one write, creating the table if needed.

    The merge is idempotent because the audit columns identify rows written by a previous attempt.
    With ``keep_newer``, rows written by later batches are not overwritten.
    """
    silver = lake.silver(spec.name)
    load_dates = [batch.load_date for batch in batches]
    replay_guard = ReplayGuard(
        wrote=(col("load_type") == INCREMENTAL) & col("load_date").isin(load_dates),
        inserted_repeats=lake.table(
            "state", f"{spec.name}_repeats_{load_dates[0]:%Y%m%d}"
        ),
    )
    with Scratch(lake.spark) as scratch:
        changes_df = read_increments(lake, spec, batches, scratch)
        if spec.quarantine_null_keys:
            has_key = all_not_null(spec.keys)
            lake.quarantine("null_key").land_days(
                changes_df.filter(~has_key), spec.name, "load_date"
            )
            changes_df = changes_df.filter(has_key)
        if spec.latest_by:
            changes_df = scratch.store(
                get_latest_changes(changes_df, spec.keys, spec.change_order)
            )
        upsert_table(
            silver,
            changes_df,
            spec.keys,
            unique_keys=bool(spec.latest_by) or spec.quarantine_conflicts,
            unless_older="load_date" if keep_newer else None,
            earlier=replay_guard,
        )
    register_table(silver, "silver", spec.name)


def load_to_gold(lake: Lake, spec: TableLoadSpec) -> None:
    """Rebuild the gold table from silver and register it, if the spec has a gold transform."""
    if spec.gold is None:
        return
    gold = lake.gold(spec.name)
    row_count = gold.replace(
        drop_audit_columns(spec.gold(lake.silver(spec.name).read()))
    )
    log.info(
        "%s now has %s rows",
        register_table(gold, "gold", f"{spec.name}_gold"),
        row_count,
    )


def run_layered_load(
    lake: Lake,
    spec: TableLoadSpec,
    load_date: date | str,
    load_type: str = INCREMENTAL,
    force: bool = False,
) -> bool:
    """Load one batch through silver and gold. Return ``True`` if loaded, ``False`` if skipped.

    Failures are logged and re-raised. A batch that fails validation changes neither layer. Silver
    and gold are written separately, so a later failure may leave gold stale; rerunning the load
    brings it up to date.

    A successfully loaded batch is skipped unless it has since landed again, in which case it is
    merged without overwriting rows from later batches. ``force`` always loads the batch and
    overwrites those rows too.
    """
    batch = Batch.of(spec.name, load_date, load_type)
    landed_at = lake.raw.landed_at(batch)
    last_success = None if force else lake.run_log.loaded(spec.name).get(batch)
    if last_success is not None and last_success.landed_at >= (landed_at or 0):
        log.info("the %s is already loaded", batch)
        return False
    with lake.run_log.attempt(batch, landed={batch: landed_at}):
        load_to_silver(lake, spec, batch, keep_newer=last_success is not None)
        load_to_gold(lake, spec)
    return True


def load_tables(
    lake: Lake,
    specs: Iterable[TableLoadSpec],
    load_date: date | str,
    load_type: str = INCREMENTAL,
    force: bool = False,
) -> dict[str, Outcome[bool]]:
    """Run the layered load for multiple tables concurrently, isolating failures per table."""
    specs_by_name = {spec.name: spec for spec in specs}
    return run_each(
        lake.spark,
        specs_by_name,
        lambda name: run_layered_load(
            lake, specs_by_name[name], load_date, load_type, force
        ),
    )


def verify_full_load(lake: Lake, source_df: DataFrame, batch: Batch) -> DataFrame:
    """Reconcile raw and silver against the source by fingerprint, and return a one-row result."""
    data_cols = drop_audit_columns(source_df).columns

    def summarize(df: DataFrame) -> DataFrame:
        return fingerprint(df, data_cols).select(struct("*").alias("summary"))

    layers = {
        "raw": lake.raw.read(batch),
        "silver": lake.silver(batch.table_name).read(),
    }
    return summarize(source_df).select(
        lit(batch.table_name).alias("table_name"),
        col("summary.row_count").alias("source_rows"),
        *(
            (col("summary") == summarize(layer_df).scalar()).alias(f"{layer}_matches")
            for layer, layer_df in layers.items()
        ),
    )
