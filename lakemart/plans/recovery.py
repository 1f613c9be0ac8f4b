"""Silver recovery jobs: catch-up after an outage, late-arriving data repair and full rebuild."""

from collections.abc import Iterator, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from lakemart.errors import MissingDataError, ParameterError
from lakemart.functions.dates import to_calendar_date
from lakemart.operators.audit import add_audit_columns
from lakemart.operators.dedup import dedup_keep_latest
from lakemart.operators.filters import filter_not_null, filter_since
from lakemart.operators.merge import get_latest_changes, merge_upsert, upsert_table
from lakemart.parameters import FULL_LOAD, INCREMENTAL, Batch, DateRange, as_date
from lakemart.plans.layered_load import (
    TableLoadSpec,
    load_to_gold,
    load_to_silver,
    merge_increments,
    read_full_load,
    read_increments,
)
from lakemart.reports.changes import CHANGE_TIME
from lakemart.sources.catalog import register_table
from lakemart.sources.lake import Lake
from lakemart.sources.run_log import SuccessfulLoad
from lakemart.sources.scratch import Scratch
from lakemart.sources.table import Table


def _split_at_last_full_load(
    batches: Sequence[Batch],
) -> tuple[Batch | None, list[Batch]]:
    """Return the last full load, which supersedes earlier batches, and the increments after it."""
    last_full_load = max(
        (batch for batch in batches if batch.load_type == FULL_LOAD), default=None
    )
    return last_full_load, [
        batch for batch in batches if last_full_load is None or batch > last_full_load
    ]


def _require_ordering_columns(spec: TableLoadSpec) -> None:
    if not spec.latest_by:
        raise ParameterError(
            f"{spec.name} needs latest_by columns to put its changes in order"
        )


def get_pending_batches(lake: Lake, table_name: str) -> list[Batch]:
    """Return, in order, the raw batches that the run log does not show as loaded to silver.

    A batch becomes pending again if it is re-landed or gains rows after it was loaded.
    """
    return _filter_pending_batches(
        lake.raw.landed(table_name), lake.run_log.loaded(table_name)
    )


def _filter_pending_batches(
    landed: Mapping[Batch, int], loaded: Mapping[Batch, SuccessfulLoad]
) -> list[Batch]:
    def is_loaded(batch: Batch, after: int = 0) -> bool:
        last_load = loaded.get(batch)
        return (
            last_load is not None
            and last_load.at > after
            and last_load.landed_at >= landed[batch]
        )

    last_full_load, increments = _split_at_last_full_load(list(landed))
    if last_full_load is not None and not is_loaded(last_full_load):
        return [last_full_load, *increments]
    # The full load overwrote any increments that were merged before it ran.
    full_load_time = 0 if last_full_load is None else loaded[last_full_load].at
    return [batch for batch in increments if not is_loaded(batch, full_load_time)]


def _chunk_batches(batches: list[Batch], size: int) -> Iterator[list[Batch]]:
    full_load_count = sum(batch.load_type == FULL_LOAD for batch in batches)
    if full_load_count:
        yield batches[:full_load_count]
    for start in range(full_load_count, len(batches), size):
        yield batches[start : start + size]


def catch_up(lake: Lake, spec: TableLoadSpec, days_per_merge: int = 31) -> list[Batch]:
    """Apply all pending batches in date order, and return them.

    If the spec has ``latest_by`` columns and no per-batch checks, several days are reduced to their
    net changes and merged at once, to avoid rewriting silver for each day. Each chunk is recorded
    in the run log when it finishes, so an interrupted run can resume from there.
    """
    landed = lake.raw.landed(spec.name)
    pending = _filter_pending_batches(landed, lake.run_log.loaded(spec.name))
    can_combine_batches = spec.latest_by and not spec.judges_each_batch
    for chunk in _chunk_batches(pending, days_per_merge if can_combine_batches else 1):
        with lake.run_log.attempt(*chunk, landed=landed):
            if chunk[0].load_type == FULL_LOAD:
                load_to_silver(lake, spec, chunk[0])
            else:
                merge_increments(lake, spec, chunk, keep_newer=True)
            load_to_gold(lake, spec)
    return pending


def rebuild_silver(
    lake: Lake, spec: TableLoadSpec, as_of: date | str, target_name: str | None = None
) -> DataFrame:
    """Rebuild and return silver as of the end of ``as_of``, using only the raw layer.

    The result is written to ``silver.<table>_as_of_<yyyymmdd>`` unless ``target_name`` is given, so
    a point-in-time rebuild does not overwrite the live table.
    """
    _require_ordering_columns(spec)
    as_of = as_date(as_of)
    landed_batches = [
        batch for batch in lake.raw.batches(spec.name) if batch.load_date <= as_of
    ]
    if not landed_batches:
        raise MissingDataError(f"no batch of {spec.name} had landed by {as_of}")
    last_full_load, increments = _split_at_last_full_load(landed_batches)

    target_name = target_name or f"{spec.name}_as_of_{as_of:%Y%m%d}"
    target = lake.silver(target_name)
    rebuilt_df = (
        None if last_full_load is None else read_full_load(lake, spec, last_full_load)
    )
    with Scratch(lake.spark) as scratch:
        if increments:
            changes_df = read_increments(lake, spec, increments, scratch)
            if spec.quarantine_null_keys:
                changes_df = filter_not_null(changes_df, spec.keys)
            latest_df = get_latest_changes(changes_df, spec.keys, spec.change_order)
            rebuilt_df = (
                latest_df
                if rebuilt_df is None
                else merge_upsert(rebuilt_df, latest_df, spec.keys)
            )
        target.replace(rebuilt_df)
    register_table(target, "silver", target_name)
    return target.read()


def repair_late_windows(
    lake: Lake,
    spec: TableLoadSpec,
    source: DataFrame,
    period: DateRange,
    time_column: str = CHANGE_TIME,
) -> DataFrame:
    """Re-extract the daily windows in ``period`` that are missing rows, and backfill silver.

    A missed change is applied only if it is the latest for its key. Returns the applied changes,
    with an ``action`` column and the replaced silver row in ``previous``. Silver is updated before
    the windows are re-landed, because a window that is complete in raw is no longer repaired.
    """
    _require_ordering_columns(spec)
    change_date = to_calendar_date(time_column)
    changes_df = filter_since(source, time_column, period.start).filter(
        change_date <= period.end
    )
    current_df = changes_df.withColumn("load_date", change_date)
    increments = [
        batch
        for batch in lake.raw.batches(spec.name)
        if batch.load_type == INCREMENTAL
        and period.start <= batch.load_date <= period.end
    ]
    landed_df = lake.raw.read_dated(increments) if increments else current_df.limit(0)
    change_key = [*spec.keys, *spec.latest_by]
    incomplete_dates = _find_incomplete_windows(current_df, landed_df, change_key)

    silver = lake.silver(spec.name)
    repairs_table = lake.table("repairs", spec.name)
    with Scratch(lake.spark) as scratch:
        # Materialize the extract so silver and raw get the same rows even if more are arriving.
        extract_df = scratch.store(
            changes_df.filter(change_date.isin(incomplete_dates))
        )
        audited_df = add_audit_columns(
            extract_df, change_date, spec.source_system, INCREMENTAL
        )
        latest_df = dedup_keep_latest(
            filter_not_null(audited_df, spec.keys), spec.keys, spec.latest_by
        )
        landed_keys_df = (
            landed_df.filter(col("load_date").isin(incomplete_dates))
            .select(*change_key)
            .distinct()
        )
        missed_df = scratch.store(
            latest_df.join(landed_keys_df, change_key, "left_anti")
        )
        repairs_table.replace(
            _drop_superseded_changes(missed_df, silver, list(spec.keys))
        )
        if incomplete_dates:
            upsert_table(silver, repairs_table.read(), spec.keys, unique_keys=True)
            register_table(silver, "silver", spec.name)
            load_to_gold(lake, spec)
            lake.raw.land_days(extract_df, spec.name, time_column, incomplete_dates)
    return repairs_table.read()


def _find_incomplete_windows(
    current_df: DataFrame, landed: DataFrame, change_key: list[str]
) -> list[date]:
    """Return the load dates for which the source has rows that were not landed."""

    def to_signed_keys(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            "load_date", struct(*change_key).alias("row"), lit(sign).alias("sign")
        )

    signed_df = to_signed_keys(current_df, 1).unionByName(to_signed_keys(landed, -1))
    count_diff_df = signed_df.groupBy("load_date", "row").agg(
        F.sum("sign").alias("missing")
    )
    dates_df = count_diff_df.filter(col("missing") > 0).select("load_date").distinct()
    return sorted(row.load_date for row in dates_df.collect())


def _drop_superseded_changes(
    missed_df: DataFrame, silver: Table, keys: list[str]
) -> DataFrame:
    """Return missed changes not superseded by a later batch, each with its current silver row."""
    existing_df = silver.read(silver.partitions_of(missed_df)).join(
        missed_df, keys, "left_semi"
    )
    joined_df = missed_df.join(
        existing_df.select(*keys, struct("*").alias("previous")), keys, "left"
    )
    is_new = isnull("previous")
    applicable_df = joined_df.filter(
        is_new | (col("previous.load_date") <= col("load_date"))
    )
    return applicable_df.withColumn(
        "action", when(is_new, "inserted").otherwise("updated")
    )
