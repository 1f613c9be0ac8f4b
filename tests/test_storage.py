"""Tests for table storage, the catalog, the raw zone, the run log and scratch directories."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from lakemart.errors import MissingDataError, ParameterError
from lakemart.parameters import FULL_LOAD, Batch
from lakemart.settings import ROWS_PER_BLOCK
from lakemart.sources.catalog import register_table
from lakemart.sources.key_blocks import plan_key_blocks
from lakemart.sources.lake import Lake
from lakemart.sources.parquet import partition_by_month
from lakemart.sources.scratch import Scratch, get_checkpoint_dir
from tests.support import (
    assert_rows,
    failing,
    make_df,
    get_physical_plan,
    session_settings,
)

DATED_SCHEMA = "id int, day date"
MONTH_PARTITIONING = partition_by_month("month", "day")
CHANGE_SCHEMA = "id int, last_updated_date timestamp_ntz"


@pytest.fixture
def monthly(spark, lake):
    table = lake.warehouse("monthly")
    table.replace(
        make_df(spark, DATED_SCHEMA, (1, "2024-01-05"), (2, "2024-02-05"), (3, None)),
        MONTH_PARTITIONING,
    )
    return table


def test_replace_overwrites_schema_and_can_read_from_same_table(spark, lake):
    table = lake.silver("t")
    with pytest.raises(MissingDataError):
        table.read()
    assert table.replace(make_df(spark, "n int", (1,), (2,))) == 2
    for _ in range(3):
        table.replace(table.read().selectExpr("n * 2 AS n", "'x' AS `a label`"))
    assert_rows(table.read(), (8, "x"), (16, "x"))


def test_failed_writes_leave_table_unchanged(monthly):
    with pytest.raises(Exception, match="made to fail"):
        monthly.replace(failing(monthly.read()))
    with pytest.raises(Exception, match="made to fail"):
        monthly.replace_partitions(failing(monthly.read()), {"2024-01-01"})
    assert_rows(monthly.read().select("id"), (1,), (2,), (3,))


def test_replace_partitions_overwrites_or_clears_only_target_partitions(spark, monthly):
    partitions = monthly.partitions_of(
        make_df(spark, DATED_SCHEMA, (0, "2024-01-09"), (0, None))
    )
    monthly.replace_partitions(
        make_df(spark, DATED_SCHEMA, (4, "2024-01-06")), partitions
    )
    assert_rows(monthly.read(), (4, "2024-01-06"), (2, "2024-02-05"))


def test_replace_partitions_rejects_rows_outside_target_partitions(spark, monthly):
    with pytest.raises(Exception, match="outside the month partitions"):
        monthly.replace_partitions(
            make_df(spark, DATED_SCHEMA, (4, "2024-02-06")), {"2024-01-01"}
        )
    assert monthly.read().count() == 3


def test_read_applies_partition_pruning(monthly):
    january = monthly.read({"2024-01-01"})
    assert_rows(january, (1, "2024-01-05"))
    assert "PartitionFilters: []" not in get_physical_plan(january)


def test_replace_removes_old_partitions_in_dynamic_overwrite_mode(spark, monthly):
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        for _ in range(2):
            assert (
                monthly.replace(make_df(spark, DATED_SCHEMA), MONTH_PARTITIONING) == 0
            )
    assert_rows(monthly.read())


def test_register_table_reflects_data_and_schema_changes(spark, tmp_path):
    table = Lake(spark, str(tmp_path / "team's lake")).silver("t")
    for rows in ([(1, "2024-01-05")], [(2, "2024-02-05")], [], [(3, None)]):
        table.replace(make_df(spark, DATED_SCHEMA, *rows), MONTH_PARTITIONING)
        for _ in range(2):
            assert_rows(spark.table(register_table(table, "followed", "t")), *rows)
    table.replace(make_df(spark, "name string", ("a",)))
    assert_rows(spark.table(register_table(table, "followed", "t")), ("a",))


def test_register_table_does_not_drop_managed_table(spark, monthly):
    make_df(spark, "n int", (1,)).write.saveAsTable("owned")
    with pytest.raises(ParameterError):
        register_table(monthly, "default", "owned")
    assert_rows(spark.table("owned"), (1,))


def test_run_log_records_every_attempt_and_propagates_errors(lake):
    batch = Batch("t", date(2024, 1, 1), FULL_LOAD)
    with pytest.raises(KeyError), lake.run_log.attempt(batch):
        raise KeyError
    assert lake.run_log.loaded("t") == {}
    with lake.run_log.attempt(batch):
        pass
    assert lake.run_log.loaded("t").keys() == {batch}
    assert lake.run_log.loaded("other") == {}
    attempts = lake.run_log.read().orderBy("processed_at").collect()
    assert [row.status for row in attempts] == ["FAILED", "SUCCESS"]


def test_scratch_removes_only_its_own_directory(spark):
    with Scratch(spark) as other:
        with Scratch(spark) as scratch:
            assert_rows(scratch.store(spark.range(1)), (0,))
        assert Path(scratch.path).parent == Path(spark.conf.get("spark.checkpoint.dir"))
        assert not Path(scratch.path).exists()
        assert Path(other.path).exists()


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ParameterError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_key_blocks_are_sized_by_typical_id_density(spark):
    id_expr = (
        "CASE WHEN id < 3000 THEN 7 WHEN id > 9900 THEN id << 40 ELSE id * 5 END AS id"
    )
    df = spark.range(10_000).selectExpr(id_expr, "'a' AS name")
    assert plan_key_blocks(df, "id") is None
    with session_settings(spark, {ROWS_PER_BLOCK.name: "500"}):
        assert plan_key_blocks(df, "name") is None
        blocks = plan_key_blocks(df, "id")
    without_outliers = df.filter("id BETWEEN 8 AND 50000")
    assert 12 <= len(blocks.partitions_of(without_outliers)) <= 17


def test_table_name_can_be_reregistered_after_files_are_deleted(spark, lake):
    with Scratch(spark) as scratch:
        old_table = Lake(spark, scratch.path).silver("t")
        old_table.replace(spark.range(1))
        assert (
            spark.table(register_table(old_table, "moved", "t")).count()
            == old_table.count()
            == 1
        )
    lake.silver("t").replace(spark.range(2))
    assert spark.table(register_table(lake.silver("t"), "moved", "t")).count() == 2
