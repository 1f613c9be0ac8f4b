"""Tests for filters, deduplication, joins, merges and ordered scans."""

import random
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from lakemart.errors import AmbiguousMergeError, SchemaMismatchError
from lakemart.operators import dedup, filters, ordered
from lakemart.operators.audit import add_audit_columns, drop_audit_columns
from lakemart.operators.compare import compare_tables
from lakemart.operators.joins import lookup_join
from lakemart.operators.merge import get_latest_changes, merge_upsert, upsert_table
from lakemart.operators.skew import find_hot_keys
from lakemart.parameters import DateRange
from lakemart.settings import HOT_KEY_ROWS
from lakemart.sources.catalog import register_table
from lakemart.sources.storage import AtomicJsonRecord
from tests.support import (
    assert_rows,
    make_df,
    get_physical_plan,
    rows_of,
    session_settings,
)

KEY_VALUE_SCHEMA = "id bigint, value string"


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows, of which a third have key 0 and a third have a null key."""
    key = expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 200 END")
    return spark.range(3000, numPartitions=16).withColumn("key", key)


def max_rows_per_task(df) -> int:
    partition_ids = [row[-1] for row in df.select("*", spark_partition_id()).collect()]
    return max(Counter(partition_ids).values())


def test_date_ranges_are_inclusive_and_windows_are_half_open(spark):
    df = make_df(
        spark, "day date", ("2024-01-01",), ("2024-01-02",), ("2024-01-03",), (None,)
    )
    period = DateRange.of("2024-01-01", "2024-01-02")
    assert_rows(
        filters.filter_date_range(df, "day", period), ("2024-01-01",), ("2024-01-02",)
    )
    assert_rows(
        filters.filter_window(df, "day", period.start, period.end), ("2024-01-01",)
    )
    assert_rows(filters.filter_since(df, "day", "2024-01-03"), ("2024-01-03",))


def test_tumbling_windows_assign_each_row_to_one_window(spark):
    start = datetime(2024, 3, 9, 1, 30)
    length = timedelta(hours=7)
    times = [start + timedelta(minutes=30 * step) for step in range(-2, 100)]
    changes = make_df(spark, "at timestamp_ntz", (None,), *[(time,) for time in times])
    end = start + 6 * length
    actual = sorted(
        filters.tumbling_windows(changes, "at", start, end, length).collect()
    )
    starts = {time: start + (time - start) // length * length for time in times}
    assert actual == [
        (t, starts[t], starts[t] + length) for t in times if start <= t < end
    ]


def test_nan_is_missing_but_not_null(spark):
    amounts = make_df(spark, "`net.sales` double", (1,), ("NaN",), (None,))
    assert filters.filter_not_null(amounts, ["net.sales"]).count() == 2
    assert filters.drop_missing(amounts, ["net.sales"]).count() == 1


def test_filter_active_accepts_numeric_flags(spark):
    assert_rows(
        filters.filter_active(make_df(spark, "is_active int", (1,), (0,), (None,))),
        (1,),
    )


def test_audit_columns_overwrite_existing_columns_and_can_be_dropped(spark):
    df = make_df(spark, "id int, load_type string", (1, "own"))
    now = datetime(2024, 1, 2, 3, 4)
    audited = add_audit_columns(df, now.date(), "erp", "full_load", now)
    assert_rows(audited, (1, "full_load", "2024-01-02", "2024-01-02 03:04:00", "erp"))
    assert_rows(drop_audit_columns(audited), (1,))


def test_dedup_keeps_one_row_per_key_including_null(spark):
    df = make_df(
        spark, "id int, seq int", (1, 2), (1, 1), (1, None), (None, 4), (None, 3)
    )
    assert_rows(dedup.dedup_keep_first(df, ["id"], ["seq"]), (1, None), (None, 3))
    assert_rows(dedup.dedup_keep_latest(df, ["id"], ["seq"]), (1, 2), (None, 4))
    assert_rows(dedup.dedup_by_key(df, ["id"]).select("id"), (1,), (None,))


def test_dedup_reduces_hot_keys_before_shuffle(skewed):
    plan = get_physical_plan(dedup.dedup_keep_first(skewed, ["key"], ["id"]))
    assert "row_number(), 1, Partial" in plan.partition("Exchange")[2]


def test_distinct_rows_supports_complex_types(spark):
    df = spark.sql(
        """VALUES (map(1, 2, 3, 4), array(1), NULL), (map(3, 4, 1, 2), array(1), NULL),
                  (map(1, 2), array(1), 'a') AS t(m, `a.b`, c)"""
    )
    assert_rows(dedup.distinct_rows(df).select("c", "copies"), (None, 2), ("a", 1))


def test_distinct_rows_avoids_count_column_name_collision(spark):
    counted = dedup.distinct_rows(make_df(spark, "copies string", ("a",), ("a",)))
    assert counted.columns == ["copies", "copies_"]
    assert_rows(counted, ("a", 2))


def test_key_exceeding_average_partition_size_is_hot_despite_small_share(spark):
    df = spark.range(1_000_000).withColumn("key", when(col("id") % 5000 > 0, col("id")))
    conf = {"spark.sql.shuffle.partitions": "8000", HOT_KEY_ROWS.name: "100"}
    with session_settings(spark, conf):
        hot_keys = find_hot_keys(df.coalesce(2), ["key"])
    assert rows_of(df.filter(hot_keys.is_hot), "key") == {(None,): 200}


def test_mark_first_flags_exactly_one_row_per_key(skewed, at_any_size):
    marked = dedup.mark_first(skewed.union(skewed), ["key"], ["id"], "first")
    assert marked.count() == 6000
    assert rows_of(marked.filter("first"), "key", "id") == rows_of(
        skewed.groupBy("key").min("id")
    )


def test_hot_keys_require_both_high_row_count_and_skew(skewed, request):
    assert find_hot_keys(skewed, ["key"]) is None
    request.getfixturevalue("as_if_large")
    assert find_hot_keys(skewed, ["id"]) is None
    hot_keys = find_hot_keys(skewed, ["key"])
    assert_rows(skewed.filter(hot_keys.is_hot).select("key").distinct(), (0,), (None,))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how):
    rows = [
        (0, "hot"),
        (0, "hot again"),
        (None, "no key"),
        *((n, "cold") for n in range(1, 99)),
    ]
    lookup = make_df(spark, "key int, name string", *rows)
    salted = lookup_join(skewed, lookup, ["key"], how)
    assert rows_of(salted) == rows_of(skewed.join(lookup, "key", how), *salted.columns)


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed, as_if_large):
    lookup = spark.range(200).select(col("id").alias("key"), lit("a").alias("name"))
    assert max_rows_per_task(skewed.join(lookup, "key", "left")) > 1000
    assert max_rows_per_task(lookup_join(skewed, lookup, ["key"])) < 1000


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_scans_match_window_functions(skewed, at_any_size, keys):
    df = skewed.withColumn("value", expr("nullif(pmod(hash(id), 7), 0)"))
    value = col("value")
    predicate = col("id") % 1000 > 600
    pre_filter_scans = {
        "total": ordered.running_sum(value),
        "peak": ordered.running_max(value * col("id")),
        "before": ordered.previous(value),
    }
    scanned = (
        ordered.OrderedGroups.of(df, keys, ["id"])
        .scan(**pre_filter_scans)
        .filter(predicate)
        .scan(number=ordered.position(), after=ordered.next_value(value))
    )
    window = Window.partitionBy(*keys).orderBy("id")
    windowed = df.select(
        "*",
        F.sum(coalesce(value, lit(0))).over(window),
        F.max(value * col("id")).over(window),
        lag(value).over(window),
    )
    expected = windowed.filter(predicate).select(
        "*", row_number().over(window), lead(value).over(window)
    )
    assert rows_of(scanned.rows()) == rows_of(expected)


def test_ordered_scans_split_hot_groups_into_slices(skewed, as_if_large):
    groups = ordered.OrderedGroups.of(skewed, ["key"], ["id"])
    assert groups.whole.count() < 1000
    assert max(rows_of(groups.sliced, "_slice").values()) < 400


def test_compare_tables_lists_changed_columns(spark):
    schema = "id int, a string, b int"
    old = make_df(spark, schema, (1, None, 1), (2, None, 1), (3, None, None))
    new = make_df(spark, schema, (1, None, 1), (2, "", 2), (4, None, None))
    assert_rows(
        compare_tables(old, new, ["id"], ["a", "b"]).drop("old", "new"),
        (2, "updated", ("a", "b")),
        (3, "deleted", None),
        (4, "inserted", None),
    )


NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
MERGE_PLANS = {
    "broadcast": {},
    "outer join": NO_BROADCAST,
    "salted": {**NO_BROADCAST, HOT_KEY_ROWS.name: "1"},
}

keyed_rows = st.lists(
    st.tuples(st.none() | st.integers(0, 5), st.none() | st.sampled_from("abc"))
)


@pytest.mark.parametrize("plan", MERGE_PLANS)
@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(target=keyed_rows, source=keyed_rows)
@example(
    target=[(1, "a"), (1, "b"), (None, None)], source=[(1, None), (None, "b"), (3, "c")]
)
def test_merge_matches_reference_implementation(spark, plan, target, source):
    latest = {key: value for key, value in source if key is not None}
    expected = [(key, latest.get(key, value)) for key, value in target]
    expected += [row for row in latest.items() if row[0] not in dict(target)]
    expected += [row for row in source if row[0] is None]

    batch = make_df(
        spark,
        f"{KEY_VALUE_SCHEMA}, seq int",
        *[(*row, n) for n, row in enumerate(source)],
    )
    changes = get_latest_changes(batch, ["id"], ["seq"])
    with session_settings(spark, MERGE_PLANS[plan]):
        assert_rows(
            merge_upsert(make_df(spark, KEY_VALUE_SCHEMA, *target), changes, ["id"]),
            *expected,
        )


def test_merge_unless_older_skips_stale_updates(spark):
    schema = "id int, day int, value string"
    target = make_df(spark, schema, (1, 5, "old"), (2, 5, "old"), (3, None, "old"))
    source = make_df(spark, schema, (1, 4, "new"), (2, 5, "new"), (3, 1, "new"))
    merged = merge_upsert(target, source, ["id"], unless_older="day")
    assert_rows(merged, (1, 5, "old"), (2, 5, "new"), (3, 1, "new"))


class TestUpsertTable:
    ROWS = ((1, "a"), (2, "b"), (30, "c"), (31, "d"), (None, "n"))

    @pytest.fixture
    def table(self, spark, lake, at_any_size):
        table = lake.silver("pairs")
        upsert_table(table, make_df(spark, KEY_VALUE_SCHEMA, *self.ROWS), ["id"])
        return table

    def test_updates_matched_and_inserts_unmatched_rows(self, spark, table):
        batch = [(2, None), (4, "x"), (4, "y"), (None, "m"), (10**12, "far")]
        upsert_table(
            table,
            make_df(spark, KEY_VALUE_SCHEMA, *batch).withColumn("extra", lit(1)),
            ["id"],
        )
        assert_rows(table.read(), *(row for row in self.ROWS if row[0] != 2), *batch)

    def test_rejected_and_empty_batches_leave_table_unchanged(self, spark, table):
        with pytest.raises(AmbiguousMergeError, match=r"\(2,\)"):
            upsert_table(
                table,
                make_df(spark, KEY_VALUE_SCHEMA, (2, "x"), (2, "x"), (5, "z")),
                ["id"],
            )
        with pytest.raises(SchemaMismatchError, match="value"):
            upsert_table(table, make_df(spark, "id bigint", (1,)), ["id"])
        upsert_table(table, make_df(spark, KEY_VALUE_SCHEMA), ["id"])
        assert_rows(table.read(), *self.ROWS)

    def test_existing_reader_sees_pre_upsert_snapshot(self, spark, table):
        for value in "xyz":
            snapshot = table.read()
            rows_before = rows_of(table.read())
            upsert_table(
                table, make_df(spark, KEY_VALUE_SCHEMA, (1, value), (31, value)), ["id"]
            )
            assert rows_of(snapshot) == rows_before != rows_of(table.read())

    @pytest.mark.parametrize("torn_marker", [False, True])
    def test_interrupted_commit_leaves_table_unchanged(
        self, spark, table, monkeypatch, torn_marker
    ):
        def interrupt_publish(marker, record):
            if torn_marker:
                Path(marker.folder, "_published_odd.json").write_text(
                    '{"number": 1, "rec'
                )
            raise InterruptedError

        batch = make_df(spark, KEY_VALUE_SCHEMA, (1, "x"), (31, "x"), (900, "x"))
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(AtomicJsonRecord, "publish", interrupt_publish)
            upsert_table(table, batch, ["id"])
        assert_rows(table.read(), *self.ROWS)
        assert_rows(spark.table(register_table(table, "stopped", "pairs")), *self.ROWS)
        upsert_table(table, batch, ["id"])
        registered = spark.table(register_table(table, "stopped", "pairs"))
        assert_rows(
            registered,
            (1, "x"),
            (2, "b"),
            (30, "c"),
            (31, "x"),
            (900, "x"),
            (None, "n"),
        )


def test_upsert_rewrites_only_affected_key_blocks(spark, lake, request):
    table = lake.silver("pairs")
    ids = random.Random(1).sample(range(1000), 12)
    upsert_table(
        table, make_df(spark, KEY_VALUE_SCHEMA, *[(n, "old") for n in ids]), ["id"]
    )
    assert table.edition().partitioning is None

    request.getfixturevalue("as_if_large")
    upsert_table(table, make_df(spark, KEY_VALUE_SCHEMA, (ids[0], "new")), ["id"])
    files_before = set(table.read().inputFiles())
    upsert_table(table, make_df(spark, KEY_VALUE_SCHEMA, (ids[1], "new")), ["id"])
    assert len(files_before) > 4
    assert len(files_before - set(table.read().inputFiles())) == 1
    assert rows_of(table.read(), "value") == {("old",): 10, ("new",): 2}
