"""Tests for the quality gate and schema validation."""

from datetime import date

import pytest

from lakemart.errors import QualityGateError, SchemaMismatchError
from lakemart.operators.conform import failure_counts, validate_schema
from lakemart.operators.quality import null_profile, quality_report
from lakemart.parameters import Batch
from lakemart.plans import quality_gate
from lakemart.sources.datasets import SCHEMAS, read_dataset
from tests.samples import SALES, make_sale_row, transactions
from tests.support import assert_rows, make_df

TODAY = date(2024, 4, 30)
REPORT_COLUMNS = (
    "total_rows",
    "duplicate_count",
    "negative_revenue",
    "future_dates",
    "passed",
)


def get_quality_metrics(df) -> tuple:
    return tuple(quality_report(df, "t", TODAY, TODAY).select(*REPORT_COLUMNS).first())


def test_only_duplicates_and_negative_revenue_fail_quality_gate(spark):
    facts = transactions(spark, *SALES)
    assert get_quality_metrics(facts) == (10, 0, 1, 1, False)
    assert get_quality_metrics(facts.filter("order_id <> 5")) == (9, 0, 0, 1, True)
    assert get_quality_metrics(
        transactions(spark, *[make_sale_row(1, order=None)] * 3)
    ) == (3, 2, 0, 0, False)
    assert get_quality_metrics(transactions(spark)) == (0, 0, 0, 0, True)


def test_checks_return_null_when_column_is_missing(spark):
    df = make_df(spark, "`a.b` string, count int", ("x", 1), ("X", 1))
    assert get_quality_metrics(df) == (2, 0, None, None, True)


def test_quality_report_casts_string_amounts_and_dates(spark):
    # The malformed values are synthetic test data.
    rows = [
        (" -1.5", "2024-5-1", "soon"),
        ("$-3", "2024-10-01", None),
        ("", "31.12.2099", "2024-01-02"),
    ]
    staged = make_df(
        spark, "revenue string, transaction_date string, load_date string", *rows
    )
    assert get_quality_metrics(staged) == (3, 0, 1, 2, False)
    bounds = quality_report(staged, "t", TODAY).select(
        "min_date", "max_date", "latest_load"
    )
    assert_rows(bounds, ("2024-05-01", "2024-10-01", "2024-01-02"))


def test_quality_gate_reports_on_every_standard_table(spark, lake, odd_dir):
    def read_table(name):
        return read_dataset(spark, odd_dir, name)

    reports = quality_gate.check_tables(lake, SCHEMAS, read_table, TODAY)
    row_counts = [(name, read_table(name).count()) for name in SCHEMAS]
    assert_rows(reports.select("table_name", "total_rows"), *row_counts)


def test_null_profile_does_not_count_nan_or_empty_strings(spark):
    df = make_df(spark, "`a b` string, x double", ("", "NaN"), (None, 1), (None, 1))
    assert_rows(null_profile(df), ("a b", 3, 2), ("x", 3, 0))
    assert_rows(null_profile(df.limit(0)), ("a b", 0, 0), ("x", 0, 0))


def test_quality_gate_writes_report_before_raising(spark, lake):
    with pytest.raises(QualityGateError, match="1 rows with negative revenue"):
        quality_gate.run_quality_gate(
            lake, transactions(spark, *SALES), "facts", "2024-04-30"
        )
    report = quality_gate.get_report_table(lake, "facts").read().first()
    assert (report.null_counts["cost"], report.null_counts["order_id"]) == (1, 0)
    assert (report.min_date, report.latest_load) == (date(2024, 1, 1), date(2024, 6, 1))


def test_unreadable_table_does_not_block_other_reports(spark, lake):
    tables = {"bad": transactions(spark, *SALES), "good": transactions(spark)}
    with pytest.raises(KeyError):
        quality_gate.check_tables(lake, ["absent", *tables], tables.__getitem__, TODAY)
    results = [
        quality_gate.get_report_table(lake, name).read().first().passed
        for name in tables
    ]
    assert results == [False, True]


def test_load_date_is_published_or_quarantined_by_latest_check_result(spark, lake):
    june_1 = make_sale_row(1, 1, loaded="2024-06-01")
    undated = make_sale_row(2, 2, loaded=None)
    june_2 = make_sale_row(3, 3, loaded="2024-06-02")
    quality_gate.run_gated_load(
        lake, transactions(spark, june_1, undated, june_2, june_2), "t"
    )
    assert_rows(lake.table("quarantine", "t").read().select("order_id"), (3,), (3,))

    results = quality_gate.run_gated_load(
        lake, transactions(spark, undated, undated, june_2), "t"
    )
    assert_rows(
        results.select("load_date", "passed", "published_rows"),
        ("2024-06-01", True, 1),
        ("2024-06-02", True, 1),
        (None, False, 0),
    )
    assert_rows(lake.table("quarantine", "t").read().select("order_id"), (2,), (2,))


class TestValidation:
    EXPECTED = "id bigint, name string, amount decimal(18,2)"

    @pytest.fixture
    def staged(self, spark):
        # The malformed values are synthetic test data.
        return make_df(
            spark,
            "seq int, id string, name string, amount string, note string",
            (1, " 7 ", " padded ", "1.5", "a"),
            (2, "", "", None, "b"),
            (3, " x", "both", "$1", "c"),
            (4, "\t8", "tab", "2", "d"),
        )

    def test_casts_valid_rows_and_quarantines_invalid_rows(self, lake, staged):
        batch = Batch("staged", TODAY)
        result = quality_gate.conform_batch(
            lake, staged, batch, self.EXPECTED, keep=["seq"]
        )
        assert result == quality_gate.ConformedBatch(2, 2, extra_columns=["note"])
        assert_rows(
            lake.raw.read(batch), (1, 7, " padded ", "1.50"), (2, None, "", None)
        )
        rejected = (
            lake.quarantine("bad_value").read(batch).select("id", "failed_columns")
        )
        assert_rows(rejected, (" x", ("id", "amount")), ("\t8", ("id",)))

    def test_failures_are_counted_per_column(self, staged):
        counts = failure_counts(staged, self.EXPECTED, "seq")
        assert_rows(counts, ("id", 1, 1, 2, 3, " x"), ("amount", 2, 1, 1, 3, "$1"))

    def test_missing_column_raises_schema_mismatch(self, staged):
        with pytest.raises(SchemaMismatchError, match="amount"):
            validate_schema(staged.drop("amount"), self.EXPECTED)
