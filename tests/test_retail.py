"""Tests for CSV ingestion and the retail job. All records, valid or malformed, are synthetic."""

import csv
import random

import pytest

from lakemart.errors import DateParseError
from lakemart.plans.retail import (
    RetailJob,
    clean_lines,
)
from lakemart.plans.retail_star import build_retail_star
from lakemart.sources.datasets import RETAIL_SCHEMA, SCHEMAS
from tests.support import assert_rows, make_df

CSV_HEADER = "Order ID,Product ID,Product Name,Segment,Order Date,Ship Date,Sales,Profit,Discount"


@pytest.fixture
def exports(tmp_path):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    return export_dir


def write(path, *records, end="\n"):
    path.write_bytes("".join(record + end for record in records).encode("latin-1"))


def test_star_schema_has_contiguous_calendar_and_stable_surrogate_keys(spark, lake):
    def build_star(*lines):
        rows = [
            (n, n, *line[:2], None, *line[2:], 1, 1, 0) for n, line in enumerate(lines)
        ]
        cleaned = clean_lines(
            make_df(spark, SCHEMAS["retail_orders"], *rows), ["row_seq"]
        )
        return build_retail_star(lake, cleaned, ["row_seq"])

    named_lines = [("p", "old", "3/1/2024", None), ("p", "new", None, "2/28/2024")]
    star = build_star(*named_lines, ("p", None, None, None), (None, None, None, None))
    assert_rows(
        spark.table("gold.retail_products_gold"), (1, None, None), (2, "p", "new")
    )
    assert_rows(
        star.calendar.select("date_key", "quarter", "month_name"),
        (0, None, None),
        (20240228, 1, "February"),
        (20240229, 1, "February"),
        (20240301, 1, "March"),
    )
    assert not {"product_id", "product_name", "order_date", "ship_date"} & set(
        star.sales.columns
    )
    assert star.joined().count() == star.sales.dropna(subset="product_key").count() == 4

    assert_rows(build_star().joined())
    rebuilt_star = build_star(("a", "first", None, None), named_lines[0])
    assert_rows(rebuilt_star.products, (3, "a", "first"), (2, "p", "old"))


class TestRetailJob:
    @pytest.fixture
    def job(self, lake, exports):
        write(
            exports / "a.csv",
            CSV_HEADER,
            'A,1,"Café, 12"" pan",Corporate,1/5/2024,01/08/2024,200,50,0.1',
            "B,1,first is incomplete,Consumer,1/5/2024,,NaN,1,0",
            "C,1,unreadable date,Consumer,2/30/2024,,1,1,0",
            "D,1,too few fields",
            "E,1,word for a number,Consumer,,,many,1,0",
        )
        write(
            exports / "b.csv",
            CSV_HEADER,
            "A,1,later file,Consumer,1/5/2024,,1,1,0",
            "B,1,sound but second,Consumer,1/5/2024,,1,1,0",
            "C,1,first readable,,,,0,-1,",
        )
        return RetailJob(lake, "2024-12-31")

    def test_strict_load_raises_on_unparseable_date(self, job, exports):
        with pytest.raises(DateParseError):
            job.run(str(exports), RETAIL_SCHEMA, strict=True)
        assert not job.silver.exists()
