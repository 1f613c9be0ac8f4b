"""Cleaned retail lines as a star schema: sales facts with a product and a date dimension."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    dayofmonth,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    month,
    struct,
    unix_date,
    when,
    year,
)

from lakemart.functions.dates import date_parts, to_calendar_date, month_name
from lakemart.operators.joins import join_star, lookup_join
from lakemart.operators.ordered import OrderedGroups, position
from lakemart.plans.retail import DATE_COLUMNS
from lakemart.sources.catalog import register_table
from lakemart.sources.frames import create_empty_df
from lakemart.sources.lake import Lake
from lakemart.sources.scratch import Scratch
from lakemart.sources.table import Table

# The gold tables of the star schema.
SALES_TABLE = "retail_sales"
PRODUCTS_TABLE = "retail_products"
CALENDAR_TABLE = "retail_calendar"

# The date dimension key for a null date. All other keys are yyyyMMdd integers, e.g. 20241231.
UNKNOWN_DATE_KEY = 0

_PRODUCT = "_product"


@dataclass(frozen=True)
class RetailStar:
    """The stored sales fact table and its two dimensions."""

    sales: DataFrame
    products: DataFrame
    calendar: DataFrame

    def joined(self) -> DataFrame:
        """Join each sale to its product attributes, order date and ship date."""
        dimensions = [(self.products, "product_key")]
        for name in DATE_COLUMNS:
            dates_df = self.calendar.select("date_key", "date").toDF(
                f"{name}_key", name
            )
            dimensions.append((dates_df, f"{name}_key"))
        return join_star(self.sales, dimensions)


def build_retail_star(
    lake: Lake, lines_df: DataFrame, file_order: Sequence[str]
) -> RetailStar:
    """Overwrite and register the gold tables. Materialize ``lines_df``, as it is read repeatedly.

    Each product takes its last non-null name in file order. Its surrogate key is stable across
    runs, even while it has no sales, and a null product ID gets a key like any other.
    """
    product_keys_df = _assign_product_keys(
        lake.table("state", "retail_product_keys"), lines_df
    )
    keyed_df = lookup_join(
        lines_df.withColumn(_PRODUCT, struct("product_id")), product_keys_df, [_PRODUCT]
    )
    name_order = when(isnotnull("product_name"), struct(*file_order))
    date_keys = {
        f"{name}_key": _to_date_key(to_calendar_date(name)) for name in DATE_COLUMNS
    }
    tables = {
        PRODUCTS_TABLE: keyed_df.groupBy("product_key", "product_id").agg(
            max_by("product_name", name_order).alias("product_name")
        ),
        CALENDAR_TABLE: _build_date_dimension(lines_df),
        SALES_TABLE: keyed_df.withColumns(date_keys).drop(
            _PRODUCT, "product_id", "product_name", *DATE_COLUMNS
        ),
    }
    for name, df in tables.items():
        lake.gold(name).replace(df)
    for name in tables:
        register_table(lake.gold(name), "gold", f"{name}_gold")
    return RetailStar(
        *(
            lake.gold(name).read()
            for name in (SALES_TABLE, PRODUCTS_TABLE, CALENDAR_TABLE)
        )
    )


def _assign_product_keys(table: Table, lines_df: DataFrame) -> DataFrame:
    """Assign surrogate keys to new products in product ID order, and return all keys."""
    products_df = lines_df.select(struct("product_id").alias(_PRODUCT)).distinct()
    schema = products_df.withColumn("product_key", lit(0).cast("bigint")).schema
    existing_keys_df = (
        table.read() if table.exists() else create_empty_df(table.spark, schema)
    )
    with Scratch(table.spark) as scratch:
        new_products_df = products_df.join(existing_keys_df, _PRODUCT, "left_anti")
        ordered_products = OrderedGroups.of(
            new_products_df, [], [_PRODUCT], scratch=scratch
        )
        surrogate_key = col("product_key") + (table.count() if table.exists() else 0)
        new_keys_df = (
            ordered_products.scan(product_key=position())
            .rows()
            .withColumn("product_key", surrogate_key)
        )
        table.replace(existing_keys_df.unionByName(new_keys_df))
    return table.read()


def _to_date_key(date_col: Column) -> Column:
    date_key = year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)
    return coalesce(date_key, lit(UNKNOWN_DATE_KEY))


def _build_date_dimension(lines_df: DataFrame) -> DataFrame:
    """Build one row per day spanning all order and ship dates, plus one row for a null date."""
    epoch_days = [unix_date(to_calendar_date(name)) for name in DATE_COLUMNS]
    min_day, max_day = lines_df.agg(
        F.min(least(*epoch_days)), F.max(greatest(*epoch_days))
    ).first()
    min_day, max_day = (0, -1) if min_day is None else (min_day, max_day)
    date_col = when(col("id") <= max_day, date_from_unix_date(col("id").cast("int")))
    dates_df = lines_df.sparkSession.range(min_day, max_day + 2).select(
        _to_date_key(date_col).alias("date_key"), date_col.alias("date")
    )
    return dates_df.withColumns(
        {**date_parts("date"), "month_name": month_name("date")}
    )
