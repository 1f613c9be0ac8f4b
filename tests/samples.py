"""Small sample tables shared across test modules. All names and amounts are synthetic."""

from pyspark.sql import DataFrame

from lakemart.reports.orders import StarSchema
from lakemart.sources.datasets import ACCOUNT_SCHEMA, SCHEMAS, TRANSACTION_SCHEMA
from tests.support import make_df


def make_sale_row(
    row_seq,
    order,
    client=1,
    day="2024-01-15",
    revenue=100,
    cost=60,
    *,
    product=10,
    minutes=2,
    status="completed",
    loaded="2024-06-01",
) -> tuple:
    return order, client, product, day, revenue, cost, minutes, status, loaded, row_seq


def transactions(spark, *rows: tuple) -> DataFrame:
    return make_df(spark, TRANSACTION_SCHEMA, *rows)


SALES = (
    make_sale_row(1, order=1, day="2024-01-01"),
    make_sale_row(2, order=1, day="2024-01-01", revenue=999),
    make_sale_row(
        3, 2, 1, "2024-01-20", 800, 799, product=99, minutes=4, status="Completed"
    ),
    make_sale_row(4, 3, 1, "2024-03-05", 0, 5, minutes=None, status=None),
    make_sale_row(5, 4, 2, "2024-04-30", 50, None, minutes=1),
    make_sale_row(6, 5, 7, "2024-02-01", -20, 10, minutes=3, status="pending"),
    make_sale_row(7, order=6, day="2024-02-02", revenue=None),
    make_sale_row(8, order=6, day="2024-02-02", revenue=70),
    make_sale_row(9, order=7, client=None, day="2024-02-03"),
    make_sale_row(10, order=8, day="2024-05-01"),
)


def make_star_schema(spark, facts: DataFrame | None = None) -> StarSchema:
    """Build a star schema with one product and two clients that share a name."""
    return StarSchema(
        transactions(spark, *SALES) if facts is None else facts,
        make_df(
            spark,
            SCHEMAS["dim_clients"],
            (1, "Acme", "Large", "North"),
            (2, "Acme", None, ""),
        ),
        make_df(spark, SCHEMAS["dim_products"], (10, "Desk", "Hardware")),
    )


def change(
    row_seq,
    account_id,
    changed_at,
    revenue=10,
    *,
    active=True,
    day="2024-01-01",
    arrived=None,
) -> tuple:
    return (
        account_id,
        "Ada",
        None,
        active,
        day,
        revenue,
        1,
        changed_at,
        arrived or changed_at or "2024-01-01",
        row_seq,
    )


def make_changes_df(spark, *rows: tuple) -> DataFrame:
    return make_df(spark, SCHEMAS["account_changes"], *rows)


def make_snapshot_df(spark, *account_ids: int) -> DataFrame:
    """Build a snapshot of active accounts, each with a revenue of 1."""
    rows = [
        change(0, account_id, "2023-12-01", revenue=1)[:8] for account_id in account_ids
    ]
    return make_df(spark, ACCOUNT_SCHEMA, *rows)
