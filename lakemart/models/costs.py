"""Order cost imputation, so that profit can be reported where the cost is missing.

The cost-to-revenue ratio is roughly constant for a given product. The model uses the median ratio
per product, which is robust to a few mistyped amounts. Estimates for products with few orders are
shrunk towards their category, and those for small categories towards the global median.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    when,
)

from lakemart.functions.measures import profit, total, zero_if_null
from lakemart.operators.joins import lookup_join
from lakemart.sources.scratch import Scratch

# Smoothing strength: the parent-level estimate counts as this many orders of the group.
_PRIOR_ORDERS = 1
_RANK_ACCURACY = 1000

# Grouping levels, from coarsest to finest.
_LEVELS = ("product_category", "product_id")


@dataclass(frozen=True)
class CostModel:
    """Cost-to-revenue ratios, both global and per group at each level."""

    COLUMNS = (*_LEVELS, "revenue", "cost")

    overall_share: float
    baseline_share: float
    shares: dict[str, DataFrame]

    @classmethod
    def fit(cls, orders: DataFrame, scratch: Scratch) -> "CostModel":
        """Fit the model on orders with positive revenue and a non-null cost."""
        training_df = orders.filter((col("revenue") > 0) & isnotnull("cost"))
        cost_ratio = col("cost").cast("double") / col("revenue").cast("double")
        median_ratio = percentile_approx(cost_ratio, 0.5, _RANK_ACCURACY)
        pooled_ratio = F.sum("cost").cast("double") / F.sum("revenue").cast("double")
        overall, baseline = training_df.agg(median_ratio, pooled_ratio).first()
        aggs = (median_ratio.alias("_group_share"), count("*").alias("_group_orders"))
        ratios = {
            level: scratch.store(training_df.groupBy(level).agg(*aggs))
            for level in _LEVELS
        }
        return cls(overall or 0.0, baseline or 0.0, ratios)

    def estimate(self, orders: DataFrame) -> DataFrame:
        """Add a non-negative ``estimated_cost`` to every order, even for unseen products."""
        weight = col("_group_orders") / (col("_group_orders") + _PRIOR_ORDERS)
        smoothed_ratio = weight * col("_group_share") + (1 - weight) * col("_share")
        with_ratio = orders.withColumn("_share", lit(self.overall_share))
        for level, ratios in self.shares.items():
            with_ratio = lookup_join(
                with_ratio, ratios, [level], profile=orders
            ).select(
                *orders.columns, coalesce(smoothed_ratio, "_share").alias("_share")
            )
        cost = greatest(col("revenue").cast("double") * col("_share"), lit(0.0))
        return with_ratio.withColumn("estimated_cost", cost).drop("_share")

    def errors(self, predictions: DataFrame) -> DataFrame:
        """Return one row with the total absolute error of the model and a single-ratio baseline."""

        def sum_absolute_error(estimate: Column) -> Column:
            return F.sum(F.abs(estimate - col("cost")))

        return predictions.agg(
            count("cost").alias("orders"),
            sum_absolute_error(col("estimated_cost")).alias("model_error"),
            sum_absolute_error(col("revenue") * self.baseline_share).alias(
                "baseline_error"
            ),
        )


def completed_profit(predictions: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Aggregate known profit, as in the marts, and estimated profit for orders missing a cost."""
    is_cost_missing = isnull("cost")
    imputed_profit = when(is_cost_missing, col("revenue") - col("estimated_cost"))
    return predictions.groupBy(*groups).agg(
        count("*").alias("order_count"),
        count_if(is_cost_missing).alias("uncosted_orders"),
        zero_if_null(total(profit("revenue", "cost"))).alias("known_profit"),
        zero_if_null(total(imputed_profit)).alias("estimated_extra_profit"),
    )
