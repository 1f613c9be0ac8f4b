"""Forecasting, estimation and segmentation. Models are trained on 2023 and evaluated on 2024."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lakemart.models.completion import CompletionModel
from lakemart.models.costs import CostModel, completed_profit
from lakemart.models.forecast import revenue_forecast
from lakemart.models.segments import cluster_clients
from lakemart.queries import inputs
from lakemart.queries.inputs import LAST_LOADED_MONTH, MART_PERIOD, TODAY
from lakemart.reports.clients import client_activity
from lakemart.reports.orders import order_mart, join_orders_with_dimension
from lakemart.sources.scratch import Scratch

log = logging.getLogger(__name__)


def _split_train_test(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_train = col("year") < TODAY.year
    return orders.filter(is_train), orders.filter(~is_train)


def client_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's revenue trend and forecast for the first month not yet loaded."""
    return revenue_forecast(inputs.orders(spark, data_dir), LAST_LOADED_MONTH)


def _estimate_costs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return cost estimates for all current-year orders, and the model's error metrics.

    The metrics cover only orders with positive revenue.
    """
    facts = inputs.transactions(spark, data_dir)
    products = inputs.products(spark, data_dir)
    enriched = join_orders_with_dimension(facts, products, "product_id", MART_PERIOD)
    scratch = Scratch(spark)
    orders = scratch.store(
        enriched.select("order_id", "year", "month", *CostModel.COLUMNS)
    )
    train_df, test_df = _split_train_test(orders)
    model = CostModel.fit(train_df, scratch)
    predictions = model.estimate(test_df)
    return predictions, model.errors(_filter_positive_revenue(predictions))


def _filter_positive_revenue(orders: DataFrame) -> DataFrame:
    return orders.filter(col("revenue") > 0)


def _score_completion(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return completion probabilities for current-year orders, and the model's error metrics."""
    mart = order_mart(inputs.read_star(spark, data_dir), MART_PERIOD)
    orders = Scratch(spark).store(
        mart.select("order_id", "year", *CompletionModel.COLUMNS)
    )
    train_df, test_df = _split_train_test(orders)
    model = CompletionModel.fit(train_df)
    predictions = model.score(test_df)
    return predictions, model.errors(predictions)


def missing_cost_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate costs for current-year orders with positive revenue and log the error metrics."""
    predictions, metrics = _estimate_costs(spark, data_dir)
    log.info("total absolute error of cost estimates: %s", metrics.first().asDict())
    return _filter_positive_revenue(predictions).select(
        "order_id", "revenue", "cost", "estimated_cost"
    )


def estimated_monthly_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current-year monthly profit, imputing missing order costs with model estimates."""
    predictions, _ = _estimate_costs(spark, data_dir)
    return completed_profit(predictions, ["year", "month"])


def order_completion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict completion probability for current-year orders and log model and baseline error."""
    predictions, metrics = _score_completion(spark, data_dir)
    log.info("mean squared error of completion scores: %s", metrics.first().asDict())
    return predictions.select("order_id", "is_completed", "completion_probability")


def model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current-year error metrics for the cost and completion models and their baselines."""
    _, cost_metrics = _estimate_costs(spark, data_dir)
    _, completion_metrics = _score_completion(spark, data_dir)
    return cost_metrics.select(lit("cost").alias("model"), "*").unionByName(
        completion_metrics.withColumn("model", lit("completion"))
    )


def client_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clients into five segments by order count, revenue and recency."""
    return cluster_clients(client_activity(inputs.orders(spark, data_dir), TODAY))
