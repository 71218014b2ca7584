"""Streaming jobs for shop orders."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillmap.operators.orders import (
    HIGH_VALUE_PRICE,
    enrich_orders,
    filter_high_value_orders,
    compute_order_stats,
)
from rillmap.sources.tables import read_or_empty
from rillmap.streaming.sinks import append_batch, start_appending, start_batches

_PURCHASE_DDL = (
    "product_name STRING, quantity INT, price DECIMAL(10, 2), order_status STRING"
)


def start_enriched_orders(
    orders: DataFrame, customers: DataFrame, folder: str, every: timedelta | None = None
) -> StreamingQuery:
    """Start a query that appends orders joined to a static customer table. Skewed keys are detected per batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(enrich_orders(batch_df, customers), f"{folder}/orders", batch_id)

    return start_batches(orders, process_batch, folder, every)


def read_enriched_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Read the orders written by `start_enriched_orders`."""
    schema = f"""order_id STRING, customer_id STRING, customer_name STRING, customer_country STRING, {_PURCHASE_DDL},
        created_at TIMESTAMP"""
    return read_or_empty(spark, f"{folder}/orders", schema).drop("batch_id")


def start_high_value_orders(
    orders: DataFrame,
    folder: str,
    threshold: Decimal = HIGH_VALUE_PRICE,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that appends orders priced above the threshold."""
    return start_appending(
        filter_high_value_orders(orders, threshold), folder, "orders", every
    )


def read_high_value_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Read the orders written by `start_high_value_orders`."""
    return read_or_empty(
        spark,
        f"{folder}/orders",
        f"order_id STRING, customer_id STRING, {_PURCHASE_DDL}",
    )


def start_order_stats(
    orders: DataFrame, folder: str, every: timedelta | None = None
) -> StreamingQuery:
    """Start a stateless query that appends per-batch totals by status and minute. Late orders are never dropped."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(compute_order_stats(batch_df), f"{folder}/stats", batch_id)

    return start_batches(orders, process_batch, folder, every)


def read_order_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the per-batch totals written by `start_order_stats` into one row per status and minute."""
    schema = """order_status STRING, window_start TIMESTAMP, window_end TIMESTAMP, order_count BIGINT,
        total_quantity BIGINT"""
    grouped = read_or_empty(spark, f"{folder}/stats", schema).groupBy(
        "order_status", "window_start", "window_end"
    )
    return grouped.agg(
        F.sum("order_count").alias("order_count"),
        F.sum("total_quantity").alias("total_quantity"),
    )
