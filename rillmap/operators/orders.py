"""Business queries over the shop's order and customer topics.

Both tables are append-only logs and are not deduplicated, so a customer with multiple records fans out its orders.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number, window

from rillmap.operators.skew import salted_left_join

HIGH_VALUE_PRICE = Decimal("50.00")
TOP_ORDER_PRICE = Decimal("100.00")

_CUSTOMER_COLUMNS = ["customer_name", "customer_country"]
_PURCHASE_COLUMNS = ["product_name", "quantity", "price", "order_status"]


def _select_customer_columns(customers: DataFrame) -> DataFrame:
    return customers.selectExpr(
        "customer_id", "customer_name", "country AS customer_country"
    )


def enrich_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join customer name and country onto orders: one row per matching record, or one with nulls if unmatched."""
    purchases = orders.select(
        "order_id", "customer_id", *_PURCHASE_COLUMNS, "created_at"
    )
    joined = salted_left_join(
        purchases, _select_customer_columns(customers), "customer_id"
    )
    return joined.select(
        "order_id", "customer_id", *_CUSTOMER_COLUMNS, *_PURCHASE_COLUMNS, "created_at"
    )


def compute_order_stats(orders: DataFrame) -> DataFrame:
    """Compute order count and total quantity per status and UTC minute of `row_time`. Supports batch and streaming."""
    grouped = orders.groupBy("order_status", window("row_time", "1 minute"))
    totals = grouped.agg(
        count("*").alias("order_count"), F.sum("quantity").alias("total_quantity")
    )
    return totals.selectExpr(
        "order_status",
        "window.start AS window_start",
        "window.end AS window_end",
        "order_count",
        "total_quantity",
    )


def filter_high_value_orders(
    orders: DataFrame, threshold: Decimal = HIGH_VALUE_PRICE
) -> DataFrame:
    """Return orders priced strictly above the threshold. Supports batch and streaming."""
    return orders.filter(col("price") > threshold).select(
        "order_id", "customer_id", *_PURCHASE_COLUMNS
    )


def summarize_customer_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute order totals per customer name and country. Revenue sums the price, not price times quantity.

    To avoid join fan-out, both sides are pre-aggregated by customer and totals are weighted by customer record count.
    """
    order_totals = orders.groupBy("customer_id").agg(
        count("*").alias("orders"),
        count("price").alias("prices"),
        F.sum("quantity").alias("quantity"),
        F.sum("price").alias("revenue"),
        F.max("created_at").alias("last_order_at"),
    )
    record_counts = (
        _select_customer_columns(customers)
        .groupBy("customer_id", *_CUSTOMER_COLUMNS)
        .agg(count("*").alias("records"))
    )
    return (
        order_totals.join(record_counts, "customer_id")
        .groupBy(_CUSTOMER_COLUMNS)
        .agg(
            expr("sum(orders * records) AS total_orders"),
            expr("sum(quantity * records) AS total_quantity"),
            expr("CAST(sum(revenue * records) AS DECIMAL(20, 2)) AS total_revenue"),
            expr(
                "try_divide(double(sum(revenue * records)), sum(prices * records)) AS avg_order_value"
            ),
            expr("max(last_order_at) AS last_order_at"),
        )
    )


def join_orders_with_status_stats(
    enriched_orders: DataFrame, stats: DataFrame
) -> DataFrame:
    """Join each enriched order to all per-minute stats for its status. Low cardinality makes every status a hot key."""
    status_stats = stats.selectExpr(
        "order_status",
        "order_count AS status_order_count",
        "total_quantity AS status_total_quantity",
    )
    joined = salted_left_join(
        enriched_orders.drop("created_at"), status_stats, "order_status"
    )
    return joined.select(
        "order_id",
        "customer_id",
        *_CUSTOMER_COLUMNS,
        *_PURCHASE_COLUMNS,
        "status_order_count",
        "status_total_quantity"
    )


def get_top_orders(
    orders: DataFrame,
    customers: DataFrame,
    top_n: int = 20,
    threshold: Decimal = TOP_ORDER_PRICE,
) -> DataFrame:
    """Return the highest-priced orders above the threshold with customer details, ranked from 1."""
    # An order can appear at most `top_n` times in the result, so only the first `top_n` records per customer matter.
    record_no = row_number().over(
        Window.partitionBy("customer_id").orderBy(*_CUSTOMER_COLUMNS)
    )
    records = (
        _select_customer_columns(customers)
        .withColumn("record_no", record_no)
        .filter(col("record_no") <= top_n)
    )
    joined = orders.filter(col("price") > threshold).join(records, "customer_id")
    order_by = [
        desc("price"),
        "order_id",
        *_CUSTOMER_COLUMNS,
        "product_name",
        "order_status",
        "created_at",
    ]
    rank_no = row_number().over(Window.orderBy(*order_by)).alias("rank_no")
    return (
        joined.orderBy(*order_by)
        .limit(top_n)
        .select(
            rank_no,
            "order_id",
            *_CUSTOMER_COLUMNS,
            "product_name",
            "price",
            "order_status",
            "created_at"
        )
    )
