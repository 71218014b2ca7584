"""Scheduled jobs that build the shop tables."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from rillmap.functions.times import timestamp_literal
from rillmap.operators import orders as order_queries
from rillmap.plans.report import Report
from rillmap.sources.tables import CatalogSchema

# Columns to mirror from each streamed table: everything except the record metadata.
BUSINESS_COLUMNS = {
    "orders_v2": (
        "order_id",
        "customer_id",
        "product_name",
        "quantity",
        "price",
        "order_status",
        "created_at",
    ),
    "customers_v2": (
        "customer_id",
        "customer_name AS name",
        "email",
        "country",
        "signup_date",
    ),
    "order_stats": (
        "order_status",
        "order_count",
        "total_quantity",
        "window_start",
        "window_end",
    ),
    "enriched_orders": ("*",),
}


def build_shop_tables(orders: DataFrame, customers: DataFrame) -> dict[str, DataFrame]:
    """Return the source DataFrame for each table in `BUSINESS_COLUMNS`."""
    return {
        "orders_v2": orders,
        "customers_v2": customers,
        "order_stats": order_queries.compute_order_stats(orders),
        "enriched_orders": order_queries.enrich_orders(orders, customers),
    }


def mirror_tables(
    sources: Mapping[str, DataFrame],
    destination: CatalogSchema,
    columns: Mapping[str, Sequence[str]] = BUSINESS_COLUMNS,
) -> Report:
    """Copy the given columns or expressions from each source into a native table and report the row counts."""
    report = Report("mirror")
    for table, expressions in columns.items():
        report.count(
            **{
                table: destination.replace_table(
                    table, sources[table].selectExpr(*expressions)
                )
            }
        )
    return report


def rebuild_customer_order_summary(
    orders: DataFrame, customers: DataFrame, destination: CatalogSchema
) -> Report:
    """Overwrite the `customer_order_summary` table, including its schema."""
    report = Report("customer_order_summary")
    report.count(
        rows=destination.replace_table(
            report.job, order_queries.summarize_customer_orders(orders, customers)
        )
    )
    return report


def rebuild_joined_orders(
    orders: DataFrame, customers: DataFrame, destination: CatalogSchema, as_of: datetime
) -> Report:
    """Overwrite the `joined_orders` table with enriched orders joined to the per-minute aggregates for their status."""
    report = Report("joined_orders")
    joined = order_queries.join_orders_with_status_stats(
        order_queries.enrich_orders(orders, customers),
        order_queries.compute_order_stats(orders),
    )
    report.count(
        rows=destination.replace_table(
            report.job, joined.withColumn("computed_at", timestamp_literal(as_of))
        )
    )
    return report
