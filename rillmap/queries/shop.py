"""Queries over the shop's orders and customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from rillmap.operators import orders
from rillmap.operators.relational import union_all
from rillmap.plans import shop
from rillmap.queries.common import AS_OF, create_scratch_schema
from rillmap.sources.landed import read_table, stream_table
from rillmap.sources.scratch import scratch_folder
from rillmap.streaming import orders as streams


def _orders_and_customers(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "shop_orders"), read_table(
        spark, folder, "shop_customers"
    )


def enriched_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return streamed orders enriched with customer name and country."""
    output = scratch_folder(spark, "enriched")
    customers = read_table(spark, folder, "shop_customers")
    streams.start_enriched_orders(
        stream_table(spark, folder, "shop_orders"), customers, output
    ).awaitTermination()
    return streams.read_enriched_orders(spark, output)


def order_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and total quantity of streamed orders per status and one-minute window."""
    output = scratch_folder(spark, "order_stats")
    streams.start_order_stats(
        stream_table(spark, folder, "shop_orders"), output
    ).awaitTermination()
    return streams.read_order_stats(spark, output)


def high_value_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return streamed orders with a price above 50."""
    output = scratch_folder(spark, "high_value")
    streams.start_high_value_orders(
        stream_table(spark, folder, "shop_orders"), output
    ).awaitTermination()
    return streams.read_high_value_orders(spark, output)


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and return the table of order totals per customer name and country."""
    schema = create_scratch_schema(spark)
    shop.rebuild_customer_order_summary(*_orders_and_customers(spark, folder), schema)
    return schema.read_table(spark, "customer_order_summary")


def joined_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and return the table of enriched orders joined to the per-minute statistics for their status."""
    schema = create_scratch_schema(spark)
    shop.rebuild_joined_orders(*_orders_and_customers(spark, folder), schema, AS_OF)
    return schema.read_table(spark, "joined_orders")


def top_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most expensive orders with their customers."""
    return orders.get_top_orders(*_orders_and_customers(spark, folder))


def mirror_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Mirror the shop tables into another schema and return each mirrored table's row count and column names."""
    schema = create_scratch_schema(spark)
    shop.mirror_tables(
        shop.build_shop_tables(*_orders_and_customers(spark, folder)), schema
    )
    mirrored_tables = {
        name: schema.read_table(spark, name) for name in shop.BUSINESS_COLUMNS
    }
    summaries = (
        table.agg(lit(name), count("*"), lit(",".join(table.columns)))
        for name, table in mirrored_tables.items()
    )
    return union_all(
        summary.toDF("table_name", "row_count", "column_names") for summary in summaries
    )
