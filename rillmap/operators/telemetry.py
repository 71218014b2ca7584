"""Compute throughput metrics from raw telemetry points."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    element_at,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    window,
)

from rillmap.functions.times import timestamp_literal

RESOURCE_KEY = ["cluster_id", "resource_type", "resource_key"]
COUNTERS = ("received_bytes", "sent_bytes", "received_records", "sent_records")

# Maps each platform throughput metric to the resource type that reports it and the counter it contributes to.
_METRICS = {
    "io.confluent.kafka.server/received_bytes": ("topic", "received_bytes"),
    "io.confluent.kafka.server/sent_bytes": ("topic", "sent_bytes"),
    "io.confluent.kafka.server/received_records": ("topic", "received_records"),
    "io.confluent.kafka.server/sent_records": ("topic", "sent_records"),
    "io.confluent.kafka.connect/received_records": ("connector", "received_records"),
    "io.confluent.kafka.connect/sent_records": ("connector", "sent_records"),
    "io.confluent.flink/num_records_in": ("flink", "received_records"),
    "io.confluent.flink/num_records_out": ("flink", "sent_records"),
}

# Quantiles have a relative rank error of at most 1/500; distinct counts have a standard error below 1%.
_QUANTILE_ACCURACY = 500
_HLL_LG_CONFIG_K = 14


def sum_points(points: DataFrame, *time_windows: Column) -> DataFrame:
    """Aggregate the four counters and the `active` flag by resource and optional window. Null and NaN count as 0."""
    resource_types, counters = zip(*_METRICS.values())
    index = array_position(lit(list(_METRICS)), col("metric")).cast("int")
    readings = points.filter(
        (col("resource_key") != "") & col("metric").isin(*_METRICS)
    ).withColumns(
        {
            "resource_type": element_at(lit(list(resource_types)), index),
            "counter": element_at(lit(list(counters)), index),
            "amount": expr("coalesce(nanvl(metric_value, 0), 0)"),
        }
    )
    sums = [
        expr(f"sum(IF(counter = '{counter}', amount, 0)) AS {counter}")
        for counter in COUNTERS
    ]
    return readings.groupBy(*RESOURCE_KEY, *time_windows).agg(
        *sums, expr("bool_or(amount > 0) AS active")
    )


def compute_throughput(
    points: DataFrame, as_of: datetime, lookback_hours: int = 1
) -> DataFrame:
    """Compute throughput per topic, connector and Flink statement over `[as_of - lookback_hours, as_of)`."""
    event_time = col("ts")
    return sum_points(
        points.filter(
            (event_time >= timestamp_literal(as_of - timedelta(hours=lookback_hours)))
            & (event_time < timestamp_literal(as_of))
        )
    )


def compute_hourly_throughput(points: DataFrame) -> DataFrame:
    """Compute throughput per resource and UTC hour, identified by `window_start`."""
    hourly_totals = sum_points(points, window("ts", "1 hour"))
    return hourly_totals.select(
        *RESOURCE_KEY, expr("window.start AS window_start"), *COUNTERS, "active"
    )


def throughput_profile(points: DataFrame) -> DataFrame:
    """Compute the point count, maximum, quantiles and distinct resource count per cluster and metric.

    Quantiles and the distinct count use mergeable sketches, avoiding a full sort of a high-volume cluster's points.
    """
    valid_points = points.filter(
        "resource_key != '' AND metric_value IS NOT NULL AND NOT isnan(metric_value)"
    )
    quantiles = percentile_approx("metric_value", [0.5, 0.95, 0.99], _QUANTILE_ACCURACY)
    return valid_points.groupBy("cluster_id", "metric").agg(
        count("*").alias("point_count"),
        F.max("metric_value").alias("max_value"),
        quantiles[0].alias("p50"),
        quantiles[1].alias("p95"),
        quantiles[2].alias("p99"),
        hll_sketch_estimate(hll_sketch_agg("resource_key", _HLL_LG_CONFIG_K)).alias(
            "resource_count"
        ),
    )
