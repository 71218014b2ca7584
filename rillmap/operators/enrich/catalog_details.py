"""Normalize Unity, Glue and BigQuery table metadata to a common schema."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    get,
    isnotnull,
    transform,
    when,
)

from rillmap.functions.json_text import (
    json_object,
    json_to_map,
    map_to_json,
    patch_json_object,
    json_object_from_raw,
)
from rillmap.functions.times import timestamp_literal, parse_epoch_millis_or_instant
from rillmap.model import GLUE, GOOGLE, UNITY
from rillmap.operators.graph.selection import filter_catalog_tables
from rillmap.operators.relational import get_latest_by_key

# Candidate fields for a table's last-modified time, in priority order.
_MODIFIED_TIME_FIELDS = (
    "last_modified_time",
    "updated_at",
    "update_time",
    "create_time",
)


def _answers(catalog_items: DataFrame) -> DataFrame:
    def case_by_catalog(name: str, unity: str, glue: str, bigquery: str) -> str:
        return f"CASE kind WHEN 'unity_table' THEN {unity} WHEN 'glue_table' THEN {glue} ELSE {bigquery} END AS {name}"

    def select_catalog_fields(catalog: str, *names: str) -> list[str]:
        return [
            f"IF(kind = '{catalog}_table', {catalog}.{name}, NULL) AS {name}"
            for name in names
        ]

    return catalog_items.filter(
        "kind IN ('unity_table', 'glue_table', 'bigquery_table')"
    ).selectExpr(
        "seq",
        "item_name AS qualified_name",
        case_by_catalog("catalog_type", f"'{UNITY}'", f"'{GLUE}'", f"'{GOOGLE}'"),
        case_by_catalog("owner", "unity.owner", "glue.owner", "NULL"),
        case_by_catalog(
            "table_type", "unity.table_type", "glue.table_type", "bigquery.table_type"
        ),
        case_by_catalog(
            "storage_location",
            "unity.storage_location",
            "glue.storage_location",
            "NULL",
        ),
        case_by_catalog(
            "column_list",
            "unity.column_list",
            "glue.column_list",
            "bigquery.column_list",
        ),
        *select_catalog_fields("unity", "updated_at"),
        *select_catalog_fields(
            "glue", "partition_keys", "parameters", "create_time", "update_time"
        ),
        *select_catalog_fields(
            "bigquery", "num_rows", "num_bytes", "last_modified_time"
        ),
    )


def with_catalog_details(
    tables: DataFrame, catalog_items: DataFrame, *detail_cols: str
) -> DataFrame:
    """Left-join the requested columns from each table's latest catalog record and add a `matched` flag.

    Missing values are not filled from earlier records.
    """
    join_keys = ["catalog_type", "qualified_name"]
    latest_records = get_latest_by_key(
        _answers(catalog_items).select(*join_keys, "seq", *detail_cols),
        join_keys,
        "seq",
    )
    return (
        tables.join(latest_records, join_keys, "left")
        .withColumn("matched", isnotnull("seq"))
        .drop("seq")
    )


def build_metadata_patches(nodes: DataFrame, catalog_items: DataFrame) -> DataFrame:
    """Return `(node_id, patch)` with the attributes to set on each table that has a matching catalog record."""
    passthrough_cols = (
        "owner",
        "table_type",
        "storage_location",
        "partition_keys",
        "num_rows",
        "num_bytes",
        *_MODIFIED_TIME_FIELDS,
    )
    table_details = with_catalog_details(
        filter_catalog_tables(nodes),
        catalog_items,
        *passthrough_cols,
        "column_list",
        "parameters",
    )
    column_struct = "struct(c.column_name AS name, c.data_type AS type, c.description)"
    patch = json_object(
        **{name: name for name in passthrough_cols},
        columns=expr(f"transform(array_compact(column_list), c -> {column_struct})"),
    )
    parameters = when(
        isnotnull("parameters"),
        json_object_from_raw(parameters=map_to_json(json_to_map("parameters"))),
    )
    return table_details.filter("matched").select(
        "node_id", patch_json_object(patch, parameters).alias("patch")
    )


def compute_catalog_freshness(
    nodes: DataFrame, catalog_items: DataFrame, as_of: datetime, lookback_hours: int = 1
) -> DataFrame:
    """Return `(node_id, row_count, byte_count, modified_at, active)` for each catalog table.

    A table is active if it was modified within the lookback window or, when it has no timestamp, if it has rows.
    `active` is null when the timestamp, row count and byte count are all missing.
    """
    table_details = with_catalog_details(
        filter_catalog_tables(nodes),
        catalog_items,
        "num_rows",
        "num_bytes",
        *_MODIFIED_TIME_FIELDS,
    )
    timestamps = transform(
        array(*(col(name).cast("string") for name in _MODIFIED_TIME_FIELDS)),
        parse_epoch_millis_or_instant,
    )
    table_stats = table_details.select(
        "node_id",
        expr("try_cast(num_rows AS BIGINT) AS row_count"),
        expr("try_cast(num_bytes AS BIGINT) AS byte_count"),
        get(array_compact(timestamps), 0).alias("modified_at"),
    )
    is_fresh = col("modified_at") >= timestamp_literal(
        as_of - timedelta(hours=lookback_hours)
    )
    has_rows = expr("coalesce(row_count > 0, IF(byte_count IS NULL, NULL, false))")
    return table_stats.withColumn("active", coalesce(is_fresh, has_rows))
