"""Parse API pages fetched by the change poller. Each resource kind has its own response schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    get_json_object,
    isnotnull,
    lit,
    posexplode,
    transform,
    when,
)

from rillmap.functions.json_text import is_object, parse_json_strict, named_struct
from rillmap.functions.text import compact_array
from rillmap.sources.documents import with_parsed_column


def parse_pages(pages: DataFrame) -> DataFrame:
    """Replace each page's `body` with `entries`, an array of `(item_name, item_state)` structs in document order.

    The array is null if the HTTP status is not 200 or the body is not a valid JSON object or array.
    """
    kind = col("kind")
    entries = (
        when(kind == "topics", _parse_topics())
        .when(kind == "flink_statements", _parse_flink_statements())
        .when(kind == "ksqldb_queries", _parse_ksql_queries())
        .when(kind == "connectors", _parse_connectors())
    )
    has_valid_body = col("body").rlike(r"\A\s*[{\[]") & isnotnull(
        parse_json_strict("body", "STRING")
    )
    return with_parsed_column(
        pages,
        "entries",
        when(expr("http_status = 200") & has_valid_body, compact_array(entries)),
    ).drop("body")


def flatten_pages(pages: DataFrame) -> DataFrame:
    """Explode each page into one row per resource, with its 1-based position."""
    entries = parse_pages(pages).select("*", posexplode("entries"))
    return entries.selectExpr(
        "page_id",
        "pos + 1 AS position",
        "environment_id",
        "cluster_id",
        "kind",
        "polled_at",
        "col.*",
    )


def _parse_topics() -> Column:
    topics = from_json("body", "data ARRAY<STRUCT<topic_name STRING>>")["data"]
    return transform(
        topics,
        lambda topic: _build_entry(topic["topic_name"], lit(None).cast("string")),
    )


def _parse_flink_statements() -> Column:
    statements = from_json(
        "body", "data ARRAY<STRUCT<name STRING, status STRUCT<phase STRING>>>"
    )["data"]
    return transform(
        statements,
        lambda statement: _build_entry(statement["name"], statement["status"]["phase"]),
    )


def _parse_ksql_queries() -> Column:
    response = coalesce(get_json_object("body", "$[0]"), "body")
    queries = from_json(response, "queries ARRAY<STRUCT<id STRING, state STRING>>")[
        "queries"
    ]
    return transform(queries, lambda query: _build_entry(query["id"], query["state"]))


def _parse_connectors() -> Column:
    def parse_connector(map_entry: Column) -> Column:
        details = from_json(
            map_entry["value"], "status STRUCT<connector STRUCT<state STRING>>"
        )
        return _build_entry(map_entry["key"], details["status"]["connector"]["state"])

    map_entries = F.map_entries(from_json("body", "MAP<STRING, STRING>"))
    return transform(
        F.filter(map_entries, lambda map_entry: is_object(map_entry["value"])),
        parse_connector,
    )


def _build_entry(name: Column, state: Column) -> Column:
    return named_struct(item_name=name, item_state=state)
