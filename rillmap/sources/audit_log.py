"""Parse the platform audit log, which contains one CloudEvent per message."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, regexp_extract, when

from rillmap.functions.json_text import parse_json_strict
from rillmap.functions.text import filled, first_non_empty, null_to_empty
from rillmap.functions.times import parse_iso_timestamp
from rillmap.sources.documents import with_parsed_column

# Audit log methods that can change lineage, matched by exact name or by prefix.
_CHANGE_METHODS = (
    "kafka.CreateTopics",
    "kafka.DeleteTopics",
    "kafka.IncrementalAlterConfigs",
    "connect.CreateConnector",
    "connect.DeleteConnector",
    "connect.AlterConnector",
    "connect.PauseConnector",
    "connect.ResumeConnector",
)
_CHANGE_PREFIXES = ("ksql.", "io.confluent.flink.", "io.confluent.schema_registry.")

_PAYLOAD_SCHEMA = """STRUCT<id STRING, source STRING, time STRING,
    data STRUCT<methodName STRING, resourceName STRING, authenticationInfo STRUCT<principal STRING>>>"""


def classify_change_method(method: Column) -> Column:
    """Return the matching name or prefix pattern for a lineage-changing method, or null for any other method."""
    change_type = when(method.isin(*_CHANGE_METHODS), method)
    for prefix in _CHANGE_PREFIXES:
        change_type = change_type.when(method.startswith(prefix), f"{prefix}*")
    return change_type


def parse_audit_messages(messages: DataFrame) -> DataFrame:
    """Parse batch or streaming audit messages into flat rows, dropping those without a method or valid timestamp."""
    events = with_parsed_column(
        messages, "event", parse_json_strict("payload", _PAYLOAD_SCHEMA)
    )
    events = with_parsed_column(events, "event_time", parse_iso_timestamp("event.time"))
    method = col("event.data.methodName")
    resource_uri = first_non_empty("event.source", "event.data.resourceName")
    return events.filter(
        "event.data.methodName != '' AND event_time IS NOT NULL"
    ).select(
        "seq",
        null_to_empty("event.id").alias("event_id"),
        "event_time",
        method.alias("method_name"),
        null_to_empty("event.data.resourceName").alias("resource_name"),
        coalesce("event.data.authenticationInfo.principal", lit("unknown")).alias(
            "principal"
        ),
        filled(regexp_extract(resource_uri, "/environment=(env-[a-z0-9]+)", 1)).alias(
            "environment_id"
        ),
        filled(regexp_extract(resource_uri, "/kafka=(lkc-[a-z0-9]+)", 1)).alias(
            "cluster_id"
        ),
        isnotnull(classify_change_method(method)).alias("relevant"),
    )
