"""Parse OpenLineage run events into flat rows and serialize them back to JSON.

An event row has `event_time`, `event_type`, `run_id`, `run_facets`, `job_namespace`, `job_name`,
`job_facets`, `producer`, and the arrays `inputs` and `outputs`. Facets have arbitrary keys and remain JSON strings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, transform, when

from rillmap.functions.json_text import (
    parse_json_strict,
    quote_json_string,
    json_object_from_raw,
)
from rillmap.functions.text import join_with_commas, format_template
from rillmap.functions.times import format_iso_timestamp, parse_iso_timestamp
from rillmap.sources.documents import with_parsed_column

EVENT_TYPES = ("START", "RUNNING", "COMPLETE", "FAIL", "ABORT")
EVENT_SCHEMA_URL = "https://openlineage.io/spec/2-0-2/OpenLineage.json#/$defs/RunEvent"

_DATASETS_TYPE = "ARRAY<STRUCT<namespace STRING, name STRING, facets STRING, inputFacets STRING, outputFacets STRING>>"
_PAYLOAD_SCHEMA = f"""STRUCT<eventTime STRING, eventType STRING, run STRUCT<runId STRING, facets STRING>,
    job STRUCT<namespace STRING, name STRING, facets STRING>, inputs {_DATASETS_TYPE}, outputs {_DATASETS_TYPE},
    producer STRING>"""

EVENT_LOG_SCHEMA = f"""seq BIGINT, received_at TIMESTAMP, event_time TIMESTAMP, event_type STRING, run_id STRING,
    run_facets STRING, job_namespace STRING, job_name STRING, job_facets STRING, inputs {_DATASETS_TYPE},
    outputs {_DATASETS_TYPE}, producer STRING"""


def validate_messages(messages: DataFrame) -> DataFrame:
    """Parse each message into event columns and add a `reject_reason`, which is null for valid events."""
    events = with_parsed_column(
        messages, "event", parse_json_strict("payload", _PAYLOAD_SCHEMA)
    )
    events = with_parsed_column(
        events, "event_time", parse_iso_timestamp("event.eventTime")
    ).selectExpr(
        "*",
        "event.eventType AS event_type",
        "event.run.runId AS run_id",
        "event.run.facets AS run_facets",
        "event.job.namespace AS job_namespace",
        "event.job.name AS job_name",
        "event.job.facets AS job_facets",
        "coalesce(event.inputs, array()) AS inputs",
        "coalesce(event.outputs, array()) AS outputs",
        "event.producer",
    )
    reject_reason = (
        when(isnull("event"), "bad_json")
        .when(isnull("event_time"), "bad_time")
        .when(isnull("event_type") | ~col("event_type").isin(*EVENT_TYPES), "bad_type")
        .when(isnull("run_id"), "bad_run")
        .when(expr("job_namespace IS NULL OR job_name IS NULL"), "bad_job")
        .when(
            expr(
                "exists(inputs || outputs, d -> d.namespace IS NULL OR d.name IS NULL)"
            ),
            "bad_dataset",
        )
    )
    return events.withColumn("reject_reason", reject_reason).drop("event")


def filter_accepted(validated_messages: DataFrame) -> DataFrame:
    """Return the events that passed validation."""
    return validated_messages.filter("reject_reason IS NULL").drop(
        "payload", "reject_reason"
    )


def filter_rejected(validated_messages: DataFrame) -> DataFrame:
    """Return the messages that failed validation, with their raw payload and reject reason."""
    return validated_messages.filter("reject_reason IS NOT NULL").select(
        "seq", "received_at", "payload", "reject_reason"
    )


def parse_valid_events(messages: DataFrame) -> DataFrame:
    """Parse raw messages and keep the valid events."""
    return filter_accepted(validate_messages(messages))


def serialize_event() -> Column:
    """Serialize an event row as a single line of OpenLineage JSON, omitting null fields."""
    return json_object_from_raw(
        eventTime=quote_json_string(format_iso_timestamp("event_time")),
        eventType=quote_json_string("event_type"),
        run=json_object_from_raw(
            runId=quote_json_string("run_id"), facets="run_facets"
        ),
        job=json_object_from_raw(
            namespace=quote_json_string("job_namespace"),
            name=quote_json_string("job_name"),
            facets="job_facets",
        ),
        inputs=_serialize_datasets("inputs"),
        outputs=_serialize_datasets("outputs"),
        producer=quote_json_string("producer"),
        schemaURL=quote_json_string(lit(EVENT_SCHEMA_URL)),
    )


def _serialize_datasets(column_name: str) -> Column:
    def serialize_dataset(dataset: Column) -> Column:
        facets = {
            name: dataset[name] for name in ("facets", "inputFacets", "outputFacets")
        }
        return json_object_from_raw(
            namespace=quote_json_string(dataset["namespace"]),
            name=quote_json_string(dataset["name"]),
            **facets,
        )

    return format_template(
        "[{datasets}]",
        datasets=join_with_commas(transform(column_name, serialize_dataset)),
    )
