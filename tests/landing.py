"""Builders for small test input tables. All names, addresses and payloads are synthetic."""

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rillmap import Graph
from rillmap.sources.landed import SCHEMAS, table_path

AS_OF = datetime(2025, 3, 10, tzinfo=timezone.utc)


def timestamp_at(seconds):
    return AS_OF + timedelta(seconds=seconds)


def make_arrow_table(name, rows):
    """Build an Arrow table with the schema of the named landing table.

    `seq`, `file_id` and `page_id` are generated in row order unless provided. Other missing columns are null.
    """
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    id_columns = {"seq", "file_id", "page_id"}
    return pa.Table.from_pylist(
        [dict.fromkeys(id_columns, 10 * n) | row for n, row in enumerate(rows, 1)],
        schema,
    )


def write_landing_tables(landing_dir, **tables):
    """Append one Parquet file to each given table in the landing directory."""
    for name, rows in tables.items():
        path = Path(table_path(landing_dir, name))
        path.mkdir(parents=True, exist_ok=True)
        table = rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows)
        pq.write_table(table, path / f"part-{len(list(path.iterdir()))}.parquet")
    return str(landing_dir)


def table(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_graph(spark, nodes, edges):
    return Graph(table(spark, "graph_nodes", nodes), table(spark, "graph_edges", edges))


def to_json_text(value):
    return value if value is None or isinstance(value, str) else json.dumps(value)


def node(node_id, node_type="kafka_topic", attributes="{}", **columns):
    name = node_id.split(":")[-1]
    return {
        "node_id": node_id,
        "system_type": "confluent",
        "node_type": node_type,
        "qualified_name": name,
        "display_name": name,
        "environment_id": "env-core",
        "cluster_id": "lkc-core1",
        "attributes": to_json_text(attributes),
        "tags": [],
        "first_seen": timestamp_at(-500.000001),
        "last_seen": timestamp_at(-100),
    } | columns


def catalog_table(node_id, catalog_type, name, **columns):
    system = {"UNITY_CATALOG": "databricks", "AWS_GLUE": "aws"}.get(
        catalog_type, "google"
    )
    return (
        node(
            node_id,
            "catalog_table",
            system_type=system,
            catalog_type=catalog_type,
            qualified_name=name,
        )
        | columns
    )


def make_edge(src_id, dst_id, edge_type="transforms", attributes="{}", confidence=1.0):
    edge_key = {"src_id": src_id, "dst_id": dst_id, "edge_type": edge_type}
    return edge_key | {
        "confidence": confidence,
        "attributes": to_json_text(attributes),
        "first_seen": timestamp_at(-400),
        "last_seen": timestamp_at(-1),
    }


def make_crawl_item(
    kind, name, state=None, environment_id="env-a", cluster_id="lkc-1", **details
):
    scope = {"environment_id": environment_id, "cluster_id": cluster_id}
    return {"kind": kind, "item_name": name, "item_state": state} | scope | details


def make_connector(name, config, declared_type=None, resource_id=None, **columns):
    details = {
        "declared_type": declared_type,
        "resource_id": resource_id,
        "config": to_json_text(config),
    }
    return make_crawl_item("connector", name, connector=details, **columns)


def make_flink_statement(name, sql, state="RUNNING", **columns):
    return make_crawl_item(
        "flink_statement",
        name,
        state,
        cluster_id=None,
        sql_job={"sql_text": sql},
        **columns,
    )


def make_ksql_query(name, sql, sink_topics=None, **columns):
    return make_crawl_item(
        "ksql_query",
        name,
        sql_job={"sql_text": sql, "sink_topics": sink_topics},
        **columns,
    )


def schema_version(subject, version, schema, schema_type=None):
    details = {
        "version": version,
        "schema_type": schema_type,
        "schema_text": to_json_text(schema),
    }
    return make_crawl_item("schema_version", subject, cluster_id=None, subject=details)


def make_avro_schema(**field_types):
    return {
        "type": "record",
        "fields": [
            {"name": name, "type": avro_type} for name, avro_type in field_types.items()
        ],
    }


def make_catalog_item(kind, name, **details):
    return {"kind": kind, "item_name": name} | details


def make_table_link(name, notebook_ids=None, job_ids=None):
    name_parts = dict(
        zip(("catalog_name", "schema_name", "table_name"), name.split("."))
    )
    return name_parts | {"notebook_ids": notebook_ids, "job_ids": job_ids}


def make_file_node(node_id, node_type="kafka_topic", **overrides):
    names = {"qualified_name": node_id, "display_name": node_id}
    return (
        {"node_id": node_id, "system": "confluent", "node_type": node_type}
        | names
        | overrides
    )


def make_file_edge(src_id, dst_id, edge_type="transforms", **overrides):
    return {"src_id": src_id, "dst_id": dst_id, "edge_type": edge_type} | overrides


def make_graph_file(graph_id, body):
    return {
        "graph_id": graph_id,
        "uploaded_at": timestamp_at(-50),
        "body": to_json_text(body),
    }


def message(payload):
    return {"received_at": AS_OF, "payload": to_json_text(payload)}


def make_lineage_entity(identifier, **facets):
    namespace, name = identifier.split(" ")
    return {"namespace": namespace, "name": name} | (
        {"facets": facets} if facets else {}
    )


def make_run_event(
    job,
    inputs=(),
    outputs=(),
    time="2025-03-05T10:00:00Z",
    state="COMPLETE",
    run_id="run-1",
):
    def to_entities(*values):
        return [
            make_lineage_entity(value) if isinstance(value, str) else value
            for value in values
        ]

    envelope = {
        "eventTime": time,
        "eventType": state,
        "run": {"runId": run_id},
        "job": to_entities(job)[0],
    }
    return message(
        envelope | {"inputs": to_entities(*inputs), "outputs": to_entities(*outputs)}
    )


def make_audit_message(
    seconds, environment="env-a", method="kafka.CreateTopics", topic="t", **overrides
):
    source = f"crn://cloud.example/environment={environment}/kafka=lkc-1"
    data = {"methodName": method, "resourceName": f"{source}/topic={topic}"}
    return message(
        {"source": source, "time": timestamp_at(seconds).isoformat(), "data": data}
        | overrides
    )


def make_poll_page(
    seconds,
    body,
    kind="topics",
    environment_id="env-a",
    cluster_id="lkc-1",
    http_status=200,
):
    poll = {
        "environment_id": environment_id,
        "cluster_id": cluster_id,
        "kind": kind,
        "polled_at": timestamp_at(seconds),
    }
    return poll | {"http_status": http_status, "body": to_json_text(body)}


def make_topic_list(*names):
    return {"data": [{"topic_name": name} for name in names]}


def make_metric_point(
    key,
    value,
    metric="kafka.server/received_records",
    seconds=-60,
    cluster_id="lkc-core1",
):
    resource = {"resource_key": key, "cluster_id": cluster_id}
    return resource | {
        "metric": f"io.confluent.{metric}",
        "ts": timestamp_at(seconds),
        "metric_value": value,
    }
