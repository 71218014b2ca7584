"""Brute-force expected results for publishing lineage to catalogs."""

import re
from functools import cache

from tests.brute_force.catalogs import description
from tests.brute_force.estate import (
    AS_OF,
    Record,
    answers,
    to_compact_json,
    compute_distances,
    coalesce,
    group_by_key,
    parse,
    record,
)
from tests.brute_force.graph import topic_fields

EXCLUDED_NODE_TYPES = ("catalog_table", "catalog_query", "consumer_group", "schema")
ENTRY_KINDS = {
    "flink_job": ("flink", "flink", "sql phase compute_pool_id principal"),
    "connector": (
        "connector",
        "connect",
        "connector_class direction state tasks_max confluent_id",
    ),
    "ksqldb_query": ("ksqldb", "ksqldb", "sql state target_topic"),
    "consumer_group": (
        "consumer-group",
        "consumer-group",
        "state is_simple member_count",
    ),
}


@cache
def ancestries(estate):
    predecessors = estate.predecessors()
    return {
        table.node_id: compute_distances(predecessors, [table.node_id], 10)
        for table in estate.of_type("catalog_table")
    }


def ancestors(estate, table):
    return [
        Record(estate.nodes[node], hop=hop)
        for node, hop in ancestries(estate)[table.node_id].items()
        if hop
    ]


def chain(estate, table):
    steps = [
        node
        for node in ancestors(estate, table)
        if node.node_type not in EXCLUDED_NODE_TYPES
    ]
    for step in steps:
        step.update(
            kind=step.node_type.removeprefix("kafka_"),
            fields=topic_fields(estate, step),
        )
        if step.node_type in ("flink_job", "ksqldb_query"):
            step["sql"] = step.attrs.query or step.attrs.sql or None
        if step.node_type == "connector":
            step["connector_class"] = (
                step.attrs.get("connector.class") or step.attrs.connector_class or None
            )
    return sorted(steps, key=lambda step: (step.hop, step.qualified_name, step.node_id))


def encode_chain(estate, table, max_bytes=float("inf")):
    keys = (
        "hop",
        "kind",
        "qualified_name",
        "display_name",
        "sql",
        "connector_class",
        "schema_fields",
    )
    entries = []
    for step in chain(estate, table):
        field_items = [
            zip(("name", "type", "description"), field) for field in step.fields
        ]
        step["schema_fields"] = [
            {key: value for key, value in items if value is not None}
            for items in field_items
        ]
        entries.append({key: step[key] for key in keys if step.get(key)})
    step_count = next(
        count
        for count in range(len(entries), -1, -1)
        if len(to_compact_json(entries[:count]).encode()) <= max_bytes
    )
    return to_compact_json(entries[:step_count]), step_count, step_count < len(entries)


@answers
def upstream_chain(estate):
    columns = (
        "node_id",
        "hop",
        "kind",
        "qualified_name",
        "display_name",
        "sql",
        "connector_class",
    )
    for table in estate.of_type("catalog_table"):
        for position, step in enumerate(chain(estate, table), 1):
            yield table.node_id, position, *map(step.get, columns), len(step.fields)


@answers
def chain_json(estate):
    return [
        (table.node_id, *encode_chain(estate, table, 3072))
        for table in estate.of_type("catalog_table")
    ]


def format_step_note(step):
    if step.sql:
        sql = step.sql.replace("\n", " ").strip()
        return f" [SQL: {sql[:77]}...]" if sql[80:] else f" [SQL: {sql}]"
    note = step.connector_class or (step.fields and f"{len(step.fields)} columns")
    return f" [{note}]" if note else ""


@answers
def chain_summary(estate):
    for table in estate.of_type("catalog_table"):
        steps = sorted(chain(estate, table), key=lambda step: -step.hop)
        lines = "".join(
            f"{'  ' * (steps[0].hop - step.hop)}- {step.kind}: {step.qualified_name or step.display_name}{format_step_note(step)}\n"
            for step in steps
        )
        yield table.node_id, lines and f"Upstream lineage:\n{lines}  → {table.display_name or table.qualified_name}"


def targets(estate, catalog_type, system):
    return [
        table
        for table in estate.tables_of(catalog_type)
        if table.system_type == system and ancestors(estate, table)
    ]


def build_lineage_properties(estate, table, max_bytes):
    def join_source_names(node_type, column):
        sources = sorted(
            (node.hop, node[column])
            for node in ancestors(estate, table)
            if node.node_type == node_type
        )
        return ",".join(name for _, name in sources)

    encoded_chain, step_count, is_truncated = encode_chain(estate, table, max_bytes)
    properties = {
        "source_topics": join_source_names("kafka_topic", "qualified_name"),
        "source_connectors": join_source_names("connector", "display_name"),
        "upstream_chain": encoded_chain if step_count or is_truncated else None,
        "upstream_truncated": "true" if is_truncated else None,
        "pipeline_type": "tableflow",
        "last_synced": "2025-03-10T00:00:00+00:00",
        "environment_id": table.environment_id or "",
        "cluster_id": table.cluster_id or "",
    }
    return {
        f"lineage.{key}": value
        for key, value in properties.items()
        if value is not None
    }


@answers
def table_properties(estate):
    for table in targets(estate, "UNITY_CATALOG", "databricks"):
        yield from (
            (table.node_id, key, value)
            for key, value in build_lineage_properties(estate, table, 3072).items()
            if value
        )


@answers
def publish_glue_lineage(estate):
    for table in targets(estate, "AWS_GLUE", "aws"):
        if (metadata := description(estate, table)) is not None:
            merged = record(parse(metadata.parameters)) | build_lineage_properties(
                estate, table, 65536
            )
            yield from (
                (table.node_id, key, value)
                for key, value in merged.items()
                if value is not None
            )


@answers
def publish_unity_lineage(estate):
    out_edges = group_by_key(
        (edge.src_id, (edge.dst_id, edge.edge_type)) for edge in estate.edges
    )
    for table in targets(estate, "UNITY_CATALOG", "databricks"):
        hops, encoded_chain = (
            ancestries(estate)[table.node_id],
            encode_chain(estate, table)[0],
        )
        scope = table.environment_id or "", table.cluster_id or ""
        for node in ancestors(estate, table):
            _, edge_type = min(
                edge
                for edge in out_edges[node.node_id]
                if hops.get(edge[0]) == node.hop - 1
            )
            source = node.node_type, node.qualified_name, node.system_type, edge_type
            yield table.node_id, node.node_id, table.qualified_name, *source, *scope, node.hop, "", encoded_chain, AS_OF


def quote_identifier(name):
    return f"`{name}`" if re.search("[. ]", name) else name


@answers
def catalog_entries(estate):
    for node in estate.of_type("kafka_topic", *ENTRY_KINDS):
        scope = (
            node.environment_id if node.node_type == "flink_job" else node.cluster_id
        )
        name = node.qualified_name
        entry_id = f"{scope}-{name}"
        prefix = "kafka"
        aspects = ["fields"] if topic_fields(estate, node) else []
        if node.node_type in ENTRY_KINDS:
            label, fqn_label, keys = ENTRY_KINDS[node.node_type]
            entry_id = f"{label}-{entry_id}"
            prefix = f"custom:confluent-{fqn_label}"
            aspects = [
                key for key in keys.split() if node.attrs.get(key) not in (None, "")
            ]
        if scope and name:
            sanitized_id = re.sub("[^A-Za-z0-9._-]", "_", entry_id).lower()[:200]
            yield node.node_id, node.node_type, sanitized_id, f"{prefix}:{scope}.{quote_identifier(name)}", ",".join(
                aspects
            )


@answers
def publish_datazone_lineage(estate):
    for topic in (
        node
        for node in estate.of_type("kafka_topic")
        if node.cluster_id and node.qualified_name
    ):
        fields = topic_fields(estate, topic)
        text = f"Kafka topic on {topic.cluster_id}.\nEnvironment: {topic.environment_id or '-'}."
        text += "\n\nSchema fields:" if fields else ""
        for name, data_type, doc in fields:
            text += f"\n  - {coalesce(name, '?')}: {coalesce(data_type, '?')}" + (
                f" — {doc}" if doc else ""
            )
        external_id = (
            f"kafka:{topic.cluster_id}.{quote_identifier(topic.qualified_name)}"
        )
        yield topic.node_id, external_id, topic.display_name or topic.qualified_name, len(
            fields
        ), text[
            :2000
        ]
