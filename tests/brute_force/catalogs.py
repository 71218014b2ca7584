"""Brute-force reference implementations based on catalog items and telemetry."""

import math
import re
from datetime import datetime, timedelta, timezone
from functools import cache

from tests.brute_force.estate import (
    AS_OF,
    DATA_EDGE_TYPES,
    Record,
    answers,
    compute_distances,
    coalesce,
    group_by_key,
    parse_timestamp,
    parse,
    record,
)
from tests.brute_force.graph import get_schema_fields

CATALOGS = {
    "UNITY_CATALOG": "unity",
    "AWS_GLUE": "glue",
    "GOOGLE_DATA_LINEAGE": "bigquery",
}
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
LOOKBACK_START = AS_OF - timedelta(hours=1)
METRICS = {
    "kafka_topic": (
        "io.confluent.kafka.server/",
        "received_bytes",
        "sent_bytes",
        "received_records",
        "sent_records",
    ),
    "connector": (
        "io.confluent.kafka.connect/",
        None,
        None,
        "received_records",
        "sent_records",
    ),
    "flink_job": (
        "io.confluent.flink/",
        None,
        None,
        "num_records_in",
        "num_records_out",
    ),
}


@cache
def last_answers(estate):
    return {(item.kind, item.item_name): item for item in estate.table("catalog_items")}


def description(estate, table):
    catalog = CATALOGS.get(table.catalog_type)
    item = last_answers(estate).get((f"{catalog}_table", table.qualified_name))
    return item and item.part(catalog)


def parse_bigint(value):
    return (
        int(value)
        if re.fullmatch(r"[+-]?\d+", str(value)) and -(2**63) <= int(value) < 2**63
        else None
    )


def compute_freshness(estate, table):
    def parse_catalog_timestamp(value):
        if parse_bigint(value) is None:
            return parse_timestamp(value)
        return (
            EPOCH + timedelta(milliseconds=parse_bigint(value))
            if 0 < parse_bigint(value) < 253402300800000
            else None
        )

    metadata = description(estate, table) or Record()
    num_rows = parse_bigint(metadata.num_rows)
    num_bytes = parse_bigint(metadata.num_bytes)
    timestamps = (
        metadata.last_modified_time,
        metadata.updated_at,
        metadata.update_time,
        metadata.create_time,
    )
    if modified_at := coalesce(*map(parse_catalog_timestamp, timestamps)):
        return num_rows, num_bytes, modified_at, modified_at >= LOOKBACK_START
    return (
        num_rows,
        num_bytes,
        None,
        None if (num_rows, num_bytes) == (None, None) else (num_rows or 0) > 0,
    )


@answers
def catalog_freshness(estate):
    return [
        (table.node_id, *compute_freshness(estate, table))
        for table in estate.of_type("catalog_table")
    ]


def lineage_entries(estate, direction):
    for item in estate.items("catalog_items", "table_lineage", named=False):
        for entry in item.part("lineage").each(direction):
            if all(parts := (entry.catalog_name, entry.schema_name, entry.table_name)):
                endpoints = item.item_name, ".".join(parts)
                yield *(
                    endpoints if direction == "downstreams" else endpoints[::-1]
                ), list(filter(None, entry.each("notebook_ids")))


@cache
def known_tables(estate):
    parents = group_by_key(
        (target, source) for source, target, _ in lineage_entries(estate, "downstreams")
    )
    frontier = {
        table.qualified_name: Record(table, hop=0)
        for table in reversed(estate.tables_of("UNITY_CATALOG"))
    }
    visited = {}
    while frontier:
        visited |= frontier
        candidate_parents = {
            name: [frontier[s] for s in sources if s in frontier]
            for name, sources in parents.items()
            if name not in visited
        }
        frontier = {}
        for name, candidates in candidate_parents.items():
            if parent := min(candidates, key=lambda table: table.node_id, default=None):
                node_id = f"databricks:uc_table:{parent.environment_id or ''}:{name}"
                frontier[name] = Record(
                    parent,
                    qualified_name=name,
                    node_id=node_id,
                    parent_id=parent.node_id,
                    hop=parent.hop + 1,
                )
    return {
        name: Record(table, parent_count=len(visited.keys() & parents[name]))
        for name, table in visited.items()
    }


@answers
def derived_tables(estate):
    columns = (
        "qualified_name",
        "node_id",
        "hop",
        "parent_id",
        "environment_id",
        "cluster_id",
        "parent_count",
    )
    return [
        tuple(map(table.get, columns))
        for table in known_tables(estate).values()
        if table.hop
    ]


@answers
def notebook_hops(estate):
    tables, notebook_edges, downstream_pairs, notebook_pairs = (
        known_tables(estate),
        set(),
        set(),
        set(),
    )
    for direction in ("upstreams", "downstreams"):
        for source, target, notebook_ids in lineage_entries(estate, direction):
            if source in tables and target in tables:
                pair = tables[source].node_id, tables[target].node_id
                downstream_pairs |= {pair} if direction == "downstreams" else set()
                for notebook_id in notebook_ids:
                    notebook = f"databricks:notebook:{tables[target].environment_id or ''}:{notebook_id}"
                    notebook_edges |= {
                        (pair[0], notebook, "consumes"),
                        (notebook, pair[1], "produces"),
                    }
                    notebook_pairs.add(pair)
    return notebook_edges | {
        (*pair, "transforms") for pair in downstream_pairs - notebook_pairs
    }


@answers
def catalog_query_lineage(estate):
    table_ids = {
        f"bigquery:{t.qualified_name}": t.node_id
        for t in reversed(estate.tables_of("GOOGLE_DATA_LINEAGE"))
    }
    links = group_by_key(
        (item.item_name, item.part("bq_link"))
        for item in estate.items("catalog_items", "link", named=False)
    )
    edges = set()
    for process in estate.items("catalog_items", "process", named=False):
        query = f"google:catalog_query:main:{process.item_name.split('/')[-1]}"
        for link in (
            link
            for name in process.part("bq_process").each("links")
            for link in links[name]
        ):
            if link.source_fqn in table_ids:
                edges.add((table_ids[link.source_fqn], query, "transforms", False))
                if link.target_fqn in table_ids:
                    edges.add((query, table_ids[link.target_fqn], "transforms", False))
                elif name := re.fullmatch(
                    r"bigquery:([^.]+\.[^.]+\.[^.]+)", link.target_fqn or ""
                ):
                    edges.add(
                        (
                            query,
                            f"google:google_table:main:{name[1]}",
                            "transforms",
                            True,
                        )
                    )
    return edges


@answers
def attach_metrics(estate):
    node_type_by_metric = {
        prefix + name: kind
        for kind, (prefix, *names) in METRICS.items()
        for name in names
        if name
    }
    recent_points = [
        p
        for p in estate.table("metric_points")
        if LOOKBACK_START <= p.ts < AS_OF and p.resource_key
    ]
    points_by_resource = group_by_key(
        ((node_type_by_metric.get(point.metric), point.resource_key), point)
        for point in recent_points
    )

    def get_metric_value(point):
        return (
            0.0
            if point.metric_value is None or math.isnan(point.metric_value)
            else point.metric_value
        )

    node_metrics = {}
    for node in estate.of_type(*METRICS):
        preferred_keys = {
            "kafka_topic": node.qualified_name.split(":")[-1],
            "connector": node.attrs.confluent_id,
        }
        prefix, *names = METRICS[node.node_type]
        for key in (
            node.display_name,
            preferred_keys.get(node.node_type, node.qualified_name),
        ):
            points = points_by_resource[node.node_type, key]
            max_cluster_id = max((point.cluster_id for point in points), default=None)
            cluster = (
                max_cluster_id if node.node_type == "flink_job" else node.cluster_id
            )
            if points := [point for point in points if point.cluster_id == cluster]:
                sums = [
                    name
                    and math.fsum(
                        get_metric_value(p) for p in points if p.metric == prefix + name
                    )
                    for name in names
                ]
                node_metrics[node.node_id] = (
                    *sums,
                    any(get_metric_value(point) > 0 for point in points),
                    1,
                )
    for edge in estate.edges:
        edge_pattern = (
            estate.nodes[edge.src_id].node_type,
            edge.edge_type,
            estate.nodes[edge.dst_id].node_type,
        )
        if edge_pattern == ("kafka_topic", "materializes", "tableflow_table"):
            node_metrics[edge.dst_id] = node_metrics.get(edge.src_id)
    return [
        (node, estate.nodes[node].node_type, *values)
        for node, values in node_metrics.items()
        if values
    ]


@answers
def consumer_lag(estate):
    memberships = [edge for edge in estate.edges if edge.edge_type == "member_of"]
    lags = group_by_key(
        (edge.src_id, parse_bigint(record(parse(edge.attributes)).max_lag) or 0)
        for edge in memberships
    )
    for group in estate.of_type("consumer_group"):
        total_lag = sum(lags[group.node_id])
        yield group.node_id, total_lag, total_lag > 0 or group.attrs.state in (
            "STABLE",
            "Stable",
        )


@answers
def enrich_graph(estate):
    derived = [table for table in known_tables(estate).values() if table.hop]
    endpoints = {
        endpoint
        for edge in notebook_hops(estate) + catalog_query_lineage(estate)
        for endpoint in edge[:2]
    }
    node_metrics = {row[0]: (row[6], row[4]) for row in attach_metrics(estate)}
    node_metrics |= {
        group: (is_active, None) for group, _, is_active in consumer_lag(estate)
    }
    for query in estate.of_type("ksqldb_query"):
        node_metrics[query.node_id] = (query.attrs.state or "").upper() in (
            "RUNNING",
            "ACTIVE",
        ), None
    for table in estate.of_type("catalog_table") + [
        table for table in derived if table.node_id not in estate.nodes
    ]:
        num_rows, _, _, is_active = compute_freshness(estate, table)
        node_metrics[table.node_id] = is_active, (
            None if num_rows is None else float(num_rows)
        )
    for node in {*estate.nodes, *endpoints, *(table.node_id for table in derived)}:
        yield node, node not in estate.nodes, *node_metrics.get(node, (None, None))


@answers
def stale_table_causes(estate):
    idle_nodes = {
        row[0] for row in attach_metrics(estate) if row[1] in METRICS and not row[6]
    }
    predecessors = estate.predecessors(DATA_EDGE_TYPES)
    for table, _, _, modified_at, is_active in catalog_freshness(estate):
        if is_active is False:
            idle_upstreams = [
                (hop, node)
                for node, hop in compute_distances(predecessors, [table], 10).items()
                if node in idle_nodes
            ]
            hop, nearest = min(idle_upstreams, default=(None, None))
            yield table, modified_at, len(
                idle_upstreams
            ), nearest, nearest and estate.nodes[nearest].node_type, hop


@answers
def unused_topics(estate):
    consumed_nodes = {
        *estate.successors({"consumes", "transforms", "materializes"}),
        *estate.predecessors({"member_of"}),
    }
    producers = estate.predecessors({"produces"})
    traffic = {
        row[0]: (row[2], row[4], "active" if row[6] else "idle")
        for row in attach_metrics(estate)
    }
    for topic in estate.of_type("kafka_topic"):
        if topic.node_id not in consumed_nodes:
            topic_metrics = traffic.get(topic.node_id, (None, None, "unmeasured"))
            yield topic.node_id, len(
                set(producers[topic.node_id])
            ), topic.attrs.role == "dlq", *topic_metrics


@answers
def schema_drift(estate):
    materializations = estate.successors({"materializes"})
    value_schema_edges = [
        e
        for e in estate.edges
        if e.edge_type == "has_schema" and record(parse(e.attributes)).role == "value"
    ]
    schemas = group_by_key(
        (edge.src_id, estate.nodes[edge.dst_id]) for edge in value_schema_edges
    )

    def get_materialized_tables(nodes, node_type):
        return {
            target
            for node in nodes
            for target in materializations[node]
            if estate.nodes[target].node_type == node_type
        }

    for topic in (node.node_id for node in estate.of_type("kafka_topic")):
        fields = {
            field.name.lower()
            for schema in schemas[topic]
            for field in get_schema_fields(schema)
            if field.name
        }
        for table in get_materialized_tables(
            get_materialized_tables([topic], "tableflow_table"), "catalog_table"
        ):
            catalog_columns = (
                description(estate, estate.nodes[table]) or Record()
            ).each("column_list")
            if fields and (
                columns := {
                    column.column_name.lower()
                    for column in catalog_columns
                    if column.column_name
                }
            ):
                for name in fields ^ columns:
                    yield topic, table, name, (
                        "missing_in_table" if name in fields else "missing_in_topic"
                    )
