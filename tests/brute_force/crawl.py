"""Brute-force reference implementations for lineage extraction from crawl items."""

import re
from collections import Counter
from functools import cache
from itertools import pairwise

from tests.brute_force.estate import (
    AS_OF,
    answers,
    to_compact_json,
    compute_distances,
    coalesce,
    group_by_key,
    nulls_first_key,
    parse,
    record,
)

SOURCE_MARKERS = "debezium postgressource mysqlsource sqlserversource mongodbsource oraclesource jdbcsource .source."
SINK_MARKERS = "s3sink gcssink bigquerysink bigquerystoragesink elasticsearchsink jdbcsink snowflakesink .sink."
SQL_KEYWORDS = "select where group having order limit values set tumble hop cumulate session".split()
QUOTED_IDENTIFIER_PATTERN = r"""(?:`[^`]*`|"[^"]*")"""
TABLE_NAME_PATTERN = (
    rf"({QUOTED_IDENTIFIER_PATTERN}(?:\.{QUOTED_IDENTIFIER_PATTERN})*|[^\s;,)]+)"
)
CREATE_TABLE_PATTERN = (
    rf"\bcreate\s+table\s+(?:if\s+not\s+exists\s+)?{TABLE_NAME_PATTERN}"
)
CTAS_PATTERN = rf"{CREATE_TABLE_PATTERN}\s+(?:with\s*\([^)]*\)\s*)?as\b"
TABLE_TYPES = {
    "uc_table": "UNITY_CATALOG",
    "glue_table": "AWS_GLUE",
    "google_table": "GOOGLE_DATA_LINEAGE",
}


def get_crawl_items(estate, kind, named=True):
    return estate.items("crawl_items", kind, named)


def build_node_id(item, node_type, name=None):
    return (
        f"confluent:{node_type}:{item.environment_id}:{coalesce(name, item.item_name)}"
    )


def user_topics(estate):
    return [
        item
        for item in get_crawl_items(estate, "topic")
        if not item.item_name.startswith(("_", "confluent"))
    ]


@answers
def consumer_memberships(estate):
    topic_keys = {
        (t.environment_id, t.cluster_id, t.item_name)
        for t in user_topics(estate)
        if t.cluster_id is not None
    }
    memberships = {}
    for group in get_crawl_items(estate, "consumer_group"):
        scope_ids, details = (group.environment_id, group.cluster_id), group.part(
            "consumer"
        )
        lags = group_by_key(
            (lag.topic_name, lag.lag or 0) for lag in details.each("lags")
        )
        max_lags = {
            topic: max(values)
            for topic, values in lags.items()
            if (*scope_ids, topic) in topic_keys
        }
        offset_topics = {
            topic: None
            for topic in details.each("offset_topics")
            if (*scope_ids, topic) in topic_keys
        }
        for topic, lag in (max_lags or offset_topics).items():
            memberships[
                build_node_id(group, "consumer_group"),
                build_node_id(group, "kafka_topic", topic),
            ] = lag
    return [(*key, lag) for key, lag in memberships.items()]


@cache
def connectors(estate):
    parsed_connectors = []
    for item in get_crawl_items(estate, "connector"):
        config = record(parse(item.part("connector").config))
        class_name = config.get("connector.class") or ""
        inferred_directions = [
            direction
            for direction, markers in (
                ("source", SOURCE_MARKERS),
                ("sink", SINK_MARKERS),
            )
            if class_name.lower().endswith(direction)
            or any(marker in class_name.lower() for marker in markers.split())
        ]
        declared_directions = {item.part("connector").declared_type} & {
            "source",
            "sink",
        }
        raw_topics = (
            config.topics or config.get("kafka.topic") or config.topic or ""
        ).split(",")
        project = (config.project or "").strip()
        dataset = (
            (config.defaultDataset or config.dataset or config.datasets or "")
            .split(",")[0]
            .strip()
        )
        warehouse = (
            f"{project}.{dataset}"
            if "bigquery" in class_name.lower() and project and dataset
            else None
        )
        metadata = {
            "node_id": build_node_id(item, "connector"),
            "class_name": class_name,
            "direction": [*declared_directions, *inferred_directions, "unknown"][0],
            "topics": [topic.strip() for topic in raw_topics if topic.strip()],
            "warehouse": warehouse,
            "outside": (
                None if warehouse else [*get_external_addresses(config), class_name][0]
            ),
        }
        parsed_connectors.append(record({**item, **metadata}))
    return parsed_connectors


def get_external_addresses(config):
    host = coalesce(config.get("connection.host"), config.get("database.hostname"))
    database = coalesce(
        config.get("db.name"), config.get("database.dbname"), config.database
    )
    snowflake_database = config.get("snowflake.database.name")
    candidates = [
        ("s3://{}/", config.get("s3.bucket.name")),
        ("gs://{}/", config.get("gcs.bucket.name")),
        ("{}/{}", host, database),
        ("{}", database),
        (
            "{}.{}",
            config.project,
            coalesce(config.defaultDataset, config.dataset, config.datasets),
        ),
        ("snowflake://{}/{}", snowflake_database, config.get("snowflake.schema.name")),
        ("snowflake://{}", snowflake_database),
        ("{}", config.get("connection.url")),
    ]
    return [template.format(*values) for template, *values in candidates if all(values)]


@answers
def classify_connectors(estate):
    latest_by_id = {c.node_id: c for c in connectors(estate)}
    return [
        (c.node_id, c.class_name, c.direction, ",".join(c.topics), c.item_state or "")
        for c in latest_by_id.values()
    ]


@answers
def external_datasets(estate):
    latest_by_dataset = {
        build_node_id(c, "external_dataset", c.outside): c
        for c in connectors(estate)
        if c.outside is not None
    }
    return [
        (node_id, c.outside, c.item_name, c.class_name)
        for node_id, c in latest_by_dataset.items()
    ]


@answers
def connector_lineage(estate):
    data_edges, dlq_edges = set(), set()
    for c in connectors(estate):
        topics = [build_node_id(c, "kafka_topic", topic) for topic in c.topics]
        datasets = (
            []
            if c.outside is None
            else [build_node_id(c, "external_dataset", c.outside)]
        )
        if c.direction == "source":
            data_edges |= {(d, c.node_id, "produces") for d in datasets} | {
                (c.node_id, t, "produces") for t in topics
            }
        if c.direction == "sink":
            data_edges |= {(t, c.node_id, "consumes") for t in topics} | {
                (c.node_id, d, "produces") for d in datasets
            }
            if resource_id := c.part("connector").resource_id:
                dlq_edges.add(
                    (
                        c.node_id,
                        build_node_id(c, "kafka_topic", f"dlq-{resource_id}"),
                        "produces",
                    )
                )
    return [(*edge, edge in dlq_edges) for edge in data_edges | dlq_edges]


@answers
def warehouse_sink_tables(estate):
    sink_tables = {}
    for c in connectors(estate):
        for topic in c.topics if c.warehouse and c.direction == "sink" else []:
            name = f"{c.warehouse}.{re.sub('[.-]', '_', topic)}"
            sink_tables[c.node_id, f"google:google_table:{c.environment_id}:{name}"] = (
                name,
                topic,
            )
    return [(*key, *value) for key, value in sink_tables.items()]


def get_tableflow_listings(estate):
    for item in get_crawl_items(estate, "tableflow_topic", named=False):
        topic = item.part("tableflow").display_name or item.item_name
        if topic and item.cluster_id:
            yield item, topic, build_node_id(
                item, "tableflow_table", f"{item.cluster_id}.{topic}"
            )


@answers
def catalog_table_lineage(estate):
    integrations = {
        cluster.cluster_id: cluster.each("integrations")
        for cluster in estate.table("clusters")
    }
    edges = set()
    for item, topic, tableflow_id in get_tableflow_listings(estate):
        cluster, formats = item.cluster_id, item.part("tableflow").each("table_formats")
        for integration in integrations.get(cluster, []):
            if integration.kind in ("Unity", "UNITY_CATALOG") and "DELTA" in formats:
                catalog = coalesce(integration.catalog_name, "confluent_tableflow")
                system = "databricks"
                kind = "uc_table"
                name = f"{catalog}.{cluster}.{topic.replace('.', '_')}"
            elif integration.kind in ("AwsGlue", "AWS_GLUE") and "ICEBERG" in formats:
                system = "aws"
                kind = "glue_table"
                name = f"glue://{coalesce(integration.database_name, cluster)}/{topic}"
            elif integration.kind == "GOOGLE_DATA_LINEAGE":
                dataset = f"{coalesce(integration.project_id, 'unknown')}.{coalesce(integration.dataset_id, cluster)}"
                system = "google"
                kind = "google_table"
                name = f"{dataset}.{re.sub('[.-]', '_', topic)}"
            else:
                continue
            edges.add(
                (
                    tableflow_id,
                    f"{system}:{kind}:{item.environment_id}:{name}",
                    TABLE_TYPES[kind],
                    name,
                )
            )
    return edges


def get_sql_text(item):
    return item.part("sql_job").sql_text or ""


def get_unqualified_name(name):
    part = re.findall(rf"(?:^|\.)({QUOTED_IDENTIFIER_PATTERN}|[^.]*)", name)[-1]
    return part[1:-1] if re.fullmatch(QUOTED_IDENTIFIER_PATTERN, part) else part


def extract_table_names(sql, *patterns):
    names = {
        get_unqualified_name(name)
        for pattern in patterns
        for name in re.findall(pattern, sql, re.IGNORECASE)
    }
    return {
        name
        for name in names
        if name and "(" not in name and name.lower() not in SQL_KEYWORDS
    }


def extract_table_roles(sql):
    sinks = extract_table_names(
        sql, rf"\binsert\s+into\s+{TABLE_NAME_PATTERN}", CTAS_PATTERN
    )
    window_pattern = (
        rf"\b(?:tumble|hop|cumulate|session)\s*\(\s*table\s+{TABLE_NAME_PATTERN}"
    )
    sources = extract_table_names(
        sql,
        rf"\bfrom\s+{TABLE_NAME_PATTERN}",
        rf"\bjoin\s+{TABLE_NAME_PATTERN}",
        window_pattern,
    )
    return [("sink", name) for name in sinks] + [
        ("source", name) for name in sources - sinks
    ]


@answers
def sql_table_references(estate):
    return [
        (item.seq, *role)
        for item in get_crawl_items(estate, "flink_statement")
        for role in extract_table_roles(get_sql_text(item))
    ]


@answers
def table_topic_map(estate):
    topic_by_table = {}
    for item in get_crawl_items(estate, "flink_statement", named=False):
        create_match = re.search(
            CREATE_TABLE_PATTERN, get_sql_text(item), re.IGNORECASE
        )
        if table := create_match and get_unqualified_name(create_match[1]):
            declared_topics = re.findall(
                r"(?i)'kafka\.topic'\s*=\s*'([^']+)'", get_sql_text(item)
            )
            topic_by_table[item.environment_id, table] = [*declared_topics, table][0]
    return [(*key, topic) for key, topic in topic_by_table.items()]


def flink_jobs(estate):
    job_pattern = re.compile(
        rf"\s*(set\s+'[^']*'\s*=?\s*'[^']*'\s*;\s*)*(insert\b|{CTAS_PATTERN})",
        re.IGNORECASE,
    )
    phases = ("RUNNING", "COMPLETED", "STOPPED", "SUSPENDED")
    statements = get_crawl_items(estate, "flink_statement")
    return [
        item
        for item in statements
        if (item.item_state or "").upper() in phases
        and job_pattern.match(get_sql_text(item))
    ]


@answers
def flink_lineage(estate):
    topics = {
        (environment, table): topic
        for environment, table, topic in table_topic_map(estate)
    }
    edges = set()
    for item in flink_jobs(estate):
        for role, table in extract_table_roles(get_sql_text(item)):
            topic = build_node_id(
                item, "kafka_topic", topics.get((item.environment_id, table), table)
            )
            job = build_node_id(item, "flink_job")
            edges.add(
                (topic, job, "consumes", 0.8)
                if role == "source"
                else (job, topic, "produces", 1.0)
            )
    return edges


@answers
def ksql_lineage(estate):
    definitions = get_crawl_items(estate, "ksql_stream") + get_crawl_items(
        estate, "ksql_table"
    )
    topics = {
        (d.environment_id, d.cluster_id, d.item_name.upper()): d.backing_topic
        for d in definitions
        if d.backing_topic
    }
    confidence_by_edge = {}
    for item in get_crawl_items(estate, "ksql_query"):
        query = build_node_id(item, "ksqldb_query")
        for keyword in ("from", "join"):
            for name in re.findall(
                rf"""(?i)\b{keyword}\s+[`"]?([\w.]+)""", get_sql_text(item)
            ):
                topic = topics.get((item.environment_id, item.cluster_id, name.upper()))
                confidence_by_edge[
                    build_node_id(item, "kafka_topic", topic or name.lower()),
                    query,
                    "consumes",
                ] = (
                    0.9 if topic else 0.7
                )
        for topic in item.part("sql_job").each("sink_topics"):
            confidence_by_edge[
                query, build_node_id(item, "kafka_topic", topic), "produces"
            ] = 1.0
    return [(*edge, confidence) for edge, confidence in confidence_by_edge.items()]


def extract_schema_fields(item):
    subject = item.part("subject")
    schema, fields = record(parse(subject.schema_text)), []
    if subject.schema_type in ("AVRO", None):
        named_fields = [
            field for field in map(record, schema.each("fields")) if field.name
        ]
        fields = [
            (field.name, field.type, field.doc or field.description)
            for field in named_fields
        ]
    if subject.schema_type == "JSON":
        fields = [
            (name, record(value).type, record(value).description)
            for name, value in schema.part("properties").items()
        ]
    return [
        (
            name,
            to_compact_json(dtype) if isinstance(dtype, dict | list) else dtype,
            doc or None,
        )
        for name, dtype, doc in fields
    ]


def current_versions(estate):
    sorted_versions = sorted(
        get_crawl_items(estate, "schema_version"),
        key=lambda item: nulls_first_key(item.part("subject").version),
    )
    return {build_node_id(item, "schema"): item for item in sorted_versions}


@answers
def schema_fields(estate):
    for item in current_versions(estate).values():
        for position, field in enumerate(extract_schema_fields(item), 1):
            yield item.environment_id, item.item_name, position, *field


@answers
def schema_lineage(estate):
    for node_id, item in current_versions(estate).items():
        subject = item.part("subject")
        schema_type = coalesce(subject.schema_type, "AVRO")
        field_count = len(extract_schema_fields(item)) or (
            0
            if schema_type == "AVRO" and isinstance(parse(subject.schema_text), dict)
            else None
        )
        topic, separator, role = item.item_name.rpartition("-")
        topic_link = (
            (build_node_id(item, "kafka_topic", topic), role)
            if separator and role in ("key", "value")
            else (None, None)
        )
        yield node_id, subject.version, schema_type, field_count, *topic_link


@answers
def schema_changes(estate):
    versioned_items = [
        item
        for item in get_crawl_items(estate, "schema_version")
        if item.part("subject").version is not None
    ]
    for subject, items in group_by_key(
        ((item.environment_id, item.item_name), item) for item in versioned_items
    ).items():
        fields_by_version = {
            i.part("subject").version: {
                name: dtype for name, dtype, _ in extract_schema_fields(i)[::-1]
            }
            for i in items
        }
        for previous, current in pairwise(
            sorted(version for version, fields in fields_by_version.items() if fields)
        ):
            old, new = fields_by_version[previous], fields_by_version[current]
            for name in {name for name, _ in old.items() ^ new.items()}:
                change_type = (
                    "added"
                    if name not in old
                    else "removed" if name not in new else "retyped"
                )
                yield *subject, current, name, previous, change_type, old.get(
                    name
                ), new.get(name)


@cache
def extracted(estate):
    """Return the node IDs, valid edges and dropped dangling edges across all environments."""
    edges = {
        edge[:3]
        for edge in connector_lineage(estate)
        + ksql_lineage(estate)
        + flink_lineage(estate)
    }
    edges |= {(*row[:2], "produces") for row in warehouse_sink_tables(estate)}
    nodes = {endpoint for edge in edges for endpoint in edge[:2]}
    nodes |= {
        row[0]
        for row in classify_connectors(estate)
        + external_datasets(estate)
        + schema_lineage(estate)
    }
    nodes |= {build_node_id(item, "kafka_topic") for item in user_topics(estate)}
    nodes |= {
        build_node_id(item, "consumer_group")
        for item in get_crawl_items(estate, "consumer_group")
    }
    nodes |= {
        build_node_id(item, "ksqldb_query")
        for item in get_crawl_items(estate, "ksql_query")
    }
    nodes |= {build_node_id(item, "flink_job") for item in flink_jobs(estate)}
    nodes |= {tableflow_id for _, _, tableflow_id in get_tableflow_listings(estate)} | {
        row[1] for row in catalog_table_lineage(estate)
    }
    edges |= {
        (build_node_id(i, "kafka_topic", topic), tableflow_id, "materializes")
        for i, topic, tableflow_id in get_tableflow_listings(estate)
    }
    edges |= {(*row[:2], "materializes") for row in catalog_table_lineage(estate)}
    edges |= {
        (row[4], row[0], "has_schema") for row in schema_lineage(estate) if row[4]
    }
    edges |= {(*row[:2], "member_of") for row in consumer_memberships(estate)}
    valid_edges = {edge for edge in edges if edge[0] in nodes and edge[1] in nodes}
    return nodes, valid_edges, edges - valid_edges


def parse_node_type(node_id):
    kind = node_id.split(":")[1]
    return "catalog_table" if kind in TABLE_TYPES else kind


@answers
def extract_graph(estate):
    nodes, edges, _ = extracted(estate)
    out_degrees = Counter(edge[0] for edge in edges)
    in_degrees = Counter(edge[1] for edge in edges)
    return [
        (
            node,
            parse_node_type(node),
            node.split(":")[2],
            in_degrees[node],
            out_degrees[node],
        )
        for node in nodes
    ]


@answers
def extract_and_publish(estate):
    nodes, edges, _ = extracted(estate)
    predecessors = group_by_key((dst, src) for src, dst, _ in edges)
    for table in nodes:
        if catalog_type := TABLE_TYPES.get(table.split(":")[1]):
            distances = compute_distances(predecessors, [table], 10).items()
            yield from (
                (table, source, catalog_type, parse_node_type(source), hop)
                for source, hop in distances
                if hop
            )


@answers
def extraction_warnings(estate):
    nodes, valid_edges, dropped_edges = extracted(estate)
    orphans = {node for node in nodes if parse_node_type(node) != "schema"} - {
        endpoint for edge in valid_edges for endpoint in edge[:2]
    }
    return [("orphan", node, None, None) for node in orphans] + [
        ("dropped_edge", *edge) for edge in dropped_edges
    ]


@answers
def dead_letter_lineage(estate):
    return [edge[:2] for edge in connector_lineage(estate) if edge[3]]


@answers
def union_graphs(estate):
    crawled_ids = extracted(estate)[0]
    stored_nodes = estate.nodes
    for node in crawled_ids:
        yield node, parse_node_type(node), (
            stored_nodes[node].first_seen if node in stored_nodes else AS_OF
        ), AS_OF
    yield from (
        (n.node_id, n.node_type, n.first_seen, n.last_seen)
        for n in stored_nodes.values()
        if n.node_id not in crawled_ids
    )
