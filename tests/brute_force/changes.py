"""Brute-force reference implementations for the audit log and the change poller."""

import re
from collections import Counter
from datetime import timedelta
from itertools import pairwise

from tests.brute_force.crawl import extract_graph, extracted
from tests.brute_force.estate import (
    DATA_EDGE_TYPES,
    answers,
    compute_distances,
    coalesce,
    group_by_key,
    join_distinct,
    parse_timestamp,
    parse,
    record,
)

COOLDOWN = timedelta(seconds=30)
CHANGE_METHOD_PATTERN = re.compile(
    r"kafka\.(CreateTopics|DeleteTopics|IncrementalAlterConfigs)\Z"
    r"|connect\.(Create|Delete|Alter|Pause|Resume)Connector\Z"
    r"|ksql\.|io\.confluent\.(flink|schema_registry)\."
)


@answers
def audit_events(estate):
    for message in estate.table("audit_messages"):
        event = record(parse(message.payload))
        method, resource = (
            event.part("data").methodName,
            event.part("data").resourceName or "",
        )
        if method and (event_time := parse_timestamp(event.time)):
            patterns = "/environment=(env-[a-z0-9]+)", "/kafka=(lkc-[a-z0-9]+)"
            scope_ids = [
                [*re.findall(pattern, event.source or resource), None][0]
                for pattern in patterns
            ]
            principal = coalesce(
                event.part("data").part("authenticationInfo").principal, "unknown"
            )
            yield message.seq, event.id or "", event_time, method, resource, principal, *scope_ids, bool(
                CHANGE_METHOD_PATTERN.match(method)
            )


@answers
def deleted_topic_impact(estate):
    deletions = {}
    for _, _, event_time, method, resource, principal, environment, *_ in sorted(
        audit_events(estate), key=lambda row: row[2]
    ):
        if method == "kafka.DeleteTopics" and environment and "/topic=" in resource:
            deletions[
                f"confluent:kafka_topic:{environment}:{resource.split('/topic=')[-1]}"
            ] = (event_time, principal)
    successors = estate.successors(DATA_EDGE_TYPES)
    consumer_groups = estate.predecessors({"member_of"})
    dependents = {
        node: successors[node] + consumer_groups[node] for node in estate.nodes
    }
    for topic, deletion in deletions.items():
        distances = compute_distances(dependents, [topic]).items()
        yield from (
            (topic, node, hop, estate.nodes[node].node_type, *deletion)
            for node, hop in distances
            if hop
        )


def entries_of(page):
    body = parse(page.body)
    if page.http_status != 200 or not isinstance(body, dict | list):
        return None
    payload = record(body)
    if page.kind == "topics":
        return [(topic.topic_name, None) for topic in payload.each("data")]
    if page.kind == "flink_statements":
        return [
            (statement.name, statement.part("status").phase)
            for statement in payload.each("data")
        ]
    if page.kind == "ksqldb_queries":
        response = record(body[0]) if body and isinstance(body, list) else payload
        return [(query.id, query.state) for query in response.each("queries")]
    names = [
        name
        for name, value in payload.items()
        if isinstance(value, dict) and page.kind == "connectors"
    ]
    return [
        (name, payload.part(name).part("status").part("connector").state)
        for name in names
    ]


@answers
def flatten_poll_pages(estate):
    for page in estate.table("poll_pages"):
        for position, entry in enumerate(entries_of(page) or [], 1):
            yield page.page_id, position, page.environment_id, page.cluster_id, page.kind, page.polled_at, *entry


def poll_contents(estate):
    """Return the set of entries for each successful poll."""
    polls = group_by_key(
        ((page.environment_id, page.kind, page.polled_at), page)
        for page in estate.table("poll_pages")
    )
    return {
        poll_key: frozenset(
            (page.cluster_id, *entry) for page in pages for entry in entries_of(page)
        )
        for poll_key, pages in polls.items()
        if None not in map(entries_of, pages)
    }


@answers
def snapshot_changes(estate):
    snapshots = poll_contents(estate)
    for previous, current in pairwise(sorted(snapshots)):
        if previous[:2] == current[:2] and snapshots[previous] != snapshots[current]:
            yield *current, previous[2], f"poll.{current[1]}.Changed", len(
                snapshots[current]
            )


def compute_refreshes(estate, changes):
    """Sessionize (environment, time, kind) changes and yield each session's summary, change kinds and graph size."""
    node_counts, edge_counts = Counter(), Counter()
    for _, _, environment, _, out_degree in extract_graph(estate):
        node_counts[environment] += 1
        edge_counts[environment] += out_degree
    for environment, events in group_by_key(
        (change[0], change[1:]) for change in changes
    ).items():
        sessions = []
        for event in sorted(events):
            if not sessions or event[0] - sessions[-1][-1][0] > COOLDOWN:
                sessions.append([])
            sessions[-1].append(event)
        for session in sessions:
            summary = (
                environment,
                session[0][0],
                session[-1][0] + COOLDOWN,
                len(session),
            )
            yield summary, join_distinct(kind for _, kind in session), (
                node_counts[environment],
                edge_counts[environment],
            )


@answers
def watch_audit_log(estate):
    changes = [(row[6], row[2], row[3]) for row in audit_events(estate) if row[8]]
    return [
        (*summary, *graph_size)
        for summary, _, graph_size in compute_refreshes(estate, changes)
    ]


@answers
def watch_polls(estate):
    changes = [
        (environment, polled_at, kind)
        for environment, kind, polled_at, *_ in snapshot_changes(estate)
    ]
    return [
        (*summary, kinds, *graph_size)
        for summary, kinds, graph_size in compute_refreshes(estate, changes)
    ]


@answers
def watch_lineage_updates(estate):
    def flatten_graph(nodes, edges, get_environment):
        return {(get_environment(node), "node", node, "", "") for node in nodes} | {
            (get_environment(edge[0]), "edge", *edge) for edge in edges
        }

    refreshed_environments = {row[0] for row in watch_audit_log(estate)} & {
        item.environment_id for item in estate.table("crawl_items")
    }
    stored_edges = [(edge.src_id, edge.dst_id, edge.edge_type) for edge in estate.edges]
    old = flatten_graph(
        estate.nodes, stored_edges, lambda node: estate.nodes[node].environment_id
    )
    new = flatten_graph(*extracted(estate)[:2], lambda node: node.split(":")[2])
    return [
        (*item, "added" if item in new else "removed")
        for item in old ^ new
        if item[0] in refreshed_environments
    ]


@answers
def debounce_changes(estate):
    def get_change_kind(method):
        matched_prefix = CHANGE_METHOD_PATTERN.match(method)[0]
        return f"{matched_prefix}*" if matched_prefix.endswith(".") else matched_prefix

    changes = [
        (row[6], row[2], get_change_kind(row[3]))
        for row in audit_events(estate)
        if row[8]
    ]
    return [
        (*summary, kinds) for summary, kinds, _ in compute_refreshes(estate, changes)
    ]
