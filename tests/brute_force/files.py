"""Brute-force expected results for queries over uploaded graph files."""

from collections import Counter
from functools import cache
from itertools import pairwise

from tests.brute_force.estate import (
    DATA_EDGE_TYPES,
    DATASET_TYPES,
    JOB_TYPES,
    Record,
    answers,
    to_compact_json,
    coalesce,
    group_by_key,
    join_distinct,
    parse_timestamp,
    parse,
    join_non_null_keys,
    record,
)
from tests.brute_force.events import graph_runs
from tests.brute_force.graph import find_connected_components

SYSTEMS = {"confluent", "databricks", "aws", "google", "external"}
OPTIONAL_FIELDS = (
    "environment_id",
    "environment_name",
    "cluster_id",
    "cluster_name",
    "catalog_type",
    "url",
)


def edge_key(edge):
    return edge.src_id, edge.dst_id, edge.edge_type


def confidence(edge):
    return float(coalesce(edge.confidence, 1))


@cache
def checked_files(estate):
    validated_files = []
    for file in estate.table("graph_files"):
        document = parse(file.body)
        nodes, edges = (
            [Record(e, file=file) for e in record(document).each(key)]
            for key in ("nodes", "edges")
        )
        checks = {
            "bad_json": isinstance(document, dict),
            "bad_node": all(
                None not in (n.node_id, n.qualified_name, n.display_name)
                and n.system in SYSTEMS
                and n.node_type
                in {*DATASET_TYPES, *JOB_TYPES, "schema", "notebook", "catalog_query"}
                for n in nodes
            ),
            "bad_edge": all(
                None not in edge_key(e)
                and e.edge_type in {*DATA_EDGE_TYPES, "has_schema", "member_of"}
                and 0 <= confidence(e) <= 1
                for e in edges
            ),
            "missing_end": {endpoint for e in edges for endpoint in edge_key(e)[:2]}
            <= {n.node_id for n in nodes},
        }
        status = next((name for name, passed in checks.items() if not passed), "valid")
        validated_files.append(Record(file, verdict=status, nodes=nodes, edges=edges))
    return validated_files


def valid_files(estate):
    return [file for file in checked_files(estate) if file.verdict == "valid"]


def get_seen_range(entries):
    first, last = entries[0], entries[-1]
    return (
        parse_timestamp(first.first_seen) or first.file.uploaded_at,
        parse_timestamp(last.last_seen) or last.file.uploaded_at,
    )


def folded(entries):
    return Record(
        entries[-1],
        system_type=entries[-1].system,
        tags=join_distinct(tag for entry in entries for tag in entry.each("tags")),
        attrs=Record(
            item for entry in entries for item in entry.part("attributes").items()
        ),
        **{
            name: coalesce(*(entry.get(name) for entry in reversed(entries)))
            for name in OPTIONAL_FIELDS
        },
    )


def named_graphs(estate):
    for graph_id, files in group_by_key(
        (file.graph_id, file) for file in valid_files(estate)
    ).items():
        nodes = group_by_key(
            (node.node_id, node) for file in files for node in file.nodes
        )
        yield graph_id, nodes, group_by_key(
            (edge_key(edge), edge) for file in files for edge in file.edges
        )


@answers
def validate_graph_files(estate):
    for file in checked_files(estate):
        counts = len({node.node_id for node in file.nodes}), len(
            set(map(edge_key, file.edges))
        )
        yield file.file_id, file.graph_id, file.verdict, *(
            counts if file.verdict == "valid" else (None, None)
        )


@answers
def merge_nodes(estate):
    columns = (
        "node_id",
        "system",
        "node_type",
        "qualified_name",
        "display_name",
        *OPTIONAL_FIELDS,
        "tags",
    )
    for graph_id, nodes, _ in named_graphs(estate):
        for entries in nodes.values():
            node = folded(entries)
            yield graph_id, *map(node.get, columns), to_compact_json(
                node.attrs
            ), join_non_null_keys(node.attrs), *get_seen_range(entries)


@answers
def merge_edges(estate):
    for graph_id, _, edges in named_graphs(estate):
        for key, entries in edges.items():
            attributes = entries[-1].part("attributes")
            yield graph_id, *key, confidence(entries[-1]), to_compact_json(
                attributes
            ), join_non_null_keys(attributes), *get_seen_range(entries)


@answers
def graph_stats(estate):
    for graph_id, entries, edges in named_graphs(estate):
        nodes = list(map(folded, entries.values()))
        totals = {
            "nodes": len(nodes),
            "edges": len(edges),
            "node_types": len({node.node_type for node in nodes}),
            "environments": len(
                {node.environment_id for node in nodes if node.environment_id}
            ),
            "clusters": len({node.cluster_id for node in nodes if node.cluster_id}),
            "flows": len(find_connected_components(edges)),
        }
        yield from (
            (graph_id, measure, "", total) for measure, total in totals.items() if nodes
        )
        for measure, column in (("by_type", "node_type"), ("by_system", "system")):
            yield from (
                (graph_id, measure, *count)
                for count in Counter(node[column] for node in nodes).items()
            )


@answers
def list_graphs(estate):
    upload_times = group_by_key(
        (file.graph_id, file.uploaded_at) for file in valid_files(estate)
    )
    for graph_id, nodes, edges in named_graphs(estate):
        yield graph_id, len(nodes), len(edges), len(
            find_connected_components(edges)
        ), min(upload_times[graph_id]), max(upload_times[graph_id])


@answers
def find_edges(estate):
    stored_edges = {edge_key(edge): edge for edge in estate.table("graph_edges")}
    for key in {key for _, _, edges in named_graphs(estate) for key in edges}:
        values = map(
            stored_edges.get(key, {}).get,
            ("seq", "confidence", "attributes", "first_seen", "last_seen"),
        )
        yield *key, key in stored_edges, *values


@answers
def graph_diff(estate):
    def get_non_null_attributes(entry):
        return {
            key: value
            for key, value in entry.part("attributes").items()
            if value is not None
        }

    def build_snapshot(file):
        nodes = {
            ("node", n.node_id, "", ""): (
                n.node_type,
                n.qualified_name,
                n.display_name,
                n.cluster_id,
                set(n.each("tags")),
                get_non_null_attributes(n),
            )
            for n in file.nodes
        }
        return nodes | {
            ("edge", *edge_key(e)): (confidence(e), get_non_null_attributes(e))
            for e in file.edges
        }

    for graph_id, files in group_by_key(
        (file.graph_id, file) for file in valid_files(estate)
    ).items():
        for previous_file, current_file in pairwise(files):
            old = build_snapshot(previous_file)
            new = build_snapshot(current_file)
            for key in old | new:
                if old.get(key) != new.get(key):
                    change = (
                        "added"
                        if key not in old
                        else "removed" if key not in new else "modified"
                    )
                    yield current_file.file_id, *key, graph_id, previous_file.file_id, change


@answers
def import_graph_files(estate):
    stored_nodes = [
        Record(node, attributes=node.attrs) for node in estate.nodes.values()
    ]
    entries = stored_nodes + [
        node for file in valid_files(estate) for node in file.nodes
    ]
    edges = {
        edge_key(e): confidence(e)
        for e in estate.edges + [e for file in valid_files(estate) for e in file.edges]
    }
    confidences_by_src = group_by_key((key[0], value) for key, value in edges.items())
    for node_id, versions in group_by_key(
        (entry.node_id, entry) for entry in entries
    ).items():
        node, confidences = folded(versions), confidences_by_src[node_id]
        details = node.display_name, node.cluster_id, node.tags, len(node.attrs)
        yield node_id, *details, "file" in node, len(confidences), min(
            confidences, default=None
        )


@answers
def export_graph(estate):
    def get_common_fields(row):
        return (
            to_compact_json(record(parse(row.attributes))),
            row.first_seen,
            row.last_seen,
        )

    for node in estate.nodes.values():
        details = node.display_name, node.cluster_id, join_distinct(node.each("tags"))
        yield "node", node.node_id, "", node.node_type, *details, None, *get_common_fields(
            node
        )
    for edge in estate.edges:
        yield "edge", *edge_key(
            edge
        ), None, None, None, edge.confidence, *get_common_fields(edge)


@answers
def lineage_view(estate):
    for graph_id, entries, edges in named_graphs(estate):
        nodes = {
            node.node_id: node
            for node in map(folded, entries.values())
            if node.system == "confluent"
        }
        for run in graph_runs(nodes, [versions[-1] for versions in edges.values()]):
            yield graph_id, run.node.node_id, run.run_id, run.namespace, run.name, len(
                run.input
            ), len(run.output)
