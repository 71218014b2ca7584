"""Brute-force expected results for queries over the stored graph's structure."""

from functools import cache

from tests.brute_force.estate import (
    DATA_EDGE_TYPES,
    answers,
    compute_distances,
    group_by_key,
)


def find_connected_components(edge_keys):
    pairs = [
        (src, dst) for src, dst, edge_type in edge_keys if edge_type != "has_schema"
    ]
    adjacency = group_by_key(pairs + [pair[::-1] for pair in pairs])
    components, unvisited = [], set(adjacency)
    while unvisited:
        components.append(set(compute_distances(adjacency, [unvisited.pop()])))
        unvisited -= components[-1]
    return components


def find_cycle_nodes(successors):
    return {
        node
        for node in successors
        if node in compute_distances(successors, successors[node])
    }


@answers
def flow_components(estate):
    for members in find_connected_components(
        (edge.src_id, edge.dst_id, edge.edge_type) for edge in estate.edges
    ):
        component_id = min(members)
        yield from ((node, component_id, len(members)) for node in members)


@answers
def stage_depth(estate):
    successors = estate.successors()
    predecessors = estate.predecessors()
    reachable_from_cycle = compute_distances(successors, find_cycle_nodes(successors))

    @cache
    def compute_depth(node):
        return max(
            (compute_depth(parent) + 1 for parent in predecessors[node]), default=0
        )

    return [
        (node, None if node in reachable_from_cycle else compute_depth(node))
        for node in estate.nodes
    ]


@answers
def cycle_members(estate):
    successors = estate.successors(DATA_EDGE_TYPES)
    predecessors = estate.predecessors(DATA_EDGE_TYPES)
    for node in find_cycle_nodes(successors):
        component = (
            compute_distances(successors, [node]).keys()
            & compute_distances(predecessors, [node]).keys()
        )
        yield node, min(component), len(component)


def filter_subgraph(estate, candidates, predicate):
    visible_edges = [edge for edge in estate.edges if edge.edge_type != "has_schema"]
    connected = {
        endpoint for edge in visible_edges for endpoint in (edge.src_id, edge.dst_id)
    }
    nodes = [estate.nodes[node] for node in connected & candidates]
    selected = {
        node.node_id: node
        for node in nodes
        if node.node_type != "schema" and predicate(node)
    }
    return selected, group_by_key(
        (edge.src_id, (edge.dst_id, edge.edge_type))
        for edge in visible_edges
        if edge.dst_id in selected
    )


def find_neighborhood(estate, seeds, max_hops):
    return {
        *compute_distances(estate.successors(), seeds, max_hops),
        *compute_distances(estate.predecessors(), seeds, max_hops),
    }


@answers
def focus_subgraph(estate):
    def matches_filters(node):
        in_scope = node.environment_id in (
            "env-core",
            None,
            "",
        ) and node.cluster_id in ("lkc-core1", None, "")
        return in_scope and node.node_type != "consumer_group"

    focus_id = "confluent:kafka_topic:env-core:core.accounts"
    nodes, out_edges = filter_subgraph(
        estate,
        (
            find_neighborhood(estate, [focus_id], 5)
            if focus_id in estate.nodes
            else set(estate.nodes)
        ),
        matches_filters,
    )
    return [
        (node_id, *edge, node.node_type)
        for node_id, node in nodes.items()
        for edge in out_edges[node_id] or [("", "")]
    ]


@answers
def search_subgraph(estate):
    candidates = [node for node in estate.nodes.values() if node.node_type != "schema"]
    matches = {
        node.node_id
        for node in candidates
        if "refund" in f"{node.display_name} {node.qualified_name}".lower()
    }
    nodes, out_edges = filter_subgraph(
        estate, find_neighborhood(estate, matches, 2), bool
    )
    return [
        (node_id, node.node_type, node_id in matches, len(out_edges[node_id]))
        for node_id, node in nodes.items()
    ]


@answers
def source_paths(estate):
    successors = estate.successors(DATA_EDGE_TYPES)
    predecessors = estate.predecessors(DATA_EDGE_TYPES)
    for table in estate.of_type("catalog_table"):
        distances = compute_distances(predecessors, [table.node_id])
        for source in (
            node
            for node in distances
            if estate.nodes[node].node_type == "external_dataset"
        ):
            path = [source]
            while distances[path[-1]]:
                path.append(
                    min(
                        node
                        for node in successors[path[-1]]
                        if distances.get(node) == distances[path[-1]] - 1
                    )
                )
            yield source, table.node_id, distances[source], " > ".join(path)


def get_schema_fields(node):
    return [field for field in node.attrs.each("fields") if isinstance(field, dict)]


@cache
def fields_by_topic(estate):
    topic_schemas = {}
    for edge in estate.edges:
        if (
            edge.edge_type == "has_schema"
            and estate.nodes[edge.src_id].node_type == "kafka_topic"
        ):
            raw_fields = get_schema_fields(estate.nodes[edge.dst_id])
            fields = [
                (field.name or None, field.type, field.description or field.doc or None)
                for field in raw_fields
            ]
            if non_empty_fields := [
                field for field in fields if field != (None, None, None)
            ]:
                topic_schemas.setdefault(edge.src_id, (edge.dst_id, non_empty_fields))
    return topic_schemas


def topic_fields(estate, node):
    return fields_by_topic(estate).get(node.node_id, (None, []))[1]


@answers
def topic_columns(estate):
    for topic, (schema, fields) in fields_by_topic(estate).items():
        yield from (
            (topic, position, schema, *field)
            for position, field in enumerate(fields, 1)
        )


def compute_exact_impact(estate):
    """Return each node's direct and total downstream node counts over data edges, excluding the node itself."""
    successors = estate.successors(DATA_EDGE_TYPES)
    return {
        node: (
            len(set(successors[node]) - {node}),
            len(compute_distances(successors, [node])) - 1,
        )
        for node in estate.nodes
    }


@answers
def sensitive_tag_reach(estate):
    successors = estate.successors(DATA_EDGE_TYPES)
    tag_origins = group_by_key(
        ((tag, node), (hop, origin.node_id))
        for origin in estate.of_type("kafka_topic")
        for tag in {"PII", "Sensitive"} & set(origin.tags)
        for node, hop in compute_distances(successors, [origin.node_id]).items()
    )
    for (tag, node), origins in tag_origins.items():
        if (node_type := estate.nodes[node].node_type) in (
            "catalog_table",
            "external_dataset",
        ):
            yield tag, node, node_type, len(origins), *min(origins)
