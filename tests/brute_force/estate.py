"""In-memory input tables and shared helpers for the brute-force reference implementations."""

import json
from collections import defaultdict
from datetime import datetime, timezone
from functools import cache, cached_property

import pyarrow.parquet as pq

AS_OF = datetime(2025, 3, 10, tzinfo=timezone.utc)
DATA_EDGE_TYPES = {"produces", "consumes", "transforms", "materializes"}
DATASET_TYPES = {"kafka_topic", "tableflow_table", "catalog_table", "external_dataset"}
JOB_TYPES = {"connector", "ksqldb_query", "flink_job", "consumer_group"}

ANSWERS = {}


def answers(function):
    ANSWERS[function.__name__] = cache(lambda estate: list(function(estate)))
    return ANSWERS[function.__name__]


class Record(dict):
    """A dict with attribute-style access that returns None for missing keys."""

    __getattr__ = dict.get

    def part(self, name):
        return record(self.get(name))

    def each(self, name):
        return [
            record(item) if isinstance(item, dict) else item
            for item in self.get(name) or []
            if item is not None
        ]


def record(value):
    return Record(value) if isinstance(value, dict) else Record()


def parse(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def parse_timestamp(text):
    try:
        timestamp = datetime.fromisoformat(text)
    except (TypeError, ValueError):
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def coalesce(*values):
    return next((value for value in values if value is not None), None)


def nulls_first_key(*values):
    return tuple((value is not None, value) for value in values)


def join_distinct(values):
    return ",".join(sorted(set(values)))


def join_non_null_keys(mapping):
    return join_distinct(key for key, value in mapping.items() if value is not None)


def to_compact_json(value):
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def compute_distances(adjacency, start_nodes, max_hops=None):
    distances = dict.fromkeys(start_nodes, 0)
    queue = list(distances)
    for node in queue:
        for neighbor in adjacency.get(node, ()) if distances[node] != max_hops else ():
            if neighbor not in distances:
                distances[neighbor] = distances[node] + 1
                queue.append(neighbor)
    return distances


class Estate:
    def __init__(self, folder):
        self.folder = folder
        self.table = cache(self._read)

    def _read(self, name):
        table = pq.read_table(f"{self.folder}/{name}.parquet")
        return [Record(row) for row in table.sort_by(table.column_names[0]).to_pylist()]

    def items(self, table, kind, named=True):
        return [
            item
            for item in self.table(table)
            if item.kind == kind and (item.item_name or not named)
        ]

    @cached_property
    def nodes(self):
        return {
            node.node_id: Record(node, attrs=record(parse(node.attributes)))
            for node in self.table("graph_nodes")
        }

    @cached_property
    def edges(self):
        """Return the edges whose source and destination nodes both exist, in table order."""
        return [
            edge
            for edge in self.table("graph_edges")
            if edge.src_id in self.nodes and edge.dst_id in self.nodes
        ]

    def of_type(self, *node_types):
        return [node for node in self.nodes.values() if node.node_type in node_types]

    def tables_of(self, catalog_type):
        return [
            node
            for node in self.of_type("catalog_table")
            if node.catalog_type == catalog_type
        ]

    def successors(self, edge_types=None):
        return group_by_key(
            (e.src_id, e.dst_id)
            for e in self.edges
            if not edge_types or e.edge_type in edge_types
        )

    def predecessors(self, edge_types=None):
        return group_by_key(
            (e.dst_id, e.src_id)
            for e in self.edges
            if not edge_types or e.edge_type in edge_types
        )
