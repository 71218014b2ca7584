"""Build Dataplex entries and DataZone assets from the platform's topics and jobs."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    isnotnull,
    lit,
    lower,
    nvl2,
    regexp_replace,
    substring,
    transform,
    when,
)

from rillmap.functions.json_text import json_object, parse_json_strict
from rillmap.functions.text import (
    filled,
    default_if_empty,
    first_non_empty,
    compact_array,
    format_template,
)
from rillmap.model import PLATFORM, Graph
from rillmap.operators.graph.columns import get_topic_fields
from rillmap.operators.graph.selection import filter_nodes_by_type
from rillmap.operators.openlineage.entities import build_cluster_namespace
from rillmap.operators.relational import get_earliest_by_key, get_latest_by_key
from rillmap.sources.documents import with_parsed_column

_ENTRY_ID_LENGTH = 200
_ASSET_DESCRIPTION_LENGTH = 2000


class _EntryKind(NamedTuple):
    id_prefix: str
    fqn_prefix: str
    scope: str
    title: str
    aspects: tuple[str, ...] = ()


# Dataplex settings per node type: the entry ID and fully qualified name prefixes, the scope
# within which names are unique, and the attributes included in its aspect.
_ENTRY_KINDS = {
    "kafka_topic": _EntryKind("", "kafka", "cluster", "Kafka topic"),
    "flink_job": _EntryKind(
        "flink-",
        "custom:confluent-flink",
        "environment",
        "Flink SQL statement",
        ("sql", "phase", "compute_pool_id", "principal"),
    ),
    "connector": _EntryKind(
        "connector-",
        "custom:confluent-connect",
        "cluster",
        "Kafka connector",
        ("connector_class", "direction", "state", "tasks_max", "confluent_id"),
    ),
    "ksqldb_query": _EntryKind(
        "ksqldb-",
        "custom:confluent-ksqldb",
        "cluster",
        "ksqlDB query",
        ("sql", "state", "target_topic"),
    ),
    "consumer_group": _EntryKind(
        "consumer-group-",
        "custom:confluent-consumer-group",
        "cluster",
        "Kafka consumer group",
        ("state", "is_simple", "member_count"),
    ),
}

# Labels for the job types published as lineage processes. On a name collision, the type listed later takes precedence.
_PROCESS_LABELS = {
    "flink_job": "flink",
    "connector": "kafka-connect",
    "ksqldb_query": "ksqldb",
}


def _map_entry_kind(build_column: Callable[[_EntryKind], Column]) -> Column:
    return coalesce(
        *(
            when(col("node_type") == node_type, build_column(kind))
            for node_type, kind in _ENTRY_KINDS.items()
        )
    )


def _build_fqn(kind: _EntryKind) -> Column:
    raw_name = col("qualified_name")
    name = when(
        raw_name.rlike("[. ]"), format_template("`{qualified_name}`")
    ).otherwise(raw_name)
    return format_template(
        kind.fqn_prefix + ":{scope}.{name}",
        scope=default_if_empty(f"{kind.scope}_id", "unknown"),
        name=name,
    )


def _with_job_aspect(nodes: DataFrame) -> DataFrame:
    def build_aspect(kind: _EntryKind) -> Column:
        return json_object(
            **{key: filled(element_at("members", key)) for key in kind.aspects}
        )

    parsed = with_parsed_column(
        nodes, "members", parse_json_strict("attributes", "MAP<STRING, STRING>")
    )
    return parsed.withColumn("aspect", _map_entry_kind(build_aspect))


def catalog_entries(graph: Graph) -> DataFrame:
    """Build a Dataplex entry for each topic, job and consumer group that has a name and a scope.

    `aspect` is a JSON object of the non-empty attributes. Sanitization and truncation can cause entry ID collisions.
    """
    raw_id = _map_entry_kind(
        lambda kind: format_template(
            kind.id_prefix + "{scope}-{name}",
            scope=filled(f"{kind.scope}_id"),
            name=filled("qualified_name"),
        )
    )
    entry_id = substring(
        lower(regexp_replace(raw_id, "[^A-Za-z0-9._-]", "_")), 1, _ENTRY_ID_LENGTH
    )
    default_description = _map_entry_kind(
        lambda kind: concat(lit(f"{kind.title} on {kind.scope} "), f"{kind.scope}_id")
    )
    nodes = _with_job_aspect(
        filter_nodes_by_type(graph.nodes, *_ENTRY_KINDS).filter(isnotnull(raw_id))
    )
    nodes_with_description = nodes.withColumn(
        "description", element_at("members", "description")
    )
    # Build strings derived from a node's name and scope after the join to keep them out of the shuffle.
    return nodes_with_description.join(
        get_topic_fields(graph), "node_id", "left"
    ).select(
        "node_id",
        "node_type",
        entry_id.alias("entry_id"),
        _map_entry_kind(_build_fqn).alias("fqn"),
        first_non_empty("display_name", "qualified_name").alias("display_name"),
        first_non_empty("description", default_description).alias("description"),
        nvl2("fields", json_object(fields="fields"), "aspect").alias("aspect"),
    )


def filter_process_jobs(nodes: DataFrame) -> DataFrame:
    """Return the named jobs that Google's lineage service can represent as processes."""
    return filter_nodes_by_type(nodes, *_PROCESS_LABELS).filter("qualified_name != ''")


def process_patches(nodes: DataFrame, catalog_items: DataFrame) -> DataFrame:
    """Build patches that link each lineage process to its job's catalog entry.

    The service names a process `<job namespace>:<job name>`. Both sides are deduplicated on that name before
    the join, keeping the first process and one job.
    """
    processes = catalog_items.filter("kind = 'process'").selectExpr(
        "bq_process.display_name AS address", "item_name AS process_name", "seq"
    )
    rank = array_position(lit(list(_PROCESS_LABELS)), col("node_type")).cast("int")
    label = element_at(lit(list(_PROCESS_LABELS.values())), rank)
    jobs = _with_job_aspect(filter_process_jobs(nodes)).select(
        format_template(
            "{namespace}:{qualified_name}",
            namespace=build_cluster_namespace(lit(PLATFORM)),
        ).alias("address"),
        "node_id",
        _map_entry_kind(_build_fqn).alias("origin_fqn"),
        format_template("Confluent {label}: {qualified_name}", label=label).alias(
            "new_display_name"
        ),
        col("aspect").alias("attributes"),
        rank.alias("rank"),
    )
    matched = get_latest_by_key(jobs, ["address"], "rank", "node_id").join(
        get_earliest_by_key(processes, ["address"], "seq"), "address"
    )
    return matched.drop("address", "rank", "seq")


def datazone_assets(graph: Graph) -> DataFrame:
    """Build a DataZone asset for each topic with a name and cluster, listing its schema fields in the description."""

    def format_field(field: Column) -> Column:
        name, data_type = (coalesce(field[key], lit("?")) for key in ("name", "type"))
        return concat_ws(
            " — ",
            format_template("  - {name}: {data_type}", name=name, data_type=data_type),
            field["description"],
        )

    description = concat_ws(
        "\n",
        format_template("Kafka topic on {cluster_id}."),
        format_template(
            "Environment: {environment}.",
            environment=default_if_empty("environment_id", "-"),
        ),
        when(isnotnull("fields"), "\nSchema fields:"),
        transform("fields", format_field),
    )
    topics = filter_nodes_by_type(graph.nodes, "kafka_topic").filter(
        "cluster_id != '' AND qualified_name != ''"
    )
    return topics.join(get_topic_fields(graph), "node_id", "left").select(
        "node_id",
        _build_fqn(_ENTRY_KINDS["kafka_topic"]).alias("external_id"),
        first_non_empty("display_name", "qualified_name").alias("asset_name"),
        substring(description, 1, _ASSET_DESCRIPTION_LENGTH).alias("description"),
        compact_array("fields").alias("fields"),
        "cluster_id",
        "environment_id",
    )
