"""Read and write graphs as Parquet for downstream jobs, or as portable JSON Lines."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    nvl2,
    regexp_replace,
    struct,
    substr,
    to_json,
)

from rillmap.functions.json_text import parse_json_strict
from rillmap.functions.text import format_template
from rillmap.functions.times import JSON_TIME_OPTIONS
from rillmap.model import EDGE_COLUMNS, NODE_COLUMNS, Graph, to_ddl
from rillmap.session import run_concurrently
from rillmap.sources.files import path_exists
from rillmap.sources.landed import read_optional_table, read_table
from rillmap.sources.scratch import checkpoint_graph
from rillmap.sources.tables import overwrite_table
from rillmap.sources.versions import Table, Version

# Maps column names to JSON field names where they differ.
JSON_FIELD_NAMES = {"system_type": "system"}

NODES = Table("graph_nodes", to_ddl(NODE_COLUMNS))
EDGES = Table("graph_edges", to_ddl(EDGE_COLUMNS))


def read_graph(spark: SparkSession, folder: str, missing_ok: bool = False) -> Graph:
    """Load the latest committed graph in a folder, falling back to the node and edge landing tables.

    If `missing_ok` is set and neither exists, return an empty graph.
    """
    version = Version(spark, folder)

    def read_graph_table(table: Table) -> DataFrame:
        if version.number:
            return version.read(version.table(table.name) or table)
        return (read_optional_table if missing_ok else read_table)(
            spark, folder, table.name
        )

    return Graph(
        read_graph_table(NODES).select(*NODE_COLUMNS),
        read_graph_table(EDGES).select(*EDGE_COLUMNS),
    )


def write_graph(graph: Graph, folder: str) -> dict[str, int]:
    """Overwrite the graph stored in a folder and return the node and edge counts.

    Readers see the previous version until both tables are committed, so the new graph can safely derive from it.
    """
    version = Version(graph.spark, folder)
    node_count, edge_count = run_concurrently(
        graph.spark,
        lambda: version.replace(NODES, graph.nodes.select(*NODE_COLUMNS)),
        lambda: version.replace(EDGES, graph.edges.select(*EDGE_COLUMNS)),
    )
    version.commit()
    return {"nodes": node_count, "edges": edge_count}


def write_graph_json(graph: Graph, folder: str, graph_id: str) -> dict[str, int]:
    """Write one JSON line per node and edge, overwriting only the partition for `graph_id`."""
    path = json_graph_path(folder, graph_id)
    if path_exists(graph.spark, f"{path}/nodes"):
        graph = checkpoint_graph(graph)
    node_count, edge_count = run_concurrently(
        graph.spark,
        lambda: overwrite_table(
            _to_json_lines(graph.nodes, NODE_COLUMNS), f"{path}/nodes", "text"
        ),
        lambda: overwrite_table(
            _to_json_lines(graph.edges, EDGE_COLUMNS), f"{path}/edges", "text"
        ),
    )
    return {"nodes": node_count, "edges": edge_count}


def read_graph_json(spark: SparkSession, folder: str, graph_id: str) -> Graph:
    """Load a graph saved by `write_graph_json`, failing on malformed records."""

    def read_json_table(table_name: str, columns: dict[str, str]) -> DataFrame:
        schema = to_ddl(
            {
                JSON_FIELD_NAMES.get(name, name): data_type
                for name, data_type in columns.items()
            }
        )
        reader = spark.read.schema(schema).options(mode="FAILFAST", **JSON_TIME_OPTIONS)
        return reader.json(f"{json_graph_path(folder, graph_id)}/{table_name}").toDF(
            *columns
        )

    return Graph(
        read_json_table("nodes", NODE_COLUMNS), read_json_table("edges", EDGE_COLUMNS)
    )


def json_graph_path(folder: str, graph_id: str) -> str:
    """Return the partition path for a graph stored as JSON."""
    return f"{folder}/graph_id={quote(graph_id, safe='')}"


def _to_json_lines(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Serialize rows as JSON Lines, embedding `attributes` as raw JSON to preserve numbers exactly."""
    fields = struct(
        *(
            col(name).alias(JSON_FIELD_NAMES.get(name, name))
            for name in columns
            if name != "attributes"
        )
    )
    other_fields_json = substr(
        to_json(fields, {**JSON_TIME_OPTIONS, "ignoreNullFields": "false"}), lit(2)
    )
    # Valid JSON only allows unescaped line breaks between tokens, so they are safe to replace.
    single_line_json = regexp_replace("attributes", r"[\r\n]", " ")
    attributes = nvl2(
        parse_json_strict("attributes", "STRUCT<>"), single_line_json, lit("{}")
    )
    return df.select(
        format_template(
            '{{"attributes":{attributes},{rest}',
            attributes=attributes,
            rest=other_fields_json,
        )
    )
