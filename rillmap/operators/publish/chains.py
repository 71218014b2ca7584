"""Build each table's upstream lineage chain as rows, as JSON and as a table comment."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    substring,
    translate,
    when,
)

from rillmap.functions.json_text import coalesce_attributes, json_object
from rillmap.functions.text import (
    filled,
    first_non_empty,
    null_to_empty,
    strip,
    format_template,
)
from rillmap.functions.times import to_utc
from rillmap.model import SQL_JOB_TYPES, Graph
from rillmap.operators.graph.columns import get_topic_fields
from rillmap.operators.graph.selection import filter_nodes_by_type
from rillmap.operators.relational import aggregate, with_position

# Node types included in a chain. Other types are traversed but omitted from the output.
STEP_TYPES = (
    "kafka_topic",
    "connector",
    "flink_job",
    "ksqldb_query",
    "external_dataset",
    "tableflow_table",
    "notebook",
)

_SHORTEST_ENTRY = '{"hop":1,"kind":"topic"},'
_SQL_PREVIEW_LENGTH = 80


def upstream_chain(
    graph: Graph, ancestry: DataFrame, step_types: Sequence[str] = STEP_TYPES
) -> DataFrame:
    """Return each table's ancestors of the given types, nearest first, with their SQL, connector class or fields.

    `step_json` and `step_line` hold a step as JSON and text. They are computed once per node, not per downstream table.
    """
    steps = filter_nodes_by_type(graph.nodes, *step_types).withColumnRenamed(
        "node_id", "source_id"
    )
    step_names = steps.select("source_id", "qualified_name")
    named_ancestors = ancestry.select("table_id", "source_id", "hop").join(
        step_names, "source_id"
    )
    # Rank first to keep SQL text and schemas out of the sort.
    ranked = with_position(
        named_ancestors, ["table_id"], "hop", "qualified_name", "source_id"
    )
    fields = get_topic_fields(graph).withColumnRenamed("node_id", "source_id")
    used_steps = steps.join(
        ranked.select("source_id").distinct(), "source_id", "semi"
    ).join(fields, "source_id", "left")
    # A step with many downstream tables is a hot key, which AQE can split only if the other side is freshly shuffled.
    return ranked.join(_format_steps(used_steps.hint("rebalance")), "source_id")


def _format_steps(steps: DataFrame) -> DataFrame:
    node_type = col("node_type")
    detail_columns = {
        "kind": expr("IF(node_type = 'kafka_topic', 'topic', node_type)"),
        "sql_text": when(
            node_type.isin(*SQL_JOB_TYPES), coalesce_attributes("query", "sql")
        ),
        "connector_class": when(
            node_type == "connector",
            coalesce_attributes("connector.class", "connector_class"),
        ),
    }
    step_json = json_object(
        kind="kind",
        qualified_name=filled("qualified_name"),
        display_name=filled("display_name"),
        sql="sql_text",
        connector_class="connector_class",
        schema_fields="fields",
    )
    name = null_to_empty(first_non_empty("qualified_name", "display_name"))
    step_line = format_template(
        "- {kind}: {name}{note}", name=name, note=_format_step_annotation()
    )
    return steps.withColumns(detail_columns).select(
        "source_id",
        "display_name",
        *detail_columns,
        "fields",
        step_json.alias("step_json"),
        step_line.alias("step_line"),
    )


def chain_json(
    tables: DataFrame, chain: DataFrame, max_bytes: int | None = None
) -> DataFrame:
    """Serialize each table's chain as a compact JSON array, returning `(table_id, chain_json, hops_kept, truncated)`.

    If `max_bytes` is set, keep the longest nearest-first prefix of whole steps that fits in that many UTF-8 bytes.
    """
    entry = expr("""'{"hop":' || hop || ',' || substr(step_json, 2)""")
    entries = chain.select("table_id", "position", entry.alias("entry"))
    if max_bytes is not None:
        entries = _nullify_overflow_entries(entries, max_bytes)
    json_arrays = entries.groupBy("table_id").agg(
        expr(
            "'[' || concat_ws(',', sort_array(collect_list(struct(position, entry))).entry) || ']' AS chain_json"
        ),
        expr("int(count(entry)) AS hops_kept"),
        expr("count(entry) < count(*) AS truncated"),
    )
    all_tables = tables.selectExpr("node_id AS table_id").join(
        json_arrays, "table_id", "left"
    )
    return all_tables.fillna({"chain_json": "[]", "hops_kept": 0, "truncated": False})


def _nullify_overflow_entries(entries: DataFrame, max_bytes: int) -> DataFrame:
    """Set entries to null once their cumulative size exceeds `max_bytes`.

    The minimum entry size bounds the position at which the limit is exceeded. Filtering to that position first
    caps the size of each window partition, regardless of how many ancestors a table has.
    """
    candidates = entries.filter(
        col("position") <= max_bytes // len(_SHORTEST_ENTRY) + 1
    )
    entries_with_size = candidates.selectExpr(
        "table_id",
        "position",
        "octet_length(entry) + 1 AS bytes",
        f"IF(bytes < {max_bytes}, entry, NULL) AS entry",
    )
    cumulative_bytes = (
        F.sum("bytes").over(Window.partitionBy("table_id").orderBy("position")) + 1
    )
    return entries_with_size.withColumn(
        "entry", when(cumulative_bytes <= max_bytes, col("entry"))
    )


def with_chain_summary(tables: DataFrame, chain: DataFrame) -> DataFrame:
    """Add a `summary` column with the chain as indented text, farthest step first. It is empty if there is no chain."""
    steps = aggregate(
        chain.selectExpr("table_id AS node_id", "hop", "position", "step_line AS line"),
        ["node_id"],
        farthest=F.max("hop"),
        steps=expr(
            "sort_array(collect_list(struct(-hop AS nearness, position, line)))"
        ),
    )
    summary = format_template(
        "Upstream lineage:\n{lines}\n  → {table}",
        lines=array_join(
            expr(
                "transform(steps, s -> repeat('  ', farthest + s.nearness) || s.line)"
            ),
            "\n",
        ),
        table=null_to_empty(first_non_empty("display_name", "qualified_name")),
    )
    return tables.join(steps, "node_id", "left").select(
        *tables.columns, null_to_empty(summary).alias("summary")
    )


def build_table_comments(
    tables: DataFrame, chain: DataFrame, as_of: datetime
) -> DataFrame:
    """Return `(table_id, qualified_name, comment)`, with the summary, environment and sync time in each comment."""
    environment = format_template(
        "Environment: {environment}", environment=filled("environment_id")
    )
    comment = concat_ws(
        "\n",
        filled("summary"),
        environment,
        lit(f"Last synced: {to_utc(as_of).isoformat()}"),
    )
    return with_chain_summary(tables, chain).select(
        col("node_id").alias("table_id"), "qualified_name", comment.alias("comment")
    )


def _format_step_annotation() -> Column:
    sql = strip(translate("sql_text", "\n", " "))
    truncated_sql = concat(
        substring(sql, 1, _SQL_PREVIEW_LENGTH - len("...")), lit("...")
    )
    return coalesce(
        format_template(
            " [SQL: {preview}]",
            preview=when(length(sql) > _SQL_PREVIEW_LENGTH, truncated_sql).otherwise(
                sql
            ),
        ),
        format_template(" [{connector_class}]"),
        format_template(
            " [{count} columns]", count=array_size("fields").cast("string")
        ),
        lit(""),
    )
