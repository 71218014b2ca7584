"""Queries over lineage metadata published to data catalogs."""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, explode, flatten, json_object_keys, transform

from rillmap.functions.json_text import present_keys
from rillmap.functions.text import join_with_commas, filled, sorted_distinct
from rillmap.operators.graph.selection import filter_catalog_tables
from rillmap.operators.graph.traversal import ancestors
from rillmap.operators.publish import assets, chains, table_lineage
from rillmap.plans import publish
from rillmap.queries.common import AS_OF, create_scratch_schema
from rillmap.sources.graph_store import read_graph
from rillmap.sources.landed import read_table
from rillmap.sources.run_events import validate_messages
from rillmap.sources.scratch import checkpointed, scratch_folder

_JOB_SUMMARY_COLUMNS = [
    "job_namespace",
    "job_name",
    "size(inputs) AS input_count",
    "size(outputs) AS output_count",
]


def _get_tables_and_upstream_chain(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    graph = read_graph(spark, folder)
    tables = filter_catalog_tables(graph.nodes)
    return tables, chains.upstream_chain(
        graph, ancestors(graph, tables, chains.STEP_TYPES)
    )


def _read_exported_events(spark: SparkSession, output: str) -> DataFrame:
    return validate_messages(spark.read.text(f"{output}/events").toDF("payload"))


def upstream_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Return each catalog table's upstream steps, nearest first, with their SQL, connector class or field count."""
    _, chain = _get_tables_and_upstream_chain(spark, folder)
    detail_columns = [
        "hop",
        "kind",
        "qualified_name",
        "display_name",
        "sql_text",
        "connector_class",
    ]
    return chain.selectExpr(
        "table_id",
        "int(position)",
        "source_id",
        *detail_columns,
        "coalesce(array_size(fields), 0) AS field_count",
    )


def chain_json(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize each catalog table's upstream chain as compact JSON within the Unity property size limit."""
    return chains.chain_json(
        *_get_tables_and_upstream_chain(spark, folder),
        max_bytes=table_lineage.UNITY_CHAIN_BYTES,
    )


def chain_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Format each catalog table's upstream chain as an indented, human-readable comment."""
    return chains.with_chain_summary(
        *_get_tables_and_upstream_chain(spark, folder)
    ).selectExpr("node_id AS table_id", "summary")


def table_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lineage properties to set on each Unity table."""
    graph = read_graph(spark, folder)
    lineage = table_lineage.TableLineage.of(
        graph, table_lineage.filter_unity_tables(graph.nodes)
    )
    return table_lineage.build_unity_properties(lineage, AS_OF).drop("qualified_name")


def publish_unity_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Publish ancestors, properties and comments for Unity, then return the ancestor table."""
    schema = create_scratch_schema(spark)
    publish.publish_unity_lineage(
        read_graph(spark, folder), scratch_folder(spark, "unity"), AS_OF, schema
    )
    return schema.read_table(spark, publish.ANCESTOR_TABLE)


def external_lineage_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Register topics as Unity external objects and return them joined to their downstream tables."""
    output = scratch_folder(spark, "unity_external")
    publish.publish_external_lineage(read_graph(spark, folder), output)
    external_objects = spark.read.parquet(f"{output}/objects").drop("object_name")
    return spark.read.parquet(f"{output}/relationships").join(
        external_objects, "topic_id"
    )


def publish_glue_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Write Glue table updates and return each table's resulting parameters."""
    output = scratch_folder(spark, "glue")
    publish.publish_glue_lineage(
        read_graph(spark, folder),
        read_table(spark, folder, "catalog_items"),
        output,
        AS_OF,
    )
    return spark.read.parquet(f"{output}/updates").select(
        "table_id", explode("parameters").alias("property_key", "property_value")
    )


def catalog_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert and return the Dataplex entry for each topic, job and consumer group."""
    entries = checkpointed(assets.catalog_entries(read_graph(spark, folder)))
    publish.publish_catalog_entries(entries, scratch_folder(spark, "google"))
    return entries.select(
        "node_id",
        "node_type",
        "entry_id",
        "fqn",
        join_with_commas(json_object_keys("aspect")).alias("aspect_keys"),
    )


def link_processes(spark: SparkSession, folder: str) -> DataFrame:
    """Write process patches and return each platform job with its matched process, if any."""
    graph = read_graph(spark, folder)
    output = scratch_folder(spark, "google")
    publish.publish_process_patches(
        graph, read_table(spark, folder, "catalog_items"), output
    )
    patches = spark.read.parquet(f"{output}/patches").select(
        "node_id", "process_name", "origin_fqn", "new_display_name"
    )
    return (
        assets.filter_process_jobs(graph.nodes)
        .select("node_id")
        .join(patches, "node_id", "left")
    )


def publish_google_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Publish events, entries and patches for Google, then return the datasets referenced by the events."""
    output = scratch_folder(spark, "google")
    publish.publish_google_lineage(
        read_graph(spark, folder),
        read_table(spark, folder, "catalog_items"),
        output,
        AS_OF,
    )
    return spark.read.parquet(f"{output}/event_datasets")


def publish_datazone_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Publish DataZone assets and events, then return one asset row per topic, even if topics share an asset."""
    graph = read_graph(spark, folder)
    get_assets = cache(lambda: checkpointed(assets.datazone_assets(graph)))
    publish.publish_datazone_lineage(
        graph, scratch_folder(spark, "datazone"), AS_OF, get_assets
    )
    return get_assets().selectExpr(
        "node_id",
        "external_id",
        "asset_name",
        "size(fields) AS field_count",
        "description",
    )


def publish_event_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Write START/COMPLETE event pairs and return each event with the names of its retained facets."""

    def format_facet_names(names: Column) -> Column:
        return filled(join_with_commas(sorted_distinct(names)))

    output = scratch_folder(spark, "event_pairs")
    publish.publish_event_pairs(read_graph(spark, folder), output, AS_OF)
    dataset_facets = flatten(
        transform(concat("inputs.facets", "outputs.facets"), present_keys)
    )
    events = _read_exported_events(spark, output).withColumns(
        {
            "job_facets": format_facet_names(present_keys("job_facets")),
            "dataset_facets": format_facet_names(dataset_facets),
        }
    )
    return events.selectExpr(
        "run_id", "event_type", *_JOB_SUMMARY_COLUMNS, "job_facets", "dataset_facets"
    )


def export_run_events(spark: SparkSession, folder: str) -> DataFrame:
    """Export the stored graph as OpenLineage JSON and return each payload with its run and job."""
    output = scratch_folder(spark, "openlineage")
    publish.export_run_events(read_graph(spark, folder), output, AS_OF)
    return _read_exported_events(spark, output).selectExpr(
        "run_id", *_JOB_SUMMARY_COLUMNS, "payload"
    )
