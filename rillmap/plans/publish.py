"""Lineage publishing jobs. Each job writes the payloads for one consumer, ready for any delivery tool to send."""

from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.sql import DataFrame

from rillmap.model import GOOGLE, Graph
from rillmap.operators.graph.selection import filter_catalog_tables
from rillmap.operators.openlineage.dialects import (
    FacetAllowlist,
    build_event_pairs,
    normalize_namespaces,
    filter_events_with_datasets,
)
from rillmap.operators.openlineage.from_graph import (
    event_datasets,
    graph_events,
    platform_only,
)
from rillmap.operators.publish import assets, table_lineage
from rillmap.operators.publish.chains import build_table_comments
from rillmap.operators.publish.table_lineage import TableLineage
from rillmap.operators.relational import get_latest_by_key
from rillmap.plans.report import Report
from rillmap.session import run_concurrently
from rillmap.sources.run_events import serialize_event
from rillmap.sources.scratch import checkpointed
from rillmap.sources.tables import (
    CatalogSchema,
    KeyedTable,
    hash_bucket,
    overwrite_table,
    wide_value_options,
)

ANCESTOR_TABLE = "lineage_ancestors"


def publish_unity_lineage(
    graph: Graph, output: str, as_of: datetime, schema: CatalogSchema | None = None
) -> Report:
    """Overwrite the ancestor rows, `properties` and `comments` for all Unity tables that have ancestors.

    Ancestor rows are written to the `lineage_ancestors` table in `schema`, or to a folder of that name if it is None.
    """
    lineage = TableLineage.of(
        graph, table_lineage.filter_unity_tables(graph.nodes), in_full=True
    )

    def write_ancestors() -> int:
        ancestors_df, max_chain_length = table_lineage.ancestor_rows(lineage, as_of)
        if schema:
            return schema.replace_table(
                ANCESTOR_TABLE, ancestors_df, **wide_value_options(max_chain_length)
            )
        return overwrite_table(
            ancestors_df,
            f"{output}/{ANCESTOR_TABLE}",
            **wide_value_options(max_chain_length),
        )

    ancestor_count, property_count, comment_count = run_concurrently(
        graph.spark,
        write_ancestors,
        lambda: overwrite_table(
            table_lineage.build_unity_properties(lineage, as_of), f"{output}/properties"
        ),
        lambda: overwrite_table(
            build_table_comments(lineage.tables, lineage.chain, as_of),
            f"{output}/comments",
        ),
    )
    report = Report("unity")
    report.count(
        tables_updated=comment_count,
        ancestor_rows=ancestor_count,
        properties=property_count,
    )
    return report


def publish_external_lineage(graph: Graph, output: str) -> Report:
    """Overwrite the `objects` that represent topics in Unity Catalog, and their `relationships` to tables."""
    report = Report("unity_external")
    pairs = checkpointed(table_lineage.build_external_lineage_pairs(graph))
    report.count(
        objects=overwrite_table(
            pairs.drop("table_id", "uc_table").distinct(), f"{output}/objects"
        ),
        relationships=overwrite_table(
            pairs.drop("description", "url"), f"{output}/relationships"
        ),
    )
    return report


def publish_glue_lineage(
    graph: Graph, catalog_items: DataFrame, output: str, as_of: datetime
) -> Report:
    """Overwrite `updates` for all Glue tables that have ancestors. Tables not in the catalog go to `missing`."""
    report = Report("glue")
    lineage = TableLineage.of(graph, table_lineage.filter_glue_tables(graph.nodes))
    updates = checkpointed(
        table_lineage.build_glue_updates(lineage, catalog_items, as_of)
    )
    report.count(
        tables_updated=overwrite_table(
            updates.filter("matched").drop("matched"), f"{output}/updates"
        )
    )
    if missing_count := overwrite_table(
        updates.filter("NOT matched").select("table_id", "qualified_name"),
        f"{output}/missing",
    ):
        report.fail(
            "missing",
            f"{missing_count} tables are not in the catalog; see {output}/missing",
        )
    return report


def publish_catalog_entries(entries: DataFrame, output: str) -> int:
    """Upsert Dataplex `entries` by entry ID and return the number of rows upserted."""
    return _upsert_by_key(entries, "entry_id", f"{output}/entries")


def publish_process_patches(graph: Graph, catalog_items: DataFrame, output: str) -> int:
    """Overwrite the `patches` that link lineage processes to their entries and return the row count."""
    return overwrite_table(
        assets.process_patches(graph.nodes, catalog_items), f"{output}/patches"
    )


def write_events(
    events: DataFrame, output: str, all_have_datasets: bool = False
) -> int:
    """Overwrite `events` with one JSON line per event that has datasets. Accepts graph or event log events.

    Set `all_have_datasets` to skip the filter, which makes Spark compute the dataset arrays a second time.
    """
    events_with_datasets = (
        events if all_have_datasets else filter_events_with_datasets(events)
    )
    return overwrite_table(
        events_with_datasets.select(serialize_event()), f"{output}/events", "text"
    )


def build_google_events(graph: Graph, as_of: datetime) -> DataFrame:
    """Build the events that Google's lineage service can link. Empty if there is no BigQuery table to link to."""
    events = filter_events_with_datasets(
        normalize_namespaces(graph_events(graph, as_of), "google")
    )
    return (
        events.limit(0)
        if filter_catalog_tables(graph.nodes, GOOGLE, "google").isEmpty()
        else events
    )


def publish_google_lineage(
    graph: Graph, catalog_items: DataFrame, output: str, as_of: datetime
) -> Report:
    """Upsert `entries` and overwrite `events` and `patches`. Events are written even if the other two steps fail.

    `event_datasets` maps each event's datasets to their graph nodes, since the payloads omit that mapping.
    """

    def publish_events() -> int:
        events = checkpointed(build_google_events(graph, as_of))
        overwrite_table(event_datasets(events), f"{output}/event_datasets")
        return write_events(events, output)

    report = Report("google")
    run_concurrently(
        graph.spark,
        lambda: report.attempt(
            "entries",
            lambda: publish_catalog_entries(assets.catalog_entries(graph), output),
        ),
        lambda: report.count(events=publish_events()),
        lambda: report.attempt(
            "patches", lambda: publish_process_patches(graph, catalog_items, output)
        ),
    )
    return report


def publish_datazone_lineage(
    graph: Graph,
    output: str,
    as_of: datetime,
    get_assets: Callable[[], DataFrame] | None = None,
) -> Report:
    """Upsert topics as `assets` and overwrite `events`. Events are written even if the assets step fails.

    A caller that also needs the graph's `datazone_assets` can share them through `get_assets`. The callback runs
    inside the assets step, so its failure does not block the events either.
    """

    def publish_assets() -> int:
        topic_assets = get_assets() if get_assets else assets.datazone_assets(graph)
        return _upsert_by_key(topic_assets, "external_id", f"{output}/assets")

    def publish_events() -> int:
        return write_events(
            normalize_namespaces(graph_events(graph, as_of), "datazone"), output
        )

    report = Report("datazone")
    run_concurrently(
        graph.spark,
        lambda: report.attempt("assets", publish_assets),
        lambda: report.count(events=publish_events()),
    )
    return report


def publish_event_pairs(
    graph: Graph,
    output: str,
    as_of: datetime,
    allowed_facets: FacetAllowlist = FacetAllowlist(),
) -> Report:
    """Overwrite `events` with a START and a COMPLETE event per run, for catalogs that require both."""
    report = Report("event_pairs")
    pairs = build_event_pairs(graph_events(graph, as_of), allowed_facets)
    report.count(events=write_events(pairs, output, all_have_datasets=True))
    return report


def export_run_events(
    graph: Graph, output: str, as_of: datetime, platform_nodes_only: bool = False
) -> Report:
    """Overwrite `events` with the graph's unmodified run events, for any OpenLineage endpoint."""
    report = Report("openlineage")
    events = graph_events(platform_only(graph) if platform_nodes_only else graph, as_of)
    report.count(events=write_events(events, output))
    return report


PUBLISHERS: dict[str, Callable[[Graph, DataFrame, str, datetime], Report]] = {
    "unity": lambda graph, _, output, as_of: publish_unity_lineage(
        graph, output, as_of
    ),
    "unity_external": lambda graph, _, output, as_of: publish_external_lineage(
        graph, output
    ),
    "glue": publish_glue_lineage,
    "google": publish_google_lineage,
    "datazone": lambda graph, _, output, as_of: publish_datazone_lineage(
        graph, output, as_of
    ),
    "event_pairs": lambda graph, _, output, as_of: publish_event_pairs(
        graph, output, as_of
    ),
    "openlineage": lambda graph, _, output, as_of: export_run_events(
        graph, output, as_of
    ),
}


def publish_to_catalogs(
    catalogs: Iterable[str],
    graph: Graph,
    catalog_items: DataFrame,
    output: str,
    as_of: datetime,
) -> Report:
    """Run the named `PUBLISHERS`, each writing to `<output>/<name>`. A failure in one does not block the others."""
    report = Report("publish")
    for catalog in catalogs:
        with report.isolating(catalog):
            report.include(
                PUBLISHERS[catalog](graph, catalog_items, f"{output}/{catalog}", as_of)
            )
    return report


def _upsert_by_key(df: DataFrame, key: str, path: str) -> int:
    """Deduplicate by `key`, keeping the highest node ID, then upsert the result and return its row count."""
    deduplicated = checkpointed(
        get_latest_by_key(df, [key], "node_id").withColumn("bucket", hash_bucket([key]))
    )
    KeyedTable(path, deduplicated.schema, [key], "bucket").upsert(
        deduplicated, balanced=True
    )
    return deduplicated.count()
