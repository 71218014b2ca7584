"""Run the lineage jobs. Each command prints its report as JSON, and exits with 1 if a step failed."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession

from rillmap.model import NODE_TYPES
from rillmap.operators.changes import COOLDOWN
from rillmap.operators.extract.assemble import EXTRACTOR_KINDS, Extraction
from rillmap.operators.graph.selection import NodeFilter
from rillmap.operators.graph.traversal import find_reachable_nodes
from rillmap.plans import enrich, extract, publish, shop, transfer
from rillmap.plans.report import Report
from rillmap.queries import get_all_queries
from rillmap.session import build_session
from rillmap.sources.graph_files import read_json_files
from rillmap.sources.graph_store import read_graph
from rillmap.sources.landed import read_optional_table, read_table, stream_table
from rillmap.sources.tables import CatalogSchema, overwrite_table
from rillmap.streaming import audit_log, orders, run_events, telemetry
from rillmap.streaming.live_graph import LiveGraph
from rillmap.streaming.watcher import AUDIT_LOG, POLLS, Watcher

# Job name -> (input table, start function, *static lookup tables).
_STREAMING_JOBS = {
    "ingest": ("run_events", run_events.start_ingest),
    "runs": ("run_events", run_events.start_run_history),
    "audit": ("audit_messages", audit_log.start_audit_events),
    "throughput": ("metric_points", telemetry.start_throughput),
    "order-stats": ("shop_orders", orders.start_order_stats),
    "high-value-orders": ("shop_orders", orders.start_high_value_orders),
    "enriched-orders": ("shop_orders", orders.start_enriched_orders, "shop_customers"),
}


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


_OPTIONS = {
    "--landing": {"required": True, "help": "folder with the input tables"},
    "--graph": {"required": True, "help": "folder with a stored graph"},
    "--output": {"required": True, "help": "folder to write to"},
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "ISO 8601 time to report on (default: now)",
    },
    "--environment": {
        "action": "append",
        "help": "extract only this environment; can be repeated",
    },
    "--cluster": {
        "action": "append",
        "help": "extract only this cluster; can be repeated",
    },
    "--without": {
        "action": "append",
        "default": [],
        "choices": EXTRACTOR_KINDS,
        "help": "switch an extractor off",
    },
    "--ancestors": {
        "action": "store_true",
        "help": "also write what feeds each catalog table",
    },
    "--lookback-hours": {
        "type": int,
        "default": 1,
        "help": "how far back activity counts",
    },
    "--no-catalogs": {"action": "store_true", "help": "leave out catalog data"},
    "--no-metrics": {"action": "store_true", "help": "leave out activity metrics"},
    "--graph-id": {"default": "main", "help": "name of the graph"},
    "--to": {
        "action": "append",
        "default": [],
        "choices": publish.PUBLISHERS,
        "help": "catalog to publish to",
    },
    "--base": {"help": "folder with the graph to start from on first use"},
    "--every": {
        "type": _parse_seconds,
        "help": "seconds between batches (default: take what has landed, then stop)",
    },
    "--files-per-batch": {"type": int, "help": "most input files in one batch"},
    "--polls": {
        "action": "store_true",
        "help": "watch polled pages instead of the audit log",
    },
    "--cooldown": {
        "type": _parse_seconds,
        "default": COOLDOWN,
        "help": "seconds of quiet that end a burst",
    },
    "--schema": {"required": True, "help": "catalog schema to write the tables to"},
    "--location": {
        "help": "absolute folder for the tables; needed unless the catalog outlives the session"
    },
    "--node-id": {"help": "start from this node"},
    "--node-type": {"choices": NODE_TYPES, "help": "start from the nodes of this type"},
    "--search": {"help": "start from the nodes with this text in a name"},
    "--hops": {"type": int, "default": 3, "help": "most edges to follow, 1 to 50"},
    "direction": {"choices": ("upstream", "downstream")},
    "files": {"help": "a JSON file, or a folder or glob of them"},
    "job": {"choices": _STREAMING_JOBS},
    "query": {
        "choices": get_all_queries(),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
}


def _build_extraction_config(options: argparse.Namespace) -> Extraction:
    return Extraction(options.environment, options.cluster, options.without)


def _run_extract(spark: SparkSession, options: argparse.Namespace) -> Report:
    """Build the graph of a crawl."""
    job = extract.extract_and_publish if options.ancestors else extract.extract_graph
    return job(
        spark,
        options.landing,
        options.output,
        options.as_of,
        _build_extraction_config(options),
    )


def _run_enrich(spark: SparkSession, options: argparse.Namespace) -> Report:
    """Add catalog data and activity metrics to a stored graph."""
    paths = options.graph, options.landing, options.output
    flags = {"catalogs": not options.no_catalogs, "metrics": not options.no_metrics}
    return enrich.enrich_graph(
        spark, *paths, options.as_of, options.lookback_hours, **flags
    )


def _run_import(spark: SparkSession, options: argparse.Namespace) -> Report:
    """Upsert the uploaded graph files into a stored graph."""
    files = read_table(spark, options.landing, "graph_files")
    return transfer.import_graph_files(
        read_graph(spark, options.graph), files, options.output
    )


def _run_load(spark: SparkSession, options: argparse.Namespace) -> Report:
    """Upsert JSON graph documents into the graph in OUTPUT, which need not exist yet."""
    files = read_json_files(spark, options.files, options.graph_id)
    return transfer.import_graph_files(
        read_graph(spark, options.output, missing_ok=True), files, options.output
    )


def _run_export(spark: SparkSession, options: argparse.Namespace) -> Report:
    """Save a stored graph as JSON."""
    return transfer.export_graph(
        read_graph(spark, options.graph), options.output, options.graph_id
    )


def _run_publish(spark: SparkSession, options: argparse.Namespace) -> Report:
    """Write the payloads for the chosen catalogs, by default for all."""
    graph = read_graph(spark, options.graph)
    catalog_items = read_optional_table(spark, options.landing, "catalog_items")
    return publish.publish_to_catalogs(
        options.to or publish.PUBLISHERS,
        graph,
        catalog_items,
        options.output,
        options.as_of,
    )


def _run_trace(spark: SparkSession, options: argparse.Namespace) -> Report:
    """List what lies upstream or downstream of the matching nodes, in OUTPUT/DIRECTION."""
    graph = read_graph(spark, options.graph)
    report = Report("trace")
    seed_nodes = graph.nodes.filter(
        NodeFilter(
            options.node_id, options.node_type, search=options.search
        ).condition()
    )
    reachable_nodes = find_reachable_nodes(
        graph, seed_nodes, options.direction, options.hops
    )
    report.count(
        rows=overwrite_table(reachable_nodes, f"{options.output}/{options.direction}")
    )
    return report


def _run_watch(spark: SparkSession, options: argparse.Namespace) -> Report:
    """Take in changes, and rebuild the environments in which they have settled: once, or with --every until stopped."""
    source = POLLS if options.polls else AUDIT_LOG
    base_graph = read_graph(spark, options.base) if options.base else None
    watcher = Watcher(
        options.landing,
        options.output,
        source,
        options.cooldown,
        options.to,
        _build_extraction_config(options),
        base_graph,
    )
    records = stream_table(
        spark, options.landing, source.table, options.files_per_batch
    )
    if not options.every:
        return watcher.catch_up(records, options.as_of)
    with watcher.start(records, options.every) as running_watcher:
        running_watcher.wait()
    return Report("watch")


def _run_follow(spark: SparkSession, options: argparse.Namespace) -> Report:
    """Keep a graph current from the stream of run events."""
    messages = stream_table(
        spark, options.landing, "run_events", options.files_per_batch
    )
    base_graph = read_graph(spark, options.base) if options.base else None
    LiveGraph(options.output).follow(
        messages, base_graph, options.every
    ).awaitTermination()
    return Report("follow")


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> Report:
    """Run one of the other streaming jobs."""
    input_table, start_query, *static_tables = _STREAMING_JOBS[options.job]
    input_stream = stream_table(
        spark, options.landing, input_table, options.files_per_batch
    )
    lookups = [read_table(spark, options.landing, name) for name in static_tables]
    start_query(
        input_stream, *lookups, options.output, every=options.every
    ).awaitTermination()
    return Report(options.job)


def _run_shop(spark: SparkSession, options: argparse.Namespace) -> Report:
    """Mirror the shop's tables into a schema, and rebuild its summary tables."""
    tables = [
        read_table(spark, options.landing, name)
        for name in ("shop_orders", "shop_customers")
    ]
    report = Report("shop")
    schema = CatalogSchema(options.schema, options.location)
    report.include(shop.mirror_tables(shop.build_shop_tables(*tables), schema))
    report.include(shop.rebuild_customer_order_summary(*tables, schema))
    report.include(shop.rebuild_joined_orders(*tables, schema, options.as_of))
    return report


def _run_query(spark: SparkSession, options: argparse.Namespace) -> Report:
    """Run a ready-made query, and write its result to OUTPUT/QUERY as Parquet."""
    report = Report(options.query)
    result = get_all_queries()[options.query](spark, options.landing)
    report.count(rows=overwrite_table(result, f"{options.output}/{options.query}"))
    return report


_SCOPE_OPTIONS = "--environment --cluster --without"
_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, argparse.Namespace], Report], str]
] = {
    "extract": (
        _run_extract,
        f"--landing --output --as-of {_SCOPE_OPTIONS} --ancestors",
    ),
    "enrich": (
        _run_enrich,
        "--graph --landing --output --as-of --lookback-hours --no-catalogs --no-metrics",
    ),
    "import": (_run_import, "--graph --landing --output"),
    "load": (_run_load, "files --output --graph-id"),
    "export": (_run_export, "--graph --output --graph-id"),
    "publish": (_run_publish, "--graph --landing --output --as-of --to"),
    "trace": (
        _run_trace,
        "direction --graph --output --node-id --node-type --search --hops",
    ),
    "watch": (
        _run_watch,
        f"--landing --output --as-of {_SCOPE_OPTIONS} --to --polls --cooldown --base --every --files-per-batch",
    ),
    "follow": (_run_follow, "--landing --output --base --every --files-per-batch"),
    "stream": (_run_stream, "job --landing --output --every --files-per-batch"),
    "shop": (_run_shop, "--landing --schema --location --as-of"),
    "query": (_run_query, "query --landing --output"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rillmap", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(run=handler, as_of=datetime.now(timezone.utc))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("rillmap").setLevel(logging.INFO)
    report = options.run(SparkSession.getActiveSession() or build_session(), options)
    print(json.dumps(asdict(report)))
    return 1 if report.errors else 0
