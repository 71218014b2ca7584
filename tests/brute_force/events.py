"""Brute-force expected results for run event queries and graph-to-event conversion."""

import uuid
from datetime import datetime, timezone
from fnmatch import fnmatchcase
from functools import cache

from tests.brute_force.estate import (
    DATASET_TYPES,
    JOB_TYPES,
    Record,
    answers,
    coalesce,
    group_by_key,
    join_distinct,
    parse_timestamp,
    parse,
    join_non_null_keys,
    record,
)
from tests.brute_force.graph import get_schema_fields

ROLES = ("input", "output")


@cache
def valid_events(estate):
    events = []
    for message in estate.table("run_events"):
        body = record(parse(message.payload))
        job, time, run_id = (
            body.part("job"),
            parse_timestamp(body.eventTime),
            body.part("run").runId,
        )
        datasets = {role: body.each(f"{role}s") for role in ROLES}
        has_names = all(
            None not in address(entity)
            for entity in (job, *datasets["input"], *datasets["output"])
        )
        if (
            time
            and has_names
            and run_id is not None
            and body.eventType
            in (
                "START",
                "RUNNING",
                "COMPLETE",
                "FAIL",
                "ABORT",
            )
        ):
            events.append(
                Record(
                    datasets,
                    seq=message.seq,
                    time=time,
                    state=body.eventType,
                    run_id=run_id,
                    job=job,
                )
            )
    return events


def address(party):
    return party.namespace, party.name


def envelope(event):
    return event.time, event.state, event.run_id, *address(event.job)


def get_dataset_references(event):
    return [
        (role, position, dataset)
        for role in ROLES
        for position, dataset in enumerate(event[role], 1)
    ]


@answers
def ingest_run_events(estate):
    accepted = {
        e.seq: (True, *envelope(e), len(e.input), len(e.output))
        for e in valid_events(estate)
    }
    return [
        (message.seq, *accepted.get(message.seq, (False, *[None] * 7)))
        for message in estate.table("run_events")
    ]


@answers
def run_history(estate):
    for run_id, events in group_by_key(
        (event.run_id, event) for event in valid_events(estate)
    ).items():
        ordered = sorted(events, key=lambda event: event.time)
        yield run_id, ordered[-1].state, *address(ordered[-1].job), ordered[
            0
        ].time, ordered[-1].time, len(events)


def as_node(party, is_job=False):
    scheme, _, path = party.namespace.partition("://")
    environment, _, cluster = path.partition("/")
    system = (
        scheme if scheme in ("confluent", "databricks", "aws", "google") else "external"
    )
    dataset_type = {"confluent": "kafka_topic", "external": "external_dataset"}.get(
        system, "catalog_table"
    )
    node_type = "connector" if is_job else dataset_type
    return Record(
        node_id=f"{system}:{node_type}:{environment}:{party.name}",
        details=(system, node_type, party.name, environment or None),
        cluster=cluster or None,
        tags=(
            [] if is_job else party.part("facets").part("confluent_kafka").each("tags")
        ),
    )


@answers
def events_to_graph(estate):
    observed_nodes = []
    for event in valid_events(estate):
        if not event.job.name.startswith("_identity_"):
            observed_nodes += [
                as_node(event.job, is_job=True),
                *map(as_node, event.input),
            ]
        observed_nodes += map(as_node, event.output)
    for node_id, nodes in group_by_key(
        (node.node_id, node) for node in reversed(observed_nodes)
    ).items():
        tags = join_distinct(tag for node in nodes for tag in node.tags)
        yield node_id, *nodes[0].details, coalesce(
            *(node.cluster for node in nodes)
        ), tags


@answers
def stream_lineage(estate):
    edges = {
        (edge.src_id, edge.dst_id, edge.edge_type): (edge.confidence, None)
        for edge in estate.edges
    }
    for event in valid_events(estate):
        job_id = as_node(event.job, is_job=True).node_id
        for role, _, dataset in (
            []
            if event.job.name.startswith("_identity_")
            else get_dataset_references(event)
        ):
            node_id = as_node(dataset).node_id
            edges[
                (
                    (node_id, job_id, "consumes")
                    if role == "input"
                    else (job_id, node_id, "produces")
                )
            ] = (1.0, event.seq)
    return [(*key, *value) for key, value in edges.items()]


def normalize_namespace(namespace, role, target):
    if namespace.startswith("confluent://"):
        return f"kafka://{namespace.split('/')[-1] or 'unknown'}"
    if role == "output" and namespace.startswith("google://"):
        return "bigquery"
    passthrough_prefixes = (
        ("kafka://", "aws://")
        if (role, target) == ("output", "datazone")
        else ("kafka://",)
    )
    return (
        namespace
        if namespace == "bigquery" or namespace.startswith(passthrough_prefixes)
        else None
    )


@answers
def normalize_namespaces(estate):
    for event in valid_events(estate):
        for role, position, dataset in get_dataset_references(event):
            for target in ("google", "datazone"):
                if namespace := normalize_namespace(dataset.namespace, role, target):
                    yield target, event.seq, role, position, namespace, dataset.name


@answers
def query_events(estate):
    since, until = (datetime(2025, 3, day, tzinfo=timezone.utc) for day in (4, 9))
    matches = [
        event
        for event in valid_events(estate)
        if fnmatchcase(event.job.namespace, "confluent://*")
        and fnmatchcase(event.job.name, "*_?????.step[0-3]")
        and since <= event.time <= until
    ]
    return [
        (event.seq, index // 100 + 1, index % 100 + 1, *envelope(event))
        for index, event in enumerate(matches)
    ]


@answers
def list_datasets(estate):
    references = (
        (address(d), (event.seq, role, d))
        for event in valid_events(estate)
        for role, _, d in get_dataset_references(event)
    )
    for key, ((seq, role, dataset), *_) in group_by_key(references).items():
        fields = dataset.part("facets").part("schema").fields
        yield *key, seq, role, join_non_null_keys(dataset.part("facets")), (
            None if fields is None else len(fields)
        )


def events_by_job(estate):
    return group_by_key(
        (address(event.job), event) for event in valid_events(estate)
    ).items()


@answers
def list_jobs(estate):
    for job, (first, *_) in events_by_job(estate):
        yield *job, first.seq, join_non_null_keys(
            first.job.part("facets")
        ), first.job.part("facets").part("sql").query


@answers
def job_latest_io(estate):
    for job, events in events_by_job(estate):
        latest_event = max(events, key=lambda event: (event.time, event.seq))
        for role, position, dataset in get_dataset_references(latest_event) or [
            ("none", 0, Record())
        ]:
            yield *job, role, position, latest_event.seq, latest_event.time, *address(
                dataset
            )


@cache
def events_by_dataset(estate, roles):
    return group_by_key(
        (address(d), event)
        for event in valid_events(estate)
        for role in roles
        for d in event[role]
    )


def traverse_lineage(estate, seed, roles):
    dataset_events, jobs, datasets, frontier = (
        events_by_dataset(estate, roles),
        {},
        set(),
        {seed},
    )
    for depth in range(1, 6):
        datasets |= frontier
        neighbors = set()
        for event in sorted(
            (
                event
                for dataset in frontier
                for event in dataset_events.get(dataset, [])
            ),
            key=lambda e: e.seq,
        ):
            if address(event.job) not in jobs:
                frontier_outputs = frontier & set(map(address, event.output))
                jobs[address(event.job)] = (
                    depth,
                    "upstream" if frontier_outputs else "downstream",
                    event.seq,
                )
                neighbors.update(
                    map(address, event.input if frontier_outputs else event.output)
                )
        frontier = neighbors - datasets
    return jobs, datasets


@answers
def dataset_lineage(estate):
    for seed in events_by_dataset(estate, ROLES):
        jobs, _ = traverse_lineage(estate, seed, ("output",))
        yield from ((*seed, *job, depth, seq) for job, (depth, _, seq) in jobs.items())


@answers
def dataset_neighborhood(estate):
    jobs, datasets = traverse_lineage(
        estate, ("databricks://ws-core.lake.example", "core_lake.gold.accounts"), ROLES
    )
    return [(*job, *visit, len(datasets)) for job, visit in jobs.items()]


def get_namespace(node):
    environment = node.environment_id or "unknown"
    cluster = node.cluster_id or "default"
    attrs = node.attrs
    paths = {
        "databricks": [coalesce(attrs.workspace_url, "default")],
        "aws": [
            coalesce(attrs.aws_region, "us-east-1"),
            coalesce(attrs.database, cluster),
        ],
        "google": [
            coalesce(attrs.project_id, environment),
            coalesce(attrs.dataset_id, cluster),
        ],
    }
    return f"{node.system_type}://{'/'.join(paths.get(node.system_type, [environment, cluster]))}"


def graph_runs(nodes, edges):
    """Yield one run per job and one identity run per dataset that no job reads or writes.

    Each run's `input` and `output` are lists of (dataset, edge type) pairs.
    """
    job_io = group_by_key([])
    for edge in edges:
        src = nodes.get(edge.src_id, Record())
        dst = nodes.get(edge.dst_id, Record())
        if (
            src.node_type in DATASET_TYPES
            and dst.node_type in JOB_TYPES
            and edge.edge_type in ("consumes", "transforms")
        ):
            job_io[dst.node_id, "input"].append((src, edge.edge_type))
        is_write = edge.edge_type in ("produces", "transforms", "materializes")
        if src.node_type in JOB_TYPES and dst.node_type in DATASET_TYPES and is_write:
            job_io[src.node_id, "output"].append((dst, edge.edge_type))
    linked_dataset_ids = {
        dataset.node_id for links in job_io.values() for dataset, _ in links
    }
    for node_id, node in nodes.items():
        run = Record(
            node=node,
            namespace=get_namespace(node),
            **{role: job_io[node_id, role] for role in ROLES},
        )
        if node.node_type in JOB_TYPES:
            yield Record(
                run,
                run_id=str(uuid.uuid5(uuid.NAMESPACE_DNS, node_id)),
                name=node.qualified_name,
            )
        elif node.node_type in DATASET_TYPES and node_id not in linked_dataset_ids:
            run_id = str(uuid.uuid5(uuid.NAMESPACE_DNS, f"identity:{node_id}"))
            yield Record(
                run,
                run_id=run_id,
                name=f"_identity_{node.qualified_name}",
                output=[(node, "")],
                identity=True,
            )


@cache
def stored_runs(estate):
    return list(graph_runs(estate.nodes, estate.edges))


@answers
def lineage_entities(estate):
    schemas = estate.successors({"has_schema"})
    for node in estate.of_type(*DATASET_TYPES, *JOB_TYPES):
        is_dataset = node.node_type in DATASET_TYPES
        is_topic = node.node_type == "kafka_topic"
        is_sql_job = node.node_type in ("ksqldb_query", "flink_job")
        field_count = (
            sum(len(get_schema_fields(estate.nodes[s])) for s in schemas[node.node_id])
            if is_dataset
            else None
        )
        facets = {
            "schema": field_count,
            "dataSource": is_dataset and node.url,
            "confluent_kafka": is_topic,
            "confluent_connector": node.node_type == "connector",
            "documentation": is_sql_job,
            "sql": is_sql_job and (node.attrs.query or node.attrs.sql),
        }
        partitions = (
            coalesce(node.attrs.partitions, node.attrs.partitions_count)
            if is_topic
            else None
        )
        facet_names = join_distinct(filter(facets.get, facets))
        yield node.node_id, "dataset" if is_dataset else "job", get_namespace(
            node
        ), facet_names, field_count, partitions


@answers
def job_events(estate):
    for run in (run for run in stored_runs(estate) if not run.identity):
        job_id = run.node.node_id
        job = (run.run_id, run.namespace, run.name)
        for role in ROLES:
            for dataset, edge_type in run[role]:
                yield job_id, role, dataset.node_id, edge_type, *job, get_namespace(
                    dataset
                ), dataset.qualified_name
        if not run.input + run.output:
            yield job_id, "none", "", "", *job, None, None


@answers
def identity_events(estate):
    runs = [run for run in stored_runs(estate) if run.identity]
    return [
        (run.node.node_id, run.run_id, run.namespace, run.name, run.node.qualified_name)
        for run in runs
    ]


@answers
def export_run_events(estate):
    """Return the expected export rows, excluding the payload, which is tested separately."""
    runs = [run for run in stored_runs(estate) if run.input + run.output]
    return [
        (run.run_id, run.namespace, run.name, len(run.input), len(run.output))
        for run in runs
    ]


@answers
def publish_event_pairs(estate):
    standard_facets = {"schema", "dataSource", "sql", "documentation"}
    facets = {
        row[0]: set(row[3].split(",")) & standard_facets
        for row in lineage_entities(estate)
    }
    for run in stored_runs(estate):
        job_facets = (
            None if run.identity else join_distinct(facets[run.node.node_id]) or None
        )
        dataset_facets = (
            join_distinct(
                name
                for node, _ in run.input + run.output
                for name in facets[node.node_id]
            )
            or None
        )
        for state in ("START", "COMPLETE") if run.input + run.output else ():
            yield run.run_id, state, run.namespace, run.name, len(run.input), len(
                run.output
            ), job_facets, dataset_facets


@answers
def publish_google_lineage(estate):
    has_tables = any(
        table.system_type == "google"
        for table in estate.tables_of("GOOGLE_DATA_LINEAGE")
    )
    return {
        (
            run.run_id,
            role,
            dataset.node_id,
            run.namespace,
            run.name,
            namespace,
            dataset.qualified_name,
        )
        for run in stored_runs(estate)
        for role in ROLES
        for dataset, _ in run[role]
        if has_tables
        and (namespace := normalize_namespace(get_namespace(dataset), role, "google"))
    }
