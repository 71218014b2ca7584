"""Lineage traversal directly over the event log, alternating between datasets and jobs."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from rillmap.operators.graph.traversal import check_hop_limit
from rillmap.operators.openlineage.event_log import (
    DATASET_KEY,
    JOB_KEY,
    extract_dataset_references,
)
from rillmap.operators.relational import aggregate, union_all
from rillmap.operators.skew import Salting
from rillmap.sources.scratch import checkpointed, materialize_with_metrics

SEED_KEY = ["seed_namespace", "seed_name"]

_VISIT_KEY = [*SEED_KEY, *JOB_KEY]
_TRAVERSAL_COLUMNS = ["seq", "is_downstream"]

# A job is visited only if it references a frontier dataset in one of these roles.
_ROLES_BY_DIRECTION = {
    "upstream": ["output"],
    "downstream": ["input"],
    "both": ["input", "output"],
}


@dataclass(frozen=True)
class EventTraversal:
    """Per-seed traversal result: the visited `jobs` with `level_no`, `direction` and `seq`, and the expanded `datasets`."""

    jobs: DataFrame
    datasets: DataFrame


def get_event_dataset_usage(events: DataFrame) -> DataFrame:
    """Return checkpointed dataset references with only the event, job, role and dataset columns needed for traversal."""
    return checkpointed(
        extract_dataset_references(events).select("seq", *JOB_KEY, "role", *DATASET_KEY)
    )


def traverse_events(
    dataset_usage: DataFrame,
    seeds: DataFrame,
    direction: Literal["upstream", "downstream", "both"],
    depth: int = 5,
) -> EventTraversal:
    """Traverse lineage independently from each dataset in `seeds`, up to `depth` jobs deep.

    A job is visited once per seed, through its first event that references a frontier dataset. If that event writes
    a frontier dataset, the job is upstream and traversal continues with the event's inputs, otherwise with its outputs.
    """
    check_hop_limit(depth)
    # Deduplicate job runs to the earliest event per dataset and job, preferring the output role within that event.
    matching_usage = dataset_usage.filter(
        col("role").isin(_ROLES_BY_DIRECTION[direction])
    )
    first_usage = expr("min(struct(seq, role = 'input' AS is_downstream))")
    dataset_to_job = checkpointed(
        aggregate(matching_usage, [*DATASET_KEY, *JOB_KEY], entrance=first_usage)
    )
    event_to_dataset = dataset_usage.selectExpr(
        "seq", "role = 'output' AS is_downstream", *DATASET_KEY
    )
    event_to_dataset = checkpointed(
        event_to_dataset.join(
            dataset_to_job.select("entrance.*"), _TRAVERSAL_COLUMNS, "semi"
        )
    )
    salting = Salting.measure(dataset_to_job, "dataset_name")
    dataset_to_job = dataset_to_job.withColumn(
        "salt", salting.one_salt(col("dataset_name"))
    )

    frontier = seeds.select(DATASET_KEY * 2).toDF(*SEED_KEY, *DATASET_KEY).distinct()
    frontiers, jobs_by_level = [], []
    for level_no in range(1, depth + 1):
        frontiers.append(frontier)
        salted_frontier = frontier.withColumn(
            "salt", salting.every_salt(col("dataset_name"))
        )
        candidate_jobs = salted_frontier.join(dataset_to_job, [*DATASET_KEY, "salt"])
        jobs = aggregate(candidate_jobs, _VISIT_KEY, entrance=F.min("entrance")).select(
            *_VISIT_KEY, "entrance.*"
        )
        # Exclude visited jobs. Datasets need no such check, since those from earlier frontiers lead only to visited jobs.
        if jobs_by_level:
            jobs = jobs.join(union_all(jobs_by_level), _VISIT_KEY, "anti")
        jobs, metrics = materialize_with_metrics(jobs, size=count("*"))
        jobs_by_level.append(jobs.withColumn("level_no", lit(level_no)))
        if not metrics["size"]:
            break
        frontier = (
            jobs.join(event_to_dataset, _TRAVERSAL_COLUMNS)
            .select(*SEED_KEY, *DATASET_KEY)
            .distinct()
        )

    direction_expr = "IF(is_downstream, 'downstream', 'upstream') AS direction"
    return EventTraversal(
        union_all(jobs_by_level).selectExpr(
            *_VISIT_KEY, "level_no", direction_expr, "seq"
        ),
        union_all(frontiers).distinct(),
    )
