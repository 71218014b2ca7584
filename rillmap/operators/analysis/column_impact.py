"""Column-level downstream impact analysis for breaking schema changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rillmap.operators.analysis.column_lineage import column_lineage
from rillmap.operators.analysis.schema_evolution import detect_breaking_changes
from rillmap.operators.graph.propagation import breadth_first_search
from rillmap.operators.relational import aggregate, union_all
from rillmap.operators.skew import salted_left_join
from rillmap.session import run_concurrently
from rillmap.sources.scratch import materialize

_SOURCE_KEY = ["topic_id", "field_name"]
_TARGET_KEY = ["target_id", "column_name"]


def breaking_change_impact(crawl: DataFrame) -> DataFrame:
    """Return `(topic_id, field_name, target_id, column_name, version, hop, job_id)` per broken field and impacted column.

    A top-level field of a value schema is broken if any version makes a breaking change to it or to a nested field, and
    `version` is the highest such version. A record-level change breaks every field that a job reads. `hop` is the number
    of jobs on the shortest path, and `job_id` is the smallest ID among the final jobs of all shortest paths.
    """
    lineage, changes = run_concurrently(
        crawl.sparkSession,
        lambda: materialize(_links(crawl)),
        lambda: materialize(detect_breaking_changes(crawl).filter("role = 'value'")),
    )
    # The BFS runs on numeric IDs and excludes columns that no job reads, since those can only be leaf nodes.
    fields = materialize(_assign_field_ids(changes, lineage))
    out_edges = (
        lineage.join(fields, _SOURCE_KEY)
        .groupBy(*_SOURCE_KEY, "tail", *_TARGET_KEY)
        .agg(F.min("job_id").alias("job_id"))
    )
    out_edges = materialize(out_edges.drop(*_SOURCE_KEY))
    bfs_edges = out_edges.join(
        fields.select(*_SOURCE_KEY, "tail").toDF(*_TARGET_KEY, "head"), _TARGET_KEY
    )
    broken_fields = fields.filter("version IS NOT NULL").withColumnRenamed(
        "tail", "seed"
    )
    reachable = breadth_first_search(
        bfs_edges, broken_fields.selectExpr("seed", "seed AS node")
    ).withColumnRenamed("node", "tail")
    final_edges = salted_left_join(out_edges, reachable, "tail").filter(
        "seed IS NOT NULL"
    )
    shortest_paths = aggregate(
        final_edges,
        ["seed", *_TARGET_KEY],
        way=expr("min(struct(hop + 1 AS hop, job_id))"),
    )
    impacted_columns = shortest_paths.join(broken_fields, "seed").filter(
        "topic_id != target_id OR field_name != column_name"
    )
    return impacted_columns.select(*_SOURCE_KEY, *_TARGET_KEY, "version", "way.*")


def _links(crawl: DataFrame) -> DataFrame:
    lineage = column_lineage(crawl).filter(
        "source_id IS NOT NULL AND target_id IS NOT NULL"
    )
    return lineage.selectExpr(
        "source_id AS topic_id", "source_field AS field_name", *_TARGET_KEY, "job_id"
    )


def _assign_field_ids(changes: DataFrame, lineage: DataFrame) -> DataFrame:
    """Return each field that is read or broken, with a numeric ID (`tail`) and its highest breaking `version`, if any."""
    field_changes = changes.filter("field_path != ''").selectExpr(
        "topic_id", "substring_index(field_path, '.', 1) AS field_name", "version"
    )
    record_changes = aggregate(
        changes.filter("field_path = ''"), ["topic_id"], record_version=F.max("version")
    )
    fields = aggregate(
        union_all([field_changes, lineage.select(_SOURCE_KEY)]),
        _SOURCE_KEY,
        version=F.max("version"),
    )
    return fields.join(record_changes, "topic_id", "left").selectExpr(
        *_SOURCE_KEY,
        "greatest(version, record_version) AS version",
        "monotonically_increasing_id() AS tail"
    )
