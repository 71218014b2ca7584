"""Enrich notebooks with their scheduled job and its latest run status."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr

from rillmap.functions.json_text import attribute, json_object
from rillmap.functions.text import substring_after_last, filled
from rillmap.operators.graph.selection import filter_nodes_by_type
from rillmap.operators.relational import get_latest_by_key

# Select the run with the latest start time. Break ties by highest run id, then by earliest list position.
_LATEST_RUN = """array_max(
    transform(array_compact(job.runs), (run, i) -> struct(run.start_time, run.run_id, -i, run AS run))
).run"""


def get_notebook_job_status(nodes: DataFrame, catalog_items: DataFrame) -> DataFrame:
    """Return one row per notebook with its job, schedule, latest run and a display name derived from its path."""
    job_records = catalog_items.filter("kind = 'job'").withColumn(
        "run", expr(_LATEST_RUN)
    )
    jobs = job_records.selectExpr(
        "item_name AS job_id",
        "nullif(job.job_name, '') AS job_name",
        "nullif(job.creator, '') AS creator",
        "nullif(job.cron, '') AS cron",
        "get(filter(job.notebook_paths, path -> path != ''), 0) AS notebook_path",
        "nullif(run.life_cycle_state, '') AS last_run_state",
        "nullif(run.result_state, '') AS last_run_result",
        "run.start_time AS last_run_started_ms",
        "seq",
    )
    notebooks = filter_nodes_by_type(nodes, "notebook").select(
        "node_id", attribute("job_id").alias("job_id"), "display_name"
    )
    status = notebooks.join(
        get_latest_by_key(jobs, ["job_id"], "seq"), "job_id", "left"
    )
    display_name = coalesce(_notebook_name_from_path(), "display_name")
    return status.withColumn("display_name", display_name).select(
        *notebooks.columns, *jobs.drop("job_id", "seq").columns
    )


def build_notebook_patches(nodes: DataFrame, catalog_items: DataFrame) -> DataFrame:
    """Return `(node_id, new_name, patch)` with the display name and attributes for each notebook that has a job."""
    patch = json_object(
        job_id=expr("try_cast(job_id AS BIGINT)"),
        job_name="job_name",
        job_creator="creator",
        schedule_cron="cron",
        notebook_path="notebook_path",
        last_run_state="last_run_state",
        last_run_result="last_run_result",
        last_run_started_at_ms="last_run_started_ms",
    )
    status = get_notebook_job_status(nodes, catalog_items).filter("job_id IS NOT NULL")
    return status.select(
        "node_id", _notebook_name_from_path().alias("new_name"), patch.alias("patch")
    )


def _notebook_name_from_path() -> Column:
    return filled(substring_after_last("notebook_path", "/"))
