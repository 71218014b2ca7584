WITH jobs AS (
    SELECT item_name AS job_id, job, [p FOR p IN job.notebook_paths IF p != ''][1] AS notebook_path
    FROM catalog_items
    WHERE kind = 'job'
    QUALIFY row_number() OVER (PARTITION BY item_name ORDER BY seq DESC) = 1
), last_runs AS (
    SELECT job_id, run
    FROM (SELECT job_id, unnest(job.runs) AS run, generate_subscripts(job.runs, 1) AS place FROM jobs)
    WHERE run IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY job_id ORDER BY run.start_time DESC NULLS LAST, run.run_id DESC NULLS LAST, place
    ) = 1
), notebooks AS (
    SELECT node_id, display_name, try_cast(attributes AS JSON) ->> 'job_id' AS job_id
    FROM graph_nodes
    WHERE node_type = 'notebook'
)
SELECT node_id, job_id, coalesce(nullif(split_part(notebook_path, '/', -1), ''), display_name) AS display_name,
       nullif(job.job_name, '') AS job_name, nullif(job.creator, '') AS creator, nullif(job.cron, '') AS cron,
       notebook_path, nullif(run.life_cycle_state, '') AS last_run_state,
       nullif(run.result_state, '') AS last_run_result, run.start_time AS last_run_started_ms
FROM notebooks LEFT JOIN jobs USING (job_id) LEFT JOIN last_runs USING (job_id)
