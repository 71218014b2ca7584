WITH kinds(node_type, precedence, fqn_label, title) AS (
    VALUES ('ksqldb_query', 1, 'ksqldb', 'ksqldb'), ('connector', 2, 'connect', 'kafka-connect'),
           ('flink_job', 3, 'flink', 'flink')
), jobs AS (
    SELECT *, 'confluent://' || coalesce(nullif(environment_id, ''), 'unknown') || '/'
                  || coalesce(nullif(cluster_id, ''), 'default') || ':' || qualified_name AS address,
           coalesce(nullif(if(node_type = 'flink_job', environment_id, cluster_id), ''), 'unknown') AS place
    FROM graph_nodes JOIN kinds USING (node_type)
    WHERE qualified_name != ''
), matches AS (
    SELECT node_id, item_name AS process_name,
           'custom:confluent-' || fqn_label || ':' || place || '.'
               || if(regexp_matches(qualified_name, '[. ]'), '`' || qualified_name || '`', qualified_name) AS origin_fqn,
           'Confluent ' || title || ': ' || qualified_name AS new_display_name
    FROM jobs JOIN catalog_items ON kind = 'process' AND bq_process.display_name = address
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY precedence, node_id DESC, seq) = 1
)
SELECT node_id, process_name, origin_fqn, new_display_name FROM jobs LEFT JOIN matches USING (node_id)
