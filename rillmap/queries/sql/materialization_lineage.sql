WITH listings AS (
    SELECT *, coalesce(nullif(tableflow.display_name, ''), item_name) AS topic_name
    FROM crawl_items
    WHERE kind = 'tableflow_topic'
)
SELECT 'confluent:tableflow_table:' || environment_id || ':' || cluster_id || '.' || topic_name AS table_id,
       'confluent:kafka_topic:' || environment_id || ':' || topic_name AS topic_id,
       cluster_id || '.' || topic_name AS qualified_name, topic_name || ' (tableflow)' AS display_name,
       coalesce(array_to_string(tableflow.table_formats, ','), '') AS table_formats,
       coalesce(tableflow.storage_kind, '') AS storage_kind, coalesce(item_state, '') AS phase
FROM listings
WHERE topic_name != '' AND cluster_id != ''
QUALIFY row_number() OVER (PARTITION BY table_id ORDER BY seq DESC) = 1
