WITH topics AS (
    SELECT environment_id, item_name AS topic_name,
           arg_max(cluster_id, seq) FILTER (cluster_id IS NOT NULL) AS cluster_id,
           last(topic ORDER BY seq) AS settings
    FROM crawl_items
    WHERE kind = 'topic' AND item_name != '' AND NOT regexp_matches(item_name, '^(_|confluent)')
    GROUP BY ALL
)
SELECT 'confluent:kafka_topic:' || environment_id || ':' || topic_name AS node_id, environment_id, topic_name,
       cluster_id, settings.partitions_count, settings.replication_factor,
       coalesce(settings.is_internal, false) AS is_internal,
       'https://console.example/environments/' || environment_id || '/clusters/' || cluster_id
           || '/topics/' || topic_name AS url
FROM topics
