WITH topics AS (
    SELECT DISTINCT environment_id, item_name
    FROM crawl_items
    WHERE kind = 'topic' AND item_name != '' AND NOT regexp_matches(item_name, '^(_|confluent)')
), records AS (
    SELECT environment_id, item_name,
           arg_max(governance.owner, seq) FILTER (governance.owner != '') AS owner,
           arg_max(governance.description, seq) FILTER (governance.description != '') AS description,
           list_sort(list_distinct(flatten(list(coalesce(governance.classifications, []))))) AS tags
    FROM crawl_items
    WHERE kind = 'governance'
    GROUP BY ALL
)
SELECT 'confluent:kafka_topic:' || environment_id || ':' || item_name AS node_id, owner, description,
       coalesce(array_to_string(tags, ','), '') AS tags
FROM topics LEFT JOIN records USING (environment_id, item_name)
