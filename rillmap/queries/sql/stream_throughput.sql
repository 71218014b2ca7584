WITH points AS (
    SELECT *, CASE WHEN isnan(metric_value) THEN 0 ELSE coalesce(metric_value, 0) END AS amount,
           CASE WHEN metric ~ 'io\.confluent\.kafka\.server/(received|sent)_(bytes|records)' THEN 'topic'
                WHEN metric ~ 'io\.confluent\.kafka\.connect/(received|sent)_records' THEN 'connector'
                WHEN metric ~ 'io\.confluent\.flink/num_records_(in|out)' THEN 'flink'
           END AS resource_type
    FROM metric_points
    WHERE resource_key != ''
)
SELECT cluster_id, resource_type, resource_key, time_bucket(INTERVAL 1 HOUR, ts) AS window_start,
       coalesce(sum(amount) FILTER (metric ~ '.*/received_bytes'), 0) AS received_bytes,
       coalesce(sum(amount) FILTER (metric ~ '.*/sent_bytes'), 0) AS sent_bytes,
       coalesce(sum(amount) FILTER (metric ~ '.*/(received_records|num_records_in)'), 0) AS received_records,
       coalesce(sum(amount) FILTER (metric ~ '.*/(sent_records|num_records_out)'), 0) AS sent_records,
       max(amount) > 0 AS active
FROM points
WHERE resource_type IS NOT NULL
GROUP BY ALL
