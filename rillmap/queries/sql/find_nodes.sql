WITH tested AS (
    SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS request_no, unnest([
        node_type = 'kafka_topic' AND environment_id = 'env-core',
        system_type = 'databricks',
        node_type = 'catalog_table' AND catalog_type = 'AWS_GLUE',
        contains(lower(display_name || ' ' || qualified_name), 'refund_'),
        node_type = 'kafka_topic' AND contains(lower(display_name || ' ' || qualified_name), 'über'),
        node_id = 'confluent:kafka_topic:env-core:core.accounts'
    ]) AS holds
    FROM graph_nodes
)
SELECT request_no, node_id, node_type, qualified_name, display_name FROM tested WHERE holds
