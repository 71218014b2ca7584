WITH RECURSIVE edges AS (
    SELECT * FROM graph_edges
    WHERE src_id IN (SELECT node_id FROM graph_nodes) AND dst_id IN (SELECT node_id FROM graph_nodes)
), walks AS (
    SELECT node_id AS table_id, qualified_name AS uc_table, node_id, 0 AS hop
    FROM graph_nodes
    WHERE node_type = 'catalog_table' AND catalog_type = 'UNITY_CATALOG' AND system_type = 'databricks'
    UNION
    SELECT table_id, uc_table, src_id, hop + 1 FROM walks JOIN edges ON dst_id = node_id WHERE hop < 10
)
SELECT DISTINCT node_id AS topic_id, table_id, uc_table,
       'confluent_' || replace(coalesce(nullif(environment_id, ''), 'noenv'), '-', '_') || '_'
           || translate(qualified_name, '.-', '__') AS object_name,
       concat('Confluent topic ', qualified_name,
              ' (env ' || nullif(environment_id, '') || ', cluster ' || nullif(cluster_id, '') || ')') AS description,
       url
FROM walks JOIN graph_nodes USING (node_id)
WHERE node_type = 'kafka_topic'
