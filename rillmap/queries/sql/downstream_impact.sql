WITH RECURSIVE edges AS (
    SELECT * FROM graph_edges
    WHERE src_id IN (SELECT node_id FROM graph_nodes) AND dst_id IN (SELECT node_id FROM graph_nodes)
), walks AS (
    SELECT node_id AS seed_id, node_id, 0 AS hop FROM graph_nodes WHERE node_type = 'kafka_topic'
    UNION
    SELECT seed_id, dst_id, hop + 1 FROM walks JOIN edges ON src_id = node_id WHERE hop < 3
)
SELECT seed_id, node_id, min(hop) AS hop, node_type
FROM walks JOIN graph_nodes USING (node_id)
WHERE node_id != seed_id
GROUP BY seed_id, node_id, node_type
