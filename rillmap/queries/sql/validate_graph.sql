WITH ends AS (
    SELECT 'dangling_src' AS finding, src_id AS node_id FROM graph_edges
    UNION ALL
    SELECT 'dangling_dst', dst_id FROM graph_edges
)
SELECT finding, node_id, count(*) AS edge_count FROM ends ANTI JOIN graph_nodes USING (node_id) GROUP BY ALL
UNION ALL
SELECT 'orphan', node_id, 0 FROM graph_nodes ANTI JOIN ends USING (node_id) WHERE node_type != 'schema'
