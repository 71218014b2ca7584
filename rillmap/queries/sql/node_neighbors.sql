WITH edges AS (
    SELECT * FROM graph_edges
    WHERE src_id IN (SELECT node_id FROM graph_nodes) AND dst_id IN (SELECT node_id FROM graph_nodes)
), sides AS (
    SELECT src_id AS seed_id, dst_id AS neighbor_id, 'downstream' AS side FROM edges
    UNION
    SELECT dst_id, src_id, 'upstream' FROM edges
)
SELECT seed_id, neighbor_id, CASE count(*) WHEN 2 THEN 'both' ELSE min(side) END AS direction,
       node_type AS neighbor_type
FROM sides JOIN graph_nodes ON node_id = neighbor_id
GROUP BY seed_id, neighbor_id, node_type
