WITH RECURSIVE edges AS (
    SELECT * FROM graph_edges
    WHERE src_id IN (SELECT node_id FROM graph_nodes) AND dst_id IN (SELECT node_id FROM graph_nodes)
), walks AS (
    SELECT node_id AS table_id, node_id AS source_id, 0 AS hop, '' AS via_id, '' AS edge_type
    FROM graph_nodes WHERE node_type = 'catalog_table'
    UNION
    SELECT table_id, src_id, hop + 1, dst_id, edges.edge_type FROM walks JOIN edges ON dst_id = source_id WHERE hop < 10
)
SELECT table_id, source_id, hop, via_id, edge_type, node_type AS source_type
FROM walks JOIN graph_nodes ON node_id = source_id
WHERE source_id != table_id
QUALIFY row_number() OVER (PARTITION BY table_id, source_id ORDER BY hop, via_id, edge_type) = 1
