WITH unity_tables AS (
    SELECT node_id, qualified_name FROM graph_nodes WHERE node_type = 'catalog_table' AND catalog_type = 'UNITY_CATALOG'
), entries AS (
    SELECT item_name, unnest(lineage.upstreams) AS e FROM catalog_items WHERE kind = 'table_lineage'
), explained AS (
    SELECT s.node_id AS src_id, t.node_id AS dst_id, 'transforms' AS edge_type
    FROM entries
    JOIN unity_tables s ON s.qualified_name = e.catalog_name || '.' || e.schema_name || '.' || e.table_name
    JOIN unity_tables t ON t.qualified_name = item_name
    WHERE '' NOT IN (e.catalog_name, e.schema_name, e.table_name) AND list_max(e.notebook_ids) != ''
)
SELECT src_id, dst_id, edge_type, seq, confidence
FROM graph_edges ANTI JOIN explained USING (src_id, dst_id, edge_type)
