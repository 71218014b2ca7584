WITH answers AS (
    SELECT seq, item_name, 'UNITY_CATALOG' AS catalog_type, unity.owner, unity.table_type, unity.storage_location,
           unity.column_list, NULL AS partition_keys
    FROM catalog_items WHERE kind = 'unity_table'
    UNION ALL
    SELECT seq, item_name, 'AWS_GLUE', glue.owner, glue.table_type, glue.storage_location, glue.column_list,
           coalesce(array_to_string(glue.partition_keys, ','), '')
    FROM catalog_items WHERE kind = 'glue_table'
    UNION ALL
    SELECT seq, item_name, 'GOOGLE_DATA_LINEAGE', NULL, bigquery.table_type, NULL, bigquery.column_list, NULL
    FROM catalog_items WHERE kind = 'bigquery_table'
), last_answers AS (
    SELECT *, [concat(c.column_name, ':', c.data_type) FOR c IN coalesce(column_list, []) IF c IS NOT NULL] AS specs
    FROM answers
    QUALIFY row_number() OVER (PARTITION BY catalog_type, item_name ORDER BY seq DESC) = 1
)
SELECT node_id, seq IS NOT NULL AS matched, owner, table_type, storage_location, len(specs)::INT AS column_count,
       CASE WHEN seq IS NOT NULL THEN coalesce(array_to_string(specs, ','), '') END AS column_specs, partition_keys
FROM graph_nodes n LEFT JOIN last_answers a ON a.item_name = n.qualified_name AND a.catalog_type = n.catalog_type
WHERE node_type = 'catalog_table'
