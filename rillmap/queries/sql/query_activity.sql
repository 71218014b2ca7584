SELECT node_id, coalesce(upper(try_cast(attributes AS JSON) ->> 'state') IN ('RUNNING', 'ACTIVE'), false) AS active
FROM graph_nodes
WHERE node_type = 'ksqldb_query'
