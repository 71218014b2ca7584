SELECT node_id,
       CASE WHEN n.environment_name != '' OR n.environment_id IS NULL THEN n.environment_name
            ELSE (SELECT min(nullif(c.environment_name, '')) FROM clusters c WHERE c.environment_id = n.environment_id)
       END AS environment_name,
       CASE WHEN n.cluster_name != '' OR n.cluster_id IS NULL THEN n.cluster_name
            ELSE (SELECT nullif(c.cluster_name, '') FROM clusters c WHERE c.cluster_id = n.cluster_id)
       END AS cluster_name
FROM graph_nodes n
