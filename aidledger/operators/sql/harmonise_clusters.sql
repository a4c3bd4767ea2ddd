-- Mapped cluster, else the reported global cluster; multi-cluster and blank rules.
WITH m AS (
    SELECT code, min(label) AS label FROM code_lists WHERE list_name = 'cluster_map' GROUP BY code
), v AS (
    SELECT f.row_ordinal, f.dest_cluster, f.source_cluster,
           coalesce(md.label, CASE WHEN f.dest_global_cluster <> '' THEN f.dest_global_cluster END) AS dv,
           coalesce(ms.label, CASE WHEN f.source_global_cluster <> '' THEN f.source_global_cluster END) AS sv
    FROM flow_records f
    LEFT JOIN m md ON md.code = upper(f.dest_cluster)
    LEFT JOIN m ms ON ms.code = upper(f.source_cluster)
), w AS (
    SELECT row_ordinal,
           CASE WHEN coalesce(contains(dv, ';'), false) OR (dv IS NULL AND coalesce(contains(dest_cluster, ';'), false))
                THEN 'Multiple clusters specified' ELSE dv END AS dv,
           CASE WHEN coalesce(contains(sv, ';'), false) OR (sv IS NULL AND coalesce(contains(source_cluster, ';'), false))
                THEN 'Multiple clusters specified' ELSE sv END AS sv
    FROM v
)
SELECT row_ordinal,
       CASE WHEN dv IS NULL OR dv = '' THEN 'Unspecified' ELSE dv END AS destination_globalcluster,
       CASE WHEN sv IS NULL OR sv = '' THEN 'Unspecified' ELSE sv END AS source_globalcluster
FROM w
