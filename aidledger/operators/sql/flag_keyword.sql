-- 'covid' in any letter case in the destination cluster (twice), plan and emergency names.
SELECT row_ordinal,
       coalesce(contains(lower(concat(dest_cluster, dest_cluster, dest_plan_name, dest_emergency_name)), 'covid'),
                false) AS covid
FROM flow_records
