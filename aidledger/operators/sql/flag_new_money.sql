-- New money unless both ids are equal as text or the destination id is blank.
SELECT row_ordinal,
       NOT coalesce(source_location_id = dest_location_id OR dest_location_id = '', false) AS new_to_country,
       NOT coalesce(source_plan_id = dest_plan_id OR dest_plan_id = '', false) AS new_to_plan,
       NOT coalesce(source_global_cluster_id = dest_global_cluster_id OR dest_global_cluster_id = '', false)
           AS new_to_sector
FROM flow_records
