-- Destination country by exact flow-registry spelling; several countries -> MULTI.
SELECT f.row_ordinal,
       CASE WHEN contains(f.dest_location_name, ';') THEN 'Multi-destination_org_country'
            ELSE f.dest_location_name END AS destination_org_country,
       CASE WHEN contains(f.dest_location_name, ';') THEN 'MULTI' ELSE c.iso3 END AS destination_org_iso3
FROM flow_records f
LEFT JOIN countries c ON c.name_fts = f.dest_location_name
