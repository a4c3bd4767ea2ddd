-- A government source funding a destination in its own country (both codes known).
WITH reg AS (
    SELECT CAST(o.org_id AS VARCHAR) AS org_id, o.categories[1].name AS reg_type,
           o.locations[1].name AS reg_country, c.iso3 AS reg_iso3
    FROM organisations o LEFT JOIN countries c ON c.location_id = o.locations[1].id
), cs AS (
    SELECT DISTINCT CAST(org_id AS VARCHAR) AS org_id, org_type FROM org_coding WHERE side = 'source'
), x AS (
    SELECT f.row_ordinal, f.source_org_type,
           CASE WHEN f.source_org_id IN ('41', '42', '43', '44') THEN 'EUI'
                WHEN coalesce(reg.reg_type = 'Government' OR cs.org_type IN ('DAC governments', 'NDD'), false)
                     AND reg.reg_type IS NOT NULL AND reg.reg_country IS NOT NULL THEN reg.reg_iso3
                ELSE 'DAC' END AS source_org_iso3,
           CASE WHEN contains(f.dest_location_name, ';') THEN 'MULTI' ELSE ctry.iso3 END AS destination_org_iso3
    FROM flow_records f
    LEFT JOIN reg ON reg.org_id = f.source_org_id
    LEFT JOIN cs ON cs.org_id = f.source_org_id
    LEFT JOIN countries ctry ON ctry.name_fts = f.dest_location_name
)
SELECT row_ordinal,
       coalesce(contains(source_org_type, 'Government') AND source_org_iso3 = destination_org_iso3, false)
           AS domestic_response
FROM x
