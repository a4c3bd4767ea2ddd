-- The donor country each flow counts for: a government source's own registry country, the
-- committee aggregate otherwise, EU institution ids apart.
WITH reg AS (
    SELECT CAST(o.org_id AS VARCHAR) AS org_id, o.categories[1].name AS reg_type,
           o.locations[1].name AS reg_country, c.iso3 AS reg_iso3
    FROM organisations o LEFT JOIN countries c ON c.location_id = o.locations[1].id
), cs AS (
    SELECT DISTINCT CAST(org_id AS VARCHAR) AS org_id, org_type FROM org_coding WHERE side = 'source'
), x AS (
    SELECT f.row_ordinal, f.source_org_id, reg.reg_type, reg.reg_country, reg.reg_iso3, cs.org_type AS cs_type
    FROM flow_records f LEFT JOIN reg ON reg.org_id = f.source_org_id LEFT JOIN cs ON cs.org_id = f.source_org_id
)
SELECT row_ordinal,
       CASE WHEN source_org_id IN ('41', '42', '43', '44') THEN 'European Commission'
            WHEN coalesce(reg_type = 'Government' OR cs_type IN ('DAC governments', 'NDD'), false)
                 AND reg_type IS NOT NULL AND reg_country IS NOT NULL THEN reg_country
            ELSE 'Total DAC' END AS source_org_country,
       CASE WHEN source_org_id IN ('41', '42', '43', '44') THEN 'EUI'
            WHEN coalesce(reg_type = 'Government' OR cs_type IN ('DAC governments', 'NDD'), false)
                 AND reg_type IS NOT NULL AND reg_country IS NOT NULL THEN reg_iso3
            ELSE 'DAC' END AS source_org_iso3
FROM x
