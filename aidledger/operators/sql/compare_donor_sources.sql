-- @include deflator_steps.inc
-- @include ledger_steps.inc
-- @include donor_steps.inc
-- @include totals_steps.inc
, official_donors AS (
    SELECT DISTINCT label FROM code_lists WHERE list_name = 'donor' AND parent_code IN ('20001', '20006')
), crosswalk AS (
    SELECT name_fts, min(name_oecd) AS name_oecd FROM countries WHERE name_oecd IN (SELECT label FROM official_donors) GROUP BY name_fts
), renames(reported_name, official_name) AS (
    VALUES ('Slovakia', 'Slovak Republic'), ('Korea, Republic of', 'Korea')
), both_sides AS (
    SELECT CASE WHEN r.donor = 'EU Institutions' THEN r.donor
                ELSE coalesce(l.label, n.label, c.name_oecd, r.donor) END AS donor, r.year, r.fts_oda_ha AS reported, 0 AS official
    FROM reported r LEFT JOIN official_donors l ON l.label = r.donor LEFT JOIN renames x ON x.reported_name = r.donor
    LEFT JOIN official_donors n ON n.label = x.official_name LEFT JOIN crosswalk c ON c.name_fts = r.donor
    WHERE r.donor IS DISTINCT FROM 'Total DAC'
    UNION ALL
    SELECT donor, year, 0, total_bilat FROM bilateral WHERE donor IN (SELECT donor FROM committee)
)
-- Reported humanitarian flows of committee donors beside their official aid, under official names.
SELECT donor, year, coalesce(sum(reported), 0) AS reported, coalesce(sum(official), 0) AS official,
       coalesce(sum(reported), 0) - coalesce(sum(official), 0) AS difference
FROM both_sides GROUP BY donor, year
