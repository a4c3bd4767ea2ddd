-- @include deflator_steps.inc
-- Split flows in constant 2021 prices with the donor country's deflator, else the aggregate's.
, reg AS (
    SELECT CAST(o.org_id AS VARCHAR) AS org_id, o.categories[1].name AS reg_type,
           o.locations[1].name AS reg_country, c.iso3 AS reg_iso3
    FROM organisations o LEFT JOIN countries c ON c.location_id = o.locations[1].id
), cs AS (
    SELECT DISTINCT CAST(org_id AS VARCHAR) AS org_id, org_type FROM org_coding WHERE side = 'source'
), split AS (
    SELECT row_ordinal, source_org_id, amount_usd / n AS amount_usd, TRY_CAST(nullif(trim(p), '') AS INTEGER) AS year
    FROM (SELECT *, len(string_split(dest_usage_year, ';')) AS n, unnest(string_split(dest_usage_year, ';')) AS p
          FROM flow_records)
), attributed AS (
    SELECT s.*,
           CASE WHEN s.source_org_id IN ('41', '42', '43', '44') THEN 'EUI'
                WHEN coalesce(reg.reg_type = 'Government' OR cs.org_type IN ('DAC governments', 'NDD'), false)
                     AND reg.reg_type IS NOT NULL AND reg.reg_country IS NOT NULL THEN reg.reg_iso3
                ELSE 'DAC' END AS source_org_iso3
    FROM split s LEFT JOIN reg ON reg.org_id = s.source_org_id LEFT JOIN cs ON cs.org_id = s.source_org_id
), deflated AS (
    SELECT a.row_ordinal, a.year, a.amount_usd, coalesce(own.gdp_defl, agg.gdp_defl) AS deflator
    FROM attributed a
    LEFT JOIN panel own ON own.iso = a.source_org_iso3 AND own.year = a.year
    LEFT JOIN (SELECT year, gdp_defl FROM panel WHERE iso = 'DAC') agg ON agg.year = a.year
)
SELECT row_ordinal, year, deflator,
       CASE WHEN deflator = 0 THEN NULL ELSE amount_usd / deflator END AS amount_usd_defl,
       CASE WHEN deflator = 0 THEN NULL ELSE amount_usd / deflator END / 1000000.0 AS amount_usd_defl_millions
FROM deflated
