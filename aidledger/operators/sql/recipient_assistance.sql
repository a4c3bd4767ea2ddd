-- @include deflator_steps.inc
-- All components of humanitarian assistance per recipient and year, missing parts as 0.
, rows AS (
    SELECT * FROM oecd_cube WHERE cube = 'DAC2A' AND year BETWEEN 2000 AND 2022
), refugee AS (
    SELECT TRY_CAST(code AS BIGINT) AS code FROM code_lists
    WHERE list_name = 'share_override' AND (contains(label, 'Refugee') OR contains(label, 'Works'))
), base_parts AS (
    SELECT recipient, year,
           count(*) FILTER (WHERE donor_code = 20001 AND aid_type_code = 216) AS nd,
           count(*) FILTER (WHERE donor_code = 20002 AND aid_type_code = 216) AS nm,
           coalesce(sum(value) FILTER (WHERE donor_code = 20001 AND aid_type_code = 216), 0) AS d,
           coalesce(sum(value) FILTER (WHERE donor_code = 20002 AND aid_type_code = 216), 0) AS m,
           coalesce(sum(value) FILTER (WHERE donor_code IN (SELECT code FROM refugee) AND aid_type_code = 240), 0)
             - coalesce(sum(value) FILTER (WHERE donor_code IN (SELECT code FROM refugee) AND aid_type_code = 216), 0)
               AS u
    FROM rows GROUP BY recipient, year
), base AS (
    SELECT recipient, year, d + CASE WHEN nm > 0 THEN m + u ELSE 0 END AS value
    FROM base_parts WHERE nd > 0 OR nm > 0
), pooled AS (
    SELECT CASE p.name
               WHEN 'Republic of Congo' THEN 'Congo'
               WHEN 'Republic of the Sudan' THEN 'Sudan'
               WHEN 'China' THEN 'China (People''s Republic of)'
               WHEN 'Islamic Republic of Iran' THEN 'Iran'
               WHEN 'occupied Palestinian territory' THEN 'West Bank and Gaza Strip'
               WHEN 'Cote d''Ivoire' THEN 'Côte d''Ivoire'
               WHEN 'United Republic of Tanzania' THEN 'Tanzania'
               WHEN 'Swaziland' THEN 'Eswatini'
               ELSE p.name END AS recipient,
           p.year,
           CASE WHEN d.gdp_defl = 0 THEN NULL ELSE p.amount_usd / 1000000.0 / d.gdp_defl END AS cerf_value
    FROM pooled_fund p
    JOIN (SELECT year, gdp_defl FROM panel WHERE iso = 'DAC') d ON d.year = p.year
    WHERE p.kind = 'allocation' AND p.year BETWEEN 2010 AND 2017
), mums AS (
    SELECT * FROM oecd_cube WHERE cube = 'MUMS' AND donor_code = 20001 AND channel_code = 41127
), earmarked AS (
    SELECT recipient, year, value FROM mums WHERE flow_type = '20' AND sector_code = 700
), ear_total AS (
    SELECT year, max(value) AS total FROM earmarked WHERE recipient = 'Developing Countries, Total' GROUP BY year
), core AS (
    SELECT year, sum(value) AS core FROM mums
    WHERE flow_type = '10' AND sector_code = 1000 AND recipient_code = 10100 GROUP BY year
), ocha AS (
    SELECT e.recipient, e.year, c.core * CASE WHEN t.total = 0 THEN NULL ELSE e.value / t.total END AS ocha_value
    FROM earmarked e JOIN core c ON c.year = e.year LEFT JOIN ear_total t ON t.year = e.year
), bp AS (
    SELECT coalesce(b.recipient, p.recipient) AS recipient, coalesce(b.year, p.year) AS year, b.value, p.cerf_value
    FROM base b FULL JOIN pooled p ON b.recipient = p.recipient AND b.year = p.year
)
SELECT coalesce(x.recipient, o.recipient) AS recipient, coalesce(x.year, o.year) AS year,
       coalesce(x.value, 0) + coalesce(x.cerf_value, 0) + coalesce(o.ocha_value, 0) AS total_iha
FROM bp x FULL JOIN ocha o ON x.recipient = o.recipient AND x.year = o.year
