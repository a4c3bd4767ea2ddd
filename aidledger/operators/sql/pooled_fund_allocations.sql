-- @include deflator_steps.inc
-- Pooled fund allocations 2010-2017 by harmonised recipient name, in constant USD millions.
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
JOIN (SELECT year, gdp_defl FROM panel WHERE iso = 'DAC' AND gdp_defl IS NOT NULL) d ON d.year = p.year
WHERE p.kind = 'allocation' AND p.year BETWEEN 2010 AND 2017
