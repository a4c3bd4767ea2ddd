-- Urban and rural population in people per country and year, plus their total
-- (missing when either part is missing).
WITH long AS (
    SELECT iso3, area, CAST(substr(k, 6) AS INTEGER) AS year, v * 1000.0 AS population
    FROM (SELECT * FROM population_areas WHERE iso3 IS NOT NULL AND area IN ('urban', 'rural'))
         UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^data_[0-9]+$')))
)
SELECT iso3, area, year, population FROM long
UNION ALL
SELECT iso3, 'total' AS area, year,
       CASE WHEN count(population) = count(*) THEN sum(population) END AS population
FROM long
GROUP BY iso3, year
