-- Every country code and EUI x 2000-2021: the OECD rate (non-zero), else World Bank, else IMF.
-- Where one source gives a cell two rates, the smaller is taken.
WITH grid AS (
    SELECT g.iso3, y.year
    FROM (SELECT iso3 FROM countries UNION SELECT 'EUI') g
    CROSS JOIN (SELECT CAST(range AS INTEGER) AS year FROM range(2000, 2022)) y
), overrides(country_key, iso3) AS (
    VALUES ('Euro area (19 countries)', 'EUI'), ('Hong Kong, China', 'HKG'),
           ('Russia', 'RUS'), ('Slovak Republic', 'SVK')
), oecd AS (
    SELECT coalesce(o.iso3, c.iso3) AS iso3, r.year, min(r.rate) AS rate
    FROM exchange_rates r
    LEFT JOIN overrides o ON o.country_key = r.country_key
    LEFT JOIN countries c ON c.name_oecd = r.country_key
    WHERE r.source = 'OECD' AND r.rate IS NOT NULL AND r.rate <> 0
    GROUP BY 1, 2
), wb AS (
    SELECT country_key AS iso3, year, min(rate) AS rate FROM exchange_rates
    WHERE source = 'WB' AND rate IS NOT NULL GROUP BY 1, 2
), imf AS (
    SELECT c.iso3, r.year, min(r.rate) AS rate
    FROM exchange_rates r JOIN countries c ON c.iso2 = r.country_key
    WHERE r.source = 'IMF' AND r.rate IS NOT NULL
    GROUP BY 1, 2
)
SELECT g.iso3, g.year, coalesce(o.rate, w.rate, i.rate) AS rate
FROM grid g
LEFT JOIN oecd o ON o.iso3 = g.iso3 AND o.year = g.year
LEFT JOIN wb w ON w.iso3 = g.iso3 AND w.year = g.year
LEFT JOIN imf i ON i.iso3 = g.iso3 AND i.year = g.year
