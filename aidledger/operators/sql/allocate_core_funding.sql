-- The coordination office's core income spread by each recipient's share of earmarked aid.
WITH rows AS (
    SELECT * FROM oecd_cube WHERE cube = 'MUMS' AND donor_code = 20001 AND channel_code = 41127
), earmarked AS (
    SELECT recipient, year, value FROM rows WHERE flow_type = '20' AND sector_code = 700
), total AS (
    SELECT year, max(value) AS total FROM earmarked
    WHERE recipient = 'Developing Countries, Total' GROUP BY year
), core AS (
    SELECT year, sum(value) AS core FROM rows
    WHERE flow_type = '10' AND sector_code = 1000 AND recipient_code = 10100 GROUP BY year
)
SELECT e.recipient, e.year,
       c.core * CASE WHEN t.total = 0 THEN NULL ELSE e.value / t.total END AS ocha_value
FROM earmarked e
JOIN core c ON c.year = e.year
LEFT JOIN total t ON t.year = e.year
