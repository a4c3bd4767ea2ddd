-- Per cube: constant-price base year, first and last year with a value, and row count.
SELECT cube,
       max(CASE WHEN amount_type = 'D' THEN price_base_year END) AS base_year,
       min(CASE WHEN value IS NOT NULL THEN year END) AS first_year,
       max(CASE WHEN value IS NOT NULL THEN year END) AS last_year,
       count(*) AS rows
FROM oecd_cube
GROUP BY cube
