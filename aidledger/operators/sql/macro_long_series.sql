-- The chosen release as numbers by country code, subject and year (WBG read as PSE).
WITH t AS (
    SELECT make_date(2024, 4, 1) AS target
), chosen AS (
    SELECT max(release_date) AS release_date FROM macro_releases, t
    WHERE date_trunc('month', release_date) <= t.target
), rel AS (
    SELECT * EXCLUDE (release_date, country) FROM macro_releases
    WHERE release_date = (SELECT release_date FROM chosen)
)
SELECT CASE WHEN iso = 'WBG' THEN 'PSE' ELSE iso END AS iso,
       subject_code,
       CAST(substr(k, 2) AS INTEGER) AS year,
       TRY_CAST(nullif(trim(replace(v, ',', '')), '') AS DOUBLE) AS value
FROM rel UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('^y[0-9]{4}$')))
