-- @include deflator_steps.inc
-- Donor names without a country code, and the base year when no official value covers it.
SELECT DISTINCT 'unmatched_donor' AS finding, donor AS subject FROM official WHERE iso IS NULL
UNION ALL
SELECT 'no_base_year', NULL FROM (SELECT 1)
WHERE NOT EXISTS (SELECT 1 FROM official WHERE year = 2021 AND gdp_defl IS NOT NULL)
