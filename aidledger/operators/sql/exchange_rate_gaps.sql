-- Countries without a rate in some year of the grid.
SELECT iso3, count(DISTINCT year) AS missing FROM (
-- @include build_exchange_rates.sql
) WHERE rate IS NULL GROUP BY iso3
