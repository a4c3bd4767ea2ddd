-- @include deflator_steps.inc
-- The panel at base 2021 in USD: official where present, GDP-implied otherwise, proxies, ends extrapolated.
SELECT iso, year, 2021 AS base_year, 'USD' AS currency, source, gdp_defl FROM panel
