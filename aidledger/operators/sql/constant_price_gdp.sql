-- @include deflator_steps.inc
-- Current and constant 2021-price GDP per country code and year.
SELECT iso, year, gdp_cur, gdp_con FROM gdp
