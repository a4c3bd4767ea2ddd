-- @include deflator_steps.inc
-- Current over constant GDP per country code and year.
SELECT iso, year, gdp_defl, source FROM implicit
