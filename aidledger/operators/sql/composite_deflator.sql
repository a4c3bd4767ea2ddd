-- @include deflator_steps.inc
-- The committee aggregate from member GDP for years without an official aggregate value.
SELECT iso, year, gdp_defl, source FROM composite
