-- @include deflator_steps.inc
-- The whole panel with missing ends filled from average GDP price growth.
SELECT iso, year, gdp_defl, source FROM panel
