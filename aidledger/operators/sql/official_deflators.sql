-- @include deflator_steps.inc
-- Each donor's newest official series rebased to 2021, with its country code.
SELECT donor, year, iso, gdp_defl, source FROM official
