-- @include deflator_steps.inc
-- @include donor_steps.inc
-- The deflator panel keyed also by the cubes' donor name.
SELECT iso, year, donor_name, gdp_defl FROM donor_defl
