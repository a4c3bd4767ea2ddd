-- @include deflator_steps.inc
-- @include donor_steps.inc
-- Humanitarian aid of listed country donors and EU institutions, plus advance figures.
SELECT donor, year, total_bilat FROM bilateral
