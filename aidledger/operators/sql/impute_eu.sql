-- @include deflator_steps.inc
-- @include donor_steps.inc
-- Each donor's share of EU institutions' bilateral and imputed aid.
SELECT donor, year, eu_imha FROM eu
