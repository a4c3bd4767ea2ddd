-- @include deflator_steps.inc
-- @include donor_steps.inc
-- UN imputed aid one year ahead, grown with UN contributions.
SELECT donor, year, un_nowcast FROM nowcast_un
