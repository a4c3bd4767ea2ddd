-- @include deflator_steps.inc
-- @include donor_steps.inc
-- Other-channel imputations carried to the last DAC2A year and restated.
SELECT donor, year, mums_imputed FROM extended
