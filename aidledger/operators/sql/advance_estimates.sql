-- @include deflator_steps.inc
-- @include donor_steps.inc
-- Advance humanitarian figures for the year after the last DAC2A year, deflated.
SELECT donor, year, recipient, value FROM advance
