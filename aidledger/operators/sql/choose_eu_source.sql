-- @include deflator_steps.inc
-- @include ledger_steps.inc
-- @include donor_steps.inc
-- @include totals_steps.inc
-- The latest year's EU part of every donor.
SELECT donor, year, eu_imha FROM eu_choice
