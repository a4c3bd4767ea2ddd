-- @include deflator_steps.inc
-- @include ledger_steps.inc
-- @include donor_steps.inc
-- @include totals_steps.inc
-- Non-committee donors' government assistance per year.
SELECT donor, year, total_donor_ha FROM others
