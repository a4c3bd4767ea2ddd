-- @include deflator_steps.inc
-- @include ledger_steps.inc
-- @include donor_steps.inc
-- @include totals_steps.inc
-- One figure per government donor and year with its country code.
SELECT donor, year, total_donor_ha, iso3 FROM government
